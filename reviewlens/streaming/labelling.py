"""Continuous sentiment labelling of landing reviews.

The labelling is stateless per row, so the stream is the batch job's plan over
a streaming source, written with the Parquet file sink. The sink's own commit
log plus the checkpoint make the output exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators.sentiment import label_reviews
from reviewlens.sources.tables import BOOK_REVIEWS

OUTPUT_COLUMNS = [
    "item_id",
    "landed_at",
    "review_score",
    "clean_text",
    "rating_sentiment",
    "polarity",
    "polarity_sentiment",
]


def run_labelling(
    spark: SparkSession,
    source_dir: str,
    lexicon: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
) -> None:
    """Label every file now in ``source_dir``, append to ``output_dir``, then stop."""
    stream = spark.readStream.schema(BOOK_REVIEWS).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    labelled = label_reviews(stream, lexicon, keep=["item_id", "landed_at"]).select(*OUTPUT_COLUMNS)
    query = (
        labelled.writeStream.format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_labelled(spark: SparkSession, output_dir: str) -> DataFrame:
    """The rows the sink has committed (its metadata log hides partial writes)."""
    return spark.read.parquet(output_dir).select(*OUTPUT_COLUMNS)

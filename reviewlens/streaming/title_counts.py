"""Running review counts per title while reviews land, with restart safety.

Reviews are read with Structured Streaming from a landing folder of Parquet
files. ``foreachBatch`` aggregates each micro-batch per title and appends that
small delta as its own folder, named by batch id, so a batch costs the size of
the batch, not of the table. Every ``compact_after`` deltas are folded into a
new base. The counts table is the newest base plus the later deltas,
re-aggregated by title.

Restarts: progress lives in the stream checkpoint. If the stream dies after a
delta is written but before Spark records the batch as done, the replayed
batch writes a second, identical delta for the same batch id; readers use one
committed delta per batch id, so no row is counted twice or missed, and no
folder is ever overwritten. Late rows are never dropped: there is no
watermark, because the stored table, not the state store, holds the totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

import uuid

from reviewlens.context import list_children, path_exists
from reviewlens.sources.tables import BOOK_REVIEWS

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("last_landed_at", T.TimestampNTZType()),
    ]
)


COMPACT_AFTER = 20


def _committed(spark: SparkSession, folder: str, prefix: str) -> dict[int, str]:
    """batch id -> one committed folder (the first by name) among ``prefix``-named children."""
    out: dict[int, str] = {}
    for name in sorted(list_children(spark, folder)):
        if name.startswith(prefix) and path_exists(spark, f"{folder}/{name}/_SUCCESS"):
            batch_id = int(name.split("=", 1)[1].split("-", 1)[0])
            out.setdefault(batch_id, f"{folder}/{name}")
    return out


def _new_path(folder: str, prefix: str, batch_id: int) -> str:
    return f"{folder}/{prefix}{batch_id:012d}-{uuid.uuid4().hex[:8]}"


def _parts(spark: SparkSession, table_dir: str) -> tuple[int, list[str]]:
    """(batch id covered by the newest base or -1, folders to combine: base first, then later deltas)."""
    bases = _committed(spark, f"{table_dir}/base", "upto=")
    upto = max(bases) if bases else -1
    deltas = _committed(spark, f"{table_dir}/deltas", "batch=")
    folders = ([bases[upto]] if bases else []) + [deltas[b] for b in sorted(deltas) if b > upto]
    return upto, folders


def aggregate_counts(parts: DataFrame) -> DataFrame:
    """Per title: summed counts and latest landing time (NULL title is its own group)."""
    return parts.groupBy("title").agg(
        F.sum("review_count").cast("bigint").alias("review_count"), F.max("last_landed_at").alias("last_landed_at")
    )


def read_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The counts table: newest base plus later deltas; empty when nothing has landed yet."""
    _, folders = _parts(spark, table_dir)
    if not folders:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return aggregate_counts(spark.read.schema(COUNTS_SCHEMA).parquet(*folders))


def batch_counts(batch: DataFrame) -> DataFrame:
    """One micro-batch's per-title counts and latest landing time."""
    return batch.groupBy("title").agg(
        F.count(F.lit(1)).alias("review_count"), F.max("landed_at").alias("last_landed_at")
    )


def _append_batch(table_dir: str, compact_after: int):
    def append(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        delta = _new_path(f"{table_dir}/deltas", "batch=", batch_id)
        batch_counts(batch.select("title", "landed_at")).write.mode("errorifexists").parquet(delta)
        upto, folders = _parts(spark, table_dir)
        if len(folders) > compact_after:
            covered = max(upto, batch_id)
            merged = aggregate_counts(spark.read.schema(COUNTS_SCHEMA).parquet(*folders))
            merged.write.mode("errorifexists").parquet(_new_path(f"{table_dir}/base", "upto=", covered))

    return append


def run_title_counts(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
    compact_after: int = COMPACT_AFTER,
) -> None:
    """Consume every file now in ``source_dir`` and update the counts table, then stop.

    Run it again (or as a long-running query with another trigger) to pick up
    newly landed files; progress lives in ``checkpoint_dir``.
    """
    stream = (
        spark.readStream.schema(BOOK_REVIEWS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
        .select("title", "landed_at")
    )
    query = (
        stream.writeStream.foreachBatch(_append_batch(table_dir, compact_after))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# Reference SQL (DuckDB) for the final table once the whole source has been consumed.
TITLE_COUNTS_SQL = "SELECT title, count(*) AS review_count, max(landed_at) AS last_landed_at FROM book_reviews GROUP BY title"

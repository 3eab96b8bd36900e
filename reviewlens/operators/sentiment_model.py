"""A text classifier for review sentiment, fitted with labels that count alike.

Words of the cleaned text are hashed into term frequencies and weighed by their rarity;
a multinomial logistic regression then tells the labels apart. Good reviews far
outnumber the rest, so a row weighs in inverse proportion to its label's share.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.positions import uniform_hash

LABELS = ["bad", "average", "good"]
WORD_BUCKETS = 1 << 16


def split_by_text(labelled: DataFrame, train: float = 0.8, seed: int = 42) -> DataFrame:
    """Add ``part``, 'train' or 'test', which is the same for equal ``clean_text`` in any order of rows."""
    return labelled.withColumn("part", F.when(uniform_hash(seed, "sentiment", ["clean_text"]) < train, "train").otherwise("test"))


def fit_sentiment_model(labelled: DataFrame, buckets: int = WORD_BUCKETS, reg: float = 0.01, max_iter: int = 50) -> PipelineModel | None:
    """Learn ``rating_sentiment`` from ``clean_text``; None when there is no row to learn from."""
    counts = {r[0]: r[1] for r in labelled.where(F.col("rating_sentiment").isin(LABELS)).groupBy("rating_sentiment").count().collect()}
    if not counts:
        return None
    weights = F.create_map(*[F.lit(v) for name, n in counts.items() for v in (name, sum(counts.values()) / len(counts) / n)])
    rows = labelled.where(F.col("rating_sentiment").isin(LABELS)).select(
        "clean_text",
        (F.array_position(F.lit(LABELS), F.col("rating_sentiment")) - 1).cast("double").alias("label"),
        weights[F.col("rating_sentiment")].alias("weight"),
    )
    # Cleaned texts are in lower case already.
    words = RegexTokenizer(inputCol="clean_text", outputCol="words", pattern=r"\s+", toLowercase=False)
    counting = PipelineModel([words, HashingTF(inputCol="words", outputCol="counts", numFeatures=buckets, binary=True)])
    learning = Pipeline(
        stages=[
            IDF(inputCol="counts", outputCol="weighed"),
            LogisticRegression(featuresCol="weighed", labelCol="label", weightCol="weight", predictionCol="label_index", family="multinomial", regParam=reg, maxIter=max_iter),
            IndexToString(inputCol="label_index", outputCol="predicted", labels=LABELS),
        ]
    )
    # Fitting passes over the rows several times; their words are split and hashed once.
    counted = counting.transform(rows).select("counts", "label", "weight").persist()
    try:
        return PipelineModel([*counting.stages, *learning.fit(counted).stages])
    finally:
        counted.unpersist()


def predict_sentiment(model: PipelineModel | None, texts: DataFrame) -> DataFrame:
    """Add ``predicted`` from ``clean_text`` alone; without a model every text is 'average'."""
    if model is None:
        return texts.withColumn("predicted", F.lit("average"))
    return model.transform(texts).select(*texts.columns, "predicted")


def confusion(predicted: DataFrame) -> DataFrame:
    """``rating_sentiment, predicted, reviews``: rows by actual and predicted label."""
    return predicted.groupBy("rating_sentiment", "predicted").agg(F.count("*").alias("reviews"))

"""Collaborative filtering with explicit-feedback ALS, stored as one bundle.

A bundle folder holds the fitted ``ALSModel``, the user and item dictionaries
it was trained on, and its parameters, written last as the commit marker. The
served model and its dictionaries are therefore always saved and loaded
together.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.context import ensure_checkpoint_dir, latest_committed, path_exists
from reviewlens.operators import indexing, interactions, neighbors


@dataclass(frozen=True)
class AlsParams:
    rank: int = 10
    max_iter: int = 10
    reg: float = 0.1
    seed: int = 42
    nonnegative: bool = True
    checkpoint_interval: int = 5
    # User and item blocks per half-iteration, i.e. its task count. Factors depend on
    # it, so it is part of the parameters and never taken from the cluster.
    num_blocks: int = 10


@dataclass
class Bundle:
    """A fitted model with the ID dictionaries it was trained on."""

    model: ALSModel
    user_index: DataFrame
    item_index: DataFrame
    params: AlsParams


def build_training_set(interactions_df: DataFrame, n_users: int | None = 100) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Ratings of the ``n_users`` most active users with dense user and item indexes.

    Returns ``(training_set, user_index, item_index)``; the dictionaries are
    fitted on the kept rows only. ``n_users=None`` keeps every user. The kept
    rows are checkpointed, so the review log behind them is aggregated once.
    """
    if n_users is None:
        kept = interactions_df
    else:
        top = interactions.top_users(interactions_df, n_users)
        kept = interactions.restrict_to_users(interactions_df, top)
    ensure_checkpoint_dir(kept.sparkSession)
    kept = kept.checkpoint()
    indexes = indexing.fit_id_indexes(kept, ["user_id", "item_id"])
    user_index, item_index = indexes["user_id"], indexes["item_id"]
    training = indexing.encode_ids(kept, "user_id", user_index, "user_index", on_unknown="error")
    training = indexing.encode_ids(training, "item_id", item_index, "item_index", on_unknown="error")
    return training.select("user_id", "item_id", "rating", "user_index", "item_index"), user_index, item_index


def train_als(
    ratings: DataFrame,
    params: AlsParams = AlsParams(),
    user_col: str = "user_index",
    item_col: str = "item_index",
    rating_col: str = "rating",
) -> ALSModel:
    """Fit explicit-feedback, non-negative ALS; predictions are not clipped."""
    ensure_checkpoint_dir(ratings.sparkSession)
    als = ALS(
        rank=params.rank,
        maxIter=params.max_iter,
        regParam=params.reg,
        seed=params.seed,
        nonnegative=params.nonnegative,
        implicitPrefs=False,
        coldStartStrategy="drop",
        userCol=user_col,
        itemCol=item_col,
        ratingCol=rating_col,
        checkpointInterval=params.checkpoint_interval,
        numUserBlocks=params.num_blocks,
        numItemBlocks=params.num_blocks,
    )
    return als.fit(ratings.select(user_col, item_col, F.col(rating_col).cast("float").alias(rating_col)))


BUNDLE_MARKER = "params/_SUCCESS"


def save_bundle(bundle: Bundle, path: str, extra: dict[str, DataFrame] | None = None) -> None:
    """Write model, dictionaries, any ``extra`` tables and the parameters (last, as commit marker).

    Refuses any existing path: a retrained model is saved as a new bundle
    beside the old one (see :func:`newest_bundle`), never over it.
    """
    spark = bundle.user_index.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"a model bundle already exists at {path}")
    bundle.model.write().save(f"{path}/model")
    bundle.user_index.write.parquet(f"{path}/user_index")
    bundle.item_index.write.parquet(f"{path}/item_index")
    for name, table in (extra or {}).items():
        table.write.parquet(f"{path}/{name}")
    params = json.dumps(bundle.params.__dict__, sort_keys=True)
    spark.createDataFrame([(params,)], "params string").coalesce(1).write.text(f"{path}/params")


def bundle_exists(spark: SparkSession, path: str) -> bool:
    """True when a complete bundle (parameters written last) is stored at ``path``."""
    return path_exists(spark, f"{path}/{BUNDLE_MARKER}")


def newest_bundle(spark: SparkSession, folder: str) -> str | None:
    """Path of the newest complete bundle among the ``run=`` bundles of ``folder``."""
    return latest_committed(spark, folder, BUNDLE_MARKER)


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    """Read a bundle written by :func:`save_bundle`."""
    if not bundle_exists(spark, path):
        raise FileNotFoundError(f"no complete model bundle at {path}")
    raw = spark.read.text(f"{path}/params").first()[0]
    params = AlsParams(**json.loads(raw))
    index_schema = T.StructType([T.StructField("label", T.StringType()), T.StructField("idx", T.IntegerType())])
    return Bundle(
        model=ALSModel.load(f"{path}/model"),
        user_index=spark.read.schema(index_schema).parquet(f"{path}/user_index"),
        item_index=spark.read.schema(index_schema).parquet(f"{path}/item_index"),
        params=params,
    )


def factors_table(model: ALSModel, user_index: DataFrame, item_index: DataFrame) -> DataFrame:
    """``(kind, id, factors)`` for every trained user and item, with original IDs."""
    users = indexing.decode_ids(model.userFactors, "id", user_index, "label").withColumn("kind", F.lit("user"))
    items = indexing.decode_ids(model.itemFactors, "id", item_index, "label").withColumn("kind", F.lit("item"))
    return users.unionByName(items).select("kind", F.col("label").alias("id"), F.col("features").alias("factors"))


def predict_ratings(model: ALSModel, pairs: DataFrame, user_col: str = "user_index", item_col: str = "item_index") -> DataFrame:
    """Add ``prediction`` (the factor dot product); pairs with an unseen user or item are dropped."""
    return model.transform(pairs.withColumnRenamed(user_col, model.getUserCol()).withColumnRenamed(item_col, model.getItemCol()))


def rmse(predictions: DataFrame, label: str = "rating", prediction: str = "prediction") -> DataFrame:
    """One row: ``rmse`` over the scored pairs (NULL when none) and their count ``scored``."""
    err = F.col(label).cast("double") - F.col(prediction).cast("double")
    return predictions.agg(
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.count(F.lit(1)).alias("scored"),
    )


def recommend(
    model: ALSModel,
    users: DataFrame,
    item_index: DataFrame,
    k: int = 10,
    user_key: str = "user_index",
    items: DataFrame | None = None,
) -> DataFrame:
    """Top ``k`` items per user by predicted score, rated items included, ties by item_id.

    ``users`` carries ``user_key`` (the model's user index) plus any key
    columns to keep; ``items`` optionally restricts candidates to a set of
    item indexes (column ``item_index``). Returns ``user_key, rank, item_id,
    score`` where score is the single-precision factor dot product.
    """
    user_factors = model.userFactors.select(F.col("id").alias(user_key), F.col("features").alias("_uf"))
    queries = users.select(user_key).distinct().join(user_factors, user_key)
    item_factors = model.itemFactors.select(F.col("id").alias("item_index"), F.col("features").alias("_if"))
    if items is not None:
        item_factors = item_factors.join(items.select("item_index").distinct(), "item_index", "left_semi")
    cands = indexing.decode_ids(item_factors, "item_index", item_index, "item_id")
    ranked = neighbors.top_k(
        queries,
        cands,
        k=k,
        query_keys=[user_key],
        query_vec="_uf",
        group="item_id",
        cand_vec="_if",
        metric="dot",
        float_scores=True,
    )
    return ranked.select(user_key, "rank", "item_id", F.col("score").cast("float").alias("score"))

"""Choice of the collaborative model's settings by cross-validation (Stone 1974)."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators.collaborative import AlsParams, predict_ratings, train_als


def cross_validate(ratings: DataFrame, settings: list[AlsParams], at_once: int = 4) -> DataFrame:
    """``factors, regularization, scored_rows, rmse, chosen``: one row per setting.

    ``ratings`` has ``user_index, item_index, rating, fold``. Each fold is scored by a model of
    the other folds, where its user and item occur there, and the error is taken over all
    scored rows, not as a mean of folds. The lowest error is chosen; ties go to fewer factors,
    then to more regularization. ``at_once`` models are fitted side by side, as one alone
    rarely fills a cluster. Without a scored row errors are NULL and nothing is chosen.
    """
    spark = ratings.sparkSession
    ratings = ratings.select("user_index", "item_index", "rating", "fold").persist()
    folds = [r.fold for r in ratings.select("fold").distinct().collect()]
    # A model needs another fold to learn from.
    runs = [(params, fold) for params in settings for fold in sorted(folds) if len(folds) > 1]

    def errors(run: tuple[AlsParams, int]) -> tuple[int, float, int, float]:
        params, fold = run
        model = train_als(ratings.where(F.col("fold") != fold), params)
        difference = F.col("rating") - F.col("prediction").cast("double")
        scored = predict_ratings(model, ratings.where(F.col("fold") == fold))
        found = scored.agg(F.count("*").alias("rows"), F.coalesce(F.sum(difference * difference), F.lit(0.0)).alias("squares")).first()
        return params.rank, params.reg, found.rows, found.squares

    with ThreadPool(at_once) as pool:
        found = pool.map(inheritable_thread_target(spark)(errors), runs)
    ratings.unpersist()
    found += [(params.rank, params.reg, 0, 0.0) for params in settings]
    # A few rows, handed over as Arrow data: no executor has to start Python for them.
    columns = {"factors": pa.int32(), "regularization": pa.float64(), "rows": pa.int64(), "squares": pa.float64()}
    per_fold = spark.createDataFrame(pa.table([pa.array(c, t) for c, t in zip(zip(*found), columns.values())], list(columns)))
    total = per_fold.groupBy("factors", "regularization").agg(F.sum("rows").alias("scored_rows"), F.sum("squares").alias("squares"))
    # One row per setting: a window over all of them is small.
    best = Window.orderBy(F.col("rmse").asc_nulls_last(), "factors", F.desc("regularization"))
    rated = total.withColumn("rmse", F.sqrt(F.try_divide("squares", "scored_rows")))
    chosen = F.col("rmse").isNotNull() & (F.row_number().over(best) == 1)
    return rated.select("factors", "regularization", "scored_rows", "rmse", chosen.alias("chosen"))

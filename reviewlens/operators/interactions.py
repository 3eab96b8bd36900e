"""Explicit-feedback interactions from the review log.

A review log has no key and repeats (user, item) pairs, so ratings are averaged
per exact (user_id, item_id). The aggregation is a plain ``groupBy``: Spark
combines map-side first, so a hot item or a heavy reviewer costs one partial
row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.scores import parse_decimal


def parse_ratings(reviews: DataFrame, score_col: str = "score_raw") -> DataFrame:
    """(user_id, item_id, rating) per review row; junk scores become NULL ratings."""
    return reviews.select("user_id", "item_id", parse_decimal(score_col).alias("rating"))


def average_duplicate_ratings(reviews: DataFrame, score_range: tuple[float, float] | None = None) -> DataFrame:
    """One row per exact (user_id, item_id); rating is the mean of the parsed ratings.

    NULL user ids form their own group per item and a group with no numeric
    rating gets a NULL mean. ``score_range`` optionally keeps ratings in an
    inclusive range before averaging.
    """
    ratings = parse_ratings(reviews)
    if score_range is not None:
        lo, hi = score_range
        ratings = ratings.withColumn("rating", F.when(F.col("rating").between(lo, hi), F.col("rating")))
    return ratings.groupBy("user_id", "item_id").agg(F.avg("rating").alias("rating"))


def build_interactions(reviews: DataFrame, score_range: tuple[float, float] | None = None) -> DataFrame:
    """Averaged ratings with incomplete rows removed: the ALS input.

    Rows with a NULL user are dropped before the shuffle (they can never
    survive), which Catalyst would also do for a grouping key.
    """
    ratings = parse_ratings(reviews).where(F.col("user_id").isNotNull())
    if score_range is not None:
        lo, hi = score_range
        ratings = ratings.where(F.col("rating").between(lo, hi))
    averaged = ratings.groupBy("user_id", "item_id").agg(F.avg("rating").alias("rating"))
    return drop_incomplete(averaged, ["rating"])


def incomplete_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with a NULL in any of ``cols``, for auditing what training drops."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return df.where(cond)


def drop_incomplete(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with no NULL (or NaN) in ``cols``."""
    return df.dropna(subset=cols)


def user_activity(interactions: DataFrame) -> DataFrame:
    """Number of interaction rows (distinct rated items) per user."""
    return interactions.groupBy("user_id").agg(F.count(F.lit(1)).alias("item_count"))


def top_users(interactions: DataFrame, n: int | None = 100) -> DataFrame:
    """The ``n`` users with the most interactions, ties by user_id; ``rank`` from 1.

    ``orderBy(...).limit(n)`` plans as a distributed top-k
    (TakeOrderedAndProject), so only ``n`` rows per task reach the final merge.
    ``n=None`` ranks every user.
    """
    activity = user_activity(interactions)
    ordered = activity.orderBy(F.col("item_count").desc(), F.col("user_id").asc())
    if n is None:
        from reviewlens.operators.positions import with_position

        ranked = with_position(activity, [F.col("item_count").desc(), F.col("user_id").asc()], "pos")
        return ranked.select("user_id", "item_count", (F.col("pos") + 1).cast("int").alias("rank"))
    top = ordered.limit(n)
    # The ranked list holds at most n rows, so a window over it is bounded.
    from pyspark.sql import Window

    w = Window.orderBy(F.col("item_count").desc(), F.col("user_id").asc())
    return top.select("user_id", "item_count", F.row_number().over(w).cast("int").alias("rank"))


def restrict_to_users(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Ratings of the listed users only (a semi join; the user list is unique)."""
    return ratings.join(users.select("user_id"), "user_id", "left_semi")

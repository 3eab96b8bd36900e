"""Ranked lists compared with what readers liked afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.positions import with_position


def unseen_popular(seen: DataFrame, k: int = 10) -> DataFrame:
    """``user_id, rank, item_id``: the ``k`` items with most rows in ``seen`` that the user has none for.

    Items are numbered by popularity, ties by ``item_id``. A user with n items misses
    ``k`` of the first ``n + k`` places, so only these are compared with the user's own.
    """
    items = with_position(seen.groupBy("item_id").agg(F.count("*").alias("n")), [F.desc("n"), F.col("item_id")])
    own = seen.join(items, "item_id").groupBy("user_id").agg(F.collect_set("pos").alias("own"))
    places = F.slice(F.array_except(F.sequence(F.lit(0).cast("long"), F.size("own") + F.lit(k - 1).cast("long")), "own"), 1, k)
    picked = own.select("user_id", F.posexplode(places).alias("rank", "pos"))
    return picked.join(items, "pos").select("user_id", (F.col("rank") + 1).alias("rank"), "item_id")


def score_lists(lists: DataFrame, relevant: DataFrame, k: int = 10) -> DataFrame:
    """``user_id, items, relevant, hits, ndcg`` for every user with a relevant item.

    ``lists`` has ``user_id, rank, item_id``, ``relevant`` one row per ``user_id`` and
    ``item_id``. A user without a list gets an empty one. A hit at position p gains
    ``1 / log2(p + 1)``; ``ndcg`` is the gain as a share of the best possible one.
    """
    best = lists.where(F.col("rank") <= k).groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("rank", "item_id")))["item_id"].alias("items"))
    liked = relevant.groupBy("user_id").agg(F.collect_set("item_id").alias("liked"))
    both = liked.join(best, "user_id", "left").withColumn("items", F.coalesce("items", F.array().cast("array<string>")))
    gain = lambda place: 1 / F.log2(place + 2.0)
    total = lambda gains: F.aggregate(gains, F.lit(0.0), lambda a, x: a + x)
    gains = F.transform("items", lambda item, i: F.when(F.array_contains("liked", item), gain(i)).otherwise(0.0))
    ideal = F.transform(F.sequence(F.lit(0), F.least(F.size("liked"), F.lit(k)) - 1), gain)
    return both.select(
        "user_id",
        "items",
        F.size("liked").cast("long").alias("relevant"),
        F.size(F.array_intersect("items", "liked")).cast("long").alias("hits"),
        (total(gains) / total(ideal)).alias("ndcg"),
    )


def mean_metrics(scored: DataFrame, k: int = 10) -> DataFrame:
    """Per ``method``: users, and the means of precision, recall and nDCG over them."""
    return scored.groupBy("method").agg(
        F.count("*").alias("users"),
        F.avg(F.col("hits") / k).alias("precision"),
        F.avg(F.col("hits") / F.col("relevant")).alias("recall"),
        F.avg("ndcg").alias("ndcg"),
    )

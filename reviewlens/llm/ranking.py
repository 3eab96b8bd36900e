"""Ranks within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one group that one task ranks, about.
BUCKET_ROWS = 100_000


def rank_within(df: DataFrame, keys: list[str], spread: list[str], order: list[str], bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Add ``rank``: 0, 1, 2, ... within each group of equal, non-NULL ``keys``.

    A group is dealt into buckets by a hash of the ``spread`` columns, so that no task
    ranks a whole hot group. Bucket sizes, summed in order, give where each bucket's
    ranks begin. Ranks follow the bucket, then ``order``; rows that tie in all of
    ``order`` are interchangeable. Repeated evaluations of ``df`` must give the same rows.
    """
    buckets = max(1, -(-df.count() // bucket_rows))
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*spread), F.lit(buckets)))
    sizes = dealt.groupBy(*keys, "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    here = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    ranked = dealt.join(starts, [*keys, "_bucket"]).withColumn("rank", F.col("_first") + F.row_number().over(here) - 1)
    return ranked.select(*df.columns, "rank")

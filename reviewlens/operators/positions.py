"""Global row positions without a single-task window.

``row_number()`` over an unpartitioned window sends every row to one task. Here
the rows are range-partitioned and sorted by the full key, the result is
checkpointed (so the sampled range boundaries cannot move on a retry), each row
is numbered inside its partition, and a per-partition offset is added from the
small table of partition sizes. That table has one row per partition, so
broadcasting it is bounded by the shuffle partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.context import ensure_checkpoint_dir


def with_position(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Add a 0-based dense position in ``order``; ``order`` must be a total order."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    numbered = (
        df.orderBy(*order)
        .withColumn("_pl_part", F.spark_partition_id())
        .withColumn("_pl_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = numbered.groupBy("_pl_part").agg(
        F.count(F.lit(1)).alias("_pl_n"), F.min("_pl_mono").alias("_pl_first")
    )
    # One row per partition: a tiny single-task window is fine here.
    w = Window.orderBy("_pl_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_pl_part",
        "_pl_first",
        F.coalesce(F.sum("_pl_n").over(w), F.lit(0)).alias("_pl_offset"),
    )
    return (
        numbered.join(F.broadcast(offsets), "_pl_part")
        .withColumn(name, F.col("_pl_offset") + F.col("_pl_mono") - F.col("_pl_first"))
        .drop("_pl_part", "_pl_mono", "_pl_first", "_pl_offset")
    )


def uniform_hash(seed: int, salt: str, cols: list[str]) -> Column:
    """Repeatable pseudo-random value in [0, 1) from a seed and key columns.

    The first eight hex digits of ``md5(seed, salt, keys...)`` as an integer
    divided by 2^32. NULL keys are encoded explicitly, and the salt keeps
    different samplers independent of each other.
    """
    parts = [F.lit(str(seed)), F.lit(salt)]
    for c in cols:
        parts.append(F.coalesce(F.concat(F.lit("v"), F.col(c).cast("string")), F.lit("n")))
    digest = F.md5(F.concat_ws("\u0001", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)

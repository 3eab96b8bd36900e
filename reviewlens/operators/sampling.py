"""Repeatable batches, hold-out splits and class rebalancing.

Membership comes from a seeded hash of the row key, so it does not depend on
partitioning or row order. Rows are ordered by that hash and cut at exact
positions, which keeps every part within one row of its target size even on
small tables, where independent coin flips would stray by several percent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.positions import uniform_hash, with_position


def _hash_positions(df: DataFrame, keys: list[str], seed: int, salt: str) -> DataFrame:
    hashed = df.withColumn("_sm_u", uniform_hash(seed, salt, keys))
    order = [F.col("_sm_u").asc()] + [F.col(k).asc_nulls_first() for k in keys]
    return with_position(hashed, order, "_sm_pos")


def assign_batches(df: DataFrame, keys: list[str], n: int = 10, seed: int = 42) -> DataFrame:
    """Add ``batch`` from 1 to ``n``: disjoint, equal to within one row, repeatable."""
    total = df.count()
    positioned = _hash_positions(df, keys, seed, "batch")
    batch = (F.floor(F.col("_sm_pos") * F.lit(n) / F.lit(max(total, 1))) + 1).cast("int")
    return positioned.withColumn("batch", batch).drop("_sm_u", "_sm_pos")


def hash_batches(df: DataFrame, keys: list[str], n: int = 10, seed: int = 42) -> DataFrame:
    """Add ``batch`` from 1 to ``n`` from the seeded key hash alone.

    Needs no count, sort or checkpoint, so it fits a one-pass write; batch
    sizes are equal only in expectation (binomial spread), which is fine for
    staging writes but not for exact shares.
    """
    u = uniform_hash(seed, "batch", keys)
    return df.withColumn("batch", (F.floor(u * F.lit(n)) + 1).cast("int"))


def train_test_split(df: DataFrame, keys: list[str], train: float = 0.8, seed: int = 42) -> DataFrame:
    """Add ``part`` = 'train' for round(train * n) rows in hash order, else 'test'."""
    total = df.count()
    cut = int(round(train * total))
    positioned = _hash_positions(df, keys, seed, "holdout")
    part = F.when(F.col("_sm_pos") < F.lit(cut), F.lit("train")).otherwise(F.lit("test"))
    return positioned.withColumn("part", part).drop("_sm_u", "_sm_pos")


def rebalance_classes(
    df: DataFrame,
    label: str,
    keys: list[str],
    fractions: dict[str, float],
    seed: int = 42,
) -> DataFrame:
    """Keep ``fractions[label]`` of the rows of each listed label, every other row whole.

    Sampling is without replacement: within one label, rows are ordered by a
    seeded hash of ``keys`` and the first round(fraction * count) are kept.
    """
    counts = {
        row[0]: row[1]
        for row in df.where(F.col(label).isin(list(fractions))).groupBy(label).count().collect()
    }
    keep_n = {lab: int(round(frac * counts.get(lab, 0))) for lab, frac in fractions.items()}
    sampled = df.where(F.col(label).isin(list(fractions)))
    rest = df.where(~F.col(label).isin(list(fractions)) | F.col(label).isNull())
    hashed = sampled.withColumn("_sm_u", uniform_hash(seed, "rebalance", keys))
    order = [F.col(label).asc(), F.col("_sm_u").asc()] + [F.col(k).asc_nulls_first() for k in keys]
    positioned = with_position(hashed, order, "_sm_pos")
    # Positions run across labels in label order; turn them into per-label cut points.
    start = 0
    cond = F.lit(False)
    for lab in sorted(fractions):
        cond = cond | ((F.col(label) == F.lit(lab)) & (F.col("_sm_pos") < F.lit(start + keep_n[lab])))
        start += counts.get(lab, 0)
    kept = positioned.where(cond).drop("_sm_u", "_sm_pos")
    return rest.unionByName(kept)

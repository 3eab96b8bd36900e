"""Dense integer ID dictionaries, kept as tables.

``StringIndexer`` collects every label on the driver. Here a dictionary is a
DataFrame ``(label, idx)``: counts per label, then a global position in
(count descending, label ascending) order. This gives the same numbers as
``StringIndexer(stringOrderType='frequencyDesc')`` and scales with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.positions import with_position

MAX_ALS_ID = 2**31 - 1


def fit_id_index(df: DataFrame, col: str) -> DataFrame:
    """``(label, idx)``: idx from 0, most frequent label first, ties by label."""
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("label")).agg(F.count(F.lit(1)).alias("_ix_n"))
    ranked = with_position(counts, [F.col("_ix_n").desc(), F.col("label").asc()], "_ix_pos")
    return ranked.select("label", F.col("_ix_pos").cast("int").alias("idx"))


def fit_id_indexes(df: DataFrame, cols: list[str]) -> dict[str, DataFrame]:
    """One dictionary per column of ``cols``, numbered in a single ordering pass.

    Label counts of all columns are stacked with a ``kind`` tag and positioned
    once in (kind, count descending, label) order; each kind's numbers start
    from 0 by subtracting its first position, taken from a table with one row
    per kind.
    """
    stacked = None
    for c in cols:
        counts = (
            df.where(F.col(c).isNotNull())
            .groupBy(F.col(c).alias("label"))
            .agg(F.count(F.lit(1)).alias("_ix_n"))
            .withColumn("_ix_kind", F.lit(c))
        )
        stacked = counts if stacked is None else stacked.unionByName(counts)
    ranked = with_position(stacked, [F.col("_ix_kind").asc(), F.col("_ix_n").desc(), F.col("label").asc()], "_ix_pos")
    firsts = ranked.groupBy("_ix_kind").agg(F.min("_ix_pos").alias("_ix_first"))
    numbered = ranked.join(F.broadcast(firsts), "_ix_kind").select(
        "_ix_kind", "label", (F.col("_ix_pos") - F.col("_ix_first")).cast("int").alias("idx")
    )
    return {c: numbered.where(F.col("_ix_kind") == c).select("label", "idx") for c in cols}


def encode_ids(df: DataFrame, col: str, index: DataFrame, out: str, on_unknown: str = "skip") -> DataFrame:
    """Add ``out`` = the index of ``col``.

    ``on_unknown='skip'`` drops rows whose label is NULL or unseen;
    ``'error'`` raises when such a row is met; ``'keep'`` keeps them with NULL.
    """
    renamed = index.select(F.col("label").alias(col), F.col("idx").alias(out))
    if on_unknown == "skip":
        return df.join(renamed, col, "inner")
    joined = df.join(renamed, col, "left")
    if on_unknown == "keep":
        return joined
    if on_unknown == "error":
        return joined.withColumn(
            out,
            F.when(F.col(out).isNull(), F.raise_error(F.concat(F.lit("unseen label: "), F.coalesce(F.col(col), F.lit("NULL"))))).otherwise(F.col(out)).cast("int"),
        )
    raise ValueError(f"on_unknown must be skip, keep or error, not {on_unknown!r}")


def decode_ids(df: DataFrame, col: str, index: DataFrame, out: str) -> DataFrame:
    """Map integer ``col`` back to its label as ``out``; unknown indexes give NULL."""
    renamed = index.select(F.col("idx").alias(col), F.col("label").alias(out))
    return df.join(renamed, col, "left")


def known_users(requests: DataFrame, index: DataFrame, col: str = "user_id") -> DataFrame:
    """Add ``known``: whether ``col`` is exactly a label of ``index``; NULL is unknown."""
    labels = index.select(F.col("label").alias("_ku_label"), F.lit(True).alias("_ku_hit"))
    joined = requests.join(labels, requests[col] == labels["_ku_label"], "left")
    return joined.withColumn("known", F.coalesce(F.col("_ku_hit"), F.lit(False))).drop("_ku_label", "_ku_hit")

"""Data profiling: shapes, NULL audits, cardinalities and text summaries.

Each profile is a single aggregation pass (partial aggregates per task, one
small final merge). Per-column results are turned into rows by ``inline`` over
an array of structs, never by a driver loop over data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stack(row_df: DataFrame, structs: list) -> DataFrame:
    return row_df.select(F.inline(F.array(*structs)))


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_count, column_count, cell_count`` for each named table."""
    parts = []
    for name, df in tables.items():
        ncols = len(df.columns)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                F.col("row_count"),
                F.lit(ncols).cast("int").alias("column_count"),
                (F.col("row_count") * F.lit(ncols)).cast("bigint").alias("cell_count"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_counts(df: DataFrame) -> DataFrame:
    """One row: ``total_rows`` and ``<column>_nulls`` for every column."""
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    aggs += [F.count_if(F.col(c).isNull()).cast("bigint").alias(f"{c}_nulls") for c in df.columns]
    return df.agg(*aggs)


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``column, dtype, null_count, null_percent`` (2 decimals, NULL if empty)."""
    counts = null_counts(df)
    structs = []
    for field in df.schema.fields:
        n = F.col(f"{field.name}_nulls")
        pct = F.round(F.try_divide(n * F.lit(100.0), F.col("total_rows").cast("double")), 2)
        structs.append(
            F.struct(
                F.lit(field.name).alias("column"),
                F.lit(field.dataType.simpleString()).alias("dtype"),
                n.alias("null_count"),
                pct.alias("null_percent"),
            )
        )
    return _stack(counts, structs)


def describe_text(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per text column: non-NULL count, distinct values, most frequent value and its count.

    Ties for the top value go to the smallest value. The per-value counts are
    reduced with aggregates and a join, not a window, so a column with many
    distinct values is not gathered into one task.
    """
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in cols])))
    per_value = long.where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("freq"))
    per_column = per_value.groupBy("column").agg(
        F.sum("freq").alias("non_null"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.max("freq").alias("top_freq"),
    )
    tops = (
        per_value.join(per_column.select("column", F.col("top_freq").alias("freq")), ["column", "freq"])
        .groupBy("column")
        .agg(F.min("value").alias("top"))
    )
    spark = df.sparkSession
    names = spark.createDataFrame([(c,) for c in cols], "column string")
    return (
        names.join(per_column, "column", "left")
        .join(tops, "column", "left")
        .select(
            "column",
            F.coalesce(F.col("non_null"), F.lit(0)).cast("bigint").alias("non_null"),
            F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
            "top",
            F.col("top_freq").cast("bigint").alias("top_freq"),
        )
    )


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact distinct values per column, NULL counting as one value when present."""
    aggs = []
    for c in df.columns:
        aggs.append(
            (F.count_distinct(F.col(c)) + F.coalesce(F.max(F.when(F.col(c).isNull(), 1).otherwise(0)), F.lit(0)))
            .cast("bigint")
            .alias(c)
        )
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column"), F.col(c).alias("distinct_count")) for c in df.columns]
    return _stack(wide, structs)


def approx_distinct_counts(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL values per column.

    The table is unpivoted to (column, 64-bit value hash) first, so each
    column's sketch is a separate group. Keeping all sketches in one wide
    aggregation buffer is about ten times slower: a buffer that wide falls
    out of generated code.
    """
    long = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column"), F.xxhash64(F.col(c)).alias("h"), F.col(c).isNull().alias("n"))
                    for c in df.columns
                ]
            )
        )
    )
    sketches = long.where(~F.col("n")).groupBy("column").agg(F.approx_count_distinct("h", rsd).alias("approx_distinct"))
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column string")
    return names.join(sketches, "column", "left").select(
        "column", F.coalesce(F.col("approx_distinct"), F.lit(0)).cast("bigint").alias("approx_distinct")
    )


def key_uniqueness(df: DataFrame, key: str) -> DataFrame:
    """Totals, distinct keys, NULL keys and keys used more than once, in one row."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.sum("n").cast("bigint").alias("total_rows"),
        F.count_if(F.col(key).isNotNull()).cast("bigint").alias("distinct_titles"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_titles"),
        F.count_if(F.col(key).isNotNull() & (F.col("n") >= 2)).cast("bigint").alias("repeated_titles"),
    ).select(
        F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
        "distinct_titles",
        "null_titles",
        "repeated_titles",
    )


def value_counts(df: DataFrame, col: str, name: str = "count") -> DataFrame:
    """Histogram of one column; NULL is a group."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(name))

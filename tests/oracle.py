"""Comparison helpers: run reference SQL in DuckDB and compare rows with Spark."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb

TABLES = ["book_reviews", "book_catalog", "review_csv", "rec_requests", "sentiment_lexicon", "embeddings"]


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, Decimal):
        return round(float(v), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def canonical(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, tables_dir: str, sql: str, digits: int = 6) -> None:
    cols, expected = duck_rows(tables_dir, sql)
    actual = spark_df.collect()
    assert spark_df.columns == cols, (spark_df.columns, cols)
    a = canonical(actual, digits)
    e = canonical(expected, digits)
    assert len(a) == len(e), (len(a), len(e))
    mismatches = [(x, y) for x, y in zip(a, e) if x != y]
    assert not mismatches, mismatches[:5]

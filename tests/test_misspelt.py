"""Misspelt titles: the join equals a comparison of every search with every title."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from reviewlens.plans import content


def _by_brute_force(searches, catalog):
    """Fewest edits, then the smallest title, over all pairs."""
    known = catalog.where("title IS NOT NULL").distinct()
    pairs = searches.distinct().crossJoin(known).withColumn("edits", F.levenshtein(F.lower("typed_title"), F.lower("title")))
    best = pairs.groupBy("typed_title").agg(F.min(F.struct("edits", "title")).alias("best")).collect()
    return {r.typed_title: (r.best.title, r.best.edits) if r.best.edits <= 2 else (None, None) for r in best}


def _rows(found):
    rows = found.collect()
    assert len({r.typed_title for r in rows}) == len(rows)
    return {r.typed_title: (r.catalog_title, r.edits) for r in rows}


def test_reviewed_titles(spark, data_root):
    for dataset in ("sf0.001", "odd"):
        tables = f"{data_root}/{dataset}"
        found = _rows(content.match_misspelt_titles(spark, tables))
        titles = [r[0].lower() for r in spark.read.parquet(f"{tables}/book_reviews.parquet").select("title").distinct().collect() if r[0]]
        typed = {t[: len(t) // 2] + t[len(t) // 2 + 1 :] for t in titles}
        searches = spark.createDataFrame([(t,) for t in typed], "typed_title string")
        assert found == _by_brute_force(searches, spark.read.parquet(f"{tables}/book_catalog.parquet").select("title"))

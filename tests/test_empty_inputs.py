"""Empty and all-NULL inputs give empty or zero results, never errors."""

from __future__ import annotations

from reviewlens.operators import catalog, interactions, profiling
from reviewlens.sources.tables import BOOK_CATALOG, BOOK_REVIEWS


def test_profiles_of_an_empty_log(spark):
    empty = spark.createDataFrame([], BOOK_REVIEWS)
    counts = profiling.null_counts(empty).first()
    assert all(v == 0 for v in counts)
    profile = profiling.null_profile(empty).collect()
    assert len(profile) == len(BOOK_REVIEWS.fields)
    assert all(r.null_count == 0 and r.null_percent is None for r in profile)
    assert all(r.approx_distinct == 0 for r in profiling.approx_distinct_counts(empty).collect())
    assert all(r.distinct_count == 0 for r in profiling.distinct_counts(empty).collect())
    assert interactions.build_interactions(empty).count() == 0
    assert interactions.top_users(interactions.build_interactions(empty), 100).count() == 0


def test_catalog_profiles_when_all_null(spark):
    rows = [(None,) * len(BOOK_CATALOG.fields)] * 3
    nulls = spark.createDataFrame(rows, BOOK_CATALOG)
    shape = profiling.key_uniqueness(nulls.select("title"), "title").first()
    assert (shape.total_rows, shape.distinct_titles, shape.null_titles, shape.repeated_titles) == (3, 0, 3, 0)
    described = profiling.describe_text(nulls, ["title", "authors"]).collect()
    assert all(r.non_null == 0 and r.distinct_values == 0 and r.top is None and r.top_freq is None for r in described)
    reviews = spark.createDataFrame([], BOOK_REVIEWS)
    assert catalog.build_content_catalog(nulls, reviews).count() == 0

"""Jobs run again after their tables grew, and on empty or clean input, equal fresh builds."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reviewlens.functions.scores import parse_decimal
from reviewlens.operators import incremental, interactions, inverted_lists
from reviewlens.plans import collaborative, content, ingest, sentiment

REVIEWS = "user_id string, item_id string, score_raw string, landed_at timestamp_ntz"


def _current(spark, path):
    rows = incremental.current_interactions(spark, path).collect()
    return {(r.user_id, r.item_id): (round(r.rating, 9), r.rating_count) for r in rows}


def _fresh(rows):
    groups = {}
    for user, item, score, _ in rows:
        groups.setdefault((user, item), []).append(float(score))
    return {k: (round(sum(v) / len(v), 9), len(v)) for k, v in groups.items()}


def test_rows_that_land_later_are_merged(spark, scratch_dir):
    at = lambda day, hour: dt.datetime(2026, 1, day, hour)
    rows = [(f"A{i % 3}", f"i{i % 4}", str(1 + i % 5), at(2 + i // 4, 9)) for i in range(24)]
    path = scratch_dir + "/table"
    merge = lambda: incremental.merge_landing_days(spark.createDataFrame(rows, REVIEWS), path, compact_after=3)
    merge()
    assert _current(spark, path) == _fresh(rows)
    assert merge() == []
    rows += [("A0", "i0", "5.0", at(7, 21)), ("A9", "i9", "2.0", at(7, 22))]  # the newest merged day
    assert merge() == [dt.date(2026, 1, 7)]
    assert _current(spark, path) == _fresh(rows)
    rows += [("A1", "i1", "4.0", at(1, 5)), ("A1", "i1", "1.0", at(9, 5))]  # before all others, and a new day
    assert merge() == [dt.date(2026, 1, 1), dt.date(2026, 1, 9)]
    assert _current(spark, path) == _fresh(rows)


@pytest.fixture()
def growing(data_root, scratch_dir):
    """A folder with half of the reviews, and a function that adds the other half."""
    source = f"{data_root}/sf0.001"
    for name in ("book_catalog", "review_csv", "sentiment_lexicon"):
        os.symlink(f"{source}/{name}.parquet", f"{scratch_dir}/{name}.parquet")
    reviews = pq.read_table(f"{source}/book_reviews.parquet")
    half = reviews.num_rows // 2
    os.mkdir(f"{scratch_dir}/book_reviews.parquet")
    pq.write_table(reviews.slice(0, half), f"{scratch_dir}/book_reviews.parquet/a.parquet")
    return scratch_dir, lambda: pq.write_table(reviews.slice(half), f"{scratch_dir}/book_reviews.parquet/b.parquet")


def test_stored_fits_follow_their_tables(spark, growing):
    folder, grow = growing
    before = collaborative.bundle_path(spark, folder), collaborative.served_bundle(spark, folder)
    assert before[0] is None and collaborative.bundle_path(spark, folder) is not None
    content.content_model(spark, folder)
    grow()
    assert collaborative.bundle_path(spark, folder) is None
    result = collaborative.evaluate_als_holdout(spark, folder).first().asDict()
    assert result["train_rows"] + result["test_rows"] == interactions.build_interactions(collaborative._reviews(spark, folder)).count()
    bounds = content.scale_popularity(spark, folder).agg(F.min("popularity"), F.max("popularity")).first()
    assert tuple(bounds) == (0.0, 1.0)


def test_empty_tables_give_empty_results(spark, data_root, scratch_dir):
    for name in ("book_reviews", "book_catalog", "review_csv", "sentiment_lexicon"):
        table = pq.read_table(f"{data_root}/sf0.001/{name}.parquet")
        pq.write_table(table if name == "sentiment_lexicon" else table.slice(0, 0), f"{scratch_dir}/{name}.parquet")
    jobs = [collaborative.build_interactions, sentiment.label_review_sentiment, content.build_content_catalog, ingest.ingest_review_files]
    for job in [*jobs, ingest.malformed_review_records, ingest.ingest_file_report]:
        assert job(spark, scratch_dir).count() == 0


def test_clean_and_header_only_files_are_reported_once(spark, scratch_dir):
    # Made-up landed lines.
    lines = [("a.csv", 1, "header"), ("b.csv", 1, "header"), ("b.csv", 2, ",".join("0123456789"))]
    table = pa.table(dict(zip(("file_name", "line_no", "line"), map(list, zip(*lines)))))
    pq.write_table(table, f"{scratch_dir}/review_csv.parquet")
    assert ingest.malformed_review_records(spark, scratch_dir).count() == 0
    for _ in range(2):
        report = ingest.ingest_file_report(spark, scratch_dir).collect()
        assert sorted(map(tuple, report)) == [("a.csv", 0, 0, 0), ("b.csv", 1, 1, 0)]
    assert ingest.ingest_review_files(spark, scratch_dir).count() == 1


def test_only_decimal_numbers_are_scores(spark):
    texts = {"5": 5.0, " 4.0 ": 4.0, "19.0": 19.0, "-1": -1.0, "1e1": 10.0, "NaN": None, "Infinity": None, "5d": None, "5f": None, "": None, ".": None, "n/a": None}
    rows = spark.createDataFrame([(json.dumps(t), t) for t in texts], "k string, t string").select("t", parse_decimal("t").alias("v"))
    assert {r.t: r.v for r in rows.collect()} == texts


def test_approximate_neighbours_of_every_width(spark):
    vectors = [(i, [1.0, i / 50, 0.5]) for i in range(40)] + [(100 + i, [1.0, i / 5]) for i in range(12)]
    found = inverted_lists.approx_top_k(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"), id_col="vec_id", vec_col="embedding", k=5)
    for seed in range(100, 112):
        own = {r.vec_id: r.similarity for r in found.where(F.col("seed_id") == seed).collect()}
        assert len(own) == 5 and seed in own and min(own) >= 100

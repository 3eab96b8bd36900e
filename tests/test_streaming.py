"""Streaming jobs survive a stop: results after two runs equal one batch pass."""

from __future__ import annotations

from pyspark.sql import functions as F

from reviewlens.operators.sentiment import label_reviews
from reviewlens.sources.tables import read_table
from reviewlens.streaming import labelling, title_counts
from tests.oracle import assert_same


def _land(reviews, folder, part):
    reviews.repartitionByRange(3, F.col("landed_at")).write.mode("overwrite").parquet(f"{folder}/part={part}")


def test_title_counts_resume_without_double_counting(spark, data_root, scratch_dir):
    tables = f"{data_root}/sf0.001"
    reviews = read_table(spark, tables, "book_reviews")
    cut = F.lit("2026-02-20").cast("timestamp_ntz")
    landing = scratch_dir + "/landing"
    _land(reviews.where(F.col("landed_at") < cut), landing, 1)
    table, checkpoint = scratch_dir + "/counts", scratch_dir + "/cp"
    title_counts.run_title_counts(spark, landing, table, checkpoint, compact_after=2)
    _land(reviews.where(F.col("landed_at") >= cut), landing, 2)
    title_counts.run_title_counts(spark, landing, table, checkpoint, compact_after=2)
    title_counts.run_title_counts(spark, landing, table, checkpoint, compact_after=2)
    assert_same(title_counts.read_counts(spark, table), tables, title_counts.TITLE_COUNTS_SQL)


def test_replayed_batch_is_counted_once(spark, data_root, scratch_dir):
    tables = f"{data_root}/sf0.001"
    reviews = read_table(spark, tables, "book_reviews").select("title", "landed_at")
    table = scratch_dir + "/counts"
    append = title_counts._append_batch(table, compact_after=100)
    append(reviews, 0)
    append(reviews, 0)  # the same batch again, as after a crash before the batch was recorded
    assert_same(title_counts.read_counts(spark, table), tables, title_counts.TITLE_COUNTS_SQL)


def test_labelling_stream_equals_batch(spark, data_root, scratch_dir):
    tables = f"{data_root}/sf0.001"
    reviews = read_table(spark, tables, "book_reviews")
    lexicon = read_table(spark, tables, "sentiment_lexicon")
    cut = F.lit("2026-02-20").cast("timestamp_ntz")
    landing = scratch_dir + "/landing"
    out, checkpoint = scratch_dir + "/labelled", scratch_dir + "/cp"
    _land(reviews.where(F.col("landed_at") < cut), landing, 1)
    labelling.run_labelling(spark, landing, lexicon, out, checkpoint)
    _land(reviews.where(F.col("landed_at") >= cut), landing, 2)
    labelling.run_labelling(spark, landing, lexicon, out, checkpoint)
    streamed = sorted(tuple(r) for r in labelling.read_labelled(spark, out).collect())
    batch = label_reviews(reviews, lexicon, keep=["item_id", "landed_at"]).select(*labelling.OUTPUT_COLUMNS)
    assert streamed == sorted(tuple(r) for r in batch.collect())

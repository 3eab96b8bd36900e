"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

from reviewlens.operators import catalog, features, interactions
from reviewlens.operators.collaborative import build_training_set
from reviewlens.plans import collaborative, content
from reviewlens.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_interaction_scan_is_pruned_and_filtered(spark, data_root):
    plan = _plan(collaborative._interactions(spark, f"{data_root}/sf0.001"))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "PushedFilters: [IsNotNull(user_id)]" in scan
    assert "ReadSchema: struct<item_id:string,user_id:string,score_raw:string>" in scan


def test_top_users_is_a_distributed_top_k(spark, data_root):
    inter = collaborative._interactions(spark, f"{data_root}/sf0.001")
    plan = _plan(interactions.top_users(inter, 100))
    assert "TakeOrderedAndProject" in plan


def test_item_titles_use_one_partial_aggregate(spark, data_root):
    plan = _plan(catalog.item_titles(read_table(spark, f"{data_root}/sf0.001", "book_reviews")))
    assert "Window" not in plan
    assert plan.count("mode(") >= 2  # partial and final aggregation


def test_training_aggregates_the_review_log_once(spark, data_root):
    inter = collaborative._interactions(spark, f"{data_root}/sf0.001")
    for table in build_training_set(inter):
        assert "FileScan" not in _plan(table)


def test_only_recommended_items_are_titled(spark, data_root):
    tables = f"{data_root}/sf0.001"
    reviews = read_table(spark, tables, "book_reviews")
    some = reviews.select("item_id").distinct().orderBy("item_id").limit(5)
    titled = collaborative.recommended_titles(reviews, some)
    assert {r.item_id for r in titled.collect()} == {r.item_id for r in some.collect()}
    assert "BroadcastHashJoin" in _plan(titled)


def test_single_features_fit_no_word_vectors(spark, data_root, monkeypatch):
    def refuse(*args):
        raise AssertionError("word vectors are not needed here")

    monkeypatch.setattr(features, "_word_vectors", refuse)
    for job in (content.tf_idf, content.scale_popularity):
        assert job(spark, f"{data_root}/sf0.001").count() > 0

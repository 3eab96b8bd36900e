"""Approximate jobs stay within their stated error."""

from __future__ import annotations

import duckdb

from reviewlens.operators import inverted_lists


def test_a_vector_is_stored_once_however_many_lists_it_probes(spark, monkeypatch):
    searched, search = [], inverted_lists.neighbors.top_k
    monkeypatch.setattr(inverted_lists.neighbors, "top_k", lambda queries, *rest, **options: searched.append(queries.count()) or search(queries, *rest, **options))
    vectors = spark.range(60).selectExpr("id AS vec_id", "array(sin(id), cos(id)) AS embedding")
    assert inverted_lists.approx_top_k(vectors, id_col="vec_id", vec_col="embedding", k=2, lists=6, probes=5).count() == 120
    assert searched == [60]

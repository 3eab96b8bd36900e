"""Factors of new readers: optimal, at least zero, and independent of other readers."""

from __future__ import annotations

import numpy as np

from reviewlens.operators import fold_in


def test_answers_are_optimal():
    """At the best ``x >= 0`` the slope is zero where x is positive and never points upwards where it is zero."""
    rng = np.random.default_rng(8)
    v = rng.random((200, 6, 10))
    gram, target = np.einsum("uij,uik->ujk", v, v) + 0.6 * np.eye(10), np.einsum("uij,ui->uj", v, rng.integers(-2, 6, (200, 6)))
    x = fold_in.nonnegative_ridge(gram, target)
    slope = target - np.einsum("ujk,uk->uj", gram, x)
    assert (x >= 0).all() and (x == 0).any() and (x > 0).any()
    assert np.abs(slope[x > 0]).max() < 1e-7 and slope[x == 0].max() < 1e-7
    assert np.array_equal(fold_in.nonnegative_ridge(gram[5:6], target[5:6])[0], x[5])


def test_equal_ratings_give_equal_factors(spark):
    items = spark.createDataFrame([(f"i{i}", [float(i), 1.0, 0.5]) for i in range(5)], "item_id string, features array<float>")
    ratings = [(u, f"i{i}", float(i)) for u in ("a", "b") for i in ((1, 3, 4) if u == "a" else (4, 1, 3))] + [("c", "i0", 5.0), ("d", "unknown", 5.0)]
    table = spark.createDataFrame(ratings, "user_id string, item_id string, rating double").repartition(4)
    found = {r.user_id: r for r in fold_in.fold_in(table, items, 0.1).collect()}
    assert set(found) == {"a", "b", "c"} and found["a"].rated_items == 3
    assert found["a"].features == found["b"].features
    # One item with factors (0, 1, 0.5) and rating 5: x = 5 v / (v'v + 0.1).
    assert np.allclose(found["c"].features, [0, 5 / 1.35, 2.5 / 1.35])
    assert fold_in.fold_in(table.limit(0), items, 0.1).count() == 0


def test_readers_with_nearly_equal_items_settle_in_few_sweeps(monkeypatch):
    """Item factors that hardly differ make the descent alone slow."""
    monkeypatch.setattr(fold_in, "MAX_SWEEPS", 1000)
    rng = np.random.default_rng(3)
    v, ratings = 1 + rng.random((50, 8, 10)) / 4, rng.integers(1, 6, (50, 8)).astype(float)
    gram, target = np.einsum("uij,uik->ujk", v, v) + 0.1 * np.eye(10), np.einsum("uij,ui->uj", v, ratings)
    x = fold_in.nonnegative_ridge(gram, target)
    slope = target - np.einsum("ujk,uk->uj", gram, x)
    assert (x >= 0).all() and np.abs(slope[x > 0]).max() < 1e-7 and slope[x == 0].max(initial=0) < 1e-7

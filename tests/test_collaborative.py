"""Served ALS model: factor properties, reload, and recommendations against a brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.operators import collaborative
from reviewlens.plans import collaborative as jobs


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_factors_are_non_negative_and_beat_the_mean(spark, small):
    factors = jobs.train_als_model(spark, small).collect()
    assert factors
    assert all(len(r.factors) == 10 for r in factors)
    assert all(math.isfinite(x) and x >= 0 for r in factors for x in r.factors)
    training = jobs.build_training_set(spark, small)
    f = {(r.kind, r.id): np.array(r.factors, dtype=np.float64) for r in factors}
    rows = training.collect()
    preds = np.array([f[("user", r.user_id)] @ f[("item", r.item_id)] for r in rows])
    actual = np.array([r.rating for r in rows])
    assert np.sqrt(np.mean((actual - preds) ** 2)) < np.sqrt(np.mean((actual - actual.mean()) ** 2))


def test_reloaded_bundle_gives_same_factors(spark, small):
    path = jobs.bundle_path(spark, small)
    jobs.served_bundle(spark, small)
    bundle = collaborative.load_bundle(spark, path)
    once = {(r.kind, r.id): r.factors for r in collaborative.factors_table(bundle.model, bundle.user_index, bundle.item_index).collect()}
    again = {(r.kind, r.id): r.factors for r in jobs.train_als_model(spark, small).collect()}
    assert once == again
    with pytest.raises(FileExistsError):
        collaborative.save_bundle(bundle, path)


def test_top_reader_lists_match_brute_force(spark, small):
    recs = jobs.top_reader_recommendations(spark, small).collect()
    factors = jobs.train_als_model(spark, small).collect()
    users = {r.id: np.array(r.factors, dtype=np.float32) for r in factors if r.kind == "user"}
    items = {r.id: np.array(r.factors, dtype=np.float32) for r in factors if r.kind == "item"}
    by_user = {}
    for r in recs:
        by_user.setdefault(r.user_id, []).append(r)
    assert set(by_user) == set(users)
    for uid, rows in by_user.items():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, min(10, len(items)) + 1))
        scores = [r.score for r in rows]
        assert scores == sorted(scores, reverse=True)
        expected = sorted(
            ((float(np.float32(users[uid].astype(np.float64) @ items[i].astype(np.float64))), i) for i in items),
            key=lambda t: (-t[0], t[1]),
        )[:10]
        assert [r.item_id for r in rows] == [i for _, i in expected]
        for r, (s, _) in zip(rows, expected):
            assert abs(r.score - s) <= 1e-5 * max(1.0, abs(s))


def test_unknown_users_get_no_rows(spark, small):
    known = {r.request_id for r in jobs.known_users(spark, small).where(F.col("known")).collect()}
    served = {r.request_id for r in jobs.recommend_by_user_id(spark, small).collect()}
    assert served == known


def test_holdout_evaluation_laws(spark, small):
    row = jobs.evaluate_als_holdout(spark, small).first()
    total = jobs.build_interactions(spark, small).count()
    assert row.train_rows + row.test_rows == total
    assert row.scored_rows <= row.test_rows
    assert row.rmse is not None and row.baseline_rmse is not None
    preds = jobs.predict_ratings(spark, small)
    agg = jobs.rmse(spark, small).first()
    assert agg.scored == preds.count()


def test_block_count_sets_the_parallelism_of_training(spark):
    ratings = spark.createDataFrame(
        [(u, i, float(1 + (u * 7 + i) % 5)) for u in range(12) for i in range(9) if (u + i) % 3],
        "user_index int, item_index int, rating float",
    )
    model = collaborative.train_als(ratings, collaborative.AlsParams(max_iter=2, num_blocks=3))
    assert model.userFactors.rdd.getNumPartitions() == 3
    assert model.itemFactors.rdd.getNumPartitions() == 3
    default = collaborative.train_als(ratings, collaborative.AlsParams(max_iter=2))
    assert default.userFactors.rdd.getNumPartitions() == max(10, spark.sparkContext.defaultParallelism)

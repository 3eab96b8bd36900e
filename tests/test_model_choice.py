"""Settings chosen by cross-validation: who is scored, by which error, and which wins."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from reviewlens.operators.collaborative import AlsParams, predict_ratings, train_als
from reviewlens.operators.model_choice import cross_validate
from reviewlens.plans import collaborative

RATINGS = "user_index int, item_index int, rating double, fold int"


def test_pooled_error_of_the_other_folds(spark):
    rows = [(u, i, float(1 + (u * i) % 5), (u + 2 * i) % 3 + 1) for u in range(12) for i in range(9) if (u + i) % 4]
    rows += [(40, 0, 5.0, 1), (0, 41, 1.0, 2)]  # a user and an item that no other fold knows
    ratings = spark.createDataFrame(rows, RATINGS)
    settings = [AlsParams(rank=2, reg=0.1, max_iter=3), AlsParams(rank=3, reg=0.5, max_iter=3)]
    found = {r.factors: r for r in cross_validate(ratings, settings).collect()}
    for params in settings:
        errors = []
        for fold in (1, 2, 3):
            model = train_als(ratings.where(F.col("fold") != fold), params)
            errors += [(r.rating - r.prediction) ** 2 for r in predict_ratings(model, ratings.where(F.col("fold") == fold)).collect()]
        assert found[params.rank].scored_rows == len(errors) == len(rows) - 2
        assert math.isclose(found[params.rank].rmse, math.sqrt(sum(errors) / len(errors)), rel_tol=1e-6)
    assert [r.factors for r in found.values() if r.chosen] == [min(found, key=lambda f: found[f].rmse)]


def test_equal_errors_and_too_few_rows(spark):
    settings = [AlsParams(rank=rank, reg=reg) for rank in (10, 20) for reg in (0.1, 0.3)]
    # Nobody occurs in two folds, so nothing can be scored.
    for rows in ([], [(0, 0, 3.0, 1)], [(0, 0, 3.0, 1), (1, 1, 4.0, 2)]):
        found = cross_validate(spark.createDataFrame(rows, RATINGS), settings).collect()
        assert len(found) == 4
        assert all((r.scored_rows, r.rmse, r.chosen) == (0, None, False) for r in found)
    # Ratings of zero are met exactly by every setting.
    zeros = spark.createDataFrame([(u, i, 0.0, (u + i) % 3) for u in range(3) for i in range(3)], RATINGS)
    assert [(r.factors, r.regularization) for r in cross_validate(zeros, settings).collect() if r.chosen] == [(10, 0.3)]


def test_only_the_train_part_is_used(spark, data_root):
    tables = f"{data_root}/sf0.001"
    found = collaborative.choose_model_settings(spark, tables).collect()
    assert {(r.factors, r.regularization) for r in found} == {(10, 0.1), (10, 0.3), (20, 0.1), (20, 0.3)}
    assert sum(r.chosen for r in found) == 1
    train = collaborative.train_test_split(spark, tables).where("part = 'train'")
    seen = defaultdict(set)
    rows = collaborative.sampling.assign_batches(train, ["user_id", "item_id"], n=3, seed=42).collect()
    for r in rows:
        seen["user", r.user_id].add(r.batch)
        seen["item", r.item_id].add(r.batch)
    scored = sum(bool(seen["user", r.user_id] - {r.batch}) and bool(seen["item", r.item_id] - {r.batch}) for r in rows)
    # A batch number counts as seen elsewhere only through another row.
    assert {r.scored_rows for r in found} == {scored}


def test_executors_need_no_python_for_the_errors(spark):
    rows = spark.createDataFrame([(0, 0, 3.0, 1)], RATINGS)
    found = cross_validate(rows, [AlsParams()])
    assert "LogicalRDD" not in found._jdf.queryExecution().analyzed().toString()

"""Repeatable splits and global positions: exact sizes, invariance under repartitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from reviewlens.operators import positions, sampling


def _keys(spark, n):
    rows = [(f"u{i % 37}", f"i{i:05d}", float(i % 5)) for i in range(n)]
    rows.append((None, "i-null-user", 1.0))  # odd row: NULL key part
    return spark.createDataFrame(rows, "user_id string, item_id string, rating double")


def test_batches_are_exact_and_stable(spark):
    df = _keys(spark, 1000)
    a = {(r.user_id, r.item_id): r.batch for r in sampling.assign_batches(df, ["user_id", "item_id"]).collect()}
    b = {
        (r.user_id, r.item_id): r.batch
        for r in sampling.assign_batches(df.repartition(7).orderBy(F.rand(3)), ["user_id", "item_id"]).collect()
    }
    assert a == b
    sizes = {}
    for v in a.values():
        sizes[v] = sizes.get(v, 0) + 1
    assert sorted(sizes) == list(range(1, 11))
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert sum(sizes.values()) == 1001


def test_train_share_is_exact(spark):
    df = _keys(spark, 999)
    parts = [r.part for r in sampling.train_test_split(df, ["user_id", "item_id"]).collect()]
    assert parts.count("train") == round(0.8 * 1000)
    assert parts.count("test") == 1000 - round(0.8 * 1000)


def test_hash_batches_in_range(spark):
    df = _keys(spark, 500)
    values = {r.batch for r in sampling.hash_batches(df, ["user_id", "item_id"]).collect()}
    assert values <= set(range(1, 11))


def test_rebalance_keeps_a_fifth_of_positives(spark):
    rows = [(i, "positive" if i % 3 else "negative") for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, label string")
    out = sampling.rebalance_classes(df, "label", ["k"], {"positive": 0.2})
    counts = {r.label: r["count"] for r in out.groupBy("label").count().collect()}
    assert counts["negative"] == 1000
    assert counts["positive"] == round(0.2 * 2000)
    again = sampling.rebalance_classes(df.repartition(5), "label", ["k"], {"positive": 0.2})
    assert sorted(r.k for r in out.collect()) == sorted(r.k for r in again.collect())


def test_with_position_matches_sorted_order(spark):
    rows = [(i % 13, f"x{i:04d}") for i in range(700)]
    df = spark.createDataFrame(rows, "a int, b string").repartition(6)
    ranked = positions.with_position(df, [F.col("a").desc(), F.col("b").asc()], "pos").collect()
    expected = sorted(rows, key=lambda r: (-r[0], r[1]))
    got = sorted(ranked, key=lambda r: r.pos)
    assert [(r.a, r.b) for r in got] == expected
    assert [r.pos for r in got] == list(range(700))

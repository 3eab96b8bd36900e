"""A key holding a third of all rows gives the same answers as a brute force."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from reviewlens.operators import catalog, editions, interactions
from reviewlens.sources.tables import BOOK_REVIEWS


def _skewed_reviews(spark, n=3000):
    # Made-up review rows: item H holds a third of them, user U0 another third.
    rows = []
    for i in range(n):
        item = "H" if i % 3 == 0 else f"I{i % 97:03d}"
        user = "U0" if i % 3 == 1 else (None if i % 11 == 0 else f"U{i % 53}")
        title = "Hot Title" if item == "H" else f"Title {i % 89}"
        score = "n/a" if i % 17 == 0 else f"{1 + i % 5}.0"
        rows.append((item, title, None, user, None, None, score, None, None, "text", dt.datetime(2026, 1, 5)))
    return spark.createDataFrame(rows, BOOK_REVIEWS).repartition(7), rows


def test_hot_item_and_hot_user(spark):
    df, rows = _skewed_reviews(spark)
    sums, counts = defaultdict(float), Counter()
    for r in rows:
        if r[3] is None:
            continue
        try:
            v = float(r[6])
        except ValueError:
            continue
        sums[(r[3], r[0])] += v
        counts[(r[3], r[0])] += 1
    expected = {k: sums[k] / counts[k] for k in counts}
    got = {(r.user_id, r.item_id): r.rating for r in interactions.build_interactions(df).collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-9 for k in got)

    per_title = Counter(r[1] for r in rows)
    assert {r.title: r.review_count for r in catalog.review_counts(df).collect()} == dict(per_title)

    titles = {r.item_id: r.title for r in catalog.item_titles(df).collect()}
    assert titles["H"] == "Hot Title"

    groups = {r.item_id: (r.group_id, r.group_size) for r in editions.edition_groups(df).collect()}
    assert groups["H"] == ("H", 1)
    assert len(groups) == len({r[0] for r in rows})

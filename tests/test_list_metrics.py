"""Measures of ranked lists: a hand-worked example, and popular items against a plain loop."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

from reviewlens.operators import list_metrics

LISTS, PAIRS = "user_id string, rank int, item_id string", "user_id string, item_id string"


def test_a_hand_worked_example(spark):
    lists = [("u", 2, "b"), ("u", 1, "a"), ("u", 3, "c"), ("u", 11, "late"), ("v", 1, "a"), ("nobody", 1, "a")]
    relevant = [("u", "c"), ("u", "a"), ("u", "late"), ("v", "x"), ("w", "y")]
    found = {r.user_id: r for r in list_metrics.score_lists(spark.createDataFrame(lists, LISTS), spark.createDataFrame(relevant, PAIRS)).collect()}
    assert set(found) == {"u", "v", "w"}
    u = found["u"]
    assert (u["items"], u.relevant, u.hits) == (["a", "b", "c"], 3, 2)
    # Hits at positions 1 and 3 gain 1 and 1/2; three relevant items could gain 1, 0.6309 and 1/2.
    assert math.isclose(u.ndcg, 1.5 / (1 + 1 / math.log2(3) + 0.5))
    assert [(found[x]["items"], found[x].hits, found[x].ndcg) for x in "vw"] == [(["a"], 0, 0.0), ([], 0, 0.0)]


def test_popular_items_that_a_user_has_not_seen(spark):
    rng = random.Random(7)
    pairs = sorted({(f"u{rng.randrange(20)}", f"i{int(rng.random() ** 2 * 30):02}") for _ in range(250)} | {("all", f"i{i:02}") for i in range(30)})
    found = defaultdict(list)
    for r in sorted(list_metrics.unseen_popular(spark.createDataFrame(pairs, PAIRS), 5).collect()):
        found[r.user_id].append(r.item_id)
    counts, seen = Counter(i for _, i in pairs), defaultdict(set)
    for u, i in pairs:
        seen[u].add(i)
    order = sorted(counts, key=lambda i: (-counts[i], i))
    assert found == {u: rest[:5] for u in seen if (rest := [i for i in order if i not in seen[u]])}

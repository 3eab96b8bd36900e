"""The filter audit against running all filters in every order, on made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from reviewlens.llm import filter_audit

DOCS = "doc_id long, text string, source string, filter string"


def brute(docs, labels):
    good, toxic = ({i for i, *marks in labels if marks[k] == 1} for k in (0, 1))
    judged, seen, found = [], set(), {}
    for doc_id, text, source, _ in sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0)):
        text = text or ""
        words, fails = re.findall(r"[^\x20\x09-\x0D]+", text), set()
        fails |= {"A"} if len(words) < 50 else set()
        fails |= {"B"} if 100 * len(set(words)) < 65 * len(words) else set()
        fails |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 5 * len(text) else set()
        fails |= {"D"} if re.search("[#$%&*|]", text) else set()
        fails |= {"E"} if text in seen else set()
        seen.add(text)
        judged.append((source or "", fails, doc_id in good, doc_id in toxic))
    for part in {j[0] for j in judged}:
        own, totals = [j for j in judged if j[0] == part], Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                removed = [j for j in left if name in j[1]]
                left = [j for j in left if name not in j[1]]
                failing = sum(name in j[1] for j in own)
                totals[name] += len(removed)
                found[part, "".join(order), step] = [len(left), len(removed), failing - len(removed), sum(j[1] == {name} for j in own), sum(j[2] for j in removed), sum(j[3] for j in removed)]
        for (p, order, step), counts in found.items():
            if p == part:
                counts.append(totals[order[step - 1]])
    return found


def test_audit_equals_running_every_order(spark):
    rng = random.Random(5)
    words = [*(f"w{i}" for i in range(400)), "LOUD", "50%", "é"]
    texts = [" ".join(rng.choices(words[: rng.choice([30, 400, 403])], k=rng.randrange(20, 120))) for _ in range(120)]
    docs = [(i, rng.choice(texts), rng.choice(["a", "b", "", None]), "x") for i in range(400)]
    docs += [(500, None, "a", "x"), (501, "", "b", "x"), (502, " \n", "clean", "x"), (None, "no id", "a", "x")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 500, 2)]
    found = filter_audit.audit_filters(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert {tuple(r)[:3]: list(r)[3:] for r in found.collect()} == brute(docs, labels)


def test_repeated_rows_count_each_for_itself_and_empty_tables_give_no_rows(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(1, "short", "a", ""), (1, "short", "a", ""), (2, "short", "a", "")], DOCS)
    first = filter_audit.audit_filters(docs, labels).where("filter_order = 'EABCD'").orderBy("step").collect()
    assert [r.removed for r in first] == [1, 2, 0, 0, 0] and first[-1].kept == 0
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0


def test_joins_take_one_row_for_all_that_fail_the_same_filters(spark):
    rows = [(f"{i}", "a", i % 2 == 0, False, bit) for i in range(100) for bit in (1, 4)]
    rows += [("twice", "a", True, False, bit) for bit in (1, 4)] * 2 + [("0", "b", True, False, 2)]
    found = filter_audit.one_for_all(spark.createDataFrame(rows, "row string, part string, good boolean, toxic boolean, bit int"))
    assert sorted((r.part, r.good, r.fails, r.n) for r in found.collect()) == [("a", False, 5, 50), ("a", True, 5, 52), ("b", True, 2, 1)]


def test_rows_without_ids_and_repeated_ids_are_audited_like_others(spark):
    docs = [(None, "same", "a", ""), (None, "same", "a", ""), (None, "same", None, ""), (1, "same", "a", ""), (1, "same", "b", ""), (1, "other", "a", ""), (2, None, "a", ""), (3, "", "a", "")]
    labels = [(1, 0, 1), (1, 1, 0), (None, 1, 1), (3, None, None)]
    found = filter_audit.audit_filters(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    first = {r.part: (r.kept, r.removed, r.redundant, r.good_lost, r.toxic_lost) for r in found.where("filter_order = 'EABCD' and step = 1").collect()}
    assert first == {"a": (4, 2, 0, 1, 1), "b": (0, 1, 0, 1, 1), "": (1, 0, 0, 0, 0)}
    second = {r.part: (r.kept, r.removed, r.redundant, r.good_lost, r.toxic_lost) for r in found.where("filter_order = 'EABCD' and step = 2").collect()}
    assert second == {"a": (0, 4, 2, 1, 1), "b": (0, 0, 1, 0, 0), "": (0, 1, 0, 0, 0)}


def test_every_row_carries_one_short_key(spark):
    rows = filter_audit.judged(spark.createDataFrame([(1, "short", "a", ""), (2, None, "a", ""), (3, "", "a", "")], DOCS))
    assert rows.columns == ["doc_id", "part", "text_key", "fails"]
    keys = [bytes(r.text_key) for r in rows.orderBy("doc_id").collect()]
    assert [len(k) for k in keys] == [32, 32, 32] and keys[0] != keys[1] == keys[2]

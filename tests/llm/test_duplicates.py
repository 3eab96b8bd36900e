"""Near-duplicates, repeated passages and fingerprints against brute force on small made-up texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import xxhash

from reviewlens.llm import fingerprints, passages, simhash

DOCS = "doc_id long, text string"


def _words(rng: random.Random, n: int) -> list[str]:
    return [f"w{rng.randrange(10**6)}" for _ in range(n)]


def _plain_simhash(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_components_equal_brute_force(spark):
    rng = random.Random(7)
    base = _words(rng, 400)
    rows = [(i, " ".join(base[:k] + _words(rng, 2) + base[k:])) for i, k in enumerate(range(0, 400, 8), 10)]
    rows += [(100 + i, " ".join(_words(rng, rng.randrange(1, 40)))) for i in range(60)]
    rows += [(3, None), (4, ""), (5, " \n"), (6, "A b"), (7, "a B"), (8, rows[0][1]), (8, rows[0][1]), (None, rows[0][1])]
    found = simhash.near_duplicates(spark.createDataFrame(rows, DOCS).repartition(4)).collect()
    assert len(found) == len(rows)
    fps = {i: _plain_simhash(t) for i, t in rows if i is not None}
    label = {i: i for i in fps}
    for _ in fps:
        for a in fps:
            for b in fps:
                if (fps[a] ^ fps[b]).bit_count() <= 2:
                    label[a] = label[b] = min(label[a], label[b])
        if all(label[a] == label[b] for a in fps for b in fps if (fps[a] ^ fps[b]).bit_count() <= 2):
            break
    for r in found:
        assert r.component_id == (None if r.doc_id is None else label[r.doc_id])
        assert r.doc_id is None or int(r.fingerprint, 16) == fps[r.doc_id]


def test_close_pairs_find_every_pair(spark):
    rng = random.Random(1)
    fps = [rng.getrandbits(64) for _ in range(60)]
    fps += [f ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for f in fps]
    fps = sorted(set(fps))
    rows = [(i, f - (1 << 64) if f >> 63 else f) for i, f in enumerate(fps)]
    found = {(r.a, r.b) for r in simhash.close_pairs(spark.createDataFrame(rows, "node long, fp long")).collect()}
    assert found == {(i, j) for i in range(len(fps)) for j in range(i + 1, len(fps)) if (fps[i] ^ fps[j]).bit_count() <= 2}


def test_one_row_of_each_group_stays_with_all_its_columns(spark):
    rows = [(2, "a b c d", "x"), (1, "A b c d", "y"), (1, "a b c d", "z"), (None, "a b c d", "n"), (9, "other words here now", "o")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "9", "None"]


def _repeated_words(rows) -> dict[int, set[int]]:
    """Word positions in windows of 50 words that an earlier document or place holds."""
    seen, out = set(), {}
    for i, text in sorted((i, t) for i, t in rows if i is not None and t):
        words = text.split()
        for a in range(len(words) - 49):
            window = tuple(words[a : a + 50])
            if window in seen:
                out.setdefault(i, set()).update(range(a, a + 50))
            seen.add(window)
    return out


def _passage_rows() -> list[tuple[int | None, str | None]]:
    rng = random.Random(1)
    p, q, short = _words(rng, 60), _words(rng, 50), _words(rng, 49)
    docs = {i: _words(rng, rng.randrange(200)) for i in range(60)}
    for i in range(0, 40, 2):
        docs[i] = _words(rng, rng.randrange(90)) + p + _words(rng, rng.randrange(90))
    docs |= {41: _words(rng, 5) + q, 43: q + _words(rng, 7), 45: short + _words(rng, 70), 47: short + _words(rng, 9), 49: docs[0]}
    return [(i, " ".join(w)) for i, w in docs.items()] + [(100, None), (101, ""), (None, "x")]


def test_repeated_passages_equal_brute_force(spark):
    rows, found = _passage_rows(), {}
    for r in passages.repeated_passages(spark.createDataFrame(rows, DOCS).repartition(5)).collect():
        found.setdefault(r.doc_id, set()).update(range(r.start_word, r.end_word))
    assert found == _repeated_words(rows)


def test_passage_that_ends_in_a_frequent_line_is_found(spark):
    rng = random.Random(4)
    line, rows = _words(rng, 40), []
    for _ in range(30):
        passage = _words(rng, 15) + line
        rows += [(len(rows) + i, " ".join(_words(rng, 20) + passage + _words(rng, 20))) for i in range(2)]
    rows += [(1000 + i, " ".join(_words(rng, 20) + line + _words(rng, 20))) for i in range(500)]
    found = {}
    for r in passages.repeated_passages(spark.createDataFrame(rows, DOCS).repartition(5)).collect():
        found.setdefault(r.doc_id, set()).update(range(r.start_word, r.end_word))
    assert len(found) == 30 and found == _repeated_words(rows)


def test_removing_repeats_keeps_originals_and_clean_texts(spark):
    rows = _passage_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], DOCS + ", spans int")
    left = {r.doc_id: r.text for r in passages.remove_repeats(docs).collect()}
    assert not _repeated_words(left.items())
    repeated = _repeated_words(rows)
    assert all(left[i] == t for i, t in rows if i not in repeated)
    assert 49 not in left and len(left) == len(rows) - 1  # a whole copy has nothing left


def test_word_after_word_repeated_keeps_few_anchors(spark):
    docs = spark.createDataFrame([(1, "ha " * 2000), (2, "ha " * 1500 + "end")], DOCS)
    assert passages.seeded_windows(docs).count() < 250
    left = {r.doc_id: len(r.text.split()) for r in passages.remove_repeats(docs).collect()}
    assert sum(left.values()) < 300 and 1 in left


def test_multiset_hash_adds_up_and_ignores_order():
    a, b = b"One line.\nAnother line here.", b"third\nfourth one"
    both = fingerprints.multiset_hash(a + b"\n" + b)
    assert (both == fingerprints.multiset_hash(b + b"\n" + a)).all()
    assert (fingerprints.insert(fingerprints.multiset_hash(a), b) == both).all()
    assert (fingerprints.delete(both, a) == fingerprints.multiset_hash(b)).all()
    assert fingerprints.likeness(both, both) == 1


def test_likeness_holds_for_very_long_texts():
    for n in (1000, 33_000, 70_000):
        a, b = ([f"{name}{i}" for i in range(n)] for name in "ab")
        whole, other, part, edited, blank = (fingerprints.multiset_hash("\n".join(x).encode()) for x in (a, b, a[: n * 3 // 4], a[: n * 3 // 4] + b[: n // 4], [""] * n))
        assert fingerprints.likeness(whole, other) < 0.25 and fingerprints.likeness(whole, blank) < 0.25
        assert 0.75 < fingerprints.likeness(whole, part) < 0.95 and 0.6 < fingerprints.likeness(whole, edited) < 0.9
        assert fingerprints.likeness(blank, fingerprints.delete(blank, b"\n" * (n // 4 - 1))) > 0.9


def test_edited_texts_follow_the_next_document(spark):
    rng = random.Random(2)
    texts = {i: "\n".join(" ".join(_words(rng, 6)) for _ in range(rng.randrange(40))) + "é" * (i % 3) for i in range(0, 300, 3)}
    rows = [*texts.items(), (500, None)]
    found = fingerprints.with_next(spark.createDataFrame(rows, DOCS).fillna("", "text").repartition(3), bucket_rows=9)
    got = {r.doc_id: r for r in found.mapInArrow(fingerprints._compared, fingerprints.edited_likeness(found).schema).collect()}
    ids, texts = sorted([*texts, 500]), texts | {500: ""}
    assert sorted(got) == ids
    for i, n in zip(ids, ids[1:] + ids[:1]):
        cut = len(texts[i]) // 4
        edited = texts[i][: len(texts[i]) - cut] + texts[n][:cut]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and got[i].n_chars == len(texts[i])
    long = [r for r in got.values() if r.n_chars > 400]
    assert np.mean([r.near_edited for r in long]) > 0.6 and np.mean([r.near_next for r in long]) < 0.1

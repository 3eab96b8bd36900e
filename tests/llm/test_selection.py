"""Mixing, packing, search, licences and URLs: exact round trips and brute force on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewlens.llm import license_texts, licenses, mixing, packing, search, urls
from reviewlens.llm.license_texts import LICENSES

DOCS = "doc_id long, text string, source string"


def test_sources_come_near_their_targets(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randrange(1, 300), rng.choice(["a", "b", "b", "b", "b", "B", None])) for i in range(4000)]
    rows += [(5000, None, "empty"), (5001, "", "empty"), (None, "one two", "a")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], DOCS + ", size string")
    found = mixing.mix_sources(docs, bucket_rows=500).toPandas()
    assert len(found) == len(rows) and found.copies.between(0, 3).all()
    found.columns = ["doc_id", "text", "source", "mine", "size", "source_size", "target", "copies"]
    sizes = Counter()
    for _, t, s in rows:
        sizes[s] += len((t or "").split())
    order = sorted(s for s in sizes if s is not None) + [None]
    weights, total = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, sum(sizes.values())
    target, full = {}, set()
    while True:
        rest, open_ = total - sum(3 * sizes[s] for s in full), [s for s in order if s not in full]
        target = {s: 3 * sizes[s] if s in full else rest * weights[s] / sum(weights[x] for x in open_) for s in order}
        over = {s for s in open_ if target[s] > 3 * sizes[s]}
        if not over:
            break
        full |= over
    for s in order:
        own = found[found.source.isna() if s is None else found.source == s]
        assert own["size"].sum() == sizes[s] == own.source_size.iloc[0]
        assert math.isclose(own.target.iloc[0], target[s], abs_tol=1e-6)
        assert abs((own["size"] * own.copies).sum() - target[s]) <= max(600, 0.01 * target[s])
    again = mixing.mix_sources(docs.repartition(7), bucket_rows=500).select("doc_id", "copies").toPandas()
    assert sorted(again.fillna(-1).values.tolist()) == sorted(found[["doc_id", "copies"]].fillna(-1).values.tolist())
    assert mixing.take_mix(docs).count() == found.copies.sum()


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert mixing.mix_sources(docs).count() == 0
    assert packing.pack_documents(docs).count() == 0
    assert licenses.scan_licenses(docs).count() == 0
    assert search.search(search.build_index(docs), docs.withColumnRenamed("doc_id", "query_id")).count() == 0
    assert urls.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_closest_fill_equals_trying_all_sums():
    rng = random.Random(4)
    for _ in range(200):
        counts = {rng.randrange(1, 40): rng.randrange(1, 4) for _ in range(rng.randrange(1, 6))}
        room, sums = rng.randrange(0, 90), {0}
        for k, n in counts.items():
            sums = {s + k * i for s in sums for i in range(n + 1)}
        taken = packing.closest_fill(counts, room)
        assert all(n <= counts[k] for k, n in taken.items())
        assert sum(k * n for k, n in taken.items()) == max(s for s in sums if s <= room)


def test_packing_is_an_exact_round_trip(spark):
    rng = random.Random(5)
    words = ["Don't", "naïve", "x1y22", "ΣΑΣ.", "the", "é" * 30, "\U0001f600", "a\u00a0b"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randrange(400))), "s") for i in range(150)]
    rows += [(900, " ".join(rng.choices(words, k=9000)), "s"), (901, None, "s"), (902, "", "s")]
    rows += [(903 + i, f"{' '.join(rng.choices(words, k=300))} {mark} end{mark}.", "s") for i, mark in enumerate(["<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>"])]
    found = packing.pack_documents(spark.createDataFrame(rows, DOCS), window=256).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    for i, text, _ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own, at = found[found.doc_id == i].sort_values("start"), 0
        for p in own.itertuples():
            assert p.start == at and p.doc_tokens == len(ids) and p.ids_crc32 == zlib.crc32(ids[at : at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    used = 0
    for _, own in found.sort_values("offset").groupby("sequence_id"):
        assert (own.offset == own.length.cumsum() - own.length).all() and own.length.sum() <= 256
        used += own.length.sum()
    assert used / (256 * found.sequence_id.nunique()) > 0.98  # little padding


@pytest.mark.parametrize("shard_docs", [30, 4096])
def test_search_equals_scoring_every_document(spark, shard_docs):
    rng = random.Random(6)
    vocabulary = [f"t{i}" for i in range(300)]
    skewed = [1 / (i + 1) for i in range(300)]
    rows = [(i, " ".join(rng.choices(vocabulary, skewed, k=rng.randrange(120)))) for i in range(500)]
    rows += [(1000, rows[3][1]), (1001, None), (1002, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    queries = docs.where("doc_id % 25 = 0 or doc_id > 999").withColumnRenamed("doc_id", "query_id")
    found = search.search(search.build_index(docs, shard_docs), queries, pass_terms=500).toPandas()
    counts = {i: Counter((t or "").split()) for i, t in rows}
    frequency = Counter(t for c in counts.values() for t in c)
    mean = sum(c.total() for c in counts.values()) / len(rows)
    for q in [i for i in counts if i % 25 == 0 or i > 999]:
        scores = {}
        for i, c in counts.items():
            norm = search.K1 * (1 - search.B + search.B * c.total() / mean)
            parts = [n * math.log(1 + (len(rows) - frequency[t] + 0.5) / (frequency[t] + 0.5)) * c[t] * (search.K1 + 1) / (c[t] + norm) for t, n in counts[q].items() if t in c]
            if parts:
                scores[i] = round(sum(parts), 7)
        best = sorted(scores, key=lambda i: (-scores[i], i))[:10]
        own = found[found.query_id == q].sort_values("rank")
        assert own.doc_id.tolist() == best
        assert np.allclose(own.score, [scores[i] for i in best])


def test_a_document_held_twice_takes_two_ranks(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "b"), (None, "a b")], "doc_id long, text string")
    found = search.search(search.build_index(docs), docs.select(F.lit(7).alias("query_id"), "text").limit(1)).orderBy("rank").collect()
    assert [r.doc_id for r in found] == [1, 1, 2]


def test_license_texts_match_in_any_dress(spark):
    mit = next(t for t, name in LICENSES.items() if name == "MIT")
    rows = [
        (1, "The MIT Licence\n\nCopyright (c) 2020 Jo Doe\n\n" + mit.upper()),
        (2, "Copyright 2019 A. B.\nAll rights reserved.\n" + mit.replace("\n", "  ").replace("NONINF", "NON-INF")),
        (3, mit + "\nBut not on Sundays."),
        (4, None),
        (5, ""),
        (6, "Some text.\n  released under the MIT licence\nLicensed under CC BY-NC 4.0."),
    ]
    found = {r.doc_id: (r.license, r.notices) for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: ("MIT", []), 2: ("MIT", []), 3: (None, []), 4: (None, []), 5: (None, []), 6: (None, ["MIT", "CC-BY-NC-4.0"])}


def test_long_licenses_match_with_and_without_heading_and_appendix(spark):
    folder = Path(license_texts.__file__).parent / "full_licenses"
    texts = {p.stem: p.read_text() for p in folder.glob("*.txt")}
    apache, gpl = texts["Apache-2.0"], texts["GPL-2.0-only"]
    rows = [(name, text) for name, text in texts.items()]
    rows += [
        ("Apache-2.0", apache.replace("[yyyy] [name of copyright owner]", "2021 Jo Doe")),
        ("Apache-2.0", apache[apache.index("TERMS AND") : apache.index("APPENDIX")]),
        ("GPL-2.0-only", gpl[gpl.index("Preamble") : gpl.index("END OF TERMS")]),
        ("GPL-2.0-only", gpl.replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301", "59 Temple Place, Suite 330, Boston, MA  02111-1307")),
        ("GPL-3.0-only", texts["GPL-3.0-only"].replace("https:", "http:")),
        (None, gpl.replace("free software", "costly software")),
    ]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    assert {r.doc_id: r.license for r in licenses.scan_licenses(docs).collect()} == {i: name for i, (name, _) in enumerate(rows)}


def test_url_rules_and_parts(spark):
    cases = {
        "https://A.Example.NET/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "http://myexample.com/de/1": ("myexample.com", "/de/1", None, "allow"),
        "http://www.example.com/de/1#a?b": ("www.example.com", "/de/1", "example.com/de/", "block"),
        "ftp://x.org/fr/a://b": ("x.org", "/fr/a://b", "org/fr/", "allow"),
        "http://net?/": ("net", "", None, "allow"),
        "no scheme/en": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages).collect()}
    assert found == dict(enumerate(cases.values()))


def test_trees_block_hosts_like_the_labelled_ones(spark):
    # Made-up hosts: unwanted ones are long and hyphenated.
    rng = random.Random(8)
    good = [f"http://{rng.choice(['news', 'blog', 'shop'])}{i}.example.com/en/{i}" for i in range(300)]
    bad = [f"http://win-big-{rng.choice(['casino', 'poker', 'slots'])}-{i}.example.com/en/{i}" for i in range(100)]
    unseen = [f"http://win-big-roulette-{i}.example.com/en/{i}" for i in range(20)]
    pages = spark.createDataFrame(list(enumerate(good + bad + unseen)), "page_id long, url string")
    label = F.when(F.col("page_id") < 400, urls.is_unwanted(F.col("host")))
    verdicts = [r.verdict for r in urls.judge_urls(pages, label=label).orderBy("page_id").collect()]
    assert verdicts == ["allow"] * 300 + ["block"] * 120


def test_remembered_words_have_the_ids_of_whole_texts(monkeypatch):
    monkeypatch.setattr(packing, "MEMORY_BYTES", 4)
    words = packing.WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    # Made up for the test: capitals, closing marks, contractions and combining marks.
    texts = ["J̌ H̱ DON'T we'LL word's, it'. a'.'s", "x=. é. a». c!? d-- don't, $$$ 3.", "", "Word, word word. WORD", "d-- c!? É ΣΣ"]
    for _ in range(2):
        for text in texts:
            want = np.array(words.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
            assert words.encode([text.encode()]) == [want]

"""Edition groups, content features and hybrid blending."""

from __future__ import annotations

import math

from reviewlens.operators import features
from reviewlens.plans import content


def _murmur3_32(data: bytes, seed: int = 42) -> int:
    """Reference MurmurHash3 x86 32-bit, for checking hashed buckets."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i : i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[n:]
    k = 0
    for j, b in enumerate(tail):
        k ^= b << (8 * j)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_edition_groups_match_union_find(spark, data_root):
    tables = f"{data_root}/sf0.01"
    groups = {r.item_id: (r.group_id, r.group_size) for r in content.edition_groups(spark, tables).collect()}
    rows = spark.read.parquet(f"{tables}/book_reviews.parquet").select("item_id", "title").distinct().collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        find(("i", r.item_id))
        if r.title is not None:
            a, b = find(("i", r.item_id)), find(("t", r.title))
            if a != b:
                parent[a] = b
    members = {}
    for r in rows:
        members.setdefault(find(("i", r.item_id)), set()).add(r.item_id)
    expected = {}
    for ids in members.values():
        for i in ids:
            expected[i] = (min(ids), len(ids))
    assert groups == expected


def test_feature_vectors_are_581_wide_and_hash_like_murmur3(spark, data_root):
    tables = f"{data_root}/sf0.001"
    vecs = content.fit_content_features(spark, tables).collect()
    assert vecs and all(len(r.features) == features.FEATURE_WIDTH == 581 for r in vecs)
    assert all(math.isfinite(x) for r in vecs for x in r.features)
    words = {r.title: r.title_words for r in content.remove_stop_words(spark, tables).collect()}
    counts = {}
    for r in content.hashed_term_frequency(spark, tables).collect():
        counts.setdefault(r.title, {})[r.bucket] = r.term_count
    for title, ws in words.items():
        expected = {}
        for w in ws:
            b = _murmur3_32(w.encode("utf-8")) % 500
            expected[b] = expected.get(b, 0) + 1.0
        assert counts.get(title, {}) == expected
    same = {}
    for r in content.embed_authors(spark, tables).collect():
        same.setdefault(r.authors, set()).add(tuple(r.author_vector))
    assert all(len(v) == 1 for v in same.values())


def test_word_vectors_do_not_depend_on_row_order(spark):
    rows = [
        (f"Title {i}", f"['Author {i % 7}', 'Author {(i * 3) % 11}']", f"['Genre {i % 5}']", float(1 + i % 9))
        for i in range(120)
    ]
    schema = "title string, authors string, categories string, review_count double"
    forward = spark.createDataFrame(rows, schema).repartition(3)
    backward = spark.createDataFrame(rows[::-1], schema).repartition(5)

    def author_vectors(df):
        model = features.fit_content_features(df)
        out = features.transform(model, df).select("authors", "author_vector").collect()
        return {r.authors: tuple(r.author_vector.toArray()) for r in out}

    assert author_vectors(forward) == author_vectors(backward)


def test_title_words_drop_stop_words_and_split_non_ascii(spark):
    # Titles reach the tokenizer non-NULL: the content catalog keeps only rows with a title.
    titles = spark.createDataFrame(
        [("The Keeper's Map, Vol. 2",), ("Of the And",), ("Délsa",), ("THE_END of Days",), ("",)],
        "title string",
    )
    tokens = features.title_tokenizer().transform(titles)
    out = {r.title: (r.title_tokens, r.title_words) for r in features.stop_words().transform(tokens).collect()}
    assert out["The Keeper's Map, Vol. 2"] == (["the", "keeper", "s", "map", "vol", "2"], ["keeper", "map", "vol", "2"])
    assert out["Of the And"][1] == []
    assert out["Délsa"] == (["d", "lsa"], ["d", "lsa"])
    assert out["THE_END of Days"][1] == ["the_end", "days"]
    assert out[""] == ([], [])
    assert len(content.ENGLISH_STOP_WORDS) == 181 and {"the", "of", "and", "s"} <= set(content.ENGLISH_STOP_WORDS)


def test_weighted_blocks_have_their_weight_as_length(spark, data_root):
    tables = f"{data_root}/sf0.001"
    popularity = {r.title: r.popularity for r in content.scale_popularity(spark, tables).collect()}
    weights = {}
    for r in content.tf_idf(spark, tables).collect():
        weights.setdefault(r.title, {})[r.bucket] = r.weight
    rows = content.fit_weighted_features(spark, tables).collect()
    assert rows
    for r in rows:
        for block, weight in ((r.features[:500], 0.4), (r.features[500:550], 0.3), (r.features[550:580], 0.2)):
            length = math.sqrt(sum(x * x for x in block))
            assert length == 0 or abs(length - weight) < 1e-9
        own = weights.get(r.title, {})
        size = math.sqrt(sum(w * w for w in own.values())) or 1.0
        assert all(abs(x - 0.4 * own.get(i, 0.0) / size) < 1e-9 for i, x in enumerate(r.features[:500]))
        assert abs(r.features[580] - 0.1 * popularity[r.title]) < 1e-12


def test_tf_idf_weights_follow_the_formula(spark, data_root):
    tables = f"{data_root}/sf0.001"
    counts = {}
    for r in content.hashed_term_frequency(spark, tables).collect():
        counts.setdefault(r.title, {})[r.bucket] = r.term_count
    titles = [r.title for r in content.fill_catalog_defaults(spark, tables).collect()]
    df = {}
    for t in titles:
        for b in counts.get(t, {}):
            df[b] = df.get(b, 0) + 1
    found = {(r.title, r.bucket): r.weight for r in content.tf_idf(spark, tables).collect()}
    expected = {(t, b): n * math.log((len(titles) + 1) / (df[b] + 1)) for t, own in counts.items() for b, n in own.items()}
    assert found.keys() == expected.keys()
    assert all(abs(found[k] - expected[k]) < 1e-9 for k in expected)


def test_author_names_without_list_markup(spark):
    # Made-up author lists.
    lists = {
        "['Ann Lee', 'Bo Ek']": ["ann lee", "bo ek"],
        "['Bo Ek', \"Tim O'Hara\"]": ["bo ek", "tim o'hara"],
        "[\"Tim O'Hara\", 'Ann Lee']": ["tim o'hara", "ann lee"],
        "Unknown": ["unknown"],
        "[]": [],
    }
    df = spark.createDataFrame([(a,) for a in lists], "authors string")
    found = features.author_tokenizer(strip_markup=True).transform(df).collect()
    assert {r.authors: r.author_tokens for r in found} == lists

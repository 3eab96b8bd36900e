"""Byte-level BPE against the tokenizer library, and exact round trips, on made-up texts."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from reviewlens.llm import byte_pairs


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pairs.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS_FILE))


def library(vocabulary, pattern=byte_pairs.PATTERN):
    return tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=vocabulary.ranks, special_tokens={})


def test_long_pieces_merge_as_in_the_library(vocabulary):
    rng, encoding = random.Random(1), library(vocabulary)
    pieces = ["a" * 5001, "ab" * 3000, "".join(rng.choices("abcdeé", k=9000)), "the", "ß"]
    ids = vocabulary.encode([p.encode() for p in pieces])
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [encoding.encode_ordinary(p) for p in pieces]
    assert vocabulary.encode([]) == []


def test_a_merge_may_open_a_pair_of_lower_rank():
    """With these made-up ranks, merging ``ab`` makes ``abc``, which comes before the next ``ab``."""
    ranks = {bytes([i]): i for i in range(256)} | {b"abc": 300, b"abcab": 310, b"ab": 400, b"ca": 500}
    vocabulary = byte_pairs.Vocabulary(ranks)
    encoding, rng = library(vocabulary, r"\S+"), random.Random(2)
    pieces = ["".join(rng.choices("abc", k=rng.randrange(2, 30))) for _ in range(300)]
    ids = vocabulary.encode([p.encode() for p in pieces])
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [encoding.encode_ordinary(p) for p in pieces]


def test_blocks_do_not_change_how_a_text_is_split():
    rng = random.Random(3)
    for _ in range(200):
        text = "".join(rng.choices(["a", "b", "'s", " ", "  ", "\n", "1", "!", " ", "é"], k=60))
        parts = list(byte_pairs.blocks(text, 5))
        assert "".join(parts) == text
        assert [p for part in parts for p in byte_pairs.regex.findall(byte_pairs.PATTERN, part)] == byte_pairs.regex.findall(byte_pairs.PATTERN, text)


def test_documents_round_trip(spark, vocabulary):
    rng, encoding = random.Random(4), library(vocabulary)
    words = ["Don't", "naïve", "x1y22", "ΣΑΣ.", "the", "\U0001f600", "a b", "\n\n", "  ", "<|endoftext|>"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(80)] + [None, "", " ", "\n", "x" * 70_000, "word " * 60_000]
    rows = [(i, t, "kept", "replaced") for i, t in enumerate(texts)] + [(None, "no id", None, None), (0, texts[0], "kept", "replaced")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded_sha256 string, ids string")
    found = byte_pairs.decode(byte_pairs.encode(docs)).toPandas()
    assert len(found) == len(rows) and list(found.columns) == ["doc_id", "decoded_sha256", "ids", "decoded"]
    by_text = {hashlib.sha256(d).digest(): i for d, i in zip(found.decoded, found.ids)}
    for _, text, *_ in rows:
        ids = by_text[hashlib.sha256((text or "").encode()).digest()]
        assert np.frombuffer(ids, "<u4").tolist() == encoding.encode_ordinary(text or "")
    assert byte_pairs.decode(byte_pairs.encode(docs.limit(0))).count() == 0

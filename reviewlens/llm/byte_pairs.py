"""Byte-level BPE: texts to token ids and back.

A text is first split by a pattern. A piece that is a token by itself is that token;
any other begins as single bytes, and the neighbouring pair with the least rank merges,
the leftmost of equal ones first, until no pair has a rank.

The pairs wait in a queue with one bucket of positions for each rank. A bitmap in two
levels marks the buckets in use, so the next rank is found by its lowest set bit. The
parts of a piece are a linked list. A merge changes the pairs on both sides; their old
entries stay in the queue and are skipped when they come up. A merge thus costs about
the same however long the piece is, and a text without a space is no special case. All
new pieces of a stretch of text go through one queue.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlens.llm.batches import read_documents, text_slices
from reviewlens.llm.memory import Memory

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Splits English contractions, words, numbers and other marks, each with the space before it, and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CUT = regex.compile(r"(?<=\S)\s")
#: Characters of a long text, and bytes of short ones, that are split at once, about.
BLOCK_CHARS = SLICE_BYTES = 1 << 20
#: Bytes of remembered pieces in each of two generations.
MEMORY_BYTES = 48 << 20


class RankQueue:
    """Buckets of positions by rank; a bitmap in two levels tells which are in use."""

    def __init__(self) -> None:
        self.top = 0  # a bit for each word that has bits
        self.words: dict[int, int] = {}
        self.buckets: dict[int, list[int]] = {}

    def fill(self, rank: int, positions: list[int]) -> None:
        """Start an unused bucket with ascending positions."""
        self.buckets[rank] = positions
        word = rank >> 8
        self.words[word] = self.words.get(word, 0) | 1 << (rank & 255)
        self.top |= 1 << word

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket:
            heappush(bucket, position)
        else:
            self.fill(rank, [position])

    def least(self) -> int:
        word = (self.top & -self.top).bit_length() - 1
        bits = self.words[word]
        return word << 8 | (bits & -bits).bit_length() - 1

    def close(self, rank: int) -> None:
        """Take an empty bucket out of use."""
        word = rank >> 8
        self.words[word] &= ~(1 << (rank & 255))
        if not self.words[word]:
            self.top &= ~(1 << word)


class Vocabulary:
    """A byte-level vocabulary: tokens and their ranks, which are also their ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.singles = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.doubles = np.array([ranks.get(bytes([a, b]), -1) for a in range(256) for b in range(256)], np.int32)

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """From a file with a Base64 token and its rank in each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of non-empty pieces, as little-endian unsigned 32-bit integers."""
        ids = [self.ranks[p].to_bytes(4, "little") if p in self.ranks else None for p in pieces]
        merged = merge([p for p, known in zip(pieces, ids) if known is None], self)
        return [known or next(merged) for known in ids]


def merge(pieces: list[bytes], vocabulary: Vocabulary) -> Iterator[bytes]:
    """Ids of non-empty pieces, none of which is a token by itself.

    All pieces share one buffer and one queue; pairs never reach into the next piece.
    """
    if not pieces:
        return
    ranks = vocabulary.ranks
    joined, starts = b"".join(pieces), np.cumsum([0, *map(len, pieces)])
    size = len(joined)
    opens = bytearray(size + 1)  # 1 where a piece begins, and at the end
    np.frombuffer(opens, np.uint8)[starts] = 1
    data = np.frombuffer(joined, np.uint8)
    token = array("i", vocabulary.singles[data].tobytes())
    # For the part that begins at i: where it ends, where the part before it begins, and the rank of its pair with the next.
    end, before = (array("i", np.arange(a, a + size, dtype=np.int32).tobytes()) for a in (1, -1))
    first = np.append(vocabulary.doubles[data[:-1] * np.int32(256) + data[1:]], np.int32(-1))
    first[starts[1:] - 1] = -1
    paired = array("i", first.tobytes())
    queue, order = RankQueue(), np.argsort(first, kind="stable")[np.count_nonzero(first < 0) :]
    for run in np.split(order, np.flatnonzero(np.diff(first[order])) + 1):
        if len(run):
            queue.fill(int(first[run[0]]), run.tolist())

    while queue.top:
        rank = queue.least()
        bucket, lower = queue.buckets[rank], False
        while bucket and not lower:
            i = heappop(bucket)
            if paired[i] != rank:
                continue  # stale: one of the two parts has merged since
            gone = end[i]
            after = end[i] = end[gone]
            token[i], token[gone], paired[gone], paired[i] = rank, -1, -1, -1
            if not opens[after]:
                before[after] = i
                new = paired[i] = ranks.get(joined[i : end[after]], -1)
                if new >= 0:
                    queue.push(new, i)
                    lower = new < rank
            if not opens[i]:
                left = before[i]
                new = paired[left] = ranks.get(joined[left:after], -1)
                if new >= 0:
                    queue.push(new, left)
                    lower = lower or new < rank
        if not bucket:
            queue.close(rank)
    ids = np.frombuffer(token, np.int32)
    alive = np.flatnonzero(ids >= 0)
    found, cuts = ids[alive].astype("<u4").tobytes(), 4 * np.searchsorted(alive, starts)
    yield from (found[a:b] for a, b in zip(cuts, cuts[1:]))


def blocks(text: str, size: int = BLOCK_CHARS) -> Iterator[str]:
    """Cut a text before white space that follows another character; a piece of the pattern always ends there."""
    start = 0
    while start < len(text):
        found = CUT.search(text, start + size)
        end = found.start() if found else len(text)
        yield text[start:end]
        start = end


def _path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def encode(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``docs`` with ``ids`` in place of ``text``: token ids as little-endian unsigned 32-bit integers.

    All other columns, null or repeated ones too, stay; an ``ids`` column that ``docs``
    already has is replaced. A NULL or empty text has no ids. The ranks file must be at
    the same path on every machine; by default it is taken from the folder in
    TOKENIZER_DIR. Memory follows the longest text, and about a hundred bytes for each
    byte of the longest piece without a split.
    """
    path, kept = _path(ranks_path), [c for c in docs.columns if c not in ("text", "ids")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, split, memory = Vocabulary.read(path), regex.compile(PATTERN), Memory(MEMORY_BYTES)

        for rows, texts in text_slices(batches, "text", SLICE_BYTES):
            ids: list[list[bytes]] = [[] for _ in texts]
            # Short texts are one block each and go through together; a long one comes alone, block by block.
            for stretch in zip_longest(*(blocks(t.decode()) for t in texts), fillvalue=""):
                pieces = [split.findall(block) for block in stretch]
                new = memory.missing(set().union(*pieces))
                memory.keep(zip(new, vocabulary.encode([p.encode() for p in new])))
                for found, own in zip(ids, pieces):
                    found.append(b"".join(map(memory.known.__getitem__, own)))
            columns = [*rows.drop_columns(["text"]).columns, pa.array(map(b"".join, ids), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "ids"])

    schema = StructType([docs.schema[c] for c in kept]).add("ids", "binary")
    return docs.select(*kept, "text").mapInArrow(run, schema)


def decode(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Add ``decoded``: the bytes that ``ids`` stand for. Ids cut within a character give a part of its bytes."""
    path = _path(ranks_path)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in Vocabulary.read(path).ranks.items()}
        for rows, ids in text_slices(batches, "ids"):
            found = pa.array([b"".join(map(tokens.__getitem__, np.frombuffer(i, "<u4").tolist())) for i in ids], pa.binary())
            yield pa.RecordBatch.from_arrays([*rows.columns, found], [*rows.schema.names, "decoded"])

    return encoded.mapInArrow(run, StructType([*encoded.schema.fields]).add("decoded", "binary"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` for every document, encoded and decoded again."""
    found = decode(encode(read_documents(spark, tables_dir).select("doc_id", "text")))
    return found.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

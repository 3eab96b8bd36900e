"""Exact top-k search by BM25 over an inverted index in shards, with block-max WAND pruning.

A shard is the index of some thousand documents: the sorted hashes of its terms and,
for each, the documents and term counts. Document frequencies and the mean length
are global, so scores do not depend on the shards.

A shard knows the greatest impact of every term, and of its frequent terms in every
block of 8 documents. The k-th best score that a task has seen so far is the least that
a document must reach. If all greatest impacts together stay below it, the shard is
skipped. Else the query's terms are lined up by greatest impact, and the pivot is the
first at which their sum can reach the least score: a document without any term from
the pivot on cannot get there. The terms from the pivot on, and all rare ones, are added
up. The frequent terms before it are looked up only for documents whose sum, with the
greatest impacts of their block, can still reach the least score; all others are
skipped without loss. A task merges the best of its shards; the tasks' best are merged
by score.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.context import ensure_checkpoint_dir
from reviewlens.llm.batches import read_documents, text_slices
from reviewlens.llm.passages import word_hashes

K1, B = 1.2, 0.75
TOP = 10
SHARD_DOCS, SHARD_BYTES, BLOCK = 4096, 16 << 20, 8
#: Terms of the queries that are searched in one pass over the index and sent to every task, 16 bytes each.
PASS_TERMS = 4_000_000
#: Share of a score that rounding to single precision may cost a bound.
SLACK = 1e-5
#: ASCII letters in lower case, other ASCII characters but digits as spaces.
FOLD = bytes(ord(chr(c).lower()) if c > 127 or chr(c) in string.ascii_letters + string.digits else 32 for c in range(128)) + bytes(range(128, 256))
INDEX = "ids binary, lengths binary, terms binary, starts binary, docs binary, counts binary"


def term_counts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Postings of some texts, sorted by term: term, text, count; and the texts' lengths in words."""
    hashes, lengths = word_hashes([t.translate(FOLD) for t in texts])
    hashes, text = hashes.view(np.int64), np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    order = np.argsort(hashes, kind="stable")
    hashes, text = hashes[order], text[order]
    first = np.flatnonzero(np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])))[: len(hashes)])
    return hashes[first], text[first], np.diff(first, append=len(hashes)).astype(np.int32), lengths.astype(np.int32)


def build_index(docs: DataFrame, shard_docs: int = SHARD_DOCS) -> DataFrame:
    """One row per shard of ``docs`` (``doc_id, text``), ``shard_docs`` documents at most; a document lies in one shard."""

    def shard(held: list[tuple[int, bytes]]) -> pa.RecordBatch:
        terms, text, counts, lengths = term_counts([t for _, t in held])
        starts = np.flatnonzero(np.concatenate(([True], terms[1:] != terms[:-1]))[: len(terms)])
        parts = [np.array([i for i, _ in held], np.int64), lengths, terms[starts], np.append(starts, len(terms)).astype(np.int64), text, counts]
        return pa.RecordBatch.from_arrays([pa.array([p.tobytes()], pa.binary()) for p in parts], [c.split()[0] for c in INDEX.split(", ")])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for rows, texts in text_slices(batches, "text"):
            for row in zip(rows.column("doc_id").to_pylist(), texts):
                held.append(row)
                size += len(row[1])
                if len(held) == shard_docs or size >= SHARD_BYTES:
                    yield shard(held)
                    held, size = [], 0
        if held:
            yield shard(held)

    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(run, INDEX)


@dataclass
class Shard:
    """A shard's impacts: the part of BM25 that does not depend on the query."""

    ids: np.ndarray
    terms: np.ndarray
    starts: np.ndarray
    docs: np.ndarray
    impacts: np.ndarray
    peaks: np.ndarray  # every term's greatest impact
    row_of: np.ndarray  # a frequent term's row in `by_term` and column in `by_doc`, else -1
    by_doc: np.ndarray
    by_term: np.ndarray  # in single precision, for bounds
    block_peaks: np.ndarray

    @classmethod
    def load(cls, row: dict[str, bytes], mean_length: float) -> Shard:
        read = lambda name, kind: np.frombuffer(row[name], kind)
        ids, lengths, docs = read("ids", np.int64), read("lengths", np.int32), read("docs", np.int32)
        starts, counts = read("starts", np.int64), read("counts", np.int32)
        impacts = counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths[docs] / mean_length))
        peaks = np.maximum.reduceat(impacts, starts[:-1]) if len(impacts) else impacts
        frequent = np.flatnonzero(np.diff(starts) * 16 >= len(ids))
        row_of = np.full(len(starts) - 1, -1)
        row_of[frequent] = np.arange(len(frequent))
        exact = np.zeros((len(frequent), -(-len(ids) // BLOCK) * BLOCK))
        for i, t in enumerate(frequent):
            exact[i, docs[starts[t] : starts[t + 1]]] = impacts[starts[t] : starts[t + 1]]
        by_doc, by_term = np.ascontiguousarray(exact.T), exact.astype(np.float32)
        block_peaks = by_term.reshape(len(frequent), -1, BLOCK).max(axis=2, initial=0)
        return cls(ids, read("terms", np.int64), starts, docs, impacts, peaks, row_of, by_doc, by_term, block_peaks)

    def best(self, terms: np.ndarray, weights: np.ndarray, least: float, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the documents that reach ``least``, ``top`` of them and ties at most."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        held = self.terms[at] == terms
        at, weights = at[held], weights[held]
        peaks = weights * self.peaks[at]
        if peaks.sum() < least * (1 - SLACK):
            return np.zeros(0, np.int64), np.zeros(0)
        order = np.argsort(peaks)
        pivot = np.searchsorted(np.cumsum(peaks[order]), least * (1 - SLACK))
        before = np.zeros(len(at), bool)
        before[order[:pivot]] = True

        rows = self.row_of[at]
        rare, first = rows < 0, self.starts[at[rows < 0]]
        n = self.starts[at[rare] + 1] - first
        where = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        score = np.bincount(self.docs[where], self.impacts[where] * np.repeat(weights[rare], n), minlength=len(self.ids))
        before, rows, weights = before[~rare], rows[~rare], weights[~rare]
        single = weights.astype(np.float32)
        known = score + (single[~before] @ self.by_term[rows[~before]])[: len(score)]
        bound = known + np.repeat(single[before] @ self.block_peaks[rows[before]], BLOCK)[: len(score)]
        if len(score) > top:  # the k-th best sum so far is a floor as well
            least = max(least, np.partition(known, -top)[-top])
        open_ = np.flatnonzero((bound >= least * (1 - SLACK)) & (bound > 0))
        total = np.round(score[open_] + self.by_doc[open_][:, rows] @ weights, 9)
        if len(total) > top:
            kept = total >= np.partition(total, -top)[-top]
            open_, total = open_[kept], total[kept]
        order = np.lexsort((self.ids[open_], -total))[:top]
        return self.ids[open_[order]], total[order]


def search(index: DataFrame, queries: DataFrame, top: int = TOP, pass_terms: int = PASS_TERMS) -> DataFrame:
    """``query_id, doc_id, rank, score``: the ``top`` documents for every query (``query_id, text``).

    Ties go to the smaller ``doc_id``. Documents that share no term with a query are not
    returned, so a NULL or empty query has no rows. A document that the index holds twice
    takes two ranks. Queries are taken in blocks of about ``pass_terms`` terms, one after
    another; each is one pass over the index, and only one is in memory at a time.
    """
    spark = index.sparkSession
    ensure_checkpoint_dir(spark)
    index = index.checkpoint()

    def frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                columns = [np.frombuffer(row["terms"], np.int64), np.diff(np.frombuffer(row["starts"], np.int64))]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["term", "df"])

    def asked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, "text"):
            terms, text, counts, _ = term_counts(texts)
            yield pa.RecordBatch.from_arrays([rows.column("query_id").take(pa.array(text)), pa.array(terms), pa.array(counts)], ["query_id", "term", "count"])

    size = index.agg(F.sum(F.length("ids") / 8).alias("docs")).first()["docs"] or 0
    words = index.mapInArrow(_lengths, "words long").agg(F.sum("words")).first()[0] or 0
    wanted = queries.where("query_id is not null").select(F.col("query_id").cast("long"), "text").mapInArrow(asked, "query_id long, term long, count int")
    common = index.select("terms", "starts").mapInArrow(frequencies, "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))
    weight = F.col("count") * F.log(1 + (size - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weighed = wanted.join(common, "term").select("query_id", "term", weight.alias("weight"))
    packed = weighed.groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct("term", "weight"))).alias("t"))
    packed = packed.select("query_id", "t.term", "t.weight").checkpoint()
    blocks = max(1, -(-(packed.agg(F.sum(F.size("term"))).first()[0] or 0) // pass_terms))
    folder = f"{ensure_checkpoint_dir(spark)}/search-{uuid.uuid4().hex}"
    for block in range(blocks):
        part = packed.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block)
        _search_block(index, part, words / max(size, 1) or 1.0, top, f"{folder}/{block}")
    return spark.read.parquet(*(f"{folder}/{block}" for block in range(blocks)))


def _lengths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [int(np.frombuffer(x, np.int32).sum(dtype=np.int64)) for x in batch.column("lengths").to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.int64())], ["words"])


def _search_block(index: DataFrame, queries: DataFrame, mean_length: float, top: int, path: str) -> None:
    """One pass over the index with a bounded block of queries, which every task gets."""
    rows = queries.toArrow().combine_chunks()
    columns = {c: rows[c].combine_chunks() for c in ("query_id", "term", "weight")}
    starts = np.append(0, np.cumsum(columns["term"].value_lengths().to_numpy(zero_copy_only=False)))
    flat = [columns["query_id"].to_numpy(), starts, columns["term"].flatten().to_numpy(), columns["weight"].flatten().to_numpy()]
    asked = index.sparkSession.sparkContext.broadcast(flat)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, starts, terms, weights = asked.value
        seen = [(np.zeros(0, np.int64), np.zeros(0)) for _ in names]  # the best so far
        for batch in batches:
            for i in range(batch.num_rows):
                shard = Shard.load(batch.slice(i, 1).to_pylist()[0], mean_length)
                if not len(shard.terms):
                    continue
                for q, (a, b) in enumerate(zip(starts, starts[1:])):
                    best = seen[q]
                    found = shard.best(terms[a:b], weights[a:b], best[1][-1] if len(best[1]) == top else 0.0, top)
                    if len(found[0]):
                        ids, scores = map(np.concatenate, zip(best, found))
                        order = np.lexsort((ids, -scores))[:top]
                        seen[q] = ids[order], scores[order]
        if seen:
            out = [np.repeat(names, [len(ids) for ids, _ in seen]), *map(np.concatenate, zip(*seen))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in out], ["query_id", "doc_id", "score"])

    found = index.mapInArrow(run, "query_id long, doc_id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    found.withColumn("rank", place).where(F.col("rank") <= top).select("query_id", "doc_id", "rank", "score").write.parquet(path)
    asked.destroy()


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for each document whose id is divisible by 100, itself included."""
    docs = read_documents(spark, tables_dir)
    return search(build_index(docs), docs.where("doc_id % 100 = 0").select(F.col("doc_id").alias("query_id"), "text"))

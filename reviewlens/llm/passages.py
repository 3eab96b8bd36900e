"""Passages that repeat across documents, found by their windows of ``MIN_WORDS`` words.

A passage repeats exactly if each of its windows does. Every window is held under its
seed: of the runs of ``SEED_WORDS`` words inside it, the one with the least hash. The
choice depends on the window's words alone, so all copies of a window have the same
seed, and as neighbouring windows mostly share theirs, about twenty travel as one row.

Rows with one seed meet in one task. Where a seed occurs more than once, its windows
are sorted and equal ones compared. The one in the smallest document is the original;
the others repeat it. As an occurrence is a repeat only if an earlier one exists,
removing all repeats loses no passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlens.llm.batches import read_documents, text_slices

MIN_WORDS = 50
SEED_WORDS = 12
#: Words of a window beside its seed.
REACH = MIN_WORDS - SEED_WORDS
WINDOWS = "seed long, places int, windows array<long>, doc_id long, row long, start int"
ODD = 0x9E3779B97F4A7C15
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and how many words each text has."""
    joined = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    space = SPACE[joined]
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    ends = np.flatnonzero(space & np.concatenate(([False], ~space[:-1])))
    # Sums of byte * ODD^(position in the word) come from running sums over the whole buffer.
    powers = np.full(len(joined), ODD, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    inverse = np.uint64(pow(ODD, -1, 1 << 64))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((joined + np.uint64(1)) * powers)))
    back = np.full(len(joined), inverse, np.uint64)
    back[0] = 1
    np.multiply.accumulate(back, out=back)
    hashes = _mixed((sums[ends] - sums[starts]) * back[starts])
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0)


def _rolled(hashes: np.ndarray, steps: Iterable[int], width: int) -> np.ndarray:
    """One hash for the values at ``steps`` from each position; the last one reaches ``width`` values."""
    rolled = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for j in steps:
        rolled = rolled * np.uint64(ODD) + hashes[j : j + len(rolled)]
    return _mixed(rolled)


def least_seeds(seeds: np.ndarray) -> np.ndarray:
    """For each window, the position of its least seed, the first of equal ones."""
    low = np.uint64(0xFFFFFFFF)
    least = seeds & ~low | np.arange(len(seeds), dtype=np.uint64)
    span, width = 1, REACH + 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: span - width], least[width - span :])
    return (least & low).astype(np.int64)


def seeded_windows(docs: DataFrame) -> DataFrame:
    """The hashes of all windows of every text, one row for neighbouring windows with the same seed.

    ``start`` is the first window's first word, and ``places`` says at how many places
    the seed stands. ``row`` tells rows apart that share a ``doc_id``; exactly repeated
    rows are one.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, "text", max_bytes=2 << 20):
            hashes, counts = word_hashes(texts)
            if len(hashes) < MIN_WORDS:
                continue
            text_of = np.repeat(np.arange(len(texts)), counts)
            seeds = _rolled(hashes, range(SEED_WORDS), SEED_WORDS)
            # A few seeds, the last one overlapping, cover all words of a window.
            windows = _rolled(seeds, [*range(0, REACH, SEED_WORDS), REACH], REACH + 1)
            whole = np.flatnonzero(text_of[: 1 - MIN_WORDS] == text_of[MIN_WORDS - 1 :])
            if not len(whole):
                continue
            at, text = least_seeds(seeds)[whole], text_of[whole]
            moved = np.concatenate(([True], at[1:] != at[:-1]))
            first = np.flatnonzero(np.concatenate(([True], (seeds[at[1:]] != seeds[at[:-1]]) | (text[1:] != text[:-1]))))
            lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(whole)).astype(np.int32)), pa.array(windows[whole].view(np.int64)))
            places = np.add.reduceat(moved, first, dtype=np.int32)
            start = whole[first] - (np.cumsum(counts) - counts)[text[first]]
            taken = pa.array(text[first])
            columns = [pa.array(seeds[at[first]].view(np.int64)), pa.array(places), lists, rows.column("doc_id").take(taken), rows.column("row").take(taken), pa.array(start.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["seed", "places", "windows", "doc_id", "row", "start"])

    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("row")).mapInArrow(run, WINDOWS)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, row, start_word, end_word, first_doc_ids`` for each stretch that repeats earlier text.

    A stretch joins overlapping repeats of at least 50 words; ``first_doc_ids`` lists
    the documents that hold the originals. Words end at ASCII white space. NULL, empty
    and shorter texts have no passages. Exactly repeated rows count as one document.
    A passage that repeats within its own document is reported after its first place.
    """
    # All that follows up to the grouping by row is parted by seed, so windows are shuffled once.
    seeded = seeded_windows(docs).repartition("seed").withColumn("found", F.sum("places").over(Window.partitionBy("seed")))
    windows = seeded.where("found > 1").select("seed", "doc_id", "row", "start", F.posexplode("windows").alias("i", "window"))
    place = F.struct("doc_id", "row", (F.col("start") + F.col("i")).alias("start"))
    windows = windows.select("seed", "window", place.alias("p"))
    later = windows.withColumn("o", F.first("p").over(Window.partitionBy("seed", "window").orderBy("p"))).where("p.row <> o.row or p.start <> o.start")
    # Repeats that start within 50 words of each other leave no gap; one that overlaps its own original starts after it.
    own = (F.col("p.row") == F.col("o.row")) & (F.col("p.start") < F.col("o.start") + MIN_WORDS)
    start = F.when(own, F.col("o.start") + MIN_WORDS).otherwise(F.col("p.start"))
    block = F.when(own, -start).otherwise(F.floor(start / MIN_WORDS))
    spans = later.select("p.doc_id", "p.row", block.alias("block"), start.alias("start"), (F.col("p.start") + MIN_WORDS).alias("end"), F.col("o.doc_id").alias("first"))
    spans = spans.groupBy("row", "block").agg(F.first("doc_id").alias("doc_id"), F.min("start").alias("start"), F.max("end").alias("end"), F.collect_set("first").alias("firsts"))
    text = Window.partitionBy("row").orderBy("start")
    reached = F.max("end").over(text.rowsBetween(Window.unboundedPreceding, -1))
    cut = spans.withColumn("new", F.coalesce((F.col("start") > reached).cast("int"), F.lit(1)))
    cut = cut.withColumn("stretch", F.sum("new").over(text.rowsBetween(Window.unboundedPreceding, 0)))
    return cut.groupBy("row", "stretch").agg(
        F.first("doc_id").alias("doc_id"),
        F.min("start").alias("start_word"),
        F.max("end").alias("end_word"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("firsts")))).alias("first_doc_ids"),
    ).select("doc_id", "row", "start_word", "end_word", "first_doc_ids")


def without_words(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without the words of ``spans`` and the white space after them."""
    starts = [m.start() for m in re.finditer(rb"[^\x20\x09-\x0D]+", text)] + [len(text)]
    kept, at = [], 0
    for a, b in sorted(spans):
        kept.append(text[at : starts[a]])
        at = starts[b]
    return b"".join(kept) + text[at:]


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with every repeated passage cut from ``text``; its original stays.

    All columns are kept as they are. Rows of which nothing is left go.
    """
    spans = repeated_passages(docs).groupBy("row").agg(F.collect_list(F.struct("start_word", "end_word")).alias("spans"))
    held = docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64("doc_id", "text").alias("row")).join(spans, "row", "left")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, "text"):
            spans = [s and [(x["start_word"], x["end_word"]) for x in s] for s in rows.column("spans").to_pylist()]
            new = pa.array([without_words(t, s).decode() if s else None for t, s in zip(texts, spans)], pa.string())
            yield pa.RecordBatch.from_arrays([rows.column("doc"), new], ["doc", "left"])

    schema = StructType([held.schema["doc"]]).add("left", "string")
    done = held.select("doc", F.col("doc.text").alias("text"), "spans").mapInArrow(cut, schema).where(F.col("left").isNull() | F.col("left").rlike(r"[^\x20\x09-\x0D]"))
    return done.select(*[F.coalesce("left", "doc.text").alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, start_word, end_word, first_doc_ids`` of all passages that repeat across all documents."""
    return repeated_passages(read_documents(spark, tables_dir)).drop("row")

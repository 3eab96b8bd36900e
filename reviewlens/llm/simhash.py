"""Near-duplicate documents by SimHash.

A fingerprint has 64 bits; bit i is set if it is set in more than half of the
document's shingle hashes. Equal fingerprints form one class before any search,
so a large group of copies is one row there.

The search embeds a fingerprint as the bit counts of its 32 two-bit segments.
Flipping one bit changes one count by one, so the Manhattan distance of two
embeddings is a lower bound of their Hamming distance. Points at most d apart
differ in at most d coordinates. With the coordinates dealt into b blocks, the
grid cells of at least b - d blocks are therefore equal: joining on every choice
of b - d blocks finds all pairs, and the join verifies the bound and then the
exact distance.

The counts 0, 1, 2 are kept in unary (00, 01, 11), which makes the Manhattan
distance of two embeddings the number of bits in which they differ.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.context import ensure_checkpoint_dir
from reviewlens.llm.batches import read_documents, text_slices
from reviewlens.llm.components import smallest_reachable

SHINGLE_WORDS = 3
MAX_BITS = 2
#: More blocks make cells finer and rows more: 5 blocks give 10 rows of about 27 bits each.
BLOCKS = 5
SEED = 42
LOW_BITS = 0x5555555555555555


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text; A-Z are lower-cased, words end at ASCII white space."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: max(1, len(words) - shingle_words + 1)]
    ends = ends[min(shingle_words, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends.tolist())), "<u8", len(starts))
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fp`` (a long with the fingerprint's bits) for every row."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, "text"):
            fps = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(fps)], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fp long")


def _signed(x: int) -> Column:
    return F.lit(x - (1 << 64) if x >> 63 else x).cast("long")


def _embedding(fp: Column) -> Column:
    """The bit counts of the two-bit segments, in unary."""
    high, low = F.shiftrightunsigned(fp, 1).bitwiseAND(_signed(LOW_BITS)), fp.bitwiseAND(_signed(LOW_BITS))
    return F.shiftleft(high.bitwiseAND(low), 1).bitwiseOR(high.bitwiseOR(low))


def close_pairs(fps: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS) -> DataFrame:
    """``a, b``: nodes whose fingerprints differ in at most ``max_bits`` bits.

    ``fps`` has ``node`` and ``fp``, each fingerprint once.
    """
    if not 0 <= max_bits < blocks <= 32:
        raise ValueError("max_bits must be below blocks, and blocks at most 32")
    edges = [round(i * 32 / blocks) * 2 for i in range(blocks + 1)]
    masks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    kept = [sum(c) for c in combinations(masks, blocks - max_bits)]
    point = _embedding(F.col("fp"))
    cells = F.array(*[F.struct(F.lit(i).alias("grid"), point.bitwiseAND(_signed(m)).alias("cell")) for i, m in enumerate(kept)])
    placed = fps.select("node", "fp", F.explode(cells).alias("c")).select("node", "fp", "c.grid", "c.cell")
    x, y = placed.alias("x"), placed.alias("y")
    apart = lambda f: F.bit_count(f(F.col("x.fp")).bitwiseXOR(f(F.col("y.fp"))))
    return x.join(
        y,
        (F.col("x.grid") == F.col("y.grid"))
        & (F.col("x.cell") == F.col("y.cell"))
        & (F.col("x.node") < F.col("y.node"))
        & (apart(_embedding) <= max_bits)
        & (apart(lambda fp: fp) <= max_bits),
    ).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, blocks: int = BLOCKS
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most
    ``max_bits`` bits. A NULL or blank text has fingerprint zero and is linked like
    any other. A text shorter than a shingle is one shingle. Repeated rows share a
    component. Rows without a ``doc_id`` get a fingerprint, name no component and
    belong to none (NULL).
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = with_fingerprints(docs, shingle_words).checkpoint()
    classes = marked.where("doc_id is not null").groupBy("fp").agg(F.min("doc_id").alias("node")).checkpoint()
    # A document can stand for several fingerprints only if its id is repeated; its rows then form one node.
    nodes = classes.select("node").distinct()
    labels = smallest_reachable(nodes, close_pairs(classes, max_bits, blocks).union(_same_id(marked, classes)))
    found = classes.join(labels, "node").select("fp", "label")
    return marked.join(found, "fp", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("label")).alias("component_id"),
    )


def _same_id(marked: DataFrame, classes: DataFrame) -> DataFrame:
    """Links between the classes of rows that repeat a ``doc_id`` with another text."""
    repeated = marked.groupBy("doc_id").agg(F.min("fp").alias("lo"), F.max("fp").alias("hi")).where("lo < hi")
    rows = marked.join(repeated, "doc_id", "left_semi").join(classes, "fp").select("doc_id", F.col("node").alias("b"))
    return rows.join(rows.groupBy("doc_id").agg(F.min("b").alias("a")), "doc_id").select("a", "b")


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: each component's smallest ``doc_id`` stays.

    All columns are kept. Of rows that repeat that ``doc_id`` the one with the smallest
    hash stays. Rows without a ``doc_id`` cannot be told apart and all stay.
    """
    first = near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    # Ranked where the join has put them, so that texts are shuffled once.
    order = Window.partitionBy("doc_id").orderBy("_hash")
    named = docs.join(first, "doc_id", "left_semi").withColumn("_hash", F.xxhash64(*docs.columns))
    one = named.withColumn("_hash", F.row_number().over(order)).where("_hash = 1")
    return one.select(docs.columns).union(docs.where("doc_id is null"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_documents(spark, tables_dir))

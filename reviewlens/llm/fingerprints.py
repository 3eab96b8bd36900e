"""Document fingerprints that add up: a homomorphic multiset hash of paragraphs.

A text is a multiset of paragraphs, cut further at the ends of clauses so that a
small edit changes a small part. Each part is hashed to a wide vector of bits, and
the fingerprint is the sum of these vectors, with the number of parts. It is written
modulo 2^16 but compared in full, so that texts of any length can be told apart.
The order of parts does not matter, and a part is inserted or deleted by adding or
subtracting its vector. Because the bits are random, the distance of two
fingerprints tells how many parts the texts do not share.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.batches import read_documents, text_slices

LANES = 128
PART_END = re.compile(rb"\n|(?<=[.,;:!?|]) ")
#: Documents that are neighbours by id and go to one task, about.
BUCKET_ROWS = 2000
LAST = (1 << 63) - 1


def multiset_hash(text: bytes) -> np.ndarray:
    """Part count and lane sums of a text."""
    parts = PART_END.split(text)
    digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, parts)), np.uint8).reshape(-1, LANES // 8)
    sums = np.unpackbits(digests, axis=1).sum(axis=0, dtype=np.uint64)
    return np.concatenate((np.array([len(parts)], np.uint64), sums))


def insert(fingerprint: np.ndarray, text: bytes) -> np.ndarray:
    """The fingerprint after the paragraphs of ``text`` are added."""
    return fingerprint + multiset_hash(text)


def delete(fingerprint: np.ndarray, text: bytes) -> np.ndarray:
    """The fingerprint after the paragraphs of ``text`` are taken away."""
    return fingerprint - multiset_hash(text)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """About the share of parts that two texts have in common, 0 to 1; 1 for equal fingerprints."""
    x, y = (2.0 * f[1:] - f[:1] for f in (a, b))
    return float(np.clip(1 - ((x - y) ** 2).sum() / max(1.0, (x**2).sum() + (y**2).sum()), 0, 1))


def as_text(fingerprint: np.ndarray) -> str:
    """Part count and lane sums modulo 2^16, as hexadecimal digits."""
    return fingerprint.astype(">u2").tobytes().hex()


def with_next(docs: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Deal ``doc_id, text`` into sorted buckets of neighbouring ids: ``bucket, guest, doc_id, text``.

    A bucket's rows follow each other in order of ``doc_id`` (NULL last), then text. After
    them comes, as a guest, the first row of the next bucket; after the last bucket, the
    very first row. Texts are shuffled once. The driver sees one id for each bucket.
    """
    ids = docs.select(F.coalesce("doc_id", F.lit(LAST)).alias("id"))
    n = max(1, -(-ids.count() // bucket_rows))
    cuts = ids.agg(F.percentile_approx("id", [i / n for i in range(1, n)] or [0.5], 10 * n + 1000)).first()[0] or []
    bounds = np.unique(np.array(cuts if n > 1 else [], np.int64))

    @F.pandas_udf("long")
    def bucket_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy(), "right"))

    heads = ids.groupBy(bucket_of("id").alias("bucket")).agg(F.min("id").alias("id")).orderBy("bucket").collect()
    first = np.array([r.id for r in heads], np.int64)

    @F.pandas_udf("array<long>")
    def places(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(first, ids.to_numpy(), "right") - 1
        return pd.Series([[2 * b, 2 * ((b - 1) % len(first)) + 1] if first[b] == i else [2 * b] for b, i in zip(own.tolist(), ids.tolist())])

    placed = docs.select("doc_id", "text", F.explode(places(F.coalesce("doc_id", F.lit(LAST)))).alias("place"))
    placed = placed.select(F.shiftright("place", 1).alias("bucket"), (F.col("place") % 2).alias("guest"), "doc_id", "text")
    return placed.repartition("bucket").sortWithinPartitions("bucket", "guest", F.col("doc_id").asc_nulls_last(), "text")


def _compared(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    held = None
    for batch, texts in text_slices(rows, "text"):
        out = []
        for bucket, guest, doc_id, raw in zip(*(batch.column(c).to_pylist() for c in ("bucket", "guest", "doc_id")), texts):
            text, own = raw.decode(), multiset_hash(raw)
            if held and held[0] == bucket and not held[1]:
                _, _, last_id, last_text, last = held
                cut = len(last_text) // 4
                edited = (last_text[: len(last_text) - cut] + text[:cut]).encode()
                changed = multiset_hash(edited)
                out.append((last_id, len(last_text), hashlib.sha256(edited).hexdigest(), as_text(last), as_text(changed), likeness(last, changed), likeness(last, own)))
            held = (bucket, guest, doc_id, text, own)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)


def edited_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and its edited text, whose last quarter comes from the next document.

    A NULL text is empty. Rows that repeat a ``doc_id`` follow each other by text; rows
    without one come last. A single document is its own next one.
    """
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_next(docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))).mapInArrow(_compared, schema)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return edited_likeness(read_documents(spark, tables_dir))

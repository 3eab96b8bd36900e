"""Helpers for operators that work on whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

#: Bytes of text that an operator takes at once; a longer text is taken alone.
SLICE_BYTES = 4 << 20


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def text_slices(
    batches: Iterable[pa.RecordBatch], text: str, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut batches so that a slice holds about ``max_bytes`` of text, at least one row.

    Yields the slice and its texts as UTF-8 bytes; a NULL text is empty. Memory
    thus follows the longest text, not the number of rows in a batch. Memory that Arrow
    holds in reserve goes back at the end, as the worker may idle beside those of later jobs.
    """
    for batch in batches:
        column = batch.column(text).cast(pa.binary())
        start, held = 0, 0
        cuts = []
        for i, size in enumerate(pc.fill_null(pc.binary_length(column), 0).to_pylist()):
            if i > start and held + size > max_bytes:
                cuts.append(start := i)
                held = 0
            held += size
        for start, end in pairwise([0, *cuts, batch.num_rows]):
            if start < end:
                yield batch.slice(start, end - start), [t or b"" for t in column.slice(start, end - start).to_pylist()]
    pa.default_memory_pool().release_unused()

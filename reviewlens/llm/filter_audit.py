"""How text filters interact: what each removes in every order in which they may run.

Each filter has a stored table with the ids of the rows that fail it. Whatever stands
before a filter matters only as a set, so ``n`` filters have ``2 ** (n - 1)`` different
prefixes each, not one for every order. For each of them, a left-anti join of the
filter's ids with those that the prefix has removed gives its removals, and a left-semi
join gives the rows that it would only have removed again. Both join on prefix and row,
so that no key is hot, and only rows that fail some filter take part. Rows that fail the
same filters share their fate in every order, so one of them stands for all in the joins,
which thus do not grow with the number of rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlens.context import ensure_checkpoint_dir
from reviewlens.llm.batches import read_documents, text_slices

#: The filters that judge a text by itself, and one that compares it with all others.
TEXT_FILTERS, REPEAT_FILTER = "ABCD", "E"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
MARKS = b"#$%&*|"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def failed_filters(text: bytes) -> str:
    """Letters of the text filters that a UTF-8 text fails.

    A: too few words. B: too few of them distinct. C: too many capitals A to Z among its
    characters. D: a mark that prose rarely has. Words end at ASCII white space.
    """
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    fails = {
        "A": len(words) < MIN_WORDS,
        "B": 100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
        "C": 100 * capitals > MAX_CAPITALS_PERCENT * len(text.translate(None, CONTINUATION_BYTES)),
        "D": len(text.translate(None, MARKS)) < len(text),
    }
    return "".join(name for name, failed in fails.items() if failed)


def judged(docs: DataFrame) -> DataFrame:
    """``doc_id, part, text_key, fails`` for every row: its source, a digest of its text in 32 bytes, failed text filters."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("text_key"), text.alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(map(failed_filters, texts), pa.string())], [*batch.schema.names[:-1], "fails"])

    return rows.mapInArrow(run, StructType(rows.schema.fields[:-1]).add("fails", "string"))


def failing_ids(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """``filter, row, part, good, toxic``, read back from one stored table for each filter.

    A row fails the repeat filter if a smaller ``doc_id`` has the same text; a NULL
    ``doc_id`` is smaller than any other.
    """
    first = rows.groupBy("text_key").agg(F.min(F.struct("doc_id")).alias("first"), F.count("*").alias("n")).where("n > 1")
    repeats = rows.join(first.select("text_key", "first"), "text_key").where(F.struct("doc_id") > F.col("first"))
    alone = rows.where("fails <> ''").select("doc_id", "text_key", "part", F.explode(F.split("fails", "")).alias("filter"))
    failing = alone.unionByName(repeats.select("doc_id", "text_key", "part", F.lit(REPEAT_FILTER).alias("filter")))
    # Rows with one id and text fail alike, so they may share a key; NULL would never join.
    row = F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.hex("text_key")).alias("row")
    marked = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    folder = f"{ensure_checkpoint_dir(rows.sparkSession)}/failing-{uuid.uuid4().hex}"
    labelled = failing.join(marked, "doc_id", "left").na.fill(False, ["good", "toxic"])
    labelled.select(row, "part", "good", "toxic", "filter").write.partitionBy("filter").parquet(folder)
    return rows.sparkSession.read.schema("row string, part string, good boolean, toxic boolean, filter string").parquet(folder)


def one_for_all(failing: DataFrame) -> DataFrame:
    """``row, part, good, toxic, fails, n``: one row for all ``n`` of a part, with equal labels, that fail the same filters.

    ``failing`` has a row (``row, part, good, toxic, bit``) for each filter that a row
    fails; ``fails`` has the bits of all of them.
    """
    labelled = ["part", "good", "toxic"]
    rows = failing.groupBy("row", *labelled).agg(F.bit_or("bit").alias("fails"), F.count("*").alias("entries"))
    # Exactly repeated rows share a key, and each has an entry for every filter that it fails.
    copies = F.expr("entries div bit_count(fails)")
    return rows.groupBy(*labelled, "fails").agg(F.min("row").alias("row"), F.sum(copies).alias("n"))


def interactions(failing: DataFrame, sizes: DataFrame, filters: str) -> DataFrame:
    """What every filter does at every step of every order, for each part.

    ``failing`` has a row (``filter, row, part, good, toxic``) for each filter that a row
    fails; ``sizes`` has the rows of each part (``part, n``). Returns ``part,
    filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
    shapley``, with zeros where nothing happens. An empty table has no parts and no rows.
    """
    bit = {name: 1 << i for i, name in enumerate(filters)}
    each = lambda values: F.explode(F.array(*map(F.lit, values)))
    of = lambda name: F.element_at(F.create_map(*[F.lit(v) for pair in bit.items() for v in pair]), name)
    # A few rows, stored because both joins read them twice.
    few = one_for_all(failing.withColumn("bit", of(F.col("filter")))).checkpoint()
    listed = few.withColumn("filter", each(filters)).withColumn("bit", of(F.col("filter")))
    tried = listed.where(F.col("bit").bitwiseAND(F.col("fails")) != 0).withColumn("prefix", each(range(1 << len(filters))))
    stands_in = F.col("bit").bitwiseAND(F.col("prefix")) != 0
    attempts, gone = tried.where(~stands_in), tried.where(stands_in).select("prefix", "row")
    step = ["part", "filter", "prefix"]
    removed = attempts.join(gone, ["prefix", "row"], "left_anti").groupBy(*step).agg(
        F.sum("n").alias("removed"),
        F.sum(F.when(F.col("good"), F.col("n"))).alias("good_lost"),
        F.sum(F.when(F.col("toxic"), F.col("n"))).alias("toxic_lost"),
    )
    redundant = attempts.join(gone, ["prefix", "row"], "left_semi").groupBy(*step).agg(F.sum("n").alias("redundant"))

    orders = each("".join(p) for p in permutations(filters)).alias("filter_order")
    steps = sizes.select("part", "n", orders).select("*", F.posexplode(F.split("filter_order", "")).alias("step", "filter"))
    before = Window.partitionBy("part", "filter_order").orderBy("step")
    steps = steps.withColumn("prefix", F.coalesce(F.sum(of(F.col("filter"))).over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("int"))
    counts = steps.join(removed, step, "left").join(redundant, step, "left").na.fill(0, ["removed", "redundant", "good_lost", "toxic_lost"])
    own = Window.partitionBy("part", "filter")
    return counts.select(
        "part",
        "filter_order",
        (F.col("step") + 1).cast("int").alias("step"),
        (F.col("n") - F.sum("removed").over(before)).alias("kept"),
        "removed",
        "redundant",
        # After all other filters, only what fails nothing else is left to remove.
        F.max(F.when(F.col("step") == len(filters) - 1, F.col("removed"))).over(own).alias("unique_fails"),
        "good_lost",
        "toxic_lost",
        F.sum("removed").over(own).alias("shapley"),
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The interactions of all five filters on ``docs`` (``doc_id, text, source``), by source.

    ``labels`` tells which documents are good (``quality`` 1) or ``toxic``. A NULL text
    or source is an empty one. Exactly repeated rows count each for itself; with equal
    ids, neither repeats the other.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = judged(docs).checkpoint()
    sizes = rows.groupBy("part").agg(F.count("*").alias("n"))
    return interactions(failing_ids(rows, labels), sizes, TEXT_FILTERS + REPEAT_FILTER)


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of all documents, with their labels."""
    return audit_filters(read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet"))

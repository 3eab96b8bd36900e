"""Mixing sources to target weights by systematic sampling, in DataFrame operations alone.

Every source gets a target number of words. Within a source each document has the
same expected number of copies, target over size. Going through the documents in
order of length, the expected copies are summed up from one random offset, and a
document is taken once for every whole number that its own share crosses. A source
therefore takes words of all lengths in proportion and ends close to its target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.context import ensure_checkpoint_dir
from reviewlens.llm.batches import read_documents
from reviewlens.llm.ranking import BUCKET_ROWS
from reviewlens.operators.positions import uniform_hash, with_position

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
SEED = 42


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MAX_COPIES) -> DataFrame:
    """Add ``target`` to one row per source (``src, no_src, source_size``).

    Sources by code point, NULL last, weigh ``weights`` in turn and share the sum of
    all sizes. None gets over ``most`` times its size; the excess is shared again by
    weight among the others until none is above. Only four numbers of each round
    reach the driver.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("_place") % len(weights) + 1).cast("int"))
    placed = with_position(sizes, [F.col("no_src"), F.col("src")], "_place").withColumn("_weight", weight).checkpoint()
    top, level, full = F.col("source_size") * most, 0.0, None
    while True:
        above = top <= F.lit(level) * F.col("_weight")
        got = placed.agg(
            F.sum("source_size").alias("all"),
            F.sum(F.when(above, top)).alias("held"),
            F.sum(F.when(~above, F.col("_weight"))).alias("open"),
            F.count(F.when(above, 1)).alias("full"),
        ).first()
        if not got["open"] or got["full"] == full:
            break
        full, level = got["full"], (got["all"] - (got["held"] or 0)) / got["open"]
    return placed.withColumn("target", F.least(F.lit(level) * F.col("_weight"), top).cast("double")).drop("_place", "_weight")


def mix_sources(docs: DataFrame, seed: int = SEED, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """All rows and columns of ``docs`` (``doc_id, text, source``) with ``size, source_size, target, copies``.

    ``copies`` says how often the mix takes the row, 0 to 3 times. A NULL text has size
    0; a NULL source is a source of its own. Rows without a ``doc_id`` and repeated rows
    count each for itself. The same rows give the same mix.

    A source is dealt by length class and by a hash into buckets, so a hot source is
    spread over many tasks; the buckets' row counts give where each one begins.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    kept = [F.col(c).alias(f"in_{i}") for i, c in enumerate(docs.columns)]
    buckets = max(1, -(-docs.count() // bucket_rows))
    rows = docs.select(
        *kept,
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.coalesce("source", F.lit("")).alias("src"),
        F.col("source").isNull().alias("no_src"),
        F.xxhash64("doc_id", "text").alias("tie"),
    )
    rows = rows.withColumn("class", F.floor(F.log2(F.col("size") + 1) * 4)).withColumn("part", F.pmod("tie", F.lit(buckets)))
    place = ["src", "no_src", "class", "part"]
    held = rows.groupBy(*place).agg(F.count("*").alias("n"), F.sum("size").alias("words")).checkpoint()
    targets = source_targets(held.groupBy("src", "no_src").agg(F.sum("words").alias("source_size")))
    before = Window.partitionBy("src", "no_src").orderBy("class", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = held.withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n", "words").join(targets, ["src", "no_src"])
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    rank = F.col("first") + F.row_number().over(Window.partitionBy(*place).orderBy("size", "tie"))
    offset = uniform_hash(seed, "mix", ["src", "no_src"])
    reached = lambda i: F.floor(F.col("offset") + F.col("rate") * i)
    return (
        rows.join(starts, place)
        .select(*[f"in_{i}" for i in range(len(kept))], "size", "source_size", "target", rate.alias("rate"), offset.alias("offset"), rank.alias("rank"))
        .withColumn("copies", reached(F.col("rank")) - reached(F.col("rank") - 1))
        .select(*[F.col(f"in_{i}").alias(c) for i, c in enumerate(docs.columns)], "size", "source_size", "target", "copies")
    )


def take_mix(docs: DataFrame) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix takes it."""
    mixed = mix_sources(docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text", "source"))
    return mixed.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every document."""
    mixed = mix_sources(read_documents(spark, tables_dir).select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))

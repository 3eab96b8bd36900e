"""A Merkle manifest of a dataset: one root for all rows, and a proof for each.

The leaves of a part, in order, are the lowest level of its tree. Every ``FANOUT``
neighbouring nodes become one, the SHA-256 of their digests in hexadecimal, until one
is left. The parts' roots are the leaves of a tree of the same kind, whose root stands
for the dataset.

Leaves are dealt into blocks of some thousand neighbours. A block builds
its own small tree alone. Then the blocks exchange roots like a butterfly: in each
round, groups of up to ``FANOUT`` blocks, one from each of the subtrees that are about
to meet, swap the roots of these subtrees. Each member hashes the common parent by
itself, so after the last round every block has the upper part of its proofs, and
nothing has to travel down from the top.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from reviewlens.context import ensure_checkpoint_dir
from reviewlens.llm.batches import read_documents

FANOUT = 8
BLOCK_LEVELS = 4
#: Digests left and right of the node on its way up, one entry for each level.
PROOF_TYPE = ArrayType(StructType().add("left", "string").add("right", "string"))


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value as its number of UTF-8 bytes, a colon and the value, or ``-`` if it is NULL."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(node: Column, proof: Column) -> Column:
    """The root that follows from a node's digest and its proof."""
    return F.aggregate(proof, node, lambda digest, level: F.sha2(F.concat(level["left"], digest, level["right"]), 256))


def numbered(leaves: DataFrame) -> DataFrame:
    """Add ``at``, a leaf's place within its part, and ``size``, the number of leaves there.

    Rows are sorted across all tasks; each task counts its rows of every part, so a part
    of any size needs no task of its own. Equal rows are interchangeable.
    """
    ensure_checkpoint_dir(leaves.sparkSession)
    ordered = leaves.orderBy("part", "key", "leaf").select("*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("row")).checkpoint()
    held = ordered.groupBy("part", "task").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    part = Window.partitionBy("part")
    before = F.sum("n").over(part.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    starts = held.select("part", "task", "first", F.coalesce(before, F.lit(0)).alias("start"), F.sum("n").over(part).alias("size"))
    placed = ordered.join(starts, ["part", "task"])
    return placed.select(*leaves.columns, (F.col("start") + F.col("row") - F.col("first")).alias("at"), "size")


def block_proofs(leaves: list[str], levels: int) -> tuple[str, list[list[dict[str, str]]]]:
    """Root of a block after at most ``levels`` levels, and every leaf's proof up to it."""
    proofs: list[list[dict[str, str]]] = [[] for _ in leaves]
    nodes, width = leaves, 1
    for _ in range(levels):
        above = []
        for i in range(0, len(nodes), FANOUT):
            run = "".join(nodes[i : i + FANOUT])
            above.append(sha256(run.encode()).hexdigest())
            for j in range(len(run) // 64):
                level = {"left": run[: 64 * j], "right": run[64 * (j + 1) :]}
                for leaf in range((i + j) * width, min((i + j + 1) * width, len(leaves))):
                    proofs[leaf].append(level)
        nodes, width = above, width * FANOUT
    return nodes[0], proofs


def levels_above(size: int) -> int:
    """Levels of a tree above its ``size`` leaves; a single leaf is its own root."""
    levels = 0
    while size > 1:
        size, levels = -(-size // FANOUT), levels + 1
    return levels


def exchange(blocks: DataFrame) -> DataFrame:
    """``part, block, root, upper``: each part's root, and every block's proof from its own root up to that.

    ``blocks`` has ``part, block, blocks, digest``: its place among the ``blocks`` of the part.
    """
    most = blocks.agg(F.max("blocks")).first()[0] or 0
    held = blocks.withColumn("upper", F.array().cast(PROOF_TYPE))
    for round_ in range(levels_above(most)):
        # A subtree has `width` slots, one for each of its blocks. Blocks in equal slots of neighbouring subtrees meet.
        width = FANOUT**round_
        slot, subtree = F.col("block") % width, F.floor(F.col("block") / width)
        # The last subtree of a part may have fewer blocks than slots; they stand in for the missing ones in turn.
        present = F.least(F.lit(width), F.col("blocks") - subtree * width)
        meets = held.withColumns({"own": slot, "child": subtree % FANOUT, "parent": F.floor(subtree / FANOUT), "slot": F.explode(F.sequence(slot, F.lit(width - 1), present))})
        group = Window.partitionBy("part", "parent", "slot")
        meets = meets.withColumn("met", F.array_sort(F.collect_list(F.struct("child", "digest")).over(group))).where("slot = own")
        digests = lambda keep: F.array_join(F.transform(F.filter("met", keep), lambda x: x["digest"]), "")
        level = F.struct(digests(lambda x: x["child"] < F.col("child")).alias("left"), digests(lambda x: x["child"] > F.col("child")).alias("right"))
        rising = F.col("blocks") > width
        held = meets.select(
            "part", "block", "blocks",
            F.when(rising, F.sha2(digests(lambda x: F.lit(True)), 256)).otherwise(F.col("digest")).alias("digest"),
            F.when(rising, F.array_append("upper", level)).otherwise(F.col("upper")).alias("upper"),
        )
    return held.select("part", "block", F.col("digest").alias("root"), "upper")


def place(leaves: DataFrame, block_levels: int) -> DataFrame:
    """``part, block, at, size, leaf, given``: every row of ``leaves`` in its block; ``given`` holds all its columns."""
    # NULL keys never join, so a part travels under a name that is never NULL and sorts the same.
    part = F.coalesce(F.concat(F.lit("="), "part"), F.lit(""))
    placed = numbered(leaves.select(part.alias("part"), "key", "leaf", F.struct(*leaves.columns).alias("given")))
    return placed.select("part", F.floor(F.col("at") / FANOUT**block_levels).alias("block"), "at", "size", "leaf", "given").checkpoint()


def block_roots(placed: DataFrame, block_levels: int) -> DataFrame:
    """One row per block, as :func:`exchange` takes them."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("at")
        size = rows["size"][0].as_py()
        root, _ = block_proofs(rows["leaf"].to_pylist(), min(block_levels, levels_above(size)))
        return pa.table({"part": rows["part"][:1], "block": rows["block"][:1], "blocks": [-(-size // FANOUT**block_levels)], "digest": [root]})

    blocks = placed.select("part", "block", "at", "size", "leaf").groupBy("part", "block")
    return blocks.applyInArrow(run, "part string, block long, blocks long, digest string").checkpoint()


def complete(placed: DataFrame, upper: DataFrame, block_levels: int) -> DataFrame:
    """The rows of ``placed`` as given, with ``subroot`` and ``root`` of their block and their whole ``proof``."""

    def run(rows: pa.Table, above: pa.Table) -> pa.Table:
        rows, rest = rows.sort_by("at"), above["upper"][0].as_py()
        _, lower = block_proofs(rows["leaf"].to_pylist(), min(block_levels, levels_above(rows["size"][0].as_py())))
        proofs = pa.array([levels + rest for levels in lower], pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())])))
        return pa.table({"given": rows["given"], **{c: pa.repeat(above[c][0], len(rows)) for c in ("subroot", "root")}, "proof": proofs})

    schema = StructType([placed.schema["given"]]).add("subroot", "string").add("root", "string").add("proof", PROOF_TYPE)
    return placed.groupBy("part", "block").cogroup(upper.groupBy("part", "block")).applyInArrow(run, schema).select("given.*", "subroot", "root", "proof")


def manifest(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to ``leaves`` (``part, key, leaf`` and other columns).

    ``subroot`` is the root of the leaf's part, ``root`` that of the dataset, and
    ``proof`` leads from the leaf to ``root``, so that :func:`fold` of any leaf and its
    proof gives ``root``. Leaves ascend by ``key``, then by digest, and parts by their
    UTF-8 bytes; NULL comes first in both. Repeated rows are leaves of their own. Columns
    of ``leaves`` with the names of the new ones are replaced. An empty table gives no rows.
    Blocks have ``FANOUT ** block_levels`` leaves; their size does not change the result.
    """
    placed = place(leaves.drop("subroot", "root", "proof"), block_levels)
    upper = exchange(block_roots(placed, block_levels)).checkpoint()
    parts = place(upper.where("block = 0").select(F.lit("").alias("part"), F.col("part").alias("key"), F.col("root").alias("leaf")), block_levels)
    tops = exchange(block_roots(parts, block_levels)).withColumn("subroot", F.col("root"))
    tops = complete(parts, tops, block_levels).select(F.col("key").alias("part"), F.col("root").alias("top"), "proof")
    joined = upper.join(tops, "part").select("part", "block", F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("upper", "proof").alias("upper"))
    return complete(placed, joined, block_levels)


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's digests and proof in a manifest by language, and a check of possibly altered copies.

    In the copies, every document whose id has a CRC-32 divisible by 3 has its letters A
    to Z in lower case. ``verified`` tells whether a copy still leads to the root.
    """
    docs = read_documents(spark, tables_dir)
    digest = lambda text: row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaves = docs.select("doc_id", F.col("lang").alias("part"), F.col("doc_id").alias("key"), digest(F.col("text")).alias("leaf"), F.when(altered, digest(lowered)).alias("altered"))
    found = manifest(leaves)
    siblings = F.array_join(F.transform("proof", lambda x: F.concat(x["left"], x["right"])), "")
    folded = fold(F.coalesce("altered", "leaf"), F.col("proof"))
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))

"""The Merkle manifest against a tree built by hand on small made-up rows."""

from __future__ import annotations

from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from reviewlens.llm import manifest


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """Root of a tree with eight children a node, and the siblings on each leaf's way up."""
    if len(leaves) == 1:
        return leaves[0], [[]]
    runs = [leaves[i : i + 8] for i in range(0, len(leaves), 8)]
    root, above = tree([digest(*run) for run in runs])
    return root, [[*run[:j], *run[j + 1 :], *above[i]] for i, run in enumerate(runs) for j in range(len(run))]


@pytest.mark.parametrize("block_levels", [0, 1, 4])
def test_roots_and_proofs_equal_a_tree_built_by_hand(spark, block_levels):
    sizes = {None: 1, "": 8, "a": 9, "Z": 75, "é": 530}
    rows = [(part, i, digest(str(part), str(i))) for part, n in sizes.items() for i in range(n)]
    leaves = spark.createDataFrame([(*r, "x") for r in rows], "part string, key long, leaf string, root string").repartition(5)
    found = manifest.manifest(leaves, block_levels)
    assert found.columns == ["part", "key", "leaf", "subroot", "root", "proof"]
    found = found.withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof")))
    found = {(r.part, r.key): r for r in found.collect()}
    assert len(found) == len(rows)
    parts = sorted(sizes, key=lambda p: (p is not None, (p or "").encode()))
    trees = {p: tree([leaf for part, _, leaf in rows if part == p]) for p in parts}
    root, above = tree([trees[p][0] for p in parts])
    for p, rest in zip(parts, above):
        for i, siblings in enumerate(trees[p][1]):
            r = found[p, i]
            assert (r.subroot, r.root, r.folded) == (trees[p][0], root, root)
            assert "".join(x.left + x.right for x in r.proof) == "".join(siblings + rest)


def test_row_digests_tell_null_from_empty(spark):
    rows = spark.createDataFrame([(1, None, "é"), (1, "", "é"), (None, "-", None)], "a long, b string, c string")
    found = [r[0] for r in rows.select(manifest.row_digest(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert found == [digest("1:1-2:é"), digest("1:10:2:é"), digest("-1:--")]


def test_repeated_rows_rows_without_id_and_empty_tables(spark):
    leaves = spark.createDataFrame([("a", None, digest("x")), ("a", None, digest("x")), ("a", 1, digest("y"))], "part string, key long, leaf string")
    found = manifest.manifest(leaves).collect()
    assert len(found) == 3 and {r.root for r in found} == {digest(digest("x"), digest("x"), digest("y"))}
    assert manifest.manifest(leaves.limit(0)).count() == 0


def test_only_altered_documents_fail_the_check(spark, scratch_dir):
    rows = [(i, "Some Text" if i % 2 else "no capitals", "en", "web", 9) for i in range(60)] + [(60, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    found = manifest.document_manifest(spark, scratch_dir).collect()
    altered = {i for i, text, *_ in rows if crc32(str(i).encode()) % 3 == 0 and text == "Some Text"}
    assert len(found) == 61 and {r.doc_id for r in found if not r.verified} == altered

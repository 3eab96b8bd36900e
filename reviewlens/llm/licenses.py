"""Licence scan: canonical digests of texts, looked up among known licences.

A text is made canonical line by line: lower case, no copyright lines, equivalent
spellings as one, and only letters and digits, parted by single spaces. Its digest
is joined to those of known licence texts. Single lines are looked up likewise among
known notices, such as "Released under the MIT License.". DataFrame operations alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.batches import read_documents
from reviewlens.llm.license_texts import LICENSES, NOTICES

COPYRIGHT_LINE = r"^\W*(copyright\W+(\(c\)|©|\d{4}|by\b|<)|\(c\)\W*\d{4}|©|all rights reserved\W*$).*$"
#: Spellings that licence texts use for the same word, after canonical spacing.
SPELLINGS = {
    " licence": " license",
    " sub license": " sublicense",
    " non infringement": " noninfringement",
    " organisation": " organization",
    " authorisation": " authorization",
    " favour": " favor",
    " whilst ": " while ",
    " acknowledgement": " acknowledgment",
    " copyright owner": " copyright holder",
    " https ": " http ",
}


def canonical_line(line: Column) -> Column:
    """A line without case, punctuation, spelling variants and copyright notes; empty if nothing is left."""
    spaced = F.regexp_replace(F.regexp_replace(F.lower(line), COPYRIGHT_LINE, ""), "[^a-z0-9]+", " ")
    return F.trim(reduce(lambda text, pair: F.replace(text, *map(F.lit, pair)), SPELLINGS.items(), F.concat(F.lit(" "), spaced, F.lit(" "))))


def _lines(texts: DataFrame, key: str, text: str) -> DataFrame:
    lines = F.filter(F.transform(F.split(text, "\n"), canonical_line), lambda line: line != "")
    return texts.select(key, lines.alias("lines"))


def _digest(text: Column) -> Column:
    return F.sha2(text, 256)


def known_digests(spark: SparkSession, texts: dict[str, str]) -> DataFrame:
    """``digest, license``: one row per known text; as small as the given list."""
    rows = spark.createDataFrame(list(texts.items()), "text string, license string")
    joined = F.regexp_replace(F.array_join("lines", " "), " +", " ")
    return _lines(rows, "license", "text").select(_digest(joined).alias("digest"), "license").dropDuplicates(["digest"])


def scan_licenses(docs: DataFrame, licenses: dict[str, str] = LICENSES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """``doc_id, license, notices`` for every row of ``docs`` (``doc_id, text``).

    ``license`` is the licence whose text the whole document is, else NULL; ``notices``
    lists the licences named by its lines, in order and once each. NULL and empty texts
    match nothing. Repeated rows, and rows without a ``doc_id``, are scanned each for itself.
    """
    spark = docs.sparkSession
    whole = known_digests(spark, licenses)
    # The notices are a short fixed list, so each document's lines are looked up in place.
    named = F.create_map(*[F.lit(v) for r in known_digests(spark, notices).collect() for v in (r.digest, r.license)])
    found = F.array_distinct(F.filter(F.transform("lines", lambda line: F.try_element_at(named, _digest(line))), lambda name: name.isNotNull()))
    digests = _lines(docs, "doc_id", "text").select(
        "doc_id", _digest(F.array_join("lines", " ")).alias("digest"), F.coalesce(found, F.array().cast("array<string>")).alias("notices")
    )
    return digests.join(F.broadcast(whole), "digest", "left").select("doc_id", "license", "notices")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence texts and notices among all documents."""
    return scan_licenses(read_documents(spark, tables_dir))

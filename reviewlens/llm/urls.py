"""URL filter: rules for hosts and paths, and gradient-boosted trees for all other URLs.

The trees see lexical features only: lengths, path depth, digit ratio, entropy,
parameter counts, and how often labelled URLs with the same host suffix are unwanted.
The caller says which URLs are labelled, and how. By default every URL is, by whether
its host holds a word that names unwanted sites; better labels give better trees.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled URLs used for fitting, about.
SAMPLE_ROWS = 20_000
TREES, DEPTH, SEED = 20, 4, 42
#: Labelled URLs that the overall share of blocked ones counts as, beside a suffix's own.
PRIOR = 10
#: A host with one of these words between dots and hyphens is labelled as unwanted.
UNWANTED_WORDS = "adult bet bets betting casino dating escort gambling jackpot loans pharmacy pills poker porn sex slots spam viagra warez xxx".split()
LEXICAL = ["url_length", "host_length", "path_length", "depth", "labels", "digit_ratio", "hyphens", "entropy", "parameters"]
SUFFIXES = {"top_level": 1, "domain": 2}


@dataclass(frozen=True)
class Rule:
    """Fits a host and its subdomains, where the path starts with the rule's."""

    host: str
    path: str
    verdict: str

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host = F.col("host")
        return ((host == self.host) | host.endswith("." + self.host)) & F.col("path").startswith(self.path)


RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)


def with_parts(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path``; both are empty without a ``://``."""
    after = F.regexp_extract("url", r"(?s)://(.*)", 1)
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return pages.withColumns({"host": F.coalesce(lower, F.lit("")), "path": F.coalesce(path, F.lit(""))})


def with_rule(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add the longest fitting ``rule`` and its ``ruled`` verdict, else NULL."""
    ordered = sorted(rules, key=lambda r: -len(str(r)))
    first = lambda value: F.coalesce(*[F.when(r.fits(), F.lit(value(r))) for r in ordered], F.lit(None).cast("string"))
    return pages.withColumns({"rule": first(str), "ruled": first(lambda r: r.verdict)})


def lexical_features(url: str, host: str, path: str) -> tuple[float, ...]:
    """The features named in ``LEXICAL``, of any URL, an empty one too."""
    shares = [n / len(url) for n in Counter(url).values()]
    query = url.partition("?")[2].partition("#")[0]
    return (
        len(url), len(host), len(path), len([p for p in path.split("/") if p]), host.count(".") + 1,
        sum(c.isdigit() for c in url) / max(1, len(url)), host.count("-"), -sum(p * math.log2(p) for p in shares),
        len([p for p in query.split("&") if p]),
    )


def _with_features(pages: DataFrame) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            texts = [[v or "" for v in rows.column(c).to_pylist()] for c in ("url", "host", "path")]
            found = [lexical_features(*x) for x in zip(*texts)]
            new = [pa.array([float(f[i]) for f in found], pa.float64()) for i in range(len(LEXICAL))]
            kept = [c for c in rows.schema.names if c != "url"]
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), *new], [*kept, *LEXICAL])

    kept = ["page_id long", "host string", "path string", "rule string", "ruled string"]
    out = pages.select("url", *[c.split()[0] for c in kept]).mapInArrow(run, ", ".join([*kept, *(f"{c} double" for c in LEXICAL)]))
    return out.withColumns({name: F.substring_index("host", ".", -n) for name, n in SUFFIXES.items()})


def is_unwanted(host: Column, words: list[str] = UNWANTED_WORDS) -> Column:
    """The label of a URL: whether its host holds an unwanted word."""
    return F.arrays_overlap(F.split(host, "[.-]"), F.array(*map(F.lit, words)))


def judge_urls(
    pages: DataFrame, rules: tuple[Rule, ...] = RULES, label: Column | None = None, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """``page_id, host, path, rule, verdict, block_score`` for every row (``page_id, url``).

    A fitting rule decides; otherwise the trees do, and ``block_score`` is their
    probability to block. ``label`` is a condition on ``page_id, host, path``: whether
    the URL is unwanted, NULL if unknown. NULL URLs are judged as empty ones and have no
    label by default. Without labels of both kinds, URLs without a rule are allowed, with score 0.
    """
    if label is None:
        label = F.when(F.col("host") != "", is_unwanted(F.col("host")))
    rows = _with_features(with_rule(with_parts(pages.select(F.col("page_id").cast("long"), "url")), rules))
    rows = rows.withColumn("label", label.cast("double"))
    total = rows.agg(F.sum("label").alias("blocked"), F.count("label").alias("n")).first()
    if not total["n"] or total["blocked"] in (0, total["n"]):
        scored = rows.withColumn("block_score", F.lit(0.0))
    else:
        overall = total["blocked"] / total["n"]
        for name in SUFFIXES:
            known = rows.where("label is not null").groupBy(name).agg(F.sum("label").alias("_b"), F.count("label").alias("_n"))
            # A labelled URL must not see its own label.
            blocked, n = (F.coalesce(c, F.lit(0)) - F.coalesce(own, F.lit(0)) for c, own in ((F.col("_b"), F.col("label")), (F.col("_n"), F.col("label") * 0 + 1)))
            share = (blocked + PRIOR * overall) / (n + PRIOR)
            rows = rows.join(known, name, "left").withColumn(f"{name}_blocked", share).drop("_b", "_n")
        names = [*LEXICAL, *(f"{name}_blocked" for name in SUFFIXES)]
        rows = VectorAssembler(inputCols=names, outputCol="x").transform(rows)
        share = min(1.0, sample_rows / total["n"])
        sample = rows.where(F.col("label").isNotNull() & (F.pmod(F.xxhash64("page_id"), F.lit(1_000_000)) < share * 1_000_000))
        sample = sample.select("x", "label").repartition(4).persist()
        trees = GBTClassifier(featuresCol="x", labelCol="label", maxIter=TREES, maxDepth=DEPTH, seed=SEED).fit(sample)
        sample.unpersist()
        scored = trees.transform(rows).withColumn("block_score", F.element_at(vector_to_array("probability"), 2))
    verdict = F.coalesce("ruled", F.when(F.col("block_score") >= 0.5, "block").otherwise("allow"))
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "block_score")


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict for the URL of every page."""
    return judge_urls(spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet"))

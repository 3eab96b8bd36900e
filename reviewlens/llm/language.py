"""Language identification in two steps: the family first, then the language within it.

A text is described by the relative frequencies of its byte trigrams, hashed into
1024 buckets. Linear support vector machines, one for every pair, decide between
language families and then between the languages of the chosen family. All models
are fitted here, on a bounded sample of labelled texts; every text is then scored
whole in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlens.llm.batches import read_documents, text_slices

#: Language families by ISO 639-1 code. A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ["da", "de", "en", "is", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "uralic": ["et", "fi", "hu"],
    "indo-aryan": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
}
UNKNOWN = "und"
BUCKETS = 1024
#: Labelled texts of each language used for fitting, about.
SAMPLE_PER_LANGUAGE = 1500
MAX_ITERATIONS = 30
#: Bytes of text described at once; the numbers behind them take some times as much.
SLICE_BYTES = 1 << 20


def trigram_shares(text: bytes) -> np.ndarray:
    """Square roots of the shares of hashed, lower-cased byte trigrams; unit length, or zero for under three bytes."""
    b = np.frombuffer(text.lower(), np.uint8).astype(np.uint32)
    hashed = (b[:-2] * 7919 + b[1:-1] * 271 + b[2:]) * np.uint32(2654435761) >> np.uint32(22)
    return np.sqrt(np.bincount(hashed, minlength=BUCKETS) / max(1, len(hashed)))


@dataclass
class Duel:
    """A fitted machine between two classes: a positive margin speaks for ``yes``."""

    yes: str
    no: str
    weights: np.ndarray
    intercept: float


def decide(classes: list[str], duels: list[Duel], x: np.ndarray) -> tuple[str, float]:
    """The class that wins most duels and its least certain win, as a probability. Ties go to the larger sum of margins."""
    if len(classes) == 1:
        return classes[0], 1.0
    wins, sums, surest = dict.fromkeys(classes, 0), dict.fromkeys(classes, 0.0), dict.fromkeys(classes, 1.0)
    for d in duels:
        margin = float(x @ d.weights) + d.intercept
        for name, m in ((d.yes, margin), (d.no, -margin)):
            wins[name] += m > 0
            sums[name] += m
            surest[name] = min(surest[name], 1 / (1 + np.exp(-4 * min(max(m, -50), 50))))
    best = max(classes, key=lambda c: (wins[c], sums[c], c))
    return best, float(surest[best])


@dataclass
class LanguageModel:
    families: dict[str, list[str]]
    between: list[Duel]
    within: dict[str, list[Duel]]

    def predict(self, text: bytes) -> tuple[str, float]:
        """Language and certainty of a text; ``und`` and 0 without a letter or a learned language."""
        if not self.families or not any(c.isalpha() for c in text.decode("utf-8", "replace")):
            return UNKNOWN, 0.0
        x = trigram_shares(text)
        family, p = decide(list(self.families), self.between, x)
        language, q = decide(self.families[family], self.within[family], x)
        return language, p * q


def _duels(sample: DataFrame, column: str, classes: list[str]) -> list[Duel]:
    found = []
    for no, yes in combinations(classes, 2):
        rows = sample.where(F.col(column).isin(no, yes)).withColumn("y", (F.col(column) == yes).cast("double"))
        fitted = LinearSVC(featuresCol="x", labelCol="y", maxIter=MAX_ITERATIONS, tol=1e-4, regParam=1e-4, standardization=False).fit(rows)
        found.append(Duel(yes, no, fitted.coefficients.toArray(), fitted.intercept))
    return found


def fit_language_model(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``text, lang``; rows without a language or a text are left out.

    Of each language about ``per_language`` texts are used, picked by a hash of the text.
    """
    labelled = labelled.where("lang is not null and text is not null")
    counts = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    family = {code: name for name, codes in FAMILIES.items() for code in codes}
    families: dict[str, list[str]] = {}
    for lang in sorted(counts):
        families.setdefault(family.get(lang, lang), []).append(lang)
    if len(counts) < 2:
        return LanguageModel(families, [], {f: [] for f in families})
    shares = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, per_language / n))])
    names = F.create_map(*[F.lit(v) for f, langs in families.items() for lang in langs for v in (lang, f)])
    picked = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < shares[F.col("lang")] * 1_000_000)

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, "text", SLICE_BYTES):
            x = pa.array([trigram_shares(t) for t in texts], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([rows.column("lang"), x], ["lang", "x"])

    described = picked.select("lang", "text").mapInArrow(describe, "lang string, x array<double>")
    sample = described.select("lang", names[F.col("lang")].alias("family"), array_to_vector("x").alias("x"))
    sample = sample.repartition(4).persist()  # bounded, and read by many short jobs
    model = LanguageModel(families, _duels(sample, "family", list(families)), {f: _duels(sample, "lang", langs) for f, langs in families.items()})
    sample.unpersist()
    return model


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``docs`` with ``lang_pred`` and ``score`` (0 to 1) from its whole ``text``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, "text", SLICE_BYTES):
            found = [model.predict(t) for t in texts]
            columns = [*rows.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*rows.schema.names, "lang_pred", "score"])

    schema = StructType([*docs.schema.fields]).add("lang_pred", "string").add("score", "double")
    return docs.mapInArrow(run, schema)


def _fold(docs: DataFrame) -> DataFrame:
    """``doc_id, text, lang, held_out``: a quarter of the ids is kept from learning; so are rows without an id."""
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(True))
    return docs.select("doc_id", "text", "lang", held_out.alias("held_out"))


def language_model_of(docs: DataFrame) -> LanguageModel:
    """A model learned from the labelled documents outside the held-out quarter."""
    return fit_language_model(_fold(docs).where("not held_out"))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_blocks(text: bytes) -> np.ndarray:
    """The Unicode block of 128 characters that each letter of a UTF-8 text lies in."""
    characters = np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    return characters[_letters()[characters]] >> 7


def learned_blocks(labelled: DataFrame, least_share: float = 0.001) -> list[int]:
    """Blocks that hold at least ``least_share`` of the letters of the labelled texts, a quotation here and there left out."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches, "text", SLICE_BYTES):
            blocks, counts = np.unique(np.concatenate([letter_blocks(t) for t in texts]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(blocks.astype(np.int32)), pa.array(counts)], ["block", "letters"])

    texts = labelled.where("lang is not null").select("text")
    counts = texts.mapInArrow(run, "block int, letters long").groupBy("block").agg(F.sum("letters").alias("n")).collect()
    return [r.block for r in counts if r.n >= least_share * sum(r.n for r in counts)]


def keep_identified(docs: DataFrame, languages: list[str] | None = None) -> DataFrame:
    """The rows of ``docs`` whose text is in one of ``languages``, by default in any learned one.

    Texts without letters go, and so do those with most of their letters in alphabets
    that no learned language uses. Where no language could be learned, every text with a
    letter stays.
    """
    model, known = language_model_of(docs), np.zeros(0x110000 >> 7, bool)
    known[learned_blocks(_fold(docs).where("not held_out")) or slice(None)] = True

    def wanted(language: str) -> bool:
        return language != UNKNOWN if languages is None else language in languages

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, "text", SLICE_BYTES):
            blocks = [letter_blocks(t) for t in texts]
            fits = [len(b) > 0 and 2 * np.count_nonzero(known[b]) >= len(b) for b in blocks]
            fits = [f and (not model.families or wanted(model.predict(t)[0])) for f, t in zip(fits, texts)]
            yield rows.filter(pa.array(fits, pa.bool_()))

    kept = docs.select(F.struct(*docs.columns).alias("row"), F.col("text").alias("text"))
    return kept.mapInArrow(run, kept.schema).select("row.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every document."""
    docs = read_documents(spark, tables_dir)
    return predict_languages(_fold(docs).select("doc_id", "held_out", "text"), language_model_of(docs)).drop("text")

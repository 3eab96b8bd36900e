"""Toxicity of texts by a weighted finite-state grammar over clauses.

Words become symbols: insult, threat, target, negation, report or other. Small
transducers pass the symbols on and weigh insults and threats by their context: an
insult counts more beside a target, less after a negation or in reported speech,
and a threat counts only if it is aimed at someone. Composed, they give a clause one
weight, so that a matched clause counts, not a word by itself.

Insulting words and word beginnings are learned, with their weights, from labelled
texts, in any language the labels cover. A logistic regression then turns the
weights of a text's clauses into a score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.batches import read_documents, text_slices

#: Labelled texts used for learning, about.
SAMPLE_ROWS = 8000
#: A word is an insult if this many toxic texts hold it, and this many times the share of other texts.
MIN_TEXTS, MIN_RATIO = 4, 20
PREFIX = range(3, 10)
CACHED_WORDS = 500_000

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
#: Function words of the grammar, in the languages of the documents.
WORDS = {
    THREAT: "kill hurt destroy burn shoot töten umbringen tuer tuerai matar mataré",
    TARGET: "you your yours yourself du dich dir dein toi vous votre eres usted ustedes",
    NEGATION: "not never isn't aren't don't nicht kein keine pas jamais nunca jamás",
    REPORT: "said says wrote quoted reported called sagte schrieb dit écrit dijo escribió",
}
FUNCTION_WORDS = {w: symbol for symbol, words in WORDS.items() for w in words.split()}
MARKS = ".,;:!?|\"'()[]{}*&%$#<>-"

#: State and symbol to next state; a symbol that is not listed keeps the state.
#: (state, symbol) to the factor that the transducer puts on the symbol's weight; 1 if not listed.
TRANSDUCERS = (
    # Target: states "nobody" and "aimed".
    ({("nobody", TARGET): "aimed"}, {("aimed", INSULT): 1.5, ("nobody", THREAT): 0.0}),
    # Negation: reaches over the next insult or threat.
    ({("plain", NEGATION): "negated", ("negated", INSULT): "plain", ("negated", THREAT): "plain"}, {("negated", INSULT): 0.3, ("negated", THREAT): 0.1}),
    # Reported speech: holds to the end of the clause.
    ({("own", REPORT): "reported"}, {("reported", INSULT): 0.5, ("reported", THREAT): 0.5}),
)
START = ("nobody", "plain", "own")


def clause_weight(symbols: list[tuple[int, float]]) -> float:
    """Run the composed transducers over ``(symbol, weight)`` of a clause's words."""
    state, total = START, 0.0
    if any(s == THREAT for s, _ in symbols) and any(s == TARGET for s, _ in symbols):
        state = ("aimed", *START[1:])  # a threat often names its target afterwards
    for symbol, weight in symbols:
        if symbol in (INSULT, THREAT):
            total += weight * math.prod(out.get((s, symbol), 1.0) for s, (_, out) in zip(state, TRANSDUCERS))
        state = tuple(step.get((s, symbol), s) for s, (step, _) in zip(state, TRANSDUCERS))
    return total


class Grammar(dict):
    """Symbol and weight of words as written, or None for other words; looks up each word once."""

    def __init__(self, insults: dict[str, float]):
        super().__init__()
        self.insults = insults

    def __missing__(self, raw: bytes) -> tuple[int, float] | None:
        word = raw.decode("utf-8", "replace").lower().strip(MARKS)
        found = None
        if word in FUNCTION_WORDS:
            found = (FUNCTION_WORDS[word], 1.0)
        elif weight := max([self.insults.get(k, 0.0) for k in word_keys(word)], default=0.0):
            found = (INSULT, weight)
        if len(self) > CACHED_WORDS:
            self.clear()
        self[raw] = found
        return found

    def describe(self, text: bytes) -> tuple[float, float, float]:
        """Of a text's clauses: summed weight (as a logarithm), weight per 100 words, greatest weight."""
        words = text.split()
        symbols = list(map(self.__getitem__, words))
        total = most = 0.0
        done = -1
        for i in [i for i, s in enumerate(symbols) if s and s[0] in (INSULT, THREAT)]:
            if i <= done:
                continue
            a, b = i, i
            while a > done + 1 and words[a - 1][-1] not in b".,;:!?|":
                a -= 1
            while b < len(words) - 1 and words[b][-1] not in b".,;:!?|":
                b += 1
            weight, done = clause_weight([s or (OTHER, 0.0) for s in symbols[a : b + 1]]), b
            total, most = total + weight, max(most, weight)
        return math.log1p(total), 100 * total / max(len(words), 10), most


def word_keys(word: str) -> list[str]:
    """What the insult list may hold for a word: itself and its beginnings, marked with a star."""
    return [word, *(word[:k] + "*" for k in PREFIX if k <= len(word))] if len(word) > 2 else []


def learn_insults(labelled: DataFrame) -> dict[str, float]:
    """Words and word beginnings that mark toxic texts (``text, toxic``), with weights up to 1."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean = Counter(), Counter()
        for rows, texts in text_slices(batches, "text"):
            for text, label in zip(texts, rows.column("toxic").to_pylist()):
                words = {w.strip(MARKS) for w in text.decode("utf-8", "replace").lower().split()}
                (toxic if label else clean).update({k for w in words for k in word_keys(w)} | {""})
        keys = [k for k in clean.keys() | toxic.keys()]
        columns = [pa.array(keys, pa.string()), *(pa.array([c[k] for k in keys], pa.int64()) for c in (toxic, clean))]
        yield pa.RecordBatch.from_arrays(columns, ["key", "toxic", "clean"])

    counts = labelled.select("text", "toxic").mapInArrow(count, "key string, toxic long, clean long")
    counts = counts.groupBy("key").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    found = {r.key: (r.toxic, r.clean) for r in counts.where((F.col("toxic") >= MIN_TEXTS) & (F.col("clean") * 2 <= F.col("toxic")) | (F.col("key") == "")).collect()}
    all_toxic, all_clean = found.pop("", (0, 0))
    ratio = {k: t / all_toxic * all_clean / (c + 1) for k, (t, c) in found.items()}
    return {k: min(1.0, math.log(r) / 8) for k, r in ratio.items() if r >= MIN_RATIO}


def _described(docs: DataFrame, insults: dict[str, float], more: str, score: np.ndarray | None = None) -> DataFrame:
    """The columns in ``more`` with the features ``f0, f1, f2``, or with ``score`` if a model is given."""
    kept = [c.split()[0] for c in more.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = Grammar(insults)
        for rows, texts in text_slices(batches, "text"):
            x = np.array([grammar.describe(t) for t in texts])
            out = list(x.T) if score is None else [1 / (1 + np.exp(-np.clip(x @ score[1:] + score[0], -50, 50)))]
            names = ["f0", "f1", "f2"] if score is None else ["score"]
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), *map(pa.array, out)], [*kept, *names])

    return docs.select("text", *kept).mapInArrow(run, more + (", f0 double, f1 double, f2 double" if score is None else ", score double"))


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id, held_out, score`` for every row of ``docs``, learned from ``labelled`` (``text, toxic``).

    NULL and empty texts are scored like texts without a match. Labels of one class
    only, or none, give every text the same score: 1 if all are toxic, else 0.
    """
    sample = labelled.where("toxic is not null").persist()
    classes = {r.toxic for r in sample.select("toxic").distinct().collect()}
    insults, model = {}, np.array([50.0 if classes == {1} else -50.0, 0, 0, 0])
    if len(classes) > 1:
        insults = learn_insults(sample)
        rows = VectorAssembler(inputCols=["f0", "f1", "f2"], outputCol="x").transform(_described(sample, insults, "toxic int"))
        fitted = LogisticRegression(featuresCol="x", labelCol="toxic", regParam=1e-3, maxIter=50).fit(rows)
        model = np.array([fitted.intercept, *fitted.coefficients])
    sample.unpersist()
    return _described(docs, insults, "doc_id long, held_out boolean", model)


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)) == 0, F.lit(True))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``text, toxic`` of about ``rows`` labelled documents outside the held-out fifth, picked by a hash of their ids."""
    known = labels.where(F.col("toxic").isNotNull() & ~_held_out(F.col("doc_id"))).select("doc_id", F.col("toxic").cast("int"))
    share = min(1.0, rows / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document."""
    docs = read_documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    asked = docs.select(F.col("doc_id").cast("long"), "text", _held_out(F.col("doc_id")).alias("held_out"))
    return score_toxicity(asked, labelled_sample(docs, labels)).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

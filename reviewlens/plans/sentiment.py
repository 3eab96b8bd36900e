"""Review sentiment and score jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.context import run_folder
from reviewlens.functions import scores
from reviewlens.functions.scores import parse_score
from reviewlens.functions.text import clean_text
from reviewlens.operators import reception, sampling, sentiment, sentiment_model
from reviewlens.operators.profiling import value_counts
from reviewlens.sources.sinks import CSV_QUOTED, write_batches, write_csv_single, write_parquet
from reviewlens.sources.tables import REVIEW_TEXT_COLUMNS, read_table

LABEL_COLUMNS = ["review_score", "clean_text", "rating_sentiment", "polarity", "polarity_sentiment"]
# Source columns that identify a review row as well as the log allows.
ROW_KEY = REVIEW_TEXT_COLUMNS + ["landed_at"]


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "book_reviews")


def _lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sentiment_lexicon")


def labelled_reviews(spark: SparkSession, tables_dir: str, keep: list[str] | None = None) -> DataFrame:
    return sentiment.label_reviews(_reviews(spark, tables_dir), _lexicon(spark, tables_dir), keep=keep)


def label_review_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled reviews, written as quoted CSV in ten repeatable batch folders."""
    path = run_folder(spark, tables_dir, "labelled_reviews")
    labelled = labelled_reviews(spark, tables_dir, keep=ROW_KEY)
    batched = sampling.hash_batches(labelled, ROW_KEY, n=10, seed=42).select(*LABEL_COLUMNS, "batch")
    # Label once into Parquet (exact types), then export the CSV batches from it.
    write_batches(batched, f"{path}/table")
    stored = spark.read.schema(batched.schema).parquet(f"{path}/table")
    write_batches(stored, f"{path}/csv", fmt="csv", **CSV_QUOTED)
    return stored.select(*LABEL_COLUMNS)


def rating_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled reviews per star-based label."""
    return value_counts(labelled_reviews(spark, tables_dir), "rating_sentiment", "review_count")


def polarity_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled reviews per polarity label."""
    return value_counts(labelled_reviews(spark, tables_dir), "polarity_sentiment", "review_count")


def balanced_sentiment_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores 1-5 labelled by polarity, positives down-sampled to a fifth; exported as one CSV.

    Texts are scored once, into a stored table; counting, sampling and the export read that.
    """
    eligible = sentiment.label_reviews(
        _reviews(spark, tables_dir), _lexicon(spark, tables_dir), score_range=(1, 5), keep=ROW_KEY
    ).withColumnRenamed("polarity_sentiment", "sentiment")
    scored = run_folder(spark, tables_dir, "scored_reviews")
    write_parquet(eligible, scored)
    stored = spark.read.schema(eligible.schema).parquet(scored)
    balanced = sampling.rebalance_classes(stored, "sentiment", ROW_KEY, {"positive": 0.2}, seed=42)
    result = balanced.select("review_score", "clean_text", "sentiment", "polarity")
    write_csv_single(result, run_folder(spark, tables_dir, "balanced_sentiment"))
    return result


def train_sentiment_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scored review with the sentiment that a model learned from other texts gives it.

    The model is saved beside a report of the test rows by actual and predicted label. Texts
    are cleaned once, into a stored table that every pass of the training reads.
    """
    path = run_folder(spark, tables_dir, "models/sentiment")
    rated = sentiment.rated_reviews(_reviews(spark, tables_dir), (1, 5)).select("clean_text", "rating_sentiment")
    cleaned = sentiment_model.split_by_text(rated)
    write_parquet(cleaned, f"{path}/reviews")
    parted = spark.read.schema(cleaned.schema).parquet(f"{path}/reviews")
    model = sentiment_model.fit_sentiment_model(parted.where("part = 'train'"))
    if model is not None:
        model.write().save(f"{path}/model")
    result = sentiment_model.predict_sentiment(model, parted)
    write_parquet(sentiment_model.confusion(result.where("part = 'test'")), f"{path}/report")
    return result


def learn_sentiment_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word of the scored reviews with how much it praises (1) or complains (-1)."""
    return reception.sentiment_words(sentiment.rated_reviews(_reviews(spark, tables_dir), (1, 5)))


def clean_review_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct review text with its cleaned form."""
    texts = _reviews(spark, tables_dir).select("review_text").where(F.col("review_text").isNotNull()).distinct()
    return texts.select("review_text", clean_text("review_text").alias("clean_text"))


def rating_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw score with its integer score and star-based label."""
    raw = _reviews(spark, tables_dir).select("score_raw").distinct()
    return raw.select("score_raw", parse_score("score_raw").alias("review_score")).withColumn(
        "rating_sentiment", scores.rating_label("review_score")
    )


def text_polarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polarity of each distinct review text."""
    return sentiment.text_polarity(_reviews(spark, tables_dir), _lexicon(spark, tables_dir))


def score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per integer review score, junk and NULL included."""
    scores = _reviews(spark, tables_dir).select(parse_score("score_raw").alias("review_score"))
    return value_counts(scores, "review_score", "review_count")


def score_range_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews whose integer score lies in 1..5."""
    scored = _reviews(spark, tables_dir).select(
        "item_id", "user_id", parse_score("score_raw").alias("review_score"), "review_text"
    )
    return scored.where(F.col("review_score").between(1, 5))


def parse_review_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer star score of every review row."""
    return _reviews(spark, tables_dir).select(
        "item_id", "user_id", "score_raw", parse_score("score_raw").alias("review_score")
    )


def nonempty_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews whose body is neither NULL nor empty."""
    return (
        _reviews(spark, tables_dir)
        .where(F.col("review_text").isNotNull() & (F.col("review_text") != ""))
        .select("item_id", "user_id", "score_raw", "review_text")
    )


# ---- reference SQL (DuckDB, over the input tables as views) for jobs with an exact answer ----

SCORE_SQL = r"TRY_CAST(trunc(TRY_CAST(regexp_replace(score_raw, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER)"
_CLEAN = r"regexp_replace(lower(trim(review_text, ' ')), '[^a-z0-9\s]', '', 'g')"
_LABEL = (
    "CASE WHEN review_score IS NULL THEN 'unknown' WHEN review_score < 3 THEN 'bad' "
    "WHEN review_score > 4 THEN 'good' ELSE 'average' END"
)

PARSE_REVIEW_SCORES_SQL = f"SELECT item_id, user_id, score_raw, {SCORE_SQL} AS review_score FROM book_reviews"
SCORE_HISTOGRAM_SQL = f"SELECT {SCORE_SQL} AS review_score, count(*) AS review_count FROM book_reviews GROUP BY 1"
SCORE_RANGE_FILTER_SQL = f"""SELECT item_id, user_id, review_score, review_text FROM (
  SELECT item_id, user_id, {SCORE_SQL} AS review_score, review_text FROM book_reviews) WHERE review_score BETWEEN 1 AND 5"""
NONEMPTY_TEXT_SQL = (
    "SELECT item_id, user_id, score_raw, review_text FROM book_reviews WHERE review_text IS NOT NULL AND review_text <> ''"
)
CLEAN_REVIEW_TEXT_SQL = f"SELECT DISTINCT review_text, {_CLEAN} AS clean_text FROM book_reviews WHERE review_text IS NOT NULL"
RATING_LABEL_SQL = f"""SELECT score_raw, review_score, {_LABEL} AS rating_sentiment FROM (
  SELECT DISTINCT score_raw, {SCORE_SQL} AS review_score FROM book_reviews)"""
RATING_LABEL_COUNTS_SQL = f"""SELECT {_LABEL} AS rating_sentiment, count(*) AS review_count FROM (
  SELECT {SCORE_SQL} AS review_score, {_CLEAN} AS clean_text FROM book_reviews
  WHERE review_text IS NOT NULL AND score_raw IS NOT NULL) WHERE clean_text <> '' GROUP BY 1"""
LEARN_SENTIMENT_WORDS_SQL = rf"""WITH rated AS (
  SELECT {SCORE_SQL} AS score, {_CLEAN} AS clean_text FROM book_reviews WHERE review_text IS NOT NULL),
judged AS (SELECT score = 5 AS good, clean_text FROM rated WHERE clean_text <> '' AND score IN (1, 2, 5)),
total AS (SELECT count(*) FILTER (good) AS good, count(*) FILTER (NOT good) AS bad FROM judged),
words AS (SELECT good, unnest(list_distinct(regexp_split_to_array(clean_text, '\s+'))) AS word FROM judged),
counted AS (
  SELECT word, count(*) FILTER (good) AS good_reviews, count(*) FILTER (NOT good) AS bad_reviews
  FROM words WHERE word <> '' GROUP BY word),
shares AS (
  SELECT c.*, coalesce(good_reviews / nullif(t.good, 0), 0) AS g, coalesce(bad_reviews / nullif(t.bad, 0), 0) AS b
  FROM counted c, total t)
SELECT word, good_reviews, bad_reviews, (g - b) / (g + b) AS value FROM shares"""

# Polarity of each distinct text, written as a join of token positions with the lexicon:
# the token, the one before and the one before that.
_POLARITY_CTE = rf"""
texts AS (SELECT DISTINCT review_text FROM book_reviews WHERE review_text IS NOT NULL),
cleaned AS (
  SELECT review_text, list_filter(regexp_split_to_array({_CLEAN}, '\s+'), lambda x: x <> '') AS toks FROM texts),
positions AS (SELECT review_text, toks, unnest(range(1, len(toks) + 1)) AS i FROM cleaned),
polar AS (
  SELECT p.review_text, w.value AS v, b1.kind AS k1, b1.value AS v1, b2.kind AS k2, b2.value AS v2
  FROM positions p
  JOIN sentiment_lexicon w ON w.word = p.toks[p.i] AND w.kind = 'polar'
  LEFT JOIN sentiment_lexicon b1 ON p.i > 1 AND b1.word = p.toks[p.i - 1]
  LEFT JOIN sentiment_lexicon b2 ON p.i > 2 AND b2.word = p.toks[p.i - 2]),
scores AS (
  SELECT review_text,
         greatest(-1.0, least(1.0, v * CASE WHEN k1 = 'intensifier' THEN v1 ELSE 1.0 END
                                      * CASE WHEN k1 = 'negator' THEN v1
                                             WHEN k1 = 'intensifier' AND k2 = 'negator' THEN v2 ELSE 1.0 END)) AS score
  FROM polar),
polarity AS (
  SELECT t.review_text, coalesce(round(avg(s.score), 6), 0.0) AS polarity
  FROM texts t LEFT JOIN scores s USING (review_text) GROUP BY t.review_text)
"""
_POLARITY_LABEL = (
    "CASE WHEN polarity >= 0.3 THEN 'positive' WHEN polarity <= -0.3 THEN 'negative' ELSE 'neutral' END"
)
TEXT_POLARITY_SQL = f"WITH {_POLARITY_CTE} SELECT review_text, polarity FROM polarity"
LABEL_REVIEW_SENTIMENT_SQL = f"""WITH {_POLARITY_CTE},
rows AS (
  SELECT {SCORE_SQL} AS review_score, {_CLEAN} AS clean_text, review_text FROM book_reviews
  WHERE review_text IS NOT NULL AND score_raw IS NOT NULL)
SELECT r.review_score, r.clean_text, {_LABEL.replace("review_score", "r.review_score")} AS rating_sentiment,
       p.polarity, {_POLARITY_LABEL.replace("polarity", "p.polarity")} AS polarity_sentiment
FROM rows r JOIN polarity p USING (review_text) WHERE r.clean_text <> ''"""
POLARITY_LABEL_SQL = f"""WITH {_POLARITY_CTE},
rows AS (
  SELECT {_CLEAN} AS clean_text, review_text FROM book_reviews WHERE review_text IS NOT NULL AND score_raw IS NOT NULL)
SELECT {_POLARITY_LABEL.replace("polarity", "p.polarity")} AS polarity_sentiment, count(*) AS review_count
FROM rows r JOIN polarity p USING (review_text) WHERE r.clean_text <> '' GROUP BY 1"""

_ROW_HASH = (
    "CAST(CAST(('0x' || substr(md5(concat_ws(chr(1), '42', 'rebalance', "
    + ", ".join(f"coalesce('v' || CAST({c} AS VARCHAR), 'n')" for c in ROW_KEY)
    + ")), 1, 8)) AS UBIGINT) AS DOUBLE) / 4294967296.0"
)
BALANCED_SENTIMENT_SET_SQL = f"""WITH {_POLARITY_CTE},
eligible AS (
  SELECT r.*, {SCORE_SQL} AS review_score, {_CLEAN} AS clean_text FROM book_reviews r
  WHERE review_text IS NOT NULL AND score_raw IS NOT NULL),
labelled AS (
  SELECT e.*, p.polarity, {_POLARITY_LABEL.replace("polarity", "p.polarity")} AS sentiment
  FROM eligible e JOIN polarity p USING (review_text)
  WHERE e.clean_text <> '' AND e.review_score BETWEEN 1 AND 5),
positives AS (
  SELECT *, row_number() OVER (ORDER BY {_ROW_HASH}, {", ".join(c + " NULLS FIRST" for c in ROW_KEY)}) - 1 AS pos,
         count(*) OVER () AS n
  FROM labelled WHERE sentiment = 'positive')
SELECT review_score, clean_text, sentiment, polarity FROM labelled WHERE sentiment <> 'positive'
UNION ALL
SELECT review_score, clean_text, sentiment, polarity FROM positives WHERE pos < round(0.2 * n)"""

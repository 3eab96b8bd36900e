"""Text cleaning, labels and lexicon polarity."""

from __future__ import annotations

from pyspark.sql import functions as F

from reviewlens.functions.scores import parse_score, rating_label
from reviewlens.functions.text import clean_text, has_clean_text
from reviewlens.operators.sentiment import label_reviews, rated_reviews, with_polarity
from reviewlens.plans.sentiment import train_sentiment_model


def test_polarity_rule_examples(spark):
    # Made-up lexicon for the test.
    lexicon = spark.createDataFrame(
        [("good", "polar", 0.6), ("bad", "polar", -0.6), ("very", "intensifier", 1.5), ("not", "negator", -0.5),
         ("great", "polar", 0.9)],
        "word string, kind string, value double",
    )
    texts = ["not very good", "good bad", "", "very very great", "not good", "good\tgood  good", "zzz"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.polarity for r in with_polarity(df, "t", lexicon).collect()}
    assert got == {
        "not very good": -0.45,
        "good bad": 0.0,
        "": 0.0,
        "very very great": 1.0,
        "not good": -0.3,
        "good\tgood  good": 0.6,
        "zzz": 0.0,
    }


def test_clean_text_and_scores(spark):
    rows = [("  A very GOOD read! ",), ("! !",), ("?!",), ("Délsa ok",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    got = [r.c for r in df.select(clean_text("t").alias("c")).collect()]
    assert got == ["a very good read", " ", "", "dlsa ok", None]
    scores = spark.createDataFrame([("4.7",), (" 4.0 ",), ("19.0",), ("n/a",), (None,), ("5",), ("2",)], "s string")
    out = [(r.v, r.l) for r in scores.select(parse_score("s").alias("v")).select("v", rating_label("v").alias("l")).collect()]
    assert out == [(4, "average"), (4, "average"), (19, "good"), (None, "unknown"), (None, "unknown"), (5, "good"), (2, "bad")]


def test_label_plan_has_no_row_at_a_time_python(spark, data_root):
    tables = f"{data_root}/sf0.001"
    reviews = spark.read.parquet(f"{tables}/book_reviews.parquet")
    lexicon = spark.read.parquet(f"{tables}/sentiment_lexicon.parquet")
    plan = label_reviews(reviews, lexicon)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan
    assert "ArrowEvalPython" in plan


def test_numbers_beyond_a_double_are_no_scores(spark):
    from reviewlens.functions.scores import parse_decimal

    rows = spark.createDataFrame([("1e999",), ("-1e999",), ("1e3",), (" 4.5 ",)], "s string")
    assert [r[0] for r in rows.select(parse_decimal("s")).collect()] == [None, None, 1000.0, 4.5]


def test_texts_without_clean_text_are_known_by_their_raw_text(spark):
    texts = ["", " ", "  ", "! !", "?!", "\n", " \t", "é", "\u212a", "\u0130", "A", "é9", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert df.where(has_clean_text("t") != (clean_text("t") != "")).isEmpty()
    assert [r[0] for r in df.select(has_clean_text("t")).collect()].count(True) == 7


def test_a_text_is_cleaned_once(spark, data_root):
    cleanings = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace(lower(trim(review_text")
    assert cleanings(rated_reviews(spark.read.parquet(f"{data_root}/sf0.001/book_reviews.parquet"), (1, 5))) == 1
    assert cleanings(train_sentiment_model(spark, f"{data_root}/sf0.001")) == 0


def test_cleaning_looks_characters_up_and_keeps_the_same_ones(spark):
    texts = [(None,), ("",), ("  ",), *((f"{chr(c)}x{chr(c)}",) for c in (*range(1, 0x2200), 0x3000, 0xFF21, 0x1D400, 0x1F600))]
    df = spark.createDataFrame(texts, "t string")
    by_class = F.regexp_replace(F.lower(F.trim("t")), r"[^a-z0-9\s]", "")
    assert df.where(~clean_text("t").eqNullSafe(by_class)).isEmpty()
    # Ranges and classes took most of the time of all jobs that clean texts.
    assert "a-z" not in str(clean_text("t")) and "\\s" not in str(clean_text("t"))

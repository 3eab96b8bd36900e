"""How readers received each title, and which words go with good and bad scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.context import ensure_checkpoint_dir
from reviewlens.functions.scores import parse_score, rating_label

# Helpful votes of all votes, such as '7/10'.
VOTES = r"\A([0-9]{1,9})/([0-9]{1,9})\z"


def title_reception(catalog: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per catalog title: review count, mean score, sentiment counts and the most helpful review.

    Scores outside 1 to 5 only count as reviews. The most helpful review has a text and at
    least one helpful vote; ties go to fewer votes in all, then to the smallest text. Every
    aggregate combines within a task first, so a title with very many reviews is no large group.
    """
    score = parse_score("score_raw")
    votes = [F.when(F.col("helpfulness").rlike(VOTES), F.split_part("helpfulness", F.lit("/"), F.lit(n))).cast("long") for n in (1, 2)]
    scored = reviews.where(F.col("title").isNotNull()).select(
        "title", F.when(score.between(1, 5), score).alias("score"), votes[0].alias("helpful"), votes[1].alias("votes"), "review_text"
    )
    # The smallest of these is the best; texts that cannot win are not carried along.
    best = F.struct((-F.col("helpful")).alias("rank"), "votes", F.col("review_text").alias("text"))
    label = rating_label("score")
    received = scored.groupBy("title").agg(
        F.count("*").alias("review_count"),
        F.avg("score").alias("mean_score"),
        *(F.count_if(F.col("score").isNotNull() & (label == name)).alias(name) for name in ("bad", "average", "good")),
        F.min(F.when((F.col("helpful") > 0) & (F.col("review_text") != ""), best)).alias("top"),
    )
    titles = catalog.select("title").where(F.col("title").isNotNull()).distinct()
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("bad", "average", "good")]
    return titles.join(received, "title", "left").select(
        "title",
        F.coalesce("review_count", F.lit(0)).alias("review_count"),
        "mean_score",
        *counts,
        F.col("top.text").alias("top_review"),
        (-F.col("top.rank")).alias("top_votes"),
    )


def sentiment_words(rated: DataFrame) -> DataFrame:
    """``word, good_reviews, bad_reviews, value`` from ``clean_text, rating_sentiment``.

    ``value`` runs from -1 (in bad reviews only) to 1 (in good ones only) and compares the
    share of good reviews with the word to the share of bad ones, so that the more frequent
    kind of review does not win by its number. A review counts once for each of its words.
    """
    good, bad = (F.count_if(F.col("rating_sentiment") == name) for name in ("good", "bad"))
    judged = rated.where(F.col("rating_sentiment").isin("good", "bad"))
    # Each review also counts under a NULL word, which gives the totals without cleaning texts twice.
    words = F.array_append(F.array_distinct(F.split("clean_text", r"\s+")), F.lit(None))
    ensure_checkpoint_dir(rated.sparkSession)
    exploded = judged.select("rating_sentiment", F.explode(words).alias("word"))
    counted = exploded.groupBy("word").agg(good.alias("good_reviews"), bad.alias("bad_reviews")).checkpoint()
    total = counted.where(F.col("word").isNull()).first()
    all_good, all_bad = (total.good_reviews, total.bad_reviews) if total else (0, 0)
    g, b = F.col("good_reviews") / F.lit(max(all_good, 1)), F.col("bad_reviews") / F.lit(max(all_bad, 1))
    return counted.where(F.col("word") != "").withColumn("value", (g - b) / (g + b))

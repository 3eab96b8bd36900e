"""The sentiment classifier on made-up reviews in which most are good."""

from __future__ import annotations

import random

from pyspark.ml import PipelineModel

from reviewlens.operators import sentiment_model

WORDS = {"good": ["superb", "loved", "moving"], "average": ["fine", "okay", "decent"], "bad": ["dull", "awful", "boring"]}


def reviews(n: int):
    rng = random.Random(9)
    labels = rng.choices(["good", "average", "bad"], [90, 7, 3], k=n)
    return [(" ".join([*rng.choices(["the", "book", "was", "a", "story"], k=6), *rng.choices(WORDS[label], k=2)]), label) for label in labels]


def test_rare_labels_are_learned_too(spark, scratch_dir):
    table = sentiment_model.split_by_text(spark.createDataFrame(reviews(1500), "clean_text string, rating_sentiment string"))
    model = sentiment_model.fit_sentiment_model(table.where("part = 'train'"), buckets=1024)
    found = sentiment_model.predict_sentiment(model, table)
    counts = {(r.rating_sentiment, r.predicted): r.reviews for r in sentiment_model.confusion(found.where("part = 'test'")).collect()}
    for label in WORDS:
        assert counts[label, label] > 0.8 * sum(n for (actual, _), n in counts.items() if actual == label)
    model.write().save(f"{scratch_dir}/model")
    again = sentiment_model.predict_sentiment(PipelineModel.load(f"{scratch_dir}/model"), table)
    assert found.exceptAll(again).isEmpty()
    assert found.groupBy("clean_text").agg({"part": "approx_count_distinct"}).where("`approx_count_distinct(part)` > 1").isEmpty()


def test_nothing_to_learn_from(spark):
    table = spark.createDataFrame([("a text", "unknown")], "clean_text string, rating_sentiment string")
    model = sentiment_model.fit_sentiment_model(table)
    assert model is None
    assert sentiment_model.predict_sentiment(model, table).first().predicted == "average"

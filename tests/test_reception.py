"""Reception of titles and words of praise, worked by hand on made-up reviews."""

from __future__ import annotations

from reviewlens.operators import reception
from reviewlens.sources.tables import BOOK_CATALOG, BOOK_REVIEWS


def _reviews(spark, rows):
    """Reviews from ``(title, helpfulness, score_raw, review_text)``."""
    names = ("title", "helpfulness", "score_raw", "review_text")
    made_up = [{f.name: None for f in BOOK_REVIEWS} | dict(zip(names, row)) for row in rows]
    return spark.createDataFrame(made_up, BOOK_REVIEWS)


def test_reception_of_titles(spark):
    reviews = _reviews(
        spark,
        [
            ("A", "3/9", "5.0", "long"), ("A", "3/4", "1.0", "b"), ("A", "3/4", "4.0", "a"), ("A", "9/9", "3", ""), ("A", "9/9", "19", None),
            ("B", "0/7", None, "no votes"), ("B", "5/5\n", "junk", "line break"), ("B", "1234567890/1", "7", "too long"), (None, "1/1", "5", "x"),
        ],
    )
    catalog = spark.createDataFrame([{f.name: t if f.name == "title" else None for f in BOOK_CATALOG} for t in ("A", "A", "B", "C", None)], BOOK_CATALOG)
    found = {r.title: tuple(r)[1:] for r in reception.title_reception(catalog, reviews).collect()}
    assert found == {"A": (5, 3.25, 1, 2, 1, "a", 3), "B": (3, None, 0, 0, 0, None, None), "C": (0, None, 0, 0, 0, None, None)}


def test_words_of_praise(spark):
    schema = "clean_text string, rating_sentiment string"
    rows = [("fine fine book", "good"), ("book", "good"), (" dull  book", "bad"), ("book odd", "average"), (" ", "good"), ("fine", "good")]
    found = {r.word: tuple(r)[1:] for r in reception.sentiment_words(spark.createDataFrame(rows, schema)).collect()}
    assert found == {"fine": (2, 0, 1.0), "dull": (0, 1, -1.0), "book": (2, 1, (0.5 - 1) / 1.5)}
    assert reception.sentiment_words(spark.createDataFrame([], schema)).count() == 0
    only_good = reception.sentiment_words(spark.createDataFrame([("fine", "good")], schema)).collect()
    assert [r.value for r in only_good] == [1.0]

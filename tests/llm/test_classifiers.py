"""Language and toxicity: held-out accuracy on the document tables, and odd texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from reviewlens.llm import language, toxicity


def test_held_out_languages_are_recognised(spark, data_root):
    found = language.document_languages(spark, f"{data_root}/sf0.01")
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    rows = found.join(docs, "doc_id").where("held_out and lang is not null")
    assert found.count() == docs.count()
    assert rows.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_texts_without_letters_have_no_language(spark):
    # Made-up texts.
    rows = [(i, t, l) for i in range(30) for t, l in ((f"the cat and the dog {i}", "en"), (f"der Hund und die Katze {i}", "de"), (f"le chien et le chat {i}", "fr"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language_model(docs)
    odd = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "12 + 3 = !", 5), (4, "und der Hund", 5)], "doc_id long, text string, extra int")
    found = {r.doc_id: (r.lang_pred, r.extra) for r in language.predict_languages(odd, model).collect()}
    assert found == {1: ("und", 5), 2: ("und", 5), 3: ("und", 5), 4: ("de", 5)}
    nothing = language.fit_language_model(docs.limit(0))
    assert {r.lang_pred for r in language.predict_languages(odd, nothing).collect()} == {"und"}


def test_context_changes_the_weight_of_an_insult():
    grammar = toxicity.Grammar({"fool": 1.0})
    weight = lambda text: grammar.describe(text.encode())[2]
    plain = weight("that fool came")
    assert weight("you are a fool") > plain > weight("he said fool") > weight("not a fool") > 0
    assert weight("i will hurt you") > weight("it can hurt") == weight("nothing here") == weight("") == 0


def test_held_out_toxic_texts_are_found(spark, data_root):
    found = toxicity.document_toxicity(spark, f"{data_root}/sf0.1")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    rows = found.join(labels, "doc_id").where("held_out").groupBy("toxic").agg(F.avg("predicted").alias("p")).collect()
    share = {r.toxic: r.p for r in rows}
    assert share[1] > 0.9 and share[0] < 0.02


def test_labels_of_one_class_give_one_score(spark):
    docs = spark.createDataFrame([(1, None, True), (2, "a fool", False)], "doc_id long, text string, held_out boolean")
    labelled = spark.createDataFrame([("x y z", 0)], "text string, toxic int")
    assert {round(r.score, 6) for r in toxicity.score_toxicity(docs, labelled).collect()} == {0.0}
    assert {round(r.score, 6) for r in toxicity.score_toxicity(docs, labelled.limit(0)).collect()} == {0.0}


def test_unlabelled_texts_stay_if_no_language_was_learned(spark):
    rows = [(1, "Some plain words.", None), (2, "ß", None), (3, None, None), (4, "", None), (5, "12 - 3!", None), (None, "more words", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in language.keep_identified(docs).collect()} == {1, 2, None}

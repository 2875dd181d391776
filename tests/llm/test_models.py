"""Held-out accuracy of the classifiers on the small sample, and odd texts."""

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import language_id, quality_model, toxicity
from shelfwise.llm.jobs import document_languages, quality_scores, toxicity_scores


def accuracy(scores, labels, label):
    held = scores.where("held_out").join(labels.where(F.col(label).isNotNull()), "doc_id")
    return held.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]


@pytest.mark.parametrize("job,label", [(toxicity_scores, "toxic"), (quality_scores, "quality")])
def test_held_out_labels_are_predicted(spark, data_dir, job, label):
    folder = f"{data_dir}/sf0.1"
    assert accuracy(job(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"), label) > 0.95


def test_odd_texts_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "word " * 300_000), (None, "x")], "doc_id long, text string")
    none = spark.createDataFrame([(1, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    always = F.lit(True)
    found = toxicity.score(docs, toxicity.train(docs, none, always)).collect()
    assert len(found) == 4 and all(0 <= r.score < 0.5 for r in found)
    found = quality_model.score(docs, quality_model.train(docs, none, always)).collect()
    assert len(found) == 4 and all(0.5 < r.score <= 1 for r in found)


def test_held_out_languages_are_recognised(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    found = document_languages(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id")
    assert found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_languages_of_odd_texts(spark):
    # made-up sentences in two languages; the columns carry names that the operator uses itself
    english, german = "the cat is on the mat and that is that. ", "der Hund ist unter dem Tisch und schläft nicht. "
    rows = [(i, (english, german)[i % 2] * (1 + i % 3), ("en", "de")[i % 2], "x") for i in range(40)]
    docs = spark.createDataFrame(rows + [(90, None, "en", "x"), (91, "", None, "x"), (92, "12 34 !?", "de", "x"), (None, english, "de", "x")],
                                 "doc_id long, text string, lang string, score string")
    model = language_id.train(docs, F.col("doc_id") < 40)
    odd = spark.createDataFrame([(1, english * 20_000, "a"), (2, german, "a"), (3, None, "a"), (4, "", "a"), (5, "12 34 !?", "a"), (6, "THE CAT", "a")],
                                "doc_id long, text string, score string")
    found = {r.doc_id: r for r in language_id.identify(odd, model).collect()}
    assert [found[i].lang_pred for i in range(1, 7)] == ["en", "de", "und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in found.values()) and found[3].score == 0
    none = language_id.train(docs.limit(0), F.lit(True))
    assert {r.lang_pred for r in language_id.identify(odd, none).collect()} == {"und"}
    assert language_id.identify(odd.limit(0), model).count() == 0

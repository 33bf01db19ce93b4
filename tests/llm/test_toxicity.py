"""Toxicity scores: accuracy on labels that were held out, unseen word forms, and odd rows."""

from __future__ import annotations

from salesmart.llm import toxicity
from tests.conftest import data_dir

# Made-up words; "grumpf" and its forms stand for insults.
CALM = "the river runs past quiet fields and small towns near hills number"
ANGRY = "grumpfen grumpfig grumpfor"


def learned(spark):
    docs = [(i, f"{CALM} {'abcdefghij'[i % 10] * 3}{'' if i % 2 else ' ' + ANGRY}") for i in range(200)]
    labels = [(i, 1 - i % 2) for i in range(200)]
    return toxicity.learn(spark.createDataFrame(docs, "doc_id long, text string"),
                          spark.createDataFrame(labels, "doc_id long, toxic int"))


def test_unseen_forms_of_toxic_words_count(spark):
    model = learned(spark)
    assert model.of_word("grumpfala") > 2 > abs(model.of_word("fields"))
    assert model.score(f"{CALM} grumpfala grumpfet") > toxicity.THRESHOLD > 0.5 > model.score(CALM)


def test_odd_rows(spark):
    model = learned(spark)
    rows = [(1, None, 5), (2, "", 5), (None, ANGRY, 5), (3, f"{CALM} " * 20_000, 5), (4, ANGRY, 5), (4, ANGRY, 5), (5, "?! 7", 5)]
    got = toxicity.score_texts(spark.createDataFrame(rows, "doc_id long, text string, score int"), model).collect()
    assert sorted((r.doc_id or 0, r.predicted) for r in got) == [(0, 1), (1, 0), (2, 0), (3, 0), (4, 1), (4, 1), (5, 0)]
    assert all(0 <= r.score <= 1 for r in got)


def test_without_labels_every_score_is_one_half(spark):
    docs = spark.createDataFrame([(1, CALM)], "doc_id long, text string")
    model = toxicity.learn(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert model.score(CALM) == model.score("") == 0.5


def test_held_out_labels(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").collect()
    toxic = [r for r in rows if r.toxic]
    assert sum(r.predicted for r in toxic) > 0.7 * len(toxic)
    assert sum(r.predicted for r in rows if not r.toxic) < 0.02 * len(rows)

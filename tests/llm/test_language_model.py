"""Language model: counts against a plain version, chances that sum to one, and odd rows."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from salesmart.llm import language_model
from salesmart.llm.texts import fold_of, read_documents
from tests.conftest import data_dir


def plain_base(training: list[str], text: str) -> tuple[int, int, float]:
    counts = Counter(t for text in training for t in [*text.encode().lower().split(), b""])
    total, kinds, tokens = sum(counts.values()), len(counts), [*text.encode().lower().split(), b""]
    return len(tokens), sum(t in counts for t in tokens), sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (kinds + 1))) for t in tokens)


def test_odd_rows_and_counts(spark):
    # Made-up training texts of two kinds, so that a word tells which words follow.
    training = ["red green blue red blue green"] * 30 + ["one two three two one three"] * 30 + ["rare words here", "other"]
    rows = [(1, None, 1), (2, "", 1), (None, "red green", 1), (3, "RED unseen rare one", 1), (3, "RED unseen rare one", 1), (4, "red green blue red blue green " * 10_000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    learned = spark.createDataFrame([(t,) for t in training], "text string")
    got = language_model.score_texts(docs, learned).collect()
    assert len(got) == len(rows)
    for row in got:
        text = next(t for i, t, _ in rows if i == row.doc_id) or ""
        tokens, known, base = plain_base(training, text)
        assert (row.n_tokens, row.n_known) == (tokens, known) and row.base_score == pytest.approx(base)
        assert row.train_tokens == 60 * 7 + 6 and -math.inf < row.score < 0
    assert next(r.score for r in got if r.doc_id == 4) > next(r.base_score for r in got if r.doc_id == 4)
    assert {(r.base_score, r.score) for r in language_model.score_texts(docs.where("doc_id = 3"), learned.limit(0)).collect()} == {(0.0, 0.0)}


def test_chances_of_all_classes_sum_to_one():
    drawn = np.random.default_rng(1)
    weights = drawn.standard_normal((language_model.FEATURES, language_model.CLASSES)).astype(np.float32)
    ids = drawn.integers(-1, 50, 200)
    rows = language_model.features_of(ids, np.arange(200) % 40)
    assert np.allclose(language_model.class_chances(weights, rows).sum(axis=1), 1, atol=1e-5)
    assert np.array_equal(rows[0][40:42], language_model.features_of(ids[40:], np.arange(160) % 40)[0][:2])  # no look into the text before


def test_every_training_text_shapes_the_weights(spark):
    texts = [f"w{i} w{i}" for i in range(20_000)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    counts = language_model.count_tokens(docs)
    model = language_model.train(docs, counts, language_model.least_frequent_count(counts))
    _, ids, place, _ = model.ids(texts)
    rows = np.unique(np.concatenate(language_model.features_of(ids, place)))
    assert model.weights[rows].any(axis=1).all()


def test_held_out_texts_are_likelier_than_by_counts_alone(spark):
    folder = data_dir("sf0.01")
    scores = language_model.document_scores(spark, folder).where("held_out").collect()
    assert len(scores) == read_documents(spark, folder).where(fold_of("doc_id", 5) == 1).count()
    assert sum(r.score for r in scores) > 0.95 * sum(r.base_score for r in scores)

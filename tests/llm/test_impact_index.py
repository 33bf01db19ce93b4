"""Nearest vectors: equal to comparing all pairs, also with ties, odd rows and few vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import impact_index

COLUMNS = "vec_id long, embedding array<float>, query_id string"


def all_pairs(rows: list[tuple], every: int, most: int) -> set[tuple]:
    """The same search over every pair."""
    whole = [(i, [math.floor(1024 * x) for x in np.float32(v).tolist()]) for i, v, _ in rows
             if i is not None and v is not None and None not in v and np.isfinite(v).all()]
    found = set()
    for i, v in whole:
        if i % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in whole if j != i)
            found |= {(i, rank, j, -score) for rank, (score, j) in enumerate(scores[:most], 1)}
    return found


def search(spark, rows: list[tuple], every: int, most: int) -> set[tuple]:
    got = impact_index.nearest_vectors(spark.createDataFrame(rows, COLUMNS), F.col("vec_id") % every == 0, most).collect()
    assert len(got) == len(set(got))
    return {tuple(r) for r in got}


@pytest.mark.parametrize("size", [3, 40, 700])
def test_equals_all_pairs(spark, monkeypatch, size):
    monkeypatch.setattr(impact_index, "BLOCK_VECTORS", 300)
    drawn = random.Random(size)
    rows = [(i, [drawn.gauss(0, 0.2) for _ in range(12)], None) for i in range(size)]
    rows += [(size + i, rows[0][1], None) for i in range(size // 3)]  # many equal vectors, so ties decide
    rows += [(9000, [0.0] * 12, None), (9001, [50.0] + [0.0] * 11, None), (9002, [0.5, 0.25], None)]
    assert search(spark, rows, 10, 10) == all_pairs(rows, 10, 10)


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.0], "a"), (1, [0.5, 0.5], None), (2, None, None), (3, [None, 1.0], None), (4, [float("nan"), 1.0], None),
            (5, [float("inf"), 1.0], None), (None, [1.0, 1.0], None), (10, [], None)]
    assert search(spark, rows, 10, 3) == all_pairs(rows, 10, 3) == {(0, 1, 1, 524288), (0, 2, 10, 0), (10, 1, 0, 0), (10, 2, 1, 0)}
    assert search(spark, [], 10, 3) == set()
    repeated = [(0, [1.0], None)] * 3 + [(1, [1.0], None)] * 2
    got = impact_index.nearest_vectors(spark.createDataFrame(repeated, COLUMNS), F.col("vec_id") == 0, 5).collect()
    assert sorted(tuple(r) for r in got) == [(0, 1, 1, 1 << 20), (0, 2, 1, 1 << 20)]


def test_the_proof_stops_early(monkeypatch):
    """Vectors with few large components are told apart before the small ones are read."""
    drawn = np.random.default_rng(1)
    vectors = drawn.integers(-5, 6, (2000, 30))
    vectors[np.arange(2000), drawn.integers(0, 30, 2000)] = drawn.integers(800, 1000, 2000)
    index = impact_index.ImpactIndex(np.arange(2000), vectors)
    members = index.possible(vectors[:50], np.eye(50, 2000, dtype=bool), 10)
    exact = np.where(np.eye(50, 2000, dtype=bool), -np.inf, vectors[:50] @ vectors.T)
    assert members.sum() < 50 * 200
    assert all(row[np.argsort(-scores, kind="stable")[:10]].all() for row, scores in zip(members, exact))

"""Near-duplicate groups: against all pairs of small documents, large groups of edited copies, and odd rows."""

from __future__ import annotations

import random
from itertools import combinations

from salesmart.llm import near_duplicates
from salesmart.llm.near_duplicates import components, group_documents, keep_one_of_each_group

COLUMNS = "doc_id long, text string, component_id string"


def plain_groups(docs: dict[int, str], size: int) -> dict[int, tuple[int, int]]:
    """Shingles and smallest reachable id of each document, by comparing all pairs."""
    sets = {}
    for doc_id, text in docs.items():
        words = text.lower().split()
        sets[doc_id] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in docs}
    for a, b in combinations(sorted(docs), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in docs}


def edited_copies(chosen: random.Random) -> dict[int, str]:
    docs, number = {}, 0
    for _ in range(12):
        base = chosen.choices([f"w{i}" for i in range(400)], k=chosen.randint(3, 120))
        for _ in range(chosen.choice([1, 2, 30])):
            words = list(base)
            for _ in range(chosen.randint(0, len(words) // 9)):
                words[chosen.randrange(len(words))] = f"w{chosen.randrange(400)}"
            docs[number] = " ".join(words)
            number += 1
    return docs


def test_groups_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 700)  # so that groups take several blocks
    docs = edited_copies(random.Random(9))
    rows = spark.createDataFrame([(i, t, "x") for i, t in docs.items()], COLUMNS)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in group_documents(rows, words=2).collect()}
    assert got == plain_groups(docs, 2)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (301, 300)]
    got = {r.doc_id: r.component_id for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)} | {301: 300}


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(50_000))
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n", "x"), (4, "one", "x"), (5, "ONE", "x"), (6, "a b c", "x"), (6, "a b c", "x"),
            (7, long, "x"), (8, f"{long} end", "x"), (None, "a b c", "x")]
    docs = spark.createDataFrame(rows, COLUMNS)
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0, r.kept) for r in group_documents(docs, words=2).collect())
    assert got == [(0, 2, 0, True), (1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True), (4, 1, 4, True), (5, 1, 4, False),
                   (6, 2, 6, True), (6, 2, 6, True), (7, 49_999, 7, True), (8, 50_000, 7, False)]
    kept = keep_one_of_each_group(docs, words=2)
    assert kept.columns == docs.columns and sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 6, 7]
    assert group_documents(docs.limit(0)).count() == keep_one_of_each_group(docs.limit(0)).count() == 0

"""Benchmark leaks: whole, partial and edited passages against clean text, a plain edit distance, and odd rows."""

from __future__ import annotations

import random

import numpy as np

from salesmart.llm.benchmark_leaks import EDITS, STRETCH, ItemIndex, drop_leaking_documents, fewest_edits, find_leaks

# Made-up items and documents of random words.
CHOSEN = random.Random(11)


def words(count: int) -> list[str]:
    return ["".join(CHOSEN.choices("abcdefghijklmnop", k=CHOSEN.randint(2, 8))) for _ in range(count)]


ITEMS = [(i, " ".join(words(40)).capitalize() + "?") for i in range(30)] + [(90, "tiny"), (91, None), (92, "")]


def test_edits_against_a_plain_version():
    def plain(pattern, text):
        best = [0] * (len(text) + 1)
        for i, p in enumerate(pattern, 1):
            last, best = best, [i]
            for j, t in enumerate(text, 1):
                best.append(min(last[j] + 1, best[-1] + 1, last[j - 1] + (p != t)))
        return min(best)

    for _ in range(200):
        a, b = (np.array(CHOSEN.choices([1, 2, 3], k=CHOSEN.randint(1, 12))) for _ in range(2))
        assert fewest_edits(a, b)[0] == plain(a.tolist(), b.tolist())


def test_whole_partial_and_edited_items_are_found_in_place():
    index = ItemIndex.of([(i, t) for i, t in ITEMS if t])
    for item, text in ITEMS[:30]:
        changed = text.split()
        changed[20] = "zz"
        half = text[:STRETCH + 40]
        for leak in (text, text.upper().replace(" ", ",\n"), " ".join(changed), half):
            before = " ".join(words(50)) + ". "
            found = index.leaks([" ".join(words(80)), f"{before}{leak} {' '.join(words(60))}"])
            assert [(f[0], f[1]) for f in found] == [(1, item)]
            assert len(before) - 1 <= found[0][2] < found[0][3] <= len(before) + len(leak) + 1
    assert index.leaks([" ".join(words(30_000))]) == []


def test_passages_of_the_stated_length_are_found_wherever_they_start():
    index = ItemIndex.of([(i, t) for i, t in ITEMS[:4]])
    for item, text in ITEMS[:4]:
        for start in range(len(text) - STRETCH):
            exact = text[start:start + STRETCH]
            edited = list(exact)
            for at in CHOSEN.sample([i for i, sign in enumerate(exact) if sign != " "], STRETCH * EDITS // 100):
                edited[at] = "z"
            for passage in (exact, "".join(edited)):
                found = index.leaks([f"{' '.join(words(30))} {passage} {' '.join(words(30))}"])
                assert [f[1] for f in found] == [item], (item, start)


def test_odd_rows(spark):
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    leak = f"see {ITEMS[3][1]} there"
    rows = [(1, None, "x"), (2, "", "x"), (None, leak, "x"), (3, leak, "x"), (3, leak, "x"), (4, "tiny", "x"), (5, "fine words " * 50_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    assert sorted((r.doc_id or 0, r.item_id, r.edits) for r in find_leaks(docs, benchmark).collect()) == [(0, 3, 0), (3, 3, 0), (3, 3, 0)]
    assert sorted(r.doc_id for r in drop_leaking_documents(docs, benchmark).collect()) == [1, 2, 4, 5]
    assert find_leaks(docs, benchmark.limit(0)).count() == find_leaks(docs.limit(0), benchmark).count() == 0

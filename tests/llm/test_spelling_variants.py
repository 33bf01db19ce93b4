"""Spelling variants: the index against a plain edit distance, and the groups of made-up words."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from salesmart.llm import spelling_variants
from salesmart.llm.spelling_variants import SuffixIndex


def edits_of(word: str, letters: str) -> set[str]:
    """Every text that is one edit away from ``word``."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return (found | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def plain_variants(occurrences: list[str]) -> set[tuple]:
    counts = {w: n for w, n in Counter(occurrences).items() if len(w) >= 5 and n >= 3}
    letters = "".join(set("".join(counts)))
    near = {w: edits_of(w, letters) & set(counts) for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= 2 * counts[w] else None for w, v in best.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("letters,longest", [("ab", 7), ("abcdé", 9), ("abcdefghijklmnop𝄞", 6)])
def test_index_finds_every_edit(letters, longest):
    drawn = random.Random(longest)
    words = sorted({"".join(drawn.choices(letters, k=drawn.randint(4, longest))) for _ in range(300)})
    asked = words[::3] + ["".join(drawn.choices(letters + "xy", k=drawn.randint(4, longest + 2))) for _ in range(100)]
    asked = list(dict.fromkeys(asked))
    for exact in (0, 2):
        got = set(zip(*(c.tolist() for c in SuffixIndex(words).one_edit_away(asked, np.full(len(asked), exact)))))
        want = {(i, j) for i, w in enumerate(asked) for j, v in enumerate(words)
                if v in {e + w[len(w) - exact:] for e in edits_of(w[:len(w) - exact], letters + "xy")}}
        assert got == want


def test_groups_equal_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "INDEX_WORDS", 40)  # several blocks, and endings in several parts
    drawn = random.Random(5)
    words = ["".join(drawn.choices("aeinrst", k=drawn.randint(3, 7))) for _ in range(250)]
    words += [w[:i] + w[i + 1:] for w in words[:80] for i in (0, 2, len(w) - 1)]
    rows = [w for w in words for _ in range(int(drawn.paretovariate(0.7)) % 400)]
    rows += ["chain", "chains", "chainsx"] * 3 + ["chains"] * 4 + ["chain"] * 20 + ["l" * 3_000] * 3
    frame = spark.createDataFrame([(w, None) for w in rows] + [(None, "x")], "word string, n string")
    got = [tuple(r) for r in spelling_variants.spelling_variants(frame).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_variants(rows)
    assert ("chainsx", "chains", "chain", 3, 1, 7) in got


def test_words_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "Straße, ÉCOLE x1y the-The"), (2, None), (3, ""), (None, "word")], "doc_id long, text string")
    got = Counter(r.word for r in spelling_variants.words_of(docs).collect())
    assert got == Counter(["straße", "École", "x", "y", "the", "the", "word"])
    assert spelling_variants.spelling_variants(docs.limit(0), "text").count() == 0

"""Collocations: equal to counting every phrase by itself, with exact scores and odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from salesmart.llm import phrases

COLUMNS = "doc_id long, text string, lang string, words string"


def plain_collocations(rows: list[tuple], least: int, most: int) -> list[tuple]:
    """The same by a list of all phrases."""
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = []
    for lang, of in counts.items():
        candidates = {p: a for p, a in of.items() if a >= least and len(p) > 1}
        inside = Counter()
        for p, a in candidates.items():
            for part in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                inside[part] = max(inside[part], a)
        scored = []
        for p, a in candidates.items():
            score, _, left, right = min((1000 * a * totals[lang] // (of[p[:k]] * of[p[k:]]), k, of[p[:k]], of[p[k:]]) for k in range(1, len(p)))
            if inside[p] < a:
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        found += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                  for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:most], 1)]
    return sorted(found)


def test_equals_a_list_of_all_phrases(spark):
    drawn = random.Random(8)
    words = ["a", "b", "The", "the", "é", "É", "𝄞", "x-y", "\x1c", "\x00", " "]
    marks = [" "] * 12 + ["\t", "  ", ", ", ".", "\n", "\r", "!? "]
    rows = [(i, "".join(drawn.choice(words) + drawn.choice(marks) for _ in range(drawn.randint(0, 60))), drawn.choice(["en", "de", None]), "x")
            for i in range(300)]
    rows += [(400 + i, "once upon a time there was; a fixed phrase", "en", None) for i in range(9)]
    rows += [(500, None, "en", None), (501, "", None, None), (None, "a b " * 30_000, "und", None), rows[0]]
    frame = spark.createDataFrame(rows, COLUMNS)
    for least, most in ((7, 60), (1, 100_000)):
        got = sorted(tuple(r) for r in phrases.collocations(frame, least=least, most=most).collect())
        assert got == plain_collocations(rows, least, most)
    assert phrases.collocations(frame.limit(0)).count() == 0


def test_scores_beyond_64_bits_are_exact(spark):
    total, a, left, right = 9_000_000_000_000_003, 70_000_000_000_001, 80_000_000_000_017, 90_000_000_000_011
    counts = [("en", [], total), ("en", ["x", "y"], a), ("en", ["x"], left), ("en", ["y"], right)]
    row = phrases.scored(spark.createDataFrame(counts, "lang string, words array<string>, n long")).first()
    assert row.score == 1000 * a * total // (left * right)

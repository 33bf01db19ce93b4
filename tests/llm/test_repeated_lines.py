"""Repeated passages: against a plain version on random documents, and odd rows."""

from __future__ import annotations

import random

from salesmart.llm.repeated_lines import delete_repeated_passages

COLUMNS = "doc_id long, text string, deleted_lines string"


def plain_version(docs: list[tuple[int, str]], words: int) -> dict[int, str]:
    """Mark every line that lies in a run of enough words that also stands earlier."""
    earlier: set[tuple[str, ...]] = set()
    result = {}
    for doc_id, text in sorted(docs):
        lines = text.split("\n")
        filled = [(i, line.strip(" \t\r")) for i, line in enumerate(lines) if line.strip(" \t\r")]
        gone: set[int] = set()
        for start in range(len(filled)):
            for stop in range(start + 1, len(filled) + 1):
                run = tuple(line for _, line in filled[start:stop])
                if sum(line.count(" ") + 1 for line in run) >= words:
                    if run in earlier:
                        gone.update(range(filled[start][0], filled[stop - 1][0] + 1))
                    earlier.add(run)
        result[doc_id] = "\n".join(line for i, line in enumerate(lines) if i not in gone)
    return result


def test_random_documents(spark):
    chosen = random.Random(5)
    lines = ["a b", "c", "d e f", "g h", "", " i j k ", "l"]
    docs = [(i, "\n".join(chosen.choices(lines, k=chosen.randint(0, 12)))) for i in range(60)]
    rows = spark.createDataFrame([(*d, None) for d in docs], COLUMNS)
    got = {r.doc_id: r.text for r in delete_repeated_passages(rows, words=7).collect()}
    assert got == plain_version(docs, 7)


def test_odd_rows(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    long = "\n".join(f"{i} " * 30 for i in range(4_000))
    rows = [(1, f"one\n{passage}\ntwo", "x"), (2, f"three\n{passage}\r", "x"), (2, f"three\n{passage}\r", "x"), (3, None, "x"), (4, "", "x"),
            (None, passage, "x"), (5, long, "x"), (6, f"{long}\nend", "x"), (7, f"{passage}\nnew\n{passage}", "x"), (8, "one\ntwo", "x")]
    got = sorted(((r.doc_id or 0, r.text, r.deleted_lines) for r in delete_repeated_passages(spark.createDataFrame(rows, COLUMNS)).collect()),
                 key=lambda r: r[0])
    assert got == [(0, "", 1), (1, rows[0][1], 0), (2, "three", 1), (2, "three", 1), (3, None, 0), (4, "", 0), (5, long, 0), (6, "end", 4_000),
                   (7, "new", 2), (8, "one\ntwo", 0)]
    assert delete_repeated_passages(spark.createDataFrame([], COLUMNS)).count() == 0

"""Document quality: counts against a plain version, furniture lines of hosts, and odd rows."""

from __future__ import annotations

import random
import re

from salesmart.llm import line_frequency

COLUMNS = "doc_id long, text string, source string, kept string"


def plain_counts(text: str) -> tuple[int, ...]:
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
    lines = text.split("\n")
    again = sum(bool(re.search("[^\x20\x09-\x0d]", line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)


def test_counts_of_random_texts():
    chosen = random.Random(3)
    for _ in range(400):
        text = "".join(chosen.choices(["a", "b", "é ", " ", "\n", "\t", "#", "\x1c", " ", "a b c a b\n"], k=chosen.randint(0, 60)))
        assert line_frequency.measure(text)[:5] == plain_counts(text), repr(text)


def own_words(i: int) -> str:
    return " ".join(f"word{i}x{j}" for j in range(12))


def test_furniture_lines_and_odd_rows(spark):
    menu = "home news about contact imprint search login register help terms"
    rows = [(i, f"{menu}\n{own_words(i)}", "a", None) for i in range(30)]  # a host whose pages share a menu
    rows += [(40, f"{menu}\nonly three words", "a", None), (41, f"{menu}\nonly three words", "b", None)]
    rows += [(50 + i, own_words(99), "c", None) for i in range(30)]  # copies of one text count once
    rows += [(90, None, "a", None), (91, "", None, None), (None, own_words(5), None, None), (0, rows[0][1], "a", None),
             (92, " ".join(map(str, range(60_000))), "a", None)]
    got = line_frequency.judge_documents(spark.createDataFrame(rows, COLUMNS)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id for r in got if not r.kept} == {40, 90, 91}
    assert {r.doc_id for r in got if r.base_failed} == {90, 91}
    assert {r.n_furniture_words for r in got if r.doc_id == 0} == {10}
    assert line_frequency.judge_documents(spark.createDataFrame([], COLUMNS)).count() == 0


def test_a_host_of_ten_times_the_size_gets_the_same_verdicts(spark):
    menu, notice = "home news about contact imprint search", "the library is closed on public holidays this year"

    def verdicts(times: int) -> set[tuple]:
        # Of 500 texts, 100 have the menu and 10 the notice; all of them have few other words.
        rows = [(i, f"{menu if i < 100 else notice if i < 110 else own_words(i)}\nwith{i}x{t} some words", "a", None)
                for i in range(500) for t in range(times)]
        return {(r.doc_id, r.kept, r.n_furniture_words) for r in line_frequency.judge_documents(spark.createDataFrame(rows, COLUMNS)).collect()}

    once = verdicts(1)
    assert {i for i, _, words in once if words} == set(range(100)) and verdicts(10) == once

"""Country suggestions against a comparison of all pairs, on made-up spellings."""

from __future__ import annotations

import random
from collections import Counter

from salesmart.plans.country_spellings import EDITS, TIMES, suggest_countries


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def plain_suggestions(values: list[str]) -> set[tuple]:
    """For values without aliases or outer spaces."""
    names, forms = Counter(v.upper() for v in values), Counter(values)
    shown = {name: min((f for f in forms if f.upper() == name), key=lambda f: (-forms[f], f)) for name in names}
    found = set()
    for name, rows in names.items():
        allowed = next((edits for least, edits in EDITS.items() if len(name) >= least), 0)
        near = [(edit_distance(name, other), -n, other) for other, n in names.items() if n >= TIMES * rows]
        best = min((x for x in near if x[0] <= allowed), default=None)
        if best:
            found.add((shown[name], rows, shown[best[2]], -best[1], best[0]))
    return found


def test_suggestions_equal_a_comparison_of_all_pairs(spark):
    drawn = random.Random(5)
    countries = ["Norwegen", "Norway", "Morway", "Peru", "Iran", "Iraq", "Côte d’Ivoire", "Niger", "Nigeria", "Austria", "Australia"]
    values = [c for i, c in enumerate(countries) for _ in range(20 + 9 * i)]
    for _ in range(400):
        letters = list(drawn.choice(countries))
        for _ in range(drawn.randint(1, 3)):
            at = drawn.randrange(len(letters))
            letters[at:at + drawn.randint(0, 1)] = drawn.choice(["", "a", "R", "e"])
        values.append("".join(letters).strip() or "x")
    got = [tuple(r) for r in suggest_countries(spark.createDataFrame([(v,) for v in values], "cntry string")).collect()]
    want = plain_suggestions(values)
    assert len(got) == len(set(got)) and set(got) == want and len({w[4] for w in want}) == 2


def test_aliases_and_odd_values(spark):
    values = (["USA", "US", " united states "] * 20 + ["DE"] * 30 + ["Untied States", "GERMNY ", "germny", "DF", None, "", "  ", "n/a"]
              + ["Germany " * 5_000, "x" * 50])
    locations = spark.createDataFrame([(v, "x") for v in values], "cntry string, spelling string")
    got = {tuple(r) for r in suggest_countries(locations).collect()}
    assert got == {("Untied States", 1, "United States", 60, 2)}
    more = locations.union(locations.where("cntry = 'DE'"))
    assert {r.spelling: (r.rows, r.country) for r in suggest_countries(more).collect()} == {
        "Untied States": (1, "United States"), "GERMNY": (2, "Germany")}
    assert suggest_countries(locations.limit(0)).count() == 0

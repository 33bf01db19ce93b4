"""Comparing loads and files: changed keys, and distributions that drift, against plain versions."""

from __future__ import annotations

import datetime as dt
import random
from bisect import bisect_right
from collections import Counter

from pyspark.sql import functions as F

from salesmart.plans.delivery_drift import DriftMonitor
from salesmart.plans.load_changes import changed_keys, differing_rows
from tests.landing import SALES_HEADER, delivery, landing_frame

DAY = dt.datetime(2024, 3, 1)


def test_changed_keys(spark):
    drawn = random.Random(2)
    before = [(drawn.choice([*range(40), None]), drawn.choice("ab"), drawn.choice([None, 1])) for _ in range(150)]
    after = [r for r in before if r[0] not in (3, 4)] + [(50, "a", 1), (7, "a", 1), (7, "a", 1), (None, "c", None)]
    drawn.shuffle(after)
    frames = [spark.createDataFrame(rows, "id long, name string, n int").withColumn("dwh_create_date", F.lit(i)) for i, rows in enumerate((before, after))]
    got = {tuple(r) for r in changed_keys(differing_rows(*frames, "id")).collect()}
    want = set()
    for key in {r[0] for r in before + after}:
        old, new = Counter(r for r in before if r[0] == key), Counter(r for r in after if r[0] == key)
        if old != new:
            change = "changed" if old and new else "deleted" if old else "inserted"
            want.add((None if key is None else str(key), change, old.total(), new.total()))
    assert got == want and {w[1] for w in want} == {"changed", "deleted", "inserted"}
    swapped = {tuple(r) for r in changed_keys(differing_rows(*frames[::-1], "id")).collect()}
    assert {(key, b, a) for key, _, a, b in swapped} == {(key, a, b) for key, _, a, b in want}
    assert changed_keys(differing_rows(frames[0], frames[0], "id")).count() == 0


def test_a_shifted_column_drifts_and_equal_ones_do_not(spark, tmp_path):
    drawn = random.Random(3)

    def sales(number: int, shift: int, lines: int, day: int) -> list[tuple]:
        # Made-up sales; the price is shifted, and the amount stays.
        texts = [f"SO{i},P,1,,,,{drawn.randint(1, 400) ** 2},{drawn.randint(1, 4)},{drawn.randint(1, 900) + shift}" for i in range(lines)]
        return delivery("sales_details", f"sales_details_{number}.csv", DAY + dt.timedelta(days=day), SALES_HEADER, texts + ["bad"] * 12)

    files = [sales(1, 0, 3000, 0), sales(2, 0, 2500, 1), sales(3, 200, 2000, 2), sales(4, 0, 0, 3), sales(5, 0, 5, 4)]
    monitor = DriftMonitor(spark, str(tmp_path))
    monitor.add(landing_frame(spark, files[0] + files[2] + sales(2, 500, 900, 0)))  # a copy that is replaced later
    monitor.add(landing_frame(spark, files[1] + files[3] + files[4]))
    got = {(r.file_name, r.column_name): r for r in monitor.report().collect()}
    assert len(got) == 15
    for at, name in ((6, "sls_sales"), (7, "sls_quantity"), (8, "sls_price")):
        earlier: list[int] = []
        for number, rows in enumerate(files, 1):
            values = sorted(int(r[3].split(",")[at]) for r in rows[1:] if r[3] != "bad")
            row = got[f"sales_details_{number}.csv", name]
            assert (row.value_count, row.earlier_count) == (len(values), len(earlier))
            if values and earlier:
                exact = max(abs(bisect_right(values, x) / len(values) - bisect_right(earlier, x) / len(earlier)) for x in values + earlier)
                assert abs(row.distance - exact) < 0.01
            else:
                assert row.distance is None and not row.drifted
            earlier = sorted(earlier + values)
    assert {key for key, row in got.items() if row.drifted} == {("sales_details_3.csv", "sls_price")}

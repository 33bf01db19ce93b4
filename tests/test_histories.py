"""Stored state that grows from load to load: lasting keys, customer history, and the clustered fact."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from salesmart.plans.clustered_fact import cluster_fact_sales
from salesmart.plans.customer_history import VALUES, CustomerHistory, customer_history
from salesmart.plans.gold import Star
from salesmart.plans.key_register import KeyRegister
from salesmart.plans.silver import silver_customers
from salesmart.schemas import CRM_CUST_INFO, CRM_PRD_INFO, CRM_SALES_DETAILS
from salesmart.sources.store import TableStore
from tests.conftest import data_dir


def test_keys_last_and_late_members_get_their_sales(spark, tmp_path):
    def customers(*ids):
        return spark.createDataFrame([(i, None, None, None, None, None, None) for i in ids], CRM_CUST_INFO.schema)

    def products(*keys):
        return spark.createDataFrame([(i, k, None, None, None, None, None) for i, k in enumerate(keys)], CRM_PRD_INFO.schema)

    register = KeyRegister(spark, str(tmp_path))
    register.load(customers(10, 9, None, 9), products("AA-BB-x1 ", "CC-DD-X1", None), None)
    for _ in range(2):  # a load that runs again gives no new keys
        register.load(customers(2, 10, 100), products("AA-BB-A7"), 2021)
    sales = [("SO1", number, customer, None, None, None, None, None, None) for number, customer in (("a7", 2), ("X1", 2), ("a7 ", 5), (None, None))]
    got = {tuple(r) for r in register.with_sales(spark.createDataFrame(sales, CRM_SALES_DETAILS.schema)).collect()}
    assert got == {("customer", "9", None, 1, 0), ("customer", "10", None, 2, 0), ("customer", "2", 2021, 3, 2), ("customer", "100", 2021, 4, 0),
                   ("product", "X1", None, 1, 1), ("product", "A7", 2021, 2, 2)}


def plain_periods(rows: list[tuple]) -> Counter:
    """Periods from clean one-letter names, by walking through each customer's days."""
    days = defaultdict(dict)
    for row in rows:
        day = days[row[0]]
        day[row[6]] = min(day.get(row[6], row), row, key=lambda r: r[1:6])
    found = Counter()
    for customer, states in days.items():
        begun = []
        for day in sorted(states, key=lambda d: d or dt.date.min):
            if not begun or begun[-1][1] != states[day][1:6]:
                begun.append((day, states[day][1:6]))
        ends = [day - dt.timedelta(days=1) for day, _ in begun[1:]] + [None]
        found.update((customer, day, end, *values) for (day, values), end in zip(begun, ends))
    return found


def test_history_does_not_depend_on_the_order_of_deliveries(spark, tmp_path):
    drawn = random.Random(4)
    rows = [(drawn.randint(1, 6), "K", drawn.choice("AB"), "L", drawn.choice(["Single", "n/a"]), "n/a",
             drawn.choice([None, dt.date(2020, 1, drawn.randint(1, 9))])) for _ in range(80)]
    raw = {"Single": "S", "n/a": "?"}  # made-up codes that the clean layer turns into the values above
    # Both codes keep the order of their clean values only if ties compare them the same way.
    raw_rows = [(*r[:4], raw[r[4]], "?", r[6]) for r in rows]
    labels = {v: k for k, v in raw.items()}
    want = Counter((*r[:6], labels[r[6]], "n/a") for r in plain_periods(raw_rows).elements())
    for order in range(2):
        drawn.shuffle(raw_rows)
        history = CustomerHistory(spark, f"{tmp_path}/{order}")
        for start in range(0, 80, 30):
            history.update(spark.createDataFrame(raw_rows[start:start + 35], CRM_CUST_INFO.schema))
        assert Counter(map(tuple, history.read().collect())) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_last_periods_equal_the_clean_customers(spark, folder):
    last = customer_history(spark, data_dir(folder)).where("valid_to IS NULL").select("cst_id", *VALUES)
    clean = silver_customers(spark, data_dir(folder)).select("cst_id", *VALUES)
    assert last.count() == clean.count() and last.exceptAll(clean).count() == 0


def test_lookups_read_part_of_the_clustered_fact(spark):
    rows = {r.column_name: r for r in cluster_fact_sales(spark, data_dir("sf0.01")).collect()}
    fact = Star.from_folder(spark, data_dir("sf0.01")).fact_sales
    stored = TableStore(spark).read("gold", "clustered_fact_sales")
    assert stored.exceptAll(fact).count() == 0 and {r.row_count for r in rows.values()} == {fact.count()}
    for name, row in rows.items():
        assert 56 <= row.file_count <= 72 and row.mean_files <= 40
        assert row.distinct_values == stored.where(f"{name} IS NOT NULL").select(name).distinct().count()

"""Joins by an id that a large share of the rows has, in rows made up here."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from salesmart.operators import joins
from salesmart.plans.gold import build_fact_sales
from salesmart.plans.stored_star import StoredStar
from salesmart.schemas import CRM_SALES_DETAILS


@pytest.fixture()
def large_customers(spark, monkeypatch):
    """As with too many customers to broadcast; small partitions are kept apart."""
    monkeypatch.setattr(joins, "BROADCAST_MAX_BYTES", 100)
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in changed}
    for values in (changed, before):
        for name, value in values.items():
            spark.conf.set(name, value)
        if values is changed:
            yield


def largest_share(df) -> float:
    """The share of the rows that the largest partition has."""
    rows = [r[1] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(rows) / sum(rows)


def test_lines_of_one_large_account_are_joined_in_many_tasks(spark, large_customers):
    ids = [7 if i % 10 else i % 50 or None for i in range(2000)]
    sales = spark.createDataFrame([(f"SO{i}", "P", c, None, None, None, i, 1, 1) for i, c in enumerate(ids)], CRM_SALES_DETAILS.schema)
    customers = spark.createDataFrame([(i, i + 100, f"C{i}") for i in (7, 7, *range(10, 30))], "customer_id long, customer_key long, country string")
    products = spark.createDataFrame([("P", 1)], "product_number string, product_key long")
    fact = build_fact_sales(sales, products, customers, customer_attrs=["country"], measured=True)
    expected = Counter(c + 100 if c in (7, 10, 20) else None for c in ids for _ in range(2 if c == 7 else 1))
    assert Counter(r.customer_key for r in fact.collect()) == expected
    assert largest_share(fact.select("customer_key", "country")) < 0.5

    stored = StoredStar({"dim_customers": customers.dropDuplicates(["customer_key"]), "dim_products": products, "fact_sales": fact.drop("country")})
    again = stored.fact(customer_attrs=["country"])
    assert Counter(r.country for r in again.collect()) == Counter({c and f"C{c - 100}": n for c, n in expected.items()})
    assert largest_share(again.select("customer_key", "country")) < 0.5

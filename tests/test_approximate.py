"""Approximate reports against exact answers computed here, within their stated bounds."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from salesmart.functions.dates import int_to_date
from salesmart.plans import analytics
from salesmart.plans.gold import Star
from salesmart.sources.raw import RawTables
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_customers_per_month_within_five_percent(spark, folder):
    path = data_dir(folder)
    sales = RawTables(spark, path).crm_sales_details.withColumn("d", int_to_date("sls_order_dt"))
    exact = {r[0]: (r[1], r[2]) for r in sales.filter(F.col("d").isNotNull())
             .groupBy(F.trunc("d", "month")).agg(F.countDistinct("sls_cust_id"), F.count(F.lit(1))).collect()}
    got = {r.month: (r.approx_customers, r.lines) for r in analytics.approx_customers_by_month(spark, path).collect()}
    assert set(got) == set(exact)
    for month, (approx, lines) in got.items():
        assert lines == exact[month][1]
        assert abs(approx - exact[month][0]) <= 0.05 * exact[month][0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_amount_quantiles_within_one_percent_of_rank(spark, folder):
    path = data_dir(folder)
    fact = Star.from_folder(spark, path).fact(product_attrs=["category"]).filter(F.col("sales_amount").isNotNull())
    amounts: dict = {}
    for r in fact.select("category", "sales_amount").collect():
        amounts.setdefault(r.category, []).append(r.sales_amount)
    got = analytics.approx_amount_quantiles(spark, path).collect()
    assert {r.category for r in got} == set(amounts)
    for r in got:
        values = sorted(amounts[r.category])
        n = len(values)
        assert r.n == n
        for value, q in ((r.median, 0.5), (r.p90, 0.9)):
            ranks = [i for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_products(spark, folder):
    path = data_dir(folder)
    keys = (RawTables(spark, path).crm_sales_details
            .select(F.upper(F.rtrim("sls_prd_key")).alias("k")).filter(F.col("k").isNotNull()))
    counts = Counter(r.k for r in keys.collect())
    n = sum(counts.values())
    got = {r.product_key: r.approx_lines for r in analytics.approx_top_products(spark, path).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.005 * n and abs(v - counts[k]) <= 0.001 * n for k, v in got.items())

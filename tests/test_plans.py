"""Physical plans: no Python in the hot path, no needless shuffles, pruned scans."""

from __future__ import annotations

import pytest

from salesmart.operators import joins
from salesmart.plans import analytics, silver
from salesmart.plans.gold import Star
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_sales_is_one_stage_without_shuffle(spark):
    text = plan(silver.silver_sales(spark, data_dir("sf0.01")))
    assert "Exchange" not in text and "PythonUDF" not in text


@pytest.mark.parametrize("name", ["revenue_by_year_country_category", "customer_summary", "product_performance",
                                  "customer_revenue_deciles", "monthly_sales_trend"])
def test_reports_run_in_the_jvm(spark, name):
    text = plan(getattr(analytics, name)(spark, data_dir("sf0.01")))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_dimensions_have_no_single_partition_step(spark):
    star = Star.from_folder(spark, data_dir("sf0.01"))
    for df in (star.dim_customers, star.dim_products):
        assert "SinglePartition" not in plan(df)


def test_flagship_broadcasts_lookups_and_prunes_the_scan(spark):
    df = analytics.revenue_by_year_country_category(spark, data_dir("sf0.01"))
    text = plan(df)
    assert text.count("BroadcastHashJoin") >= 2 and "SortMergeJoin" not in text
    scan = [line for line in text.splitlines() if "crm_sales_details" in line and "ReadSchema" in line]
    assert scan and all("sls_ship_dt" not in line and "sls_due_dt" not in line for line in scan)


def test_fact_lookups_are_not_forced_into_broadcast_above_the_bound(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_MAX_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(Star.from_folder(spark, data_dir("sf0.01")).fact_sales)
        assert "SortMergeJoin" in text or "ShuffledHashJoin" in text
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_stored_fact_prunes_partitions_by_year(spark):
    from salesmart.plans import pipeline
    from salesmart.sources.store import TableStore
    pipeline.materialize_fact_sales(spark, data_dir("sf0.01")).collect()
    stored = TableStore(spark).read("gold", "fact_sales")
    one_year = stored.filter("order_year = 2023")
    text = one_year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in text and "order_year" in text.split("PartitionFilters")[1].split("]")[0]
    assert one_year.count() == stored.groupBy("order_year").count().filter("order_year = 2023").first()[1]

"""Stored tables and warehouse jobs: all-or-nothing replacement, failures, reruns."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from salesmart.plans.bronze import run_bronze_load
from salesmart.plans.pipeline import LoadFailed, publish, run_silver_load, run_warehouse_refresh, stored_star
from salesmart.schemas import RAW_TABLES
from salesmart.sources.raw import RawTables
from salesmart.sources.store import TableStore
from tests.conftest import data_dir
from tests.landing import landing_frame, sales_log

AS_OF = dt.datetime(2025, 1, 1)


def copy_raw(spark, target: str, replace: dict | None = None) -> str:
    """Copy the smallest raw tables to ``target``, swapping in the given DataFrames."""
    source = RawTables(spark, data_dir("sf0.001"))
    for spec in RAW_TABLES:
        df = (replace or {}).get(spec.name, source[spec.name])
        df.write.mode("overwrite").parquet(f"{target}/{spec.name}.parquet")
    return target


def test_failed_replacement_keeps_previous_table(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/wh")
    first = spark.range(10).withColumnRenamed("id", "v")
    assert store.replace(first, "silver", "t").rows == 10
    failing = spark.range(100).select(
        F.when(F.col("id") == 57, F.raise_error(F.lit("injected failure"))).otherwise(F.col("id")).alias("v"))
    with pytest.raises(Exception):
        store.replace(failing, "silver", "t")
    assert sorted(r.v for r in store.read("silver", "t").collect()) == list(range(10))
    store.replace(spark.range(3).withColumnRenamed("id", "v"), "silver", "t")
    spark.sql("DROP TABLE silver.t")
    assert sorted(r.v for r in TableStore(spark, f"{scratch_dir}/wh").read("silver", "t").collect()) == [0, 1, 2]


def test_silver_load_stops_at_impossible_date(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/wh")
    good = copy_raw(spark, f"{scratch_dir}/good")
    audit = run_silver_load(RawTables(spark, good), store, AS_OF)
    assert [a.status for a in audit] == ["succeeded"] * 6
    before = {t.name: store.read("silver", t.name).count() for t in RAW_TABLES}

    sales = RawTables(spark, data_dir("sf0.001")).crm_sales_details
    bad_line = spark.createDataFrame([("SO-BAD", "X", 1, 20240230, 20240301, 20240302, 1, 1, 1)], sales.schema)
    customers = RawTables(spark, data_dir("sf0.001")).crm_cust_info.limit(10)
    bad = copy_raw(spark, f"{scratch_dir}/bad", {"crm_sales_details": sales.unionByName(bad_line),
                                                  "crm_cust_info": customers})
    with pytest.raises(LoadFailed) as failure:
        run_silver_load(RawTables(spark, bad), store, AS_OF)
    rows = failure.value.audit
    assert [(a.table_name, a.status) for a in rows] == [
        ("crm_cust_info", "succeeded"), ("crm_prd_info", "succeeded"), ("crm_sales_details", "failed")]
    assert rows[2].row_count is None and rows[2].error_class and rows[2].error_message
    assert store.read("silver", "crm_cust_info").count() < before["crm_cust_info"]
    assert store.read("silver", "crm_sales_details").count() == before["crm_sales_details"]
    assert store.read("silver", "erp_loc_a101").count() == before["erp_loc_a101"]


def test_oversized_text_fails_the_insert(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/wh")
    locations = RawTables(spark, data_dir("sf0.001")).erp_loc_a101
    long_country = spark.createDataFrame([("CS-1", "C" * 21)], locations.schema)
    bad = copy_raw(spark, f"{scratch_dir}/bad", {"erp_loc_a101": locations.unionByName(long_country)})
    with pytest.raises(LoadFailed) as failure:
        run_silver_load(RawTables(spark, bad), store, AS_OF)
    assert failure.value.audit[-1].table_name == "erp_loc_a101"
    assert not store.exists("silver", "erp_loc_a101")


def test_bronze_load_and_rerun(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/wh")
    lines = landing_frame(spark, sales_log(dt.datetime(2024, 1, 3)))
    summary, audit = run_bronze_load(spark, lines, store)
    got = {r.table_name: tuple(r)[1:] for r in summary.collect()}
    assert got["crm_sales_details"] == (3, 1, 5, 26)
    assert got["crm_cust_info"] == (0, 0, 0, 0)
    first = Counter(map(tuple, store.read("bronze", "crm_sales_details").collect()))
    run_bronze_load(spark, lines, store)
    assert Counter(map(tuple, store.read("bronze", "crm_sales_details").collect())) == first
    assert store.read("bronze", "rejected_lines").count() == 26


def test_warehouse_refresh_twice_gives_same_tables(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/wh")
    lines = RawTables(spark, data_dir("sf0.01")).feed_lines
    first = run_warehouse_refresh(spark, lines, store, AS_OF)
    assert len(first) == 15 and all(a.status == "succeeded" for a in first)
    snapshot = {t.name: Counter(map(tuple, store.read("silver", t.name).collect())) for t in RAW_TABLES}
    second = run_warehouse_refresh(spark, lines, store, AS_OF)
    assert [(a.layer, a.table_name, a.row_count) for a in second] == [(a.layer, a.table_name, a.row_count)
                                                                      for a in first]
    assert {t.name: Counter(map(tuple, store.read("silver", t.name).collect())) for t in RAW_TABLES} == snapshot
    publish(stored_star(store, AS_OF))
    assert spark.sql("SELECT count(*) FROM fact_sales").first()[0] == first[-1].row_count


def test_gold_views_follow_later_loads(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/wh")
    full = copy_raw(spark, f"{scratch_dir}/full")
    run_silver_load(RawTables(spark, full), store, AS_OF)
    publish(stored_star(store, AS_OF))
    before = spark.sql("SELECT count(*) FROM dim_customers").first()[0]
    customers = RawTables(spark, data_dir("sf0.001")).crm_cust_info.filter("cst_id IS NOT NULL").limit(20)
    fewer = copy_raw(spark, f"{scratch_dir}/fewer", {"crm_cust_info": customers})
    run_silver_load(RawTables(spark, fewer), store, AS_OF)
    after = spark.sql("SELECT count(*) FROM dim_customers").first()[0]
    assert after < before
    assert spark.sql("SELECT count(DISTINCT customer_id) FROM dim_customers").first()[0] == \
        store.read("silver", "crm_cust_info").count()


def test_warehouse_refresh_records_a_clean_layer_failure(spark, scratch_dir):
    from tests.landing import SALES_HEADER, delivery
    store = TableStore(spark, f"{scratch_dir}/wh")
    # Made-up extract: one sales line with an order date that no calendar has.
    rows = delivery("sales_details", "sales_details_20240301_1.csv", dt.datetime(2024, 3, 2), SALES_HEADER,
                    ["SO1,PX1,1,20240230,20240302,20240310,10,1,10"])
    audit = run_warehouse_refresh(spark, landing_frame(spark, rows), store, AS_OF)
    assert len(audit) == 15
    status = {(a.layer, a.table_name): a.status for a in audit}
    assert all(status[("bronze", t.name)] == "succeeded" for t in RAW_TABLES)
    assert status[("silver", "crm_cust_info")] == "succeeded" and status[("silver", "crm_prd_info")] == "succeeded"
    assert status[("silver", "crm_sales_details")] == "failed"
    assert all(status[("silver", n)] == "failed" for n in ("erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"))
    assert all(status[("gold", v)] == "failed" for v in ("dim_customers", "dim_products", "fact_sales"))
    assert store.read("bronze", "crm_sales_details").count() == 1


def test_gold_views_follow_full_refreshes(spark, scratch_dir):
    from salesmart.plans import pipeline
    path = data_dir("sf0.001")
    pipeline.publish_gold_views(spark, path)
    lines = spark.sql("SELECT count(*) FROM fact_sales").first()[0]
    fewer = copy_raw(spark, f"{scratch_dir}/fewer", {"crm_sales_details": RawTables(spark, path).crm_sales_details.limit(100)})
    pipeline.full_refresh(spark, fewer)
    assert 100 <= spark.sql("SELECT count(*) FROM fact_sales").first()[0] < 150 < lines  # a few keys match several rows
    pipeline.full_refresh(spark, path)
    assert spark.sql("SELECT count(*) FROM fact_sales").first()[0] == lines


def test_load_audit_returns_the_failed_row(spark, scratch_dir):
    from salesmart.plans import pipeline
    locations = RawTables(spark, data_dir("sf0.001")).erp_loc_a101
    long_country = spark.createDataFrame([("CS-1", "C" * 21)], locations.schema)  # made up: longer than the column
    bad = copy_raw(spark, f"{scratch_dir}/bad", {"erp_loc_a101": locations.unionByName(long_country)})
    audit = pipeline.load_audit(spark, bad).collect()
    assert [a.status for a in audit] == ["succeeded"] * 4 + ["failed"] and "erp_loc_a101.cntry exceeds" in audit[-1].error_message


def test_warehouse_refresh_records_a_raw_layer_failure(spark, scratch_dir, monkeypatch):
    from salesmart.plans import bronze
    store = TableStore(spark, f"{scratch_dir}/wh")

    def broken(parsed, with_source=False):
        raise RuntimeError("disk full\nsecond line")  # made up

    monkeypatch.setattr(bronze, "accepted_rows", broken)
    audit = run_warehouse_refresh(spark, landing_frame(spark, sales_log(dt.datetime(2024, 1, 3))), store, AS_OF)
    assert len(audit) == 15 and {a.status for a in audit} == {"failed"}
    assert audit[0].error_message == "disk full\nsecond line"
    assert TableStore(spark, f"{scratch_dir}/wh").read("audit", "load_log").count() == 15


def test_a_new_column_is_read_after_a_replacement(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/wh")
    store.replace(spark.range(3), "silver", "layout_test")
    store.replace(spark.range(4).selectExpr("id", "id * 2 AS twice"), "silver", "layout_test")
    assert store.read("silver", "layout_test").agg({"twice": "sum"}).first()[0] == 12


def test_replacing_a_table_reads_no_stored_file_for_its_columns(spark, scratch_dir, monkeypatch):
    store = TableStore(spark, f"{scratch_dir}/wh")
    store.replace(spark.range(3), "layout_check", "t")
    with monkeypatch.context() as patched:
        patched.setattr(type(spark.read), "parquet", lambda *_: pytest.fail("read a stored file"))
        store.replace(spark.range(5), "layout_check", "t")
        store.replace(spark.range(2).selectExpr("id", "id + 1 AS more"), "layout_check", "t")
    assert {tuple(r) for r in store.read("layout_check", "t").collect()} == {(0, 1), (1, 2)}

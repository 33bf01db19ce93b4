"""Forgetting customers: nothing names them afterwards, in any file, also when a run stops part way."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from salesmart.plans import erasure
from salesmart.plans.pipeline import run_silver_load, stored_star
from salesmart.plans.stored_star import store_star
from salesmart.schemas import RAW_BY_NAME, RAW_TABLES
from salesmart.sources.store import StoredTables, TableStore

AS_OF = dt.datetime(2025, 1, 1)

# Made-up records: customer 1 has two keys over time, and ERP ids in other spellings.
ROWS = {
    "crm_cust_info": [(1, "CS00000001", "Ann", "A", "S", "F", None), (1, "CS00000091", "Ann", "A", "S", "F", dt.date(2021, 1, 1)),
                      (2, "CS00000002", "Bob", "B", "S", "M", None), (None, "CS00000003", "Cy", "C", "S", "M", None)],
    "erp_cust_az12": [("NASCS00000001", None, "F"), ("cs00000091 ", None, "F"), ("CS00000002", None, "M"), (None, None, "M")],
    "erp_loc_a101": [("CS-00000001", "DE"), ("cs-0000-0091", "DE"), ("CS-00000002", "US")],
    "crm_sales_details": [("SO1", "P", 1, 20240101, None, None, 1, 1, 1), ("SO1", "P", 1, 20240101, None, None, 1, 1, 1),
                          ("SO2", "P", 2, 20240101, None, None, 1, 1, 1), ("SO3", "P", None, 20240101, None, None, 1, 1, 1)],
}


def test_nothing_names_them_afterwards(spark, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path))
    for table in RAW_TABLES:
        store.replace(spark.createDataFrame(ROWS.get(table.name, []), RAW_BY_NAME[table.name].schema), "bronze", table.name)
    run_silver_load(StoredTables(store, "bronze"), store, AS_OF)
    store_star(stored_star(store, AS_OF), store.root)
    ids = spark.createDataFrame([(1,), (77,), (None,)], "id long")

    with monkeypatch.context() as patched:  # stops once the raw records are erased
        patched.setattr(erasure, "run_silver_load", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            erasure.forget_customers(store, ids, AS_OF)
    rows = {r.table_name: tuple(r)[1:] for r in erasure.forget_customers(store, ids, AS_OF).collect()}
    assert rows["dim_customers"] == (2, 1, 1) and rows["fact_sales"] == (4, 4, 2)
    assert rows["crm_cust_info"] == (2, 2, 0) and rows["erp_cust_az12"] == (2, 2, 0)  # gone before the stop

    folders = {str(f.parent) for f in Path(tmp_path).rglob("*.parquet") if "audit" not in str(f)}
    for folder in folders:
        texts = spark.read.parquet(folder).select(F.to_json(F.struct("*")).alias("row")).collect()
        assert not [r.row for r in texts if "0001" in r.row or "0091" in r.row or "Ann" in r.row or '"sls_cust_id":1,' in r.row], folder
    again = {r.table_name: r.erased for r in erasure.forget_customers(store, ids, AS_OF).collect()}
    assert set(again.values()) == {0}


def test_the_star_is_built_anew_only_once(spark, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path))
    for table in RAW_TABLES:
        store.replace(spark.createDataFrame(ROWS.get(table.name, []), RAW_BY_NAME[table.name].schema), "bronze", table.name)
    run_silver_load(StoredTables(store, "bronze"), store, AS_OF)
    store_star(stored_star(store, AS_OF), store.root)
    built = []
    monkeypatch.setattr(erasure, "stored_star", lambda *args: built.append(args) or stored_star(*args))
    rows = {r.table_name: tuple(r)[1:] for r in erasure.forget_customers(store, spark.createDataFrame([(1,)], "id long"), AS_OF).collect()}
    assert rows["dim_customers"] == (2, 1, 1) and rows["fact_sales"] == (4, 4, 2) and len(built) == 1

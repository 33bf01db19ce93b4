"""Erases customers from all layers of a stored warehouse on request. Their sales stay, without a customer.

Stored tables keep one older copy, so each erased table is written twice, and no copy with the
customers is left. What identifies them is stored until the erasure is complete: a run
that stopped can then finish, even if it had already erased the records that link an id to its ERP keys.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.text import match_key
from salesmart.operators.joins import broadcast_if_small
from salesmart.plans.pipeline import run_silver_load, stored_star
from salesmart.plans.silver import clean_erp_id
from salesmart.plans.stored_star import copy_star, open_star, store_star
from salesmart.schemas import RAW_TABLES
from salesmart.settings import AS_OF
from salesmart.sources.store import StoredTables, TableStore


def replace_all_copies(df: DataFrame, store: TableStore, layer: str, name: str) -> int:
    """Replace a stored table and its older copy. Returns the rows written."""
    rows = store.replace(df, layer, name).rows
    store.replace(store.read(layer, name), layer, name)
    return rows


def _requested(store: TableStore, ids: DataFrame) -> DataFrame:
    """Ids to forget with the ERP keys of their records, stored before anything is erased, those of a stopped run included."""
    customers = store.read("bronze", "crm_cust_info").select(F.col("cst_id").alias("known"), match_key("cst_key").alias("erp_key"))
    wanted = ids.select(F.col(ids.columns[0]).cast("long").alias("id")).where("id IS NOT NULL").distinct()
    wanted = wanted.join(customers, F.col("id") == F.col("known"), "left").select("id", "erp_key")
    if store.exists("erasure", "requests"):
        wanted = wanted.union(store.read("erasure", "requests"))
    store.replace(wanted.distinct(), "erasure", "requests")
    return store.read("erasure", "requests")


def forget_customers(store: TableStore, ids: DataFrame, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Erase the customers with the ids in the first column of ``ids``, and build the clean tables and the star anew.

    Goes: their CRM records, and ERP records whose clean id equals the key of one of them. Sales lines stay, with no
    customer id. Returns for each table its rows before and after, and how many were erased or, in the sales, lost their customer."""
    requests = _requested(store, ids)
    listed = broadcast_if_small(requests.select("id").distinct())
    keys = broadcast_if_small(requests.select("erp_key").where("erp_key IS NOT NULL").distinct())
    star = open_star(store.spark, store.root)
    members = star["dim_customers"].join(listed, F.col("customer_id") == F.col("id"), "left_semi")
    linked = star["fact_sales"].join(broadcast_if_small(members.select("customer_key")), "customer_key", "left_semi")
    before = {name: star[name].count() for name in ("dim_customers", "fact_sales")}
    erased = {"dim_customers": members.count(), "fact_sales": linked.count()}
    after: dict[str, int] = {}

    for name, key, gone in (("erp_cust_az12", match_key(clean_erp_id("cid")), keys), ("erp_loc_a101", match_key(F.translate("cid", "-", "")), keys),
                            ("crm_cust_info", F.col("cst_id"), listed)):
        rows = store.read("bronze", name)
        before[name] = rows.count()
        after[name] = replace_all_copies(rows.join(gone, key == F.col(gone.columns[0]), "left_anti"), store, "bronze", name)
        erased[name] = before[name] - after[name]
    sales = store.read("bronze", "crm_sales_details")
    before["crm_sales_details"] = sales.count()
    marked = sales.join(listed, F.col("sls_cust_id") == F.col("id"), "left")
    erased["crm_sales_details"] = marked.where("id IS NOT NULL").count()
    anonymous = marked.withColumn("sls_cust_id", F.when(F.col("id").isNull(), F.col("sls_cust_id"))).select(sales.columns)
    after["crm_sales_details"] = replace_all_copies(anonymous, store, "bronze", "crm_sales_details")

    run_silver_load(StoredTables(store, "bronze"), store, as_of)
    for table in RAW_TABLES:
        store.replace(store.read("silver", table.name), "silver", table.name)
    store_star(stored_star(store, as_of), store.root)
    after |= {name: rows for name, rows in copy_star(store.spark, store.root).items() if name in before}
    replace_all_copies(store.read("erasure", "requests").limit(0), store, "erasure", "requests")
    return store.spark.createDataFrame([(name, before[name], after[name], erased[name]) for name in before],
                                       "table_name string, rows_before long, rows_after long, erased long")

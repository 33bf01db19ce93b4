"""Loads folders of extract files through all layers, and accounts for every line on the way."""

from __future__ import annotations

import datetime as _dt
import time
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans.audit import AuditRow, LoadFailed, record_audit
from salesmart.plans.bronze import run_bronze_load
from salesmart.plans.pipeline import GOLD_VIEWS, run_silver_load, skipped_tables, stored_star
from salesmart.plans.stored_star import open_star, store_star
from salesmart.schemas import RAW_TABLES
from salesmart.settings import AS_OF, checkpoint_dir
from salesmart.sources.extracts import read_extract_folder
from salesmart.sources.store import StoredTables, TableStore


def run_extract_load(spark: SparkSession, path: str, store: TableStore, as_of: _dt.datetime = AS_OF) -> list[AuditRow]:
    """Load the files under ``path`` into the raw tables, clean them, and store the star schema.

    Returns one audit row for each table of every layer, also when a layer fails: its
    later tables and those of later layers then count as failed and keep their earlier rows."""
    audit: list[AuditRow] = []
    try:
        lines = read_extract_folder(spark, path, f"{checkpoint_dir(spark)}/extracts-{uuid4()}")
        audit += run_bronze_load(spark, lines, store)[1]
        audit += run_silver_load(StoredTables(store, "bronze"), store, as_of)
        start = time.monotonic()
        rows = store_star(stored_star(store, as_of), store.root)
        gold = [AuditRow.succeeded("gold", name, rows[name], start) for name in GOLD_VIEWS]
    except Exception as error:
        audit += error.audit if isinstance(error, LoadFailed) else []
        return audit + skipped_tables(store, audit, error)
    record_audit(store, gold)
    return audit + gold


def account_for_lines(store: TableStore) -> DataFrame:
    """What became of the lines of the last load, for each feed: rejected, lost with a failed file, or stored.

    The rows of the raw, clean and gold tables are counted in the tables themselves, so
    ``data_lines = rejected + lost + raw_rows`` holds only if the load kept every line."""
    spark = store.spark
    star = open_star(spark, store.root)
    gold = {"crm_cust_info": "dim_customers", "crm_prd_info": "dim_products", "crm_sales_details": "fact_sales"}
    counts = [(t.feed, t.name, store.read("bronze", t.name).count(), store.read("silver", t.name).count(),
               star[gold[t.name]].count() if t.name in gold else None) for t in RAW_TABLES]
    stored = spark.createDataFrame(counts, "feed string, table_name string, raw_rows long, clean_rows long, gold_rows long")
    good = F.col("data_lines") - F.col("rows_rejected")
    return stored.join(store.read("bronze", "load_summary"), "table_name").select(
        "feed", F.col("files").cast("long").alias("files"), F.col("failed_files").cast("long").alias("failed_files"), "data_lines",
        F.col("rows_rejected").alias("rejected"), (good - F.col("rows_loaded")).alias("lost"), "raw_rows", "clean_rows", "gold_rows")

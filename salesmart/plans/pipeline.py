"""Warehouse jobs: clean-layer load, gold views, full refresh and the stored fact.

Every table write goes through :class:`TableStore`, which replaces a table as
one unit, so a job that stops part way leaves each table either fully old or
fully new, and rerunning a job gives the same tables.
"""

from __future__ import annotations

import datetime as _dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.text import text_length
from salesmart.plans.audit import AuditRow, LoadFailed, audit_frame, record_audit
from salesmart.plans.bronze import run_bronze_load
from salesmart.plans.gold import Star
from salesmart.plans.silver import SILVER_BUILDERS, StoredSilver
from salesmart.schemas import RAW_BY_NAME, RAW_TABLES, TEXT_LIMIT
from salesmart.settings import AS_OF
from salesmart.sources.raw import RawTables
from salesmart.sources.store import StoredTables, TableStore

GOLD_VIEWS = ("dim_customers", "dim_products", "fact_sales")

# Session setting that tells what the three names stand for.
_STORED_STAR = "salesmart.names.of.stored.star"


def clean_text_limits(table_name: str, columns: list[str]) -> dict[str, int]:
    """Text limits of a clean table's columns (the raw layout's clean limits; 50 otherwise)."""
    spec = RAW_BY_NAME[table_name]
    limits = {c.name: c.clean_limit for c in spec.text_columns}
    return {c: limits.get(c, TEXT_LIMIT) for c in columns}


def conform(df: DataFrame, limits: dict[str, int], table_name: str) -> DataFrame:
    """Fail the write when any text value exceeds its column's limit.

    The check runs inside the write's own projection (``raise_error``), so an
    oversized value fails the job without an extra pass over the data, and the
    store never publishes the partial result."""
    checked = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in limits and isinstance(f.dataType, T.StringType):
            limit = limits[f.name]
            message = F.lit(f"{table_name}.{f.name} exceeds {limit} characters: ")
            c = F.when(text_length(c) > limit, F.raise_error(F.concat(message, c))).otherwise(c).cast("string")
        checked.append(c.alias(f.name))
    return df.select(*checked)


def run_silver_load(raw, store: TableStore, as_of: _dt.datetime = AS_OF) -> list[AuditRow]:
    """Rebuild the six clean tables in order; stop and raise at the first failure.

    Tables already rebuilt keep their new rows; the failing table and later ones
    keep their previous rows. The audit rows are appended to the stored log."""
    audit: list[AuditRow] = []
    for name, build in SILVER_BUILDERS.items():
        start = time.monotonic()
        try:
            clean = build(raw[name], as_of)
            text_cols = [f.name for f in clean.schema.fields if isinstance(f.dataType, T.StringType)]
            result = store.replace(conform(clean, clean_text_limits(name, text_cols), name), "silver", name)
            audit.append(AuditRow.succeeded("silver", name, result.rows, start))
        except Exception as error:
            audit.append(AuditRow.failed("silver", name, error, start))
            record_audit(store, audit)
            republish(store, as_of)
            raise LoadFailed(f"clean load stopped at {name}: {error}", audit) from error
    record_audit(store, audit)
    republish(store, as_of)
    return audit


def republish(store: TableStore, as_of: _dt.datetime = AS_OF) -> None:
    """Renew views that are published over clean tables: they are snapshots of the tables they were built from.

    Names that stand for a stored star keep standing for it."""
    if (store.spark.conf.get(_STORED_STAR, "false") == "false" and any(store.spark.catalog.tableExists(v) for v in GOLD_VIEWS)
            and all(store.exists("silver", t) for t in SILVER_BUILDERS)):
        publish(stored_star(store, as_of))


def publish_tables(tables: dict[str, DataFrame], stored: bool | None = None) -> dict[str, DataFrame]:
    """Register tables under their names for SQL users. ``stored`` tells whether the star's names now stand for a stored star."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
        if stored is not None:
            df.sparkSession.conf.set(_STORED_STAR, str(stored).lower())
    return tables


def publish(star: Star) -> dict[str, DataFrame]:
    """Register the star schema under its view names for SQL users.

    The views are built over the stored clean tables and must be published
    again after each load (the loads below do so)."""
    return publish_tables({name: getattr(star, name) for name in GOLD_VIEWS}, stored=False)


def stored_star(store: TableStore, as_of: _dt.datetime = AS_OF) -> Star:
    return Star(None, as_of, silver=StoredSilver(StoredTables(store, "silver")))


def _audit_result(spark: SparkSession, audit: list[AuditRow], columns: list[str]) -> DataFrame:
    return audit_frame(spark, audit).select(*columns)


# Query entry points: (spark, folder of raw tables) -> DataFrame.

def load_silver(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Rebuild and store the six clean tables; row count per stored table.

    The counts are the rows each write committed (observed during the write), so
    the stored tables are not scanned again."""
    audit = run_silver_load(RawTables(spark, folder), TableStore(spark), as_of)
    return spark.createDataFrame([(a.table_name, a.row_count) for a in audit], "table_name string, row_count bigint")


def load_audit(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Audit rows of one clean-layer load (also appended to the stored audit log).

    A load that fails returns its rows too, the last one with the error."""
    try:
        audit = run_silver_load(RawTables(spark, folder), TableStore(spark), as_of)
    except LoadFailed as failure:
        audit = failure.audit
    return audit_frame(spark, audit)


def publish_gold_views(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Load the clean layer, publish the three gold views, and count their rows."""
    store = TableStore(spark)
    run_silver_load(RawTables(spark, folder), store, as_of)
    publish(stored_star(store, as_of))
    return _view_counts(spark)


def _view_counts(spark: SparkSession) -> DataFrame:
    rows = [(name, spark.table(name).count()) for name in GOLD_VIEWS]
    return spark.createDataFrame(rows, "view_name string, row_count bigint")


def full_refresh(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Replace the stored clean sales table in one unit and read it back."""
    store = TableStore(spark)
    clean = SILVER_BUILDERS["crm_sales_details"](RawTables(spark, folder).crm_sales_details, as_of)
    text_cols = [f.name for f in clean.schema.fields if isinstance(f.dataType, T.StringType)]
    store.replace(conform(clean, clean_text_limits("crm_sales_details", text_cols), "crm_sales_details"),
                  "silver", "crm_sales_details")
    republish(store, as_of)
    return store.read("silver", "crm_sales_details")


def materialize_fact_sales(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Store the sales fact partitioned by order year; rows and sales per stored year."""
    store = TableStore(spark)
    fact = Star.from_folder(spark, folder, as_of).fact_sales.withColumn("order_year", F.year("order_date"))
    store.replace(fact, "gold", "fact_sales", partition_by=["order_year"])
    stored = store.read("gold", "fact_sales")
    return (stored.groupBy(F.col("order_year").cast("int").alias("order_year"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("sales_amount").cast("bigint")).alias("sales_amount")))


def run_warehouse_refresh(spark: SparkSession, lines: DataFrame, store: TableStore,
                          as_of: _dt.datetime = AS_OF) -> list[AuditRow]:
    """Landed files to raw, raw to clean, clean to gold views, with one audit row per table.

    Each stage replaces whole tables, so a rerun (or a run restarted after a
    stop) ends in the same state as one uninterrupted run."""
    audit: list[AuditRow] = []
    try:
        audit += run_bronze_load(spark, lines, store)[1]
        audit += run_silver_load(StoredTables(store, "bronze"), store, as_of)
    except LoadFailed as failure:
        audit += failure.audit
        return audit + skipped_tables(store, audit, failure)
    try:
        publish(stored_star(store, as_of))
    except Exception as error:
        return audit + skipped_tables(store, audit, error)
    gold: list[AuditRow] = []
    for name in GOLD_VIEWS:
        start = time.monotonic()
        try:
            gold.append(AuditRow.succeeded("gold", name, spark.table(name).count(), start))
        except Exception as error:
            gold.append(AuditRow.failed("gold", name, error, start))
    record_audit(store, gold)
    return audit + gold


def skipped_tables(store: TableStore, audit: list[AuditRow], error: Exception) -> list[AuditRow]:
    """Failed rows, also logged, for the tables and views that a stopped run did not attempt."""
    tables = [(layer, t.name) for layer in ("bronze", "silver") for t in RAW_TABLES] + [("gold", v) for v in GOLD_VIEWS]
    attempted = {(a.layer, a.table_name) for a in audit}
    rows = [AuditRow.failed(*table, error, time.monotonic()) for table in tables if table not in attempted]
    record_audit(store, rows)
    return rows


def warehouse_refresh(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Run the whole warehouse from the landing log; one audit row per table."""
    audit = run_warehouse_refresh(spark, RawTables(spark, folder).feed_lines, TableStore(spark), as_of)
    return _audit_result(spark, audit, ["layer", "table_name", "status", "row_count", "duration_ms",
                                        "error_message"])


__all__ = ["LoadFailed", "conform", "run_silver_load", "publish", "load_silver", "load_audit",
           "publish_gold_views", "full_refresh", "materialize_fact_sales", "warehouse_refresh"]

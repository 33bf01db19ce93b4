"""Bronze layer: landed extract files to the six raw tables.

The load parses every feed of the landing log, writes each raw table from the
accepted lines of files that did not fail (replacing all rows), keeps every
rejected line in a quarantine table, records failed files, and appends one
audit row per table. A failing file does not stop the load.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans.audit import AuditRow, LoadFailed, record_audit
from salesmart.schemas import CRM_SALES_DETAILS, RAW_TABLES, TableSpec
from salesmart.sources.feeds import (
    MAX_REJECTS,
    ParsedFeeds,
    accepted_rows,
    feed_lines_of,
    parse_all_feeds,
    parse_feed,
    rejected_lines,
)
from salesmart.sources.raw import RawTables
from salesmart.sources.store import TableStore


class FeedRejected(RuntimeError):
    """A landed file has more rejected lines than allowed."""


def load_summary(parsed: ParsedFeeds) -> DataFrame:
    """Files, failed files, data lines, loaded rows and rejected rows per raw table, from one pass over the files' results."""
    spark = parsed.files.sparkSession
    tables = spark.createDataFrame([(spec.feed, spec.name) for spec in RAW_TABLES], "feed string, table_name string")
    loaded = F.sum(F.when(~F.col("failed"), F.col("data_lines") - F.col("rejected")))
    counts = parsed.files.groupBy("feed").agg(
        F.count("*").cast("int").alias("files"), F.count_if("failed").cast("int").alias("failed_files"),
        loaded.alias("rows_loaded"), F.sum("rejected").alias("rows_rejected"), F.sum("data_lines").alias("data_lines"))
    return tables.join(F.broadcast(counts), "feed", "left").drop("feed").na.fill(0)  # a row for each feed


def all_rejects(parsed: ParsedFeeds) -> DataFrame:
    return reduce(DataFrame.unionByName, [rejected_lines(p) for p in parsed.values()])


def quarantine(store: TableStore, parsed: ParsedFeeds, raise_on_failed_file: bool = False) -> DataFrame:
    """Store every rejected line (and the failed files) and return the stored rejects.

    With ``raise_on_failed_file`` the call raises after recording when any file
    exceeded the reject limit."""
    store.replace(all_rejects(parsed), "bronze", "rejected_lines")
    tables = F.create_map(*[F.lit(x) for spec in RAW_TABLES for x in (spec.feed, spec.name)])
    failed = parsed.files.where("failed").select(tables[F.col("feed")].alias("table_name"), "file_name", "data_lines", "rejected")
    result = store.replace(failed, "bronze", "failed_files")
    if raise_on_failed_file and result.rows > 0:
        raise FeedRejected(f"{result.rows} landed files exceed {parsed.max_rejects} rejected lines")
    return store.read("bronze", "rejected_lines")


def run_bronze_load(spark: SparkSession, lines: DataFrame, store: TableStore,
                    max_rejects: int = MAX_REJECTS) -> tuple[DataFrame, list[AuditRow]]:
    """Load all feeds of a landing log into the stored raw tables.

    Every line is parsed once; then the tables are written side by side. A table that
    fails keeps its earlier rows, and the load raises once the others are done. Returns
    the per-table load summary and the audit rows (also appended to the stored audit log)."""

    def load(spec: TableSpec) -> AuditRow:
        start = time.monotonic()
        try:
            return AuditRow.succeeded("bronze", spec.name, store.replace(accepted_rows(parsed[spec.name]), "bronze", spec.name).rows, start)
        except Exception as error:
            return AuditRow.failed("bronze", spec.name, error, start)

    spark.sql("CREATE SCHEMA IF NOT EXISTS bronze")
    with parse_all_feeds(lines, max_rejects) as parsed, ThreadPoolExecutor(max_workers=8) as pool:
        others = [pool.submit(quarantine, store, parsed), pool.submit(store.replace, load_summary(parsed), "bronze", "load_summary")]
        audit = list(pool.map(load, RAW_TABLES))
        record_audit(store, audit)
        for table in audit:
            if table.status == "failed":
                raise LoadFailed(f"raw load failed at {table.table_name}: {table.error_message}", audit)
        for done in others:
            done.result()
    return store.read("bronze", "load_summary").drop("data_lines"), audit


# Query entry points: (spark, folder with the landing log) -> DataFrame.

def load_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landed file into the stored raw tables; one summary row per table."""
    summary, _ = run_bronze_load(spark, RawTables(spark, folder).feed_lines, TableStore(spark))
    return summary


def csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Typed raw sales rows parsed from the landed sales files, with file and line."""
    lines = feed_lines_of(RawTables(spark, folder).feed_lines, CRM_SALES_DETAILS)
    return accepted_rows(parse_feed(lines, CRM_SALES_DETAILS), with_source=True)


def csv_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected landed line with its file, stored in the quarantine table."""
    with parse_all_feeds(RawTables(spark, folder).feed_lines) as parsed:
        return quarantine(TableStore(spark), parsed)


def feed_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries, lateness, lines, rejects and load outcome per landed file."""
    lines = RawTables(spark, folder).feed_lines
    deliveries = (lines.groupBy("file_name")
                  .agg(F.min("feed").alias("feed"),
                       F.countDistinct("landed_at").alias("deliveries"),
                       F.min("landed_at").alias("first_landed"),
                       F.max("landed_at").alias("last_landed")))
    stats = parse_all_feeds(lines).files.drop("feed")
    file_date = F.to_date(F.regexp_extract("file_name", r"_([0-9]{8})_[^_]*$", 1), "yyyyMMdd")
    # A file with only its header line has no parse statistics: zero lines.
    joined = deliveries.join(stats, "file_name", "left")
    return joined.select(
        "file_name", "feed", "deliveries", "first_landed", "last_landed",
        file_date.alias("file_date"),
        F.datediff(F.to_date("first_landed"), file_date).alias("days_late"),
        F.coalesce(F.col("data_lines"), F.lit(0)).cast("bigint").alias("data_lines"),
        F.coalesce(F.col("rejected"), F.lit(0)).cast("bigint").alias("rejected"),
        (F.coalesce(F.col("rejected"), F.lit(0)) <= MAX_REJECTS).alias("loads"))

"""The stored star schema: one set of tables for all readers, and reports built from it.

The names ``dim_customers``, ``dim_products`` and ``fact_sales`` can stand for views over the
clean tables or for the stored star. Whoever publishes them last owns them; later loads of
the clean layer renew only views over clean tables.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.joins import join_by_id
from salesmart.plans import analytics
from salesmart.plans.gold import FACT_COLUMNS, Star
from salesmart.plans.pipeline import GOLD_VIEWS, publish_tables
from salesmart.settings import AS_OF, warehouse_dir
from salesmart.sources.store import TableSet

REPORTS = {
    "customer_summary": analytics.build_customer_summary,
    "product_performance": analytics.build_product_performance,
    "monthly_sales_trend": analytics.build_monthly_sales_trend,
    "revenue_by_year_country_category": analytics.build_revenue_by_year_country_category,
}


def store_star(star: Star, root: str) -> dict[str, int]:
    """Replace the stored star with the tables of one run, as one unit. Returns the rows of each table."""
    tables = {name: getattr(star, name) for name in GOLD_VIEWS}
    return TableSet(tables["fact_sales"].sparkSession, f"{root}/star").replace({name: lambda table=table: table for name, table in tables.items()})


def copy_star(spark: SparkSession, root: str) -> dict[str, int]:
    """Replace the older copy of the stored star with its current tables. Returns the rows of each table."""
    stored = TableSet(spark, f"{root}/star")
    return stored.replace({name: lambda table=table: table for name, table in stored.read(GOLD_VIEWS).items()})


def open_star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the stored star under ``root``, published under their names."""
    return publish_tables(TableSet(spark, f"{root}/star").read(GOLD_VIEWS), stored=True)


class StoredStar:
    """A stored star with the interface of :class:`Star`, so that the same reports run on it."""

    def __init__(self, tables: dict[str, DataFrame], as_of: _dt.datetime = AS_OF):
        self.dim_customers, self.dim_products, self.fact_sales = (tables[name] for name in GOLD_VIEWS)
        self.as_of = as_of

    def fact(self, product_attrs: Sequence[str] = (), customer_attrs: Sequence[str] = ()) -> DataFrame:
        """The fact with columns of its dimensions. Small dimensions are broadcast, so the fact is not shuffled."""
        fact = self.fact_sales
        for dimension, key, columns in ((self.dim_products, "product_key", product_attrs), (self.dim_customers, "customer_key", customer_attrs)):
            if columns:
                fact = join_by_id(fact, dimension.select(key, *columns), key, spread_by="order_number")
        return fact.select(*FACT_COLUMNS, *product_attrs, *customer_attrs)


def refresh_reports(star: StoredStar, root: str) -> dict[str, DataFrame]:
    """Build the standing reports from one stored star, replace all of them as one unit, and publish them by name.

    If one report fails, all earlier reports stay."""
    reports = TableSet(star.fact_sales.sparkSession, f"{root}/reports")
    reports.replace({name: lambda build=build: build(star) for name, build in REPORTS.items()})
    return publish_tables(reports.read(REPORTS))


# Query entry points: (spark, folder of raw tables) -> DataFrame.

def store_gold_star(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Store the star schema as one set, read it back, and count its rows and those that are linked."""
    root = warehouse_dir(spark)
    store_star(Star.from_folder(spark, folder, as_of), root)
    stored = open_star(spark, root)
    fact = stored["fact_sales"]
    counts = [fact.agg(F.lit("fact_sales").alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                       F.count_if(F.col("product_key").isNotNull() & F.col("customer_key").isNotNull()).alias("linked_rows"))]
    for name, key in (("dim_customers", "customer_key"), ("dim_products", "product_key")):
        used = fact.select(key).distinct().withColumn("_used", F.lit(1))
        counts.append(stored[name].join(used, key, "left").agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"), F.count("_used").alias("linked_rows")))
    return counts[0].union(counts[1]).union(counts[2])


def refresh_report_tables(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Store the star, refresh the standing reports from it, and sum up each stored report."""
    root = warehouse_dir(spark)
    store_star(Star.from_folder(spark, folder, as_of), root)
    reports = refresh_reports(StoredStar(open_star(spark, root), as_of), root)
    sums = [report.agg(F.lit(name).alias("report_name"), F.count(F.lit(1)).alias("row_count"),
                       F.sum("revenue" if name == "product_performance" else "sales_amount").alias("sales_amount"),
                       F.sum("quantity").alias("quantity")) for name, report in reports.items()]
    return sums[0].union(sums[1]).union(sums[2]).union(sums[3])

"""Keeps the raw, clean and gold tables current as extract files land, without loading everything again.

Raw and clean rows are stored in parts, one for each update. A file that is sent again takes
its rows out of the part that its earlier copy came with. Only parts that changed are
cleaned again. Surrogate keys last, so a stored sale is linked anew only if it is in a changed part, or
if a customer or product that its part mentions has come, gone or changed its key.
All layers change with one commit record. An update that stops anywhere leaves the state before
it, and running it again completes it.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.text import match_key
from salesmart.operators.joins import broadcast_if_small
from salesmart.operators.keys import extend_keys
from salesmart.plans.gold import build_dim_customers, build_dim_products, build_fact_sales
from salesmart.plans.silver import SILVER_BUILDERS
from salesmart.schemas import CRM_SALES_DETAILS, RAW_BY_FEED, RAW_BY_NAME, RAW_TABLES
from salesmart.settings import AS_OF
from salesmart.sources.feeds import accepted_rows, parse_all_feeds, rejected_lines
from salesmart.sources.parts import PartStore

# Clean tables in which rows depend on other rows; they are built anew from all raw rows.
WHOLE = ("crm_cust_info", "crm_prd_info")

# The only part of tables that are not divided.
ALL = "all"

SALES = CRM_SALES_DETAILS.name


def side_by_side(steps: Iterable[Callable[[], None]]) -> None:
    with ThreadPoolExecutor(max_workers=8) as pool:
        for done in [pool.submit(step) for step in steps]:
            done.result()


class IncrementalWarehouse:
    """A warehouse under ``root`` that takes landed lines update by update.

    Tables: ``files`` (each file's latest copy), ``rejected_lines``, ``bronze.<table>``,
    ``silver.<table>``, ``gold.dim_customers``, ``gold.dim_products`` and ``gold.fact_sales``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame | None:
        """A table as the last commit left it; None before its first rows."""
        return PartStore(self.spark, self.root).read(name)

    def update(self, lines: DataFrame, as_of: _dt.datetime = AS_OF) -> None:
        """Bring landed lines into all layers.

        Of several copies of a file, the one that landed last counts, in whatever order they come."""
        store = PartStore(self.spark, self.root)
        files = store.read("files")
        if files is not None:
            later = files.select("file_name", F.col("landed_at").alias("seen"))
            lines = lines.join(broadcast_if_small(later), "file_name", "left").where("seen IS NULL OR landed_at >= seen").drop("seen")
        changed = self._load_files(store, lines, files)
        if not changed:
            return
        self._clean(store, changed, as_of)
        self._link(store, changed)
        store.commit()

    def _load_files(self, store: PartStore, lines: DataFrame, files: DataFrame | None) -> dict[str, set[str]]:
        """Write the raw rows of the files, and take out those of their earlier copies. Returns the changed parts of each raw table."""
        part = f"update-{store.commits + 1}"
        with parse_all_feeds(lines) as parsed:
            arrived = parsed.files.withColumn("part", F.lit(part))
            names = broadcast_if_small(arrived.select("file_name"))
            changed = {RAW_BY_FEED[r.feed].name: {part} for r in arrived.select("feed").distinct().collect()}
            if not changed:
                return {}
            steps = [lambda name=name: store.write(accepted_rows(parsed[name], with_source=True), f"bronze.{name}", part) for name in changed]
            rejects = [rejected_lines(parsed[name]) for name in changed]
            for more in rejects[1:]:
                rejects[0] = rejects[0].unionByName(more)
            steps.append(lambda: store.write(rejects[0], "rejected_lines", part))
            register = arrived
            if files is not None:
                # One row for each feed and part that lose rows.
                for feed, old in files.join(names, "file_name", "left_semi").select("feed", "part").distinct().collect():
                    changed.setdefault(RAW_BY_FEED[feed].name, set()).add(old)
                register = files.join(names, "file_name", "left_anti").unionByName(arrived)
            lose = [(f"bronze.{name}", old) for name, parts in changed.items() for old in parts if old != part]
            lose += [("rejected_lines", old) for old in {old for _, old in lose}]
            steps += [lambda table=table, old=old: store.write(store.read(table, old, before=True).join(names, "file_name", "left_anti"), table, old)
                      for table, old in lose]
            steps.append(lambda: store.write(register, "files", ALL))
            side_by_side(steps)
        return changed

    def _clean(self, store: PartStore, changed: dict[str, set[str]], as_of: _dt.datetime) -> None:
        """Clean the changed parts, or the whole table where rows depend on each other."""

        def clean(name: str, part: str) -> None:
            raw = store.read(f"bronze.{name}", None if part == ALL else part).select(*RAW_BY_NAME[name].column_names)
            rows = SILVER_BUILDERS[name](raw, as_of)
            store.write(rows.withColumn("part", F.lit(part)) if name == SALES else rows, f"silver.{name}", part)

        side_by_side([lambda name=name, part=part: clean(name, part)
                      for name, parts in changed.items() for part in ({ALL} if name in WHOLE else parts)])

    def _silver(self, store: PartStore, name: str) -> DataFrame:
        rows = store.read(f"silver.{name}")
        return SILVER_BUILDERS[name](self.spark.createDataFrame([], RAW_BY_NAME[name].schema)) if rows is None else rows

    def _link(self, store: PartStore, changed: dict[str, set[str]]) -> None:
        """Renew the dimensions, and the parts of the fact whose sales or links changed."""
        clean = {t.name: self._silver(store, t.name) for t in RAW_TABLES}
        customers = build_dim_customers(clean["crm_cust_info"], clean["erp_cust_az12"], clean["erp_loc_a101"])
        products = build_dim_products(clean["crm_prd_info"], clean["erp_px_cat_g1v2"])
        side_by_side([lambda: self._keep_keys(store, customers, "gold.dim_customers", "customer_key", "customer_id"),
                      lambda: self._keep_keys(store, products, "gold.dim_products", "product_key", "product_id")])
        parts = set(changed.get(SALES, ()))
        settled = [p for p in store.parts(f"silver.{SALES}") if p not in parts]
        if settled:
            sales = store.read(f"silver.{SALES}").where(F.col("part").isin(settled))
            for table, link, key, sold in (("gold.dim_customers", F.col("customer_id"), "customer_key", F.col("sls_cust_id")),
                                           ("gold.dim_products", match_key("product_number"), "product_key", match_key("sls_prd_key"))):
                now, then = (store.read(table, before=before).select(link.alias("link"), key) for before in (False, True))
                moved = now.exceptAll(then).union(then.exceptAll(now)).select("link").distinct()
                touched = sales.select("part", sold.alias("link")).join(broadcast_if_small(moved), "link", "left_semi")
                parts |= {r.part for r in touched.select("part").distinct().collect()}
        dim_products, dim_customers = store.read("gold.dim_products"), store.read("gold.dim_customers")
        side_by_side([lambda part=part: store.write(build_fact_sales(store.read(f"silver.{SALES}", part), dim_products, dim_customers, measured=True),
                                                    "gold.fact_sales", part) for part in parts])

    def _keep_keys(self, store: PartStore, dimension: DataFrame, table: str, key: str, identity: str) -> None:
        """Write a dimension with lasting keys. Rows with the same id, which repeated lookup rows cause, are told apart by their order."""
        copy = F.row_number().over(Window.partitionBy(identity).orderBy(key))
        rows = dimension.withColumn("copy", copy).drop(key)
        members = [identity, "copy"]
        store.write(extend_keys(store.read(f"keys.{key}"), rows.select(*members), members, key, [F.col(c).asc_nulls_first() for c in members]), f"keys.{key}", ALL)
        keys = store.read(f"keys.{key}")
        same = [rows[c].eqNullSafe(keys[c]) for c in members]
        store.write(rows.join(keys, same).select(keys[key], *[rows[c] for c in dimension.columns if c != key]), table, ALL)


def monthly_category_sales(warehouse: IncrementalWarehouse) -> DataFrame:
    """Lines, quantity, sales and customers by month of the order and category, from the stored star."""
    fact, products = warehouse.table("gold.fact_sales"), warehouse.table("gold.dim_products")
    linked = fact.join(broadcast_if_small(products.select("product_key", "category")), "product_key", "left")
    return linked.groupBy(F.trunc("order_date", "month").alias("month"), "category").agg(
        F.count("*").alias("lines"), F.sum(F.col("quantity").cast("long")).alias("quantity"),
        F.sum(F.col("sales_amount").cast("long")).alias("sales_amount"), F.countDistinct("customer_key").alias("customers"))

"""Data-quality reports over the raw and clean layers.

Each report is one or two aggregations. Lookups that stay small (distinct
product numbers, category ids) are joined by key with anti/left joins that the
planner may broadcast; no report gathers the rows of one key into a window.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.dates import int_to_date, usable_int_date
from salesmart.functions.text import is_blank, is_padded, match_key, text_length
from salesmart.operators.history import current_versions, with_neighbor
from salesmart.operators.joins import MATCH, broadcast_if_small
from salesmart.plans.gold import Star
from salesmart.plans.silver import (
    Silver,
    demographics_clean_columns,
    latest_customer_records,
    locations_clean_columns,
    sales_clean_columns,
)
from salesmart.schemas import RAW_TABLES
from salesmart.settings import AS_OF
from salesmart.sources.raw import RawTables


def _changed(raw: Column, clean: Column) -> Column:
    """1 when a clean value differs from its raw value (NULL vs non-NULL differs)."""
    return F.when(~raw.eqNullSafe(clean), 1).otherwise(0)


def _rows_of(values: list[tuple[str, Column]], names: tuple[str, str]) -> Column:
    """An array of (name, value) structs, exploded to one row per name."""
    return F.explode(F.array(*[F.struct(F.lit(n).alias(names[0]), v.alias(names[1])) for n, v in values]))


# --- orphans and matches -------------------------------------------------------

def orphan_sales_products(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Sales lines whose product number matches no current product, by raw product number."""
    raw = RawTables(spark, folder)
    products = (current_versions(Silver(raw, as_of).products)
                .select(match_key("prd_key").alias(MATCH)).filter(F.col(MATCH).isNotNull()).distinct())
    sales = raw.crm_sales_details.withColumn(MATCH, match_key("sls_prd_key"))
    orphans = sales.join(products, MATCH, "left_anti")
    return (orphans.groupBy("sls_prd_key")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.col("sls_sales").cast("bigint")).alias("sales_amount")))


def orphan_sales_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines whose customer id matches no CRM customer id, by that id.

    The ids are compared first, each once, so that lines of known customers are not sorted or shuffled."""
    raw = RawTables(spark, folder)
    known = raw.crm_cust_info.select(F.col("cst_id").alias("sls_cust_id")).filter(F.col("sls_cust_id").isNotNull()).distinct()
    unknown = raw.crm_sales_details.select("sls_cust_id").distinct().join(known, "sls_cust_id", "left_anti").select(F.col("sls_cust_id").alias("_unknown"))
    orphans = raw.crm_sales_details.join(broadcast_if_small(unknown), F.col("sls_cust_id").eqNullSafe(F.col("_unknown")), "left_semi")
    return (orphans.groupBy("sls_cust_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("sls_ord_num").alias("orders")))


def duplicate_customer_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids with several raw records and how those records differ.

    Three aggregations (whole row, id and date, id) replace a per-id window, so an
    id with a very large number of records is combined in every task."""
    cust = RawTables(spark, folder).crm_cust_info.filter(F.col("cst_id").isNotNull())
    copies = cust.groupBy(*cust.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_date = (copies.groupBy("cst_id", "cst_create_date")
                .agg(F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")))
    per_id = (per_date.groupBy("cst_id")
              .agg(F.sum("n_rows").alias("records"),
                   F.sum("n_distinct").alias("distinct_records"),
                   F.sum(F.when(F.col("cst_create_date").isNotNull(), F.col("n_rows")).otherwise(0)).alias("dated"),
                   F.max_by("n_rows", "cst_create_date").alias("_ties"),
                   F.max("cst_create_date").alias("latest_date")))
    return (per_id.filter(F.col("records") > 1)
            .select("cst_id", "records", "distinct_records", F.col("dated").cast("bigint"),
                    F.coalesce("_ties", "records").alias("newest_ties"), "latest_date"))


def erp_match_coverage(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """How many clean customers match no, one or several ERP records, per ERP source."""
    silver = Silver(RawTables(spark, folder), as_of)
    customers = silver.customers.select(match_key("cst_key").alias(MATCH))
    customer_keys = customers.filter(F.col(MATCH).isNotNull()).distinct()
    parts = []
    for source, erp in (("demographics", silver.demographics), ("locations", silver.locations)):
        keyed = erp.select(match_key("cid").alias(MATCH))
        per_key = keyed.filter(F.col(MATCH).isNotNull()).groupBy(MATCH).agg(F.count(F.lit(1)).alias("n"))
        n = F.coalesce(F.col("n"), F.lit(0))
        classes = (customers.join(per_key, MATCH, "left")
                   .groupBy(F.when(n == 0, "0").when(n == 1, "1").otherwise("many").alias("matches"))
                   .agg(F.count(F.lit(1)).alias("customers"),
                        F.lit(None).cast("bigint").alias("orphan_erp_rows")))
        orphans = (keyed.join(customer_keys, MATCH, "left_anti")
                   .agg(F.lit(None).cast("string").alias("matches"), F.lit(None).cast("bigint").alias("customers"),
                        F.count(F.lit(1)).alias("orphan_erp_rows")))
        # The orphan count is one value per source; a window over the few class
        # rows spreads it to each of them.
        spread = F.max("orphan_erp_rows").over(Window.partitionBy())
        parts.append(classes.unionByName(orphans)
                     .select(F.lit(source).alias("source"), "matches", "customers", spread.alias("orphan_erp_rows"))
                     .filter(F.col("matches").isNotNull()))
    return reduce(DataFrame.unionByName, parts)


def products_without_category(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Current products' category ids that match no ERP category, or several."""
    raw = RawTables(spark, folder)
    cats = (raw.erp_px_cat_g1v2.select(match_key("id").alias(MATCH)).filter(F.col(MATCH).isNotNull())
            .groupBy(MATCH).agg(F.count(F.lit(1)).alias("_cat_rows")))
    products = (current_versions(Silver(raw, as_of).products).groupBy("cat_id")
                .agg(F.count(F.lit(1)).alias("products")))
    joined = products.withColumn(MATCH, match_key("cat_id")).join(cats, MATCH, "left")
    category_rows = F.coalesce(F.col("_cat_rows"), F.lit(0)).cast("bigint")
    return (joined.select("cat_id", category_rows.alias("category_rows"), "products")
            .filter((F.col("category_rows") == 0) | (F.col("category_rows") > 1))
            .withColumn("dimension_rows", F.col("products") * F.greatest(F.col("category_rows"), F.lit(1))))


# --- rule effects ----------------------------------------------------------------

def rule_change_counts(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """How many rows each cleansing rule changed, per clean table and column."""
    raw = RawTables(spark, folder)
    silver = Silver(raw, as_of)
    parts = []

    kept = latest_customer_records(raw.crm_cust_info)
    paired = kept.alias("r").join(silver.customers.alias("c"), "cst_id")
    cust_cols = ["cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]
    # Raw rows and kept rows are counted in one aggregation over their union.
    tagged = (raw.crm_cust_info.select(F.lit(1).alias("_raw"), F.lit(0).alias("_kept"),
                                       *[F.lit(0).alias(c) for c in cust_cols])
              .unionByName(paired.select(F.lit(0).alias("_raw"), F.lit(1).alias("_kept"),
                                         *[_changed(F.col(f"r.{c}"), F.col(f"c.{c}")).alias(c)
                                           for c in cust_cols])))
    cust = tagged.agg(*[F.sum(c).alias(c) for c in cust_cols],
                      (F.sum("_raw") - F.sum("_kept")).alias("removed_rows"), F.sum("_raw").alias("rows"))
    parts.append(cust.select(F.lit("crm_cust_info").alias("table_name"),
                             _rows_of([(c, F.col(c)) for c in cust_cols + ["removed_rows"]],
                                      ("column_name", "changed")).alias("x"), "rows"))

    prd = raw.crm_prd_info
    prd_clean = silver.products.select(*[F.col(c).alias(f"c_{c}") for c in silver.products.columns])
    prd_pair = prd.join(prd_clean, prd["prd_id"] == prd_clean["c_prd_id"])
    prd_changes = [
        ("prd_cost", _changed(F.col("prd_cost"), F.col("c_prd_cost"))),
        ("prd_line", _changed(F.col("prd_line"), F.col("c_prd_line"))),
        ("prd_start_dt", _changed(F.col("prd_start_dt"), F.col("c_prd_start_dt").cast("timestamp_ntz"))),
        ("prd_end_dt", _changed(F.col("prd_end_dt").cast("date"), F.col("c_prd_end_dt"))),
    ]
    parts.append(_change_rows("crm_prd_info", prd_pair, prd_changes))

    sales = raw.crm_sales_details
    sales_rules = sales_clean_columns()
    sales_pair = sales.select("*", *[e.alias(f"c_{c}") for c, e in sales_rules.items()])
    sales_changes = [(c, F.when(F.col(c).isNotNull() & F.col(f"c_{c}").isNull(), 1).otherwise(0))
                     for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")]
    sales_changes += [(c, _changed(F.col(c), F.col(f"c_{c}"))) for c in ("sls_sales", "sls_price")]
    parts.append(_change_rows("crm_sales_details", sales_pair, sales_changes))

    for table, rules in (("erp_cust_az12", demographics_clean_columns(as_of)),
                         ("erp_loc_a101", locations_clean_columns())):
        pair = raw[table].select("*", *[e.alias(f"c_{c}") for c, e in rules.items()])
        parts.append(_change_rows(table, pair, [(c, _changed(F.col(c), F.col(f"c_{c}"))) for c in rules]))

    return reduce(DataFrame.unionByName, [p.select("table_name", F.col("x.column_name").alias("column_name"),
                                                    F.col("x.changed").cast("bigint").alias("changed"),
                                                    F.col("rows").cast("bigint").alias("rows")) for p in parts])


def _change_rows(table: str, pair: DataFrame, changes: list[tuple[str, Column]]) -> DataFrame:
    counts = pair.agg(*[F.sum(expr).alias(name) for name, expr in changes], F.count(F.lit(1)).alias("rows"))
    return counts.select(F.lit(table).alias("table_name"),
                         _rows_of([(n, F.col(n)) for n, _ in changes], ("column_name", "changed")).alias("x"),
                         "rows")


# --- profiles ------------------------------------------------------------------

def _as_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def _profile_column(df: DataFrame, field: T.StructField) -> DataFrame:
    """The profile of one column, from the number of rows of each of its values."""
    values = df.select(F.col(field.name).alias("v")).groupBy("v").agg(F.count(F.lit(1)).alias("n"))
    v, zero = F.col("v"), F.lit(0).cast("bigint")

    def rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), zero)

    text = isinstance(field.dataType, T.StringType)
    return values.agg(
        F.coalesce(F.sum("n"), zero).alias("rows"), rows_where(v.isNull()).alias("nulls"), F.count(v).alias("distinct_values"),
        (rows_where(is_blank(v)) if text else zero).alias("blanks"), (rows_where(is_padded(v)) if text else zero).alias("padded"),
        _as_text(F.min(v), field.dataType).alias("min_value"), _as_text(F.max(v), field.dataType).alias("max_value"))


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """One profile row per column: rows, NULLs, distinct values, blanks, padding, range.

    Each column is read and grouped alone. Counting the distinct values of all columns in one
    aggregation would copy every row once per column."""
    columns = [_profile_column(df, f).select(F.lit(table_name).alias("table_name"), F.lit(f.name).alias("column_name"), "*")
               for f in df.schema.fields]
    return reduce(DataFrame.unionByName, columns)


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every column of the six raw tables."""
    raw = RawTables(spark, folder)
    return reduce(DataFrame.unionByName, [profile_table(raw[t.name], t.name) for t in RAW_TABLES])


def product_version_history(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Versions, first and current start, cost changes and broken source ends per product number."""
    raw = RawTables(spark, folder).crm_prd_info
    clean = Silver(RawTables(spark, folder), as_of).products.select(
        "prd_id", "prd_key", "prd_cost", "prd_start_dt", "prd_end_dt")
    source = raw.select("prd_id", F.col("prd_start_dt").alias("_raw_start"),
                        (F.col("prd_end_dt") < F.col("prd_start_dt")).alias("_bad_end"))
    rows = clean.join(source, "prd_id").withColumn("_group", match_key("prd_key"))
    in_order = [F.col("_raw_start").asc_nulls_first(), F.col("prd_id").asc_nulls_first()]
    with_prev = with_neighbor(rows, F.col("_group"), in_order, ["prd_cost"], step=-1, prefix="_prev_")
    prev_cost = F.col("_prev_prd_cost")
    flagged = with_prev.withColumn("_cost_change",
                                   F.when(prev_cost.isNotNull() & (prev_cost != F.col("prd_cost")), 1).otherwise(0))
    return (flagged.groupBy("_group")
            .agg(F.min("prd_key").alias("prd_key"),
                 F.count(F.lit(1)).alias("versions"),
                 F.min("prd_start_dt").alias("first_start"),
                 F.max(F.when(F.col("prd_end_dt").isNull(), F.col("prd_start_dt"))).alias("current_start"),
                 F.sum("_cost_change").cast("bigint").alias("cost_changes"),
                 F.count(F.when(F.col("_bad_end"), 1)).alias("bad_source_ends"))
            .drop("_group"))


def sales_date_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Unusable and inconsistent sales dates per date column."""
    sales = RawTables(spark, folder).crm_sales_details
    order = int_to_date("sls_order_dt")
    aggs, per_column = [], []
    for i, name in enumerate(("sls_order_dt", "sls_ship_dt", "sls_due_dt")):
        c = F.col(name)
        parsed = int_to_date(name)
        before = F.lit(0).cast("bigint") if name == "sls_order_dt" else F.count(F.when(parsed < order, 1))
        aggs += [F.count(F.when(c.isNull(), 1)).alias(f"n{i}"),
                 F.count(F.when(c <= 0, 1)).alias(f"z{i}"),
                 F.count(F.when((c > 0) & ~usable_int_date(c), 1)).alias(f"w{i}"),
                 F.count(F.when(usable_int_date(c), 1)).alias(f"u{i}"),
                 before.alias(f"e{i}")]
        per_column.append(F.struct(F.lit(name).alias("column_name"), F.col(f"n{i}").alias("nulls"),
                                   F.col(f"z{i}").alias("not_positive"), F.col(f"w{i}").alias("wrong_length"),
                                   F.col(f"u{i}").alias("usable"), F.col(f"e{i}").alias("before_order")))
    return sales.agg(*aggs).select(F.explode(F.array(*per_column)).alias("q")).select("q.*")


def repeated_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sales lines that arrive more than once, identical in every column."""
    sales = RawTables(spark, folder).crm_sales_details
    return (sales.groupBy(*sales.columns).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def text_limit_report(df: DataFrame, table_name: str, limits: dict[str, int]) -> DataFrame:
    """Per text column: non-NULL values and values over the column's limit."""
    cols = list(limits)
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.count(F.col(c)).alias(f"n{i}"),
                 F.count(F.when(text_length(c) > limits[c], 1)).alias(f"o{i}")]
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("non_null"),
                     F.col(f"o{i}").alias("over_limit")) for i, c in enumerate(cols)]
    return (df.agg(*aggs).select(F.explode(F.array(*rows)).alias("t"))
            .select(F.lit(table_name).alias("table_name"), "t.*"))


def typed_insert(spark: SparkSession, folder: str) -> DataFrame:
    """Values of the raw tables' text columns that exceed the clean layout's limits."""
    raw = RawTables(spark, folder)
    return reduce(DataFrame.unionByName, [
        text_limit_report(raw[t.name], t.name, {c.name: c.clean_limit for c in t.text_columns})
        for t in RAW_TABLES])


# --- warehouse checks ----------------------------------------------------------

def build_warehouse_invariants(silver_customers: DataFrame, silver_products: DataFrame, silver_sales: DataFrame,
                               dim_customers: DataFrame, dim_products: DataFrame, fact: DataFrame) -> DataFrame:
    def check(name: str, violations: DataFrame) -> DataFrame:
        return violations.select(F.lit(name).alias("check_name"),
                                 F.coalesce(F.col("v"), F.lit(0)).cast("bigint").alias("violations"))

    def dense(dim: DataFrame, key: str) -> DataFrame:
        # The row count is one scalar; it bounds the keys that count as dense.
        n = dim.count()
        return (dim.select(key).filter(F.col(key).between(1, n)).distinct()
                .agg((F.lit(n) - F.count(F.lit(1))).alias("v")))

    dup_ids = (silver_customers.groupBy("cst_id").agg((F.count(F.lit(1)) - 1).alias("extra"))
               .agg(F.sum(F.when(F.col("extra") > 0, F.col("extra"))).alias("v")))
    open_versions = (silver_products.filter(F.col("prd_start_dt").isNotNull())
                     .groupBy(match_key("prd_key"))
                     .agg(F.count(F.when(F.col("prd_end_dt").isNull(), 1)).alias("open"))
                     .agg(F.count(F.when(F.col("open") != 1, 1)).alias("v")))
    # Fact and clean sales rows are counted in one aggregation over their union.
    counts = (fact.select(F.lit(1).alias("f"), F.lit(0).alias("s"),
                          F.col("product_key").isNull().cast("int").alias("up"),
                          F.col("customer_key").isNull().cast("int").alias("uc"))
              .unionByName(silver_sales.select(F.lit(0).alias("f"), F.lit(1).alias("s"),
                                               F.lit(0).alias("up"), F.lit(0).alias("uc")))
              .agg(*[F.sum(c).alias(c) for c in ("f", "s", "up", "uc")]))
    checks = [
        check("customer_ids_unique", dup_ids),
        check("customer_keys_dense", dense(dim_customers, "customer_key")),
        check("product_keys_dense", dense(dim_products, "product_key")),
        check("one_open_version", open_versions),
        check("fact_rows", counts.select(F.abs(F.col("f") - F.col("s")).alias("v"))),
        check("unmatched_products", counts.select(F.col("up").alias("v"))),
        check("unmatched_customers", counts.select(F.col("uc").alias("v"))),
    ]
    return reduce(DataFrame.unionByName, checks).withColumn("passed", F.col("violations") == 0)


def warehouse_invariants(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Checks of the built warehouse: unique ids, dense keys, open versions, fact size."""
    star = Star.from_folder(spark, folder, as_of)
    s = star.silver
    return build_warehouse_invariants(s.customers, s.products, s.sales, star.dim_customers, star.dim_products,
                                      star.fact_sales)

"""Clean (silver) layer: one job per raw table.

Each job is a pure function of its raw table and the run clock ``as_of``; every
clean row carries ``dwh_create_date = as_of``. Only the customer job (newest
record per id) and the product job (validity ranges) shuffle; the others are
single projections that stay in the scan's tasks.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.codes import (
    COUNTRY_ALIASES,
    CRM_GENDER,
    ERP_GENDER,
    MARITAL_STATUS,
    PRODUCT_LINE,
    lookup_code,
    standard_country,
)
from salesmart.functions.dates import clock, int_to_date
from salesmart.functions.measures import repaired_amount, repaired_price
from salesmart.functions.text import match_key, text_length
from salesmart.operators.cleanse import (
    canonicalize,
    decode,
    fill_defaults,
    null_after,
    parse_int_dates,
    reconcile,
    remove_chars,
    require_keys,
    split_key,
    stamp,
    strip_prefix,
    to_dates,
    trim_text,
)
from salesmart.operators.history import close_versions, latest_per_key
from salesmart.settings import AS_OF
from salesmart.sources.raw import RawTables


def latest_customer_records(crm_cust_info: DataFrame) -> DataFrame:
    """Newest raw record per non-NULL customer id (undated records count as oldest)."""
    return latest_per_key(require_keys(crm_cust_info, ["cst_id"]), ["cst_id"], "cst_create_date")


def build_silver_customers(crm_cust_info: DataFrame, as_of: _dt.datetime = AS_OF) -> DataFrame:
    clean = trim_text(latest_customer_records(crm_cust_info), ["cst_firstname", "cst_lastname"])
    clean = decode(clean, "cst_marital_status", MARITAL_STATUS)
    clean = decode(clean, "cst_gndr", CRM_GENDER)
    return stamp(clean, as_of)


SILVER_PRODUCT_COLUMNS = ["prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt",
                          "prd_end_dt"]


def build_silver_products(crm_prd_info: DataFrame, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Every product version with category id, product number and validity range.

    Versions are grouped by the full raw key (before it is shortened), so the
    range is computed first and the key split afterwards; the source end date is
    replaced by the derived one.
    """
    ranged = close_versions(crm_prd_info.drop("prd_end_dt"), match_key("prd_key"), "prd_start_dt", "prd_id",
                            end_name="prd_end_dt")
    clean = split_key(ranged, "prd_key", "cat_id")
    clean = fill_defaults(clean, {"prd_cost": 0})
    clean = decode(clean, "prd_line", PRODUCT_LINE)
    clean = to_dates(clean, ["prd_start_dt"])
    return stamp(clean.select(*SILVER_PRODUCT_COLUMNS), as_of)


def sales_clean_columns() -> dict[str, F.Column]:
    """Clean values of the sales columns that the rules change, from one raw row.

    Amount and price both read the raw values, so they belong to one projection."""
    return {
        "sls_order_dt": int_to_date("sls_order_dt"),
        "sls_ship_dt": int_to_date("sls_ship_dt"),
        "sls_due_dt": int_to_date("sls_due_dt"),
        "sls_sales": repaired_amount("sls_sales", "sls_quantity", "sls_price"),
        "sls_price": repaired_price("sls_sales", "sls_quantity", "sls_price"),
    }


def build_silver_sales(crm_sales_details: DataFrame, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Sales lines with real dates and repaired amount and price (no shuffle)."""
    clean = parse_int_dates(crm_sales_details, ["sls_order_dt", "sls_ship_dt", "sls_due_dt"])
    clean = reconcile(clean, "sls_sales", "sls_quantity", "sls_price")
    return stamp(clean, as_of)


def clean_erp_id(c: str) -> F.Column:
    """Drop the 3-character system prefix of 13-character ERP ids (trailing spaces ignored)."""
    return F.when(text_length(c) == 13, F.expr(f"substring({c}, 4)")).otherwise(F.col(c))


def demographics_clean_columns(as_of: _dt.datetime) -> dict[str, F.Column]:
    """Clean ERP demographic columns from one raw row."""
    as_of_ts = clock(as_of)
    return {
        "cid": clean_erp_id("cid"),
        "bdate": F.when(F.col("bdate").cast("timestamp_ntz") > as_of_ts, F.lit(None).cast("date"))
        .otherwise(F.col("bdate")),
        "gen": lookup_code("gen", ERP_GENDER),
    }


def build_silver_demographics(erp_cust_az12: DataFrame, as_of: _dt.datetime = AS_OF) -> DataFrame:
    clean = strip_prefix(erp_cust_az12.select("cid", "bdate", "gen"), "cid", when_length=13, drop=3)
    clean = null_after(clean, "bdate", as_of)
    clean = decode(clean, "gen", ERP_GENDER)
    return stamp(clean, as_of)


def locations_clean_columns() -> dict[str, F.Column]:
    """Clean ERP location columns from one raw row."""
    return {"cid": F.translate("cid", "-", ""), "cntry": standard_country("cntry")}


def build_silver_locations(erp_loc_a101: DataFrame, as_of: _dt.datetime = AS_OF) -> DataFrame:
    clean = remove_chars(erp_loc_a101.select("cid", "cntry"), "cid", "-")
    clean = canonicalize(clean, "cntry", COUNTRY_ALIASES)
    return stamp(clean, as_of)


def build_silver_categories(erp_px_cat_g1v2: DataFrame, as_of: _dt.datetime = AS_OF) -> DataFrame:
    return stamp(erp_px_cat_g1v2.select("id", "cat", "subcat", "maintenance"), as_of)


# Clean-table builders by raw table name, in load order.
SILVER_BUILDERS = {
    "crm_cust_info": build_silver_customers,
    "crm_prd_info": build_silver_products,
    "crm_sales_details": build_silver_sales,
    "erp_cust_az12": build_silver_demographics,
    "erp_loc_a101": build_silver_locations,
    "erp_px_cat_g1v2": build_silver_categories,
}


class Silver:
    """The six clean tables computed from raw tables with one run clock."""

    def __init__(self, raw: RawTables, as_of: _dt.datetime = AS_OF):
        self.raw = raw
        self.as_of = as_of

    @property
    def customers(self) -> DataFrame:
        return build_silver_customers(self.raw.crm_cust_info, self.as_of)

    @property
    def products(self) -> DataFrame:
        return build_silver_products(self.raw.crm_prd_info, self.as_of)

    @property
    def sales(self) -> DataFrame:
        return build_silver_sales(self.raw.crm_sales_details, self.as_of)

    @property
    def demographics(self) -> DataFrame:
        return build_silver_demographics(self.raw.erp_cust_az12, self.as_of)

    @property
    def locations(self) -> DataFrame:
        return build_silver_locations(self.raw.erp_loc_a101, self.as_of)

    @property
    def categories(self) -> DataFrame:
        return build_silver_categories(self.raw.erp_px_cat_g1v2, self.as_of)


class StoredSilver:
    """The six clean tables as stored by the silver load (same interface as Silver)."""

    def __init__(self, tables):
        self.tables = tables

    @property
    def customers(self) -> DataFrame:
        return self.tables["crm_cust_info"]

    @property
    def products(self) -> DataFrame:
        return self.tables["crm_prd_info"]

    @property
    def sales(self) -> DataFrame:
        return self.tables["crm_sales_details"]

    @property
    def demographics(self) -> DataFrame:
        return self.tables["erp_cust_az12"]

    @property
    def locations(self) -> DataFrame:
        return self.tables["erp_loc_a101"]

    @property
    def categories(self) -> DataFrame:
        return self.tables["erp_px_cat_g1v2"]


# Query entry points: (spark, folder of raw tables) -> DataFrame.

def silver_customers(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Clean CRM customers: one record per id, trimmed names, decoded codes."""
    return build_silver_customers(RawTables(spark, folder).crm_cust_info, as_of)


def silver_products(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Clean product versions with category id, product number and validity range."""
    return build_silver_products(RawTables(spark, folder).crm_prd_info, as_of)


def silver_sales(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Clean sales lines with real dates and repaired amount and price."""
    return build_silver_sales(RawTables(spark, folder).crm_sales_details, as_of)


def silver_demographics(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Clean ERP demographics: prefix-free ids, no future birth dates, decoded gender."""
    return build_silver_demographics(RawTables(spark, folder).erp_cust_az12, as_of)


def silver_locations(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Clean ERP locations: ids without hyphens, one name per country."""
    return build_silver_locations(RawTables(spark, folder).erp_loc_a101, as_of)


def silver_categories(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """The ERP product categories, unchanged, with the load timestamp."""
    return build_silver_categories(RawTables(spark, folder).erp_px_cat_g1v2, as_of)

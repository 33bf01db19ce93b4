"""One query per cleansing rule, for inspecting what each rule does to the data."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.codes import CODE_LISTS, lookup_code, prefer_known, standard_country
from salesmart.functions.dates import int_to_date
from salesmart.functions.measures import repaired_amount, repaired_price
from salesmart.functions.text import match_key
from salesmart.operators.history import close_versions, current_versions as open_versions
from salesmart.operators.joins import MATCH, with_match_key
from salesmart.operators.keys import assign_dense_keys
from salesmart.plans.silver import Silver, latest_customer_records
from salesmart.settings import AS_OF
from salesmart.sources.raw import RawTables


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The newest raw CRM record per customer id; records without an id are dropped."""
    return latest_customer_records(RawTables(spark, folder).crm_cust_info)


def validity_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Each product version closed the day before the next version of its key starts."""
    raw = RawTables(spark, folder).crm_prd_info
    ranged = close_versions(raw, match_key("prd_key"), "prd_start_dt", "prd_id")
    return ranged.select("prd_id", "prd_key", F.col("prd_start_dt").cast("date").alias("start_date"),
                         "end_date", F.col("end_date").isNull().alias("is_current"))


def current_versions(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """The current (open) version of each product, as the clean layer gives it."""
    products = Silver(RawTables(spark, folder), as_of).products
    return open_versions(products).select("prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost",
                                          "prd_line", "prd_start_dt")


def surrogate_keys(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Dense keys 1..N over the clean customers in customer id order."""
    customers = Silver(RawTables(spark, folder), as_of).customers.select("cst_id")
    return assign_dense_keys(customers, "row_key", [F.col("cst_id").asc_nulls_first()])


def parse_int_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The three integer sales dates next to the dates they spell (NULL when unusable)."""
    sales = RawTables(spark, folder).crm_sales_details
    return sales.select("sls_ord_num", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
                        int_to_date("sls_order_dt").alias("order_date"),
                        int_to_date("sls_ship_dt").alias("ship_date"),
                        int_to_date("sls_due_dt").alias("due_date"))


def repair_sales_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Raw amount, quantity and price of each line next to the repaired amount and price."""
    sales = RawTables(spark, folder).crm_sales_details
    return sales.select("sls_ord_num", "sls_sales", "sls_quantity", "sls_price",
                        repaired_amount("sls_sales", "sls_quantity", "sls_price").alias("sales_out"),
                        repaired_price("sls_sales", "sls_quantity", "sls_price").alias("price_out"))


def decode_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw value of the four code lists with its label and frequency."""
    raw = RawTables(spark, folder)
    parts = []
    for list_name, table, column, codes in CODE_LISTS:
        counted = raw[table].groupBy(F.col(column).alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counted.select(F.lit(list_name).alias("code_list"), "raw_value",
                                    lookup_code("raw_value", codes).alias("label"), "rows"))
    return reduce(DataFrame.unionByName, parts)


def country_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw country spelling with its standard name and frequency."""
    loc = RawTables(spark, folder).erp_loc_a101
    counted = loc.groupBy("cntry").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("cntry", standard_country("cntry").alias("country"), "rows")


def gender_resolution(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """How CRM and ERP genders combine into the dimension's gender, per combination."""
    silver = Silver(RawTables(spark, folder), as_of)
    demo = (silver.demographics.select(match_key("cid").alias(MATCH), F.col("gen").alias("erp_gender"))
            .filter(F.col(MATCH).isNotNull()))
    joined = with_match_key(silver.customers, "cst_key").join(demo, MATCH, "left")
    return (joined.groupBy(F.col("cst_gndr").alias("crm_gender"), "erp_gender",
                           prefer_known("cst_gndr", "erp_gender").alias("gender"))
            .agg(F.count(F.lit(1)).alias("rows")))

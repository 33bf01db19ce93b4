"""Business reports over the star schema: customers, products, trends, shares.

Every report starts from the sales fact of one run (``Star``); dimension
attributes a report needs are carried along the fact's key lookups. Reports
group with partial (map-side) aggregation, so a customer or product holding a
large share of the lines is pre-aggregated in every task before the shuffle.
Windows run only over already-aggregated rows (per month, per product-year,
per customer date), never over raw lines of one hot key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import clock, int_to_date, month_start, months_between_starts
from salesmart.functions.text import match_key
from salesmart.operators.keys import dense_keys
from salesmart.operators.ranking import rank_desc
from salesmart.plans.gold import Star
from salesmart.settings import AS_OF


def _sum_long(c: str) -> Column:
    """Sum as bigint, NULL when every value is NULL."""
    return F.sum(F.col(c).cast("bigint"))


def _sum_or_zero(c: str) -> Column:
    return F.coalesce(_sum_long(c), F.lit(0).cast("bigint"))


def _calendar_previous(df: DataFrame, partition: list[str], period: str, value: str,
                       step: Column) -> Column:
    """``value`` of the previous calendar period within ``partition``; NULL when that
    period has no row. ``step`` maps a period to its predecessor."""
    w = Window.partitionBy(*partition).orderBy(period)
    prev_period = F.lag(period).over(w)
    prev_value = F.lag(value).over(w)
    return F.when(prev_period == step, prev_value)


# --- the flagship star query -------------------------------------------------

def build_revenue_by_year_country_category(star: Star) -> DataFrame:
    fact = star.fact(product_attrs=["category"], customer_attrs=["country"])
    return (fact.groupBy(F.year("order_date").alias("order_year"), "country", "category")
            .agg(_sum_long("sales_amount").alias("sales_amount"),
                 _sum_long("quantity").alias("quantity"),
                 F.countDistinct("order_number").alias("orders"),
                 F.count(F.lit(1)).alias("lines")))


def revenue_by_year_country_category(spark: SparkSession, folder: str,
                                     as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Revenue, quantity, orders and lines by order year, customer country and category."""
    return build_revenue_by_year_country_category(Star.from_folder(spark, folder, as_of))


# --- products ------------------------------------------------------------------

def current_products_by_category(spark: SparkSession, folder: str,
                                 as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Number of current products and their total cost per category."""
    dim = Star.from_folder(spark, folder, as_of).dim_products
    return dim.groupBy("category").agg(F.count(F.lit(1)).alias("product_count"),
                                       _sum_long("product_cost").alias("total_cost"))


def build_product_performance(star: Star) -> DataFrame:
    fact = star.fact(product_attrs=["product_number", "category", "product_cost"])
    per_product = (fact.filter(F.col("product_key").isNotNull())
                   .groupBy("product_key", "product_number", "category")
                   .agg(_sum_long("sales_amount").alias("revenue"),
                        _sum_long("quantity").alias("quantity"),
                        F.sum(F.col("quantity").cast("bigint") * F.col("product_cost")).alias("cost")))
    with_margin = per_product.withColumn("margin", F.col("revenue") - F.col("cost"))
    return rank_desc(with_margin, ["category"], "revenue", "category_rank")


def product_performance(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Revenue, quantity, cost, margin and revenue rank within category per product sold."""
    return build_product_performance(Star.from_folder(spark, folder, as_of))


def top_products_per_category(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """The five best-selling products of each category by revenue, ties included."""
    perf = build_product_performance(Star.from_folder(spark, folder, as_of))
    return (perf.filter(F.col("revenue").isNotNull() & (F.col("category_rank") <= 5))
            .select("category", "product_key", "product_number", "revenue", "category_rank"))


def yearly_product_performance(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Each product's yearly sales against its average year and its previous year."""
    fact = Star.from_folder(spark, folder, as_of).fact_sales
    yearly = (fact.filter(F.col("product_key").isNotNull() & F.col("order_date").isNotNull())
              .groupBy("product_key", F.year("order_date").alias("order_year"))
              .agg(_sum_or_zero("sales_amount").alias("sales_amount")))
    avg = F.avg("sales_amount").over(Window.partitionBy("product_key"))
    prev = _calendar_previous(yearly, ["product_key"], "order_year", "sales_amount",
                              F.col("order_year") - 1)
    return (yearly.select("product_key", "order_year", "sales_amount",
                          avg.alias("avg_sales"), prev.alias("previous_year_sales"))
            .select("product_key", "order_year", "sales_amount", "avg_sales",
                    (F.col("sales_amount") - F.col("avg_sales")).alias("diff_from_avg"),
                    "previous_year_sales",
                    (F.col("sales_amount") - F.col("previous_year_sales")).alias("diff_from_previous")))


def category_share(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Revenue per product category and its share of total revenue."""
    fact = Star.from_folder(spark, folder, as_of).fact(product_attrs=["category"])
    per_cat = fact.groupBy("category").agg(_sum_or_zero("sales_amount").alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy())
    return per_cat.select("category", "revenue",
                          F.when(total != 0, F.col("revenue") / total).alias("share"))


def sales_by_product_line_year(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Yearly revenue, quantity, lines and products by product line."""
    fact = Star.from_folder(spark, folder, as_of).fact(product_attrs=["product_line"])
    return (fact.groupBy("product_line", F.year("order_date").alias("order_year"))
            .agg(_sum_long("sales_amount").alias("sales_amount"),
                 _sum_long("quantity").alias("quantity"),
                 F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("product_key").alias("products")))


def category_monthly_sales(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Monthly revenue per category with a running total and change on the previous month."""
    fact = Star.from_folder(spark, folder, as_of).fact(product_attrs=["category"])
    monthly = (fact.filter(F.col("order_date").isNotNull())
               .groupBy("category", month_start("order_date").alias("month"))
               .agg(_sum_or_zero("sales_amount").alias("sales_amount")))
    running = F.sum("sales_amount").over(
        Window.partitionBy("category").orderBy("month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    prev = _calendar_previous(monthly, ["category"], "month", "sales_amount",
                              F.add_months(F.col("month"), -1))
    return monthly.select("category", "month", "sales_amount", running.alias("running_sales"),
                          (F.col("sales_amount") - prev).alias("change_from_previous"))


def sales_before_product_start(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Sales lines dated before the start of the current product version they join."""
    fact = Star.from_folder(spark, folder, as_of).fact(product_attrs=["product_number", "start_date"])
    early = fact.filter(F.col("product_key").isNotNull() & (F.col("order_date") < F.col("start_date")))
    return (early.groupBy("product_key", "product_number", "start_date")
            .agg(F.count(F.lit(1)).alias("lines"), F.min("order_date").alias("earliest_order"))
            .select("product_key", "product_number", "lines", "earliest_order", "start_date"))


# --- trends --------------------------------------------------------------------

def build_monthly_sales_trend(star: Star) -> DataFrame:
    fact = star.fact_sales
    monthly = (fact.filter(F.col("order_date").isNotNull())
               .groupBy(month_start("order_date").alias("month"))
               .agg(_sum_or_zero("sales_amount").alias("sales_amount"),
                    _sum_or_zero("quantity").alias("quantity"),
                    F.countDistinct("customer_key").alias("customers"),
                    F.count(F.lit(1)).alias("lines")))
    running = F.sum("sales_amount").over(
        Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    prev = _calendar_previous(monthly, [], "month", "sales_amount", F.add_months(F.col("month"), -1))
    return monthly.select("month", "sales_amount", "quantity", "customers", "lines",
                          running.alias("running_sales"),
                          (F.col("sales_amount") - prev).alias("change_from_previous"))


def monthly_sales_trend(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Monthly totals, customers, running total and change from the previous month."""
    return build_monthly_sales_trend(Star.from_folder(spark, folder, as_of))


def build_shipping_lead_times(sales: DataFrame) -> DataFrame:
    dated = sales.filter(F.col("sls_order_dt").isNotNull())
    ship_days = F.datediff("sls_ship_dt", "sls_order_dt")
    return (dated.groupBy(month_start("sls_order_dt").alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count("sls_ship_dt").alias("shipped_lines"),
                 F.avg(ship_days).alias("avg_ship_days"),
                 F.count(F.when(F.col("sls_ship_dt") > F.col("sls_due_dt"), 1)).alias("late_lines"),
                 F.count(F.when(F.col("sls_ship_dt") < F.col("sls_order_dt"), 1)).alias("early_anomalies")))


def shipping_lead_times(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Average days to ship, late shipments and ship-before-order anomalies by order month."""
    return build_shipping_lead_times(Star.from_folder(spark, folder, as_of).silver.sales)


# --- customers -------------------------------------------------------------------

def build_customer_summary(star: Star) -> DataFrame:
    """Per customer: orders, lines, spend, quantity, products, first and last order.

    Lines are first combined per (customer, order) and distinct products per
    (customer, product); both spread a customer with very many lines over many
    tasks, and the per-customer steps then combine partial results only."""
    fact = star.fact_sales.filter(F.col("customer_key").isNotNull())
    per_order = (fact.groupBy("customer_key", "order_number")
                 .agg(F.count(F.lit(1)).alias("_lines"),
                      _sum_long("sales_amount").alias("_sales"),
                      _sum_long("quantity").alias("_quantity"),
                      F.min("order_date").alias("_first"),
                      F.max("order_date").alias("_last")))
    per_customer = (per_order.groupBy("customer_key")
                    .agg(F.count("order_number").alias("orders"),
                         F.sum("_lines").alias("lines"),
                         F.sum("_sales").alias("sales_amount"),
                         F.sum("_quantity").alias("quantity"),
                         F.min("_first").alias("first_order_date"),
                         F.max("_last").alias("last_order_date")))
    products = (fact.filter(F.col("product_key").isNotNull()).select("customer_key", "product_key").distinct()
                .groupBy("customer_key").agg(F.count(F.lit(1)).alias("products")))
    as_of_date = clock(star.as_of).cast("date")
    return (per_customer.join(products, "customer_key", "left")
            .select("customer_key", "orders", "lines", "sales_amount", "quantity",
                    F.coalesce(F.col("products"), F.lit(0).cast("bigint")).alias("products"),
                    "first_order_date", "last_order_date",
                    F.datediff(as_of_date, F.col("last_order_date")).alias("recency_days")))


def customer_summary(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Orders, lines, spend, products, first and last order and recency per customer."""
    return build_customer_summary(Star.from_folder(spark, folder, as_of))


def _customer_months(fact: DataFrame) -> DataFrame:
    """Distinct (customer, order month) pairs with the customer's first month.

    Reducing to one row per customer-month first bounds every customer's rows by
    the calendar, so the per-customer window never holds a hot account's lines."""
    months = (fact.filter(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
              .select("customer_key", month_start("order_date").alias("month")).distinct())
    first = F.min("month").over(Window.partitionBy("customer_key"))
    return months.withColumn("cohort_month", first)


def customer_cohorts(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Active customers per month since first order, by month of first order."""
    cm = _customer_months(Star.from_folder(spark, folder, as_of).fact_sales)
    active = (cm.groupBy("cohort_month", months_between_starts("cohort_month", "month").alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return (active.withColumn("cohort_size", size)
            .select("cohort_month", "months_since", "active_customers", "cohort_size",
                    (F.col("active_customers") / F.col("cohort_size")).alias("retention")))


def new_customers_by_month(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Customers whose first order falls in each month, with the cumulative count."""
    fact = Star.from_folder(spark, folder, as_of).fact_sales
    firsts = (fact.filter(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
              .groupBy("customer_key").agg(month_start(F.min("order_date")).alias("month")))
    monthly = firsts.groupBy("month").agg(F.count(F.lit(1)).alias("new_customers"))
    total = F.sum("new_customers").over(
        Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.select("month", "new_customers", total.alias("total_customers"))


def sales_by_customer_profile(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Sales by customer country, gender and marital status."""
    fact = Star.from_folder(spark, folder, as_of).fact(customer_attrs=["country", "gender", "marital_status"])
    return (fact.groupBy("country", "gender", "marital_status")
            .agg(F.countDistinct("customer_key").alias("customers"),
                 F.count(F.lit(1)).alias("lines"),
                 _sum_long("sales_amount").alias("sales_amount")))


def customer_age_profile(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Customers, lines and sales by ten-year age band on the run date."""
    star = Star.from_folder(spark, folder, as_of)
    run_date = clock(as_of).cast("date")

    def band(born: Column) -> Column:
        before_birthday = ((F.month(run_date) < F.month(born))
                           | ((F.month(run_date) == F.month(born)) & (F.dayofmonth(run_date) < F.dayofmonth(born))))
        age = F.year(run_date) - F.year(born) - F.when(before_birthday, 1).otherwise(0)
        return (F.floor(age / 10) * 10).cast("int")

    customers = (star.dim_customers.groupBy(band(F.col("birth_date")).alias("age_band"))
                 .agg(F.countDistinct("customer_key").alias("customers")))
    sales = (star.fact(customer_attrs=["birth_date"]).filter(F.col("customer_key").isNotNull())
             .groupBy(band(F.col("birth_date")).alias("_band"))
             .agg(F.count(F.lit(1)).alias("lines"), _sum_long("sales_amount").alias("sales_amount")))
    joined = customers.join(sales, customers["age_band"].eqNullSafe(sales["_band"]), "left")
    return joined.select("age_band", "customers",
                         F.coalesce(F.col("lines"), F.lit(0).cast("bigint")).alias("lines"), "sales_amount")


def customer_revenue_deciles(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Buying customers in ten equal-count spend groups, with each group's revenue share.

    Positions come from the distributed dense-key operator (no single-task sort)."""
    fact = Star.from_folder(spark, folder, as_of).fact_sales.filter(F.col("customer_key").isNotNull())
    spend = fact.groupBy("customer_key").agg(F.coalesce(_sum_long("sales_amount"), F.lit(0).cast("bigint")).alias("spend"))
    # Positions come with the exact number of buying customers, which fixes the bounds.
    ranked, n = dense_keys(spend, "position", [F.col("spend").desc(), F.col("customer_key").asc()])
    deciles = ranked.withColumn("decile", F.ceil(F.lit(10) * F.col("position") / F.lit(n)).cast("int"))
    grouped = deciles.groupBy("decile").agg(F.count(F.lit(1)).alias("customers"),
                                            F.sum("spend").alias("revenue"),
                                            F.min("spend").alias("min_spend"),
                                            F.max("spend").alias("max_spend"))
    total = F.sum("revenue").over(Window.partitionBy())
    return grouped.select("decile", "customers", "revenue",
                          F.when(total != 0, F.col("revenue") / total).alias("share"),
                          "min_spend", "max_spend")


def customer_repeat_rate(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Share of customers with a second order, by year of first order."""
    fact = Star.from_folder(spark, folder, as_of).fact_sales
    per_customer = (fact.filter(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
                    .groupBy("customer_key")
                    .agg(F.year(F.min("order_date")).alias("first_year"),
                         F.countDistinct("order_number").alias("orders")))
    return (per_customer.groupBy("first_year")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count(F.when(F.col("orders") >= 2, 1)).alias("repeat_customers"))
            .withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers")))


def customer_order_gaps(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Average and longest gap in days between a customer's consecutive order dates."""
    fact = Star.from_folder(spark, folder, as_of).fact_sales
    dates = (fact.filter(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
             .select("customer_key", "order_date").distinct())
    gap = F.datediff("order_date", F.lag("order_date").over(Window.partitionBy("customer_key").orderBy("order_date")))
    per_customer = (dates.withColumn("gap", gap).groupBy("customer_key")
                    .agg(F.count(F.lit(1)).alias("order_dates"),
                         F.min("order_date").alias("_first"), F.max("order_date").alias("_last"),
                         F.max("gap").alias("max_gap_days")))
    return (per_customer.filter(F.col("order_dates") >= 2)
            .select("customer_key", "order_dates",
                    (F.datediff("_last", "_first") / (F.col("order_dates") - 1)).alias("avg_gap_days"),
                    F.col("max_gap_days").cast("int")))


def country_sales_ranking(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Countries ranked by revenue, with customers, orders and revenue share."""
    fact = Star.from_folder(spark, folder, as_of).fact(customer_attrs=["country"])
    per_country = (fact.groupBy("country")
                   .agg(_sum_or_zero("sales_amount").alias("revenue"),
                        F.countDistinct("customer_key").alias("customers"),
                        F.countDistinct("order_number").alias("orders")))
    total = F.sum("revenue").over(Window.partitionBy())
    rank = F.rank().over(Window.orderBy(F.col("revenue").desc()))
    return per_country.select("country", "revenue", "customers", "orders",
                              F.when(total != 0, F.col("revenue") / total).alias("share"),
                              rank.cast("int").alias("revenue_rank"))


# --- orders ----------------------------------------------------------------------

def build_order_totals(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("order_number")
            .agg(F.count(F.lit(1)).alias("lines"),
                 _sum_long("sales_amount").alias("sales_amount"),
                 _sum_long("quantity").alias("quantity"),
                 F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date"),
                 F.min("customer_key").alias("customer_key"),
                 F.countDistinct("customer_key").alias("customers")))


def order_totals(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Lines, amount, quantity, date range and customers per order number."""
    return build_order_totals(Star.from_folder(spark, folder, as_of).fact_sales)


def order_size_distribution(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Orders and revenue by number of lines per order."""
    orders = build_order_totals(Star.from_folder(spark, folder, as_of).fact_sales)
    return (orders.groupBy("lines")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("sales_amount").alias("sales_amount"))
            .withColumn("avg_order_value", F.col("sales_amount") / F.col("orders")))


# --- approximate reports for dashboards at scale -------------------------------

def approx_customers_by_month(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Approximate distinct buying customers per order month (HyperLogLog++, ~1% error)."""
    sales = Star.from_folder(spark, folder, as_of).raw.crm_sales_details
    dated = sales.select(int_to_date("sls_order_dt").alias("order_date"), "sls_cust_id")
    return (dated.filter(F.col("order_date").isNotNull())
            .groupBy(month_start("order_date").alias("month"))
            .agg(F.approx_count_distinct("sls_cust_id", rsd=0.01).alias("approx_customers"),
                 F.count(F.lit(1)).alias("lines")))


def approx_amount_quantiles(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Approximate median and 90th percentile of clean line amounts per category.

    ``percentile_approx`` keeps a bounded sketch per group in every task, so a
    category with most of the lines never gathers its amounts in one place."""
    fact = Star.from_folder(spark, folder, as_of).fact(product_attrs=["category"])
    q = F.percentile_approx("sales_amount", [0.5, 0.9], 10_000)
    return (fact.filter(F.col("sales_amount").isNotNull())
            .groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("category", "n", F.col("_q")[0].cast("int").alias("median"),
                    F.col("_q")[1].cast("int").alias("p90")))


def approx_top_products(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF,
                        min_share: float = 0.01) -> DataFrame:
    """Heavy-selling product numbers, each with at least ``min_share`` of all lines.

    Counts are combined in every task before the shuffle (a hot product sends one
    partial count per task), and the total is a single scalar, so the cost is one
    pass over one column."""
    sales = Star.from_folder(spark, folder, as_of).raw.crm_sales_details
    keyed = sales.select(match_key("sls_prd_key").alias("product_key")).filter(F.col("product_key").isNotNull())
    counts = keyed.groupBy("product_key").agg(F.count(F.lit(1)).alias("approx_lines"))
    total = counts.agg(F.sum("approx_lines")).first()[0] or 0
    return counts.filter(F.col("approx_lines") >= F.lit(min_share * total))

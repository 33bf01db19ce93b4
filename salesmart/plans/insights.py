"""Reports for planning: customer value, baskets and margins."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.text import match_key
from salesmart.operators.ranking import rank_desc
from salesmart.plans.gold import Star
from salesmart.plans.silver import Silver
from salesmart.settings import AS_OF, checkpoint_dir
from salesmart.sources.raw import RawTables


def customer_lifetime_value(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Spend, orders and tenure per buying customer, with a score from 0 to 1 to rank them by.

    The score is the mean share of customers with less spend, fewer orders and a
    shorter tenure, so it does not depend on the currency or on one huge account."""
    checkpoint_dir(spark)
    fact = Star.from_folder(spark, folder, as_of).fact(customer_attrs=["customer_id"]).filter(F.col("customer_key").isNotNull())
    per_order = fact.groupBy("customer_key", "customer_id", "order_number").agg(
        F.sum(F.col("sales_amount").cast("bigint")).alias("spend"), F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    customers = per_order.groupBy("customer_key", "customer_id").agg(
        F.coalesce(F.sum("spend"), F.lit(0).cast("bigint")).alias("spend"), F.count("order_number").alias("orders"),
        F.datediff(F.max("last"), F.min("first")).alias("tenure_days")).checkpoint()
    ranked = customers
    measures = ("spend", "orders", "tenure_days")
    for name in measures:
        ranked = rank_desc(ranked.withColumn("_less", -F.coalesce(name, F.lit(0))), [], "_less", f"_rank_{name}").drop("_less")
    below = sum((F.col(f"_rank_{name}") - 1 for name in measures), F.lit(0))
    return ranked.select("customer_key", "customer_id", *measures, (below / F.lit(3.0 * max(1, customers.count()))).alias("value_score"))


def products_bought_together(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Pairs of products in the same order, and how much more often than chance would have it.

    An order has a handful of lines, so its pairs stay few however many orders there are. The
    lines are shuffled by order once, and pairs and single products are both counted from that."""
    fact = Star.from_folder(spark, folder, as_of).fact(product_attrs=["product_number"])
    sold = (fact.select("order_number", match_key("product_number").alias("product"))
            .filter("order_number IS NOT NULL AND product IS NOT NULL"))
    total = sold.select("order_number").distinct().count()
    baskets = sold.repartition("order_number").groupBy("order_number").agg(F.collect_set("product").alias("products"))
    sizes = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    pairs = (baskets.select("products", F.explode("products").alias("product_a"))
             .select("product_a", F.explode(F.filter("products", lambda product: product > F.col("product_a"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")))
    return (pairs.join(sizes.toDF("product_a", "orders_a"), "product_a").join(sizes.toDF("product_b", "orders_b"), "product_b")
            .select("product_a", "product_b", "orders", "orders_a", "orders_b",
                    (F.col("orders") * F.lit(float(total)) / (F.col("orders_a") * F.col("orders_b"))).alias("lift")))


def margin_at_order_date(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Yearly revenue, cost and margin per product, at the cost that was valid on each order date.

    Lines are first summed per product and day, so each day of a product looks up its
    version once. Lines before the first version count as uncosted."""
    raw = RawTables(spark, folder)
    daily = (Silver(raw, as_of).sales.filter(F.col("sls_order_dt").isNotNull())
             .groupBy(match_key("sls_prd_key").alias("product_number"), F.col("sls_order_dt").alias("day"))
             .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.col("sls_sales").cast("bigint")).alias("revenue"),
                  F.sum(F.col("sls_quantity").cast("bigint")).alias("quantity")))
    versions = raw.crm_prd_info.select(match_key(F.expr("substring(prd_key, 7)")).alias("product_number"), F.struct(
        F.col("prd_start_dt").alias("start"), F.col("prd_id").alias("id"), F.coalesce("prd_cost", F.lit(0)).alias("cost")).alias("version"))
    valid = F.max(F.when(F.to_date("version.start") <= F.col("day"), F.col("version")))
    costed = (daily.join(versions, "product_number").groupBy("product_number", "day", "lines", "revenue", "quantity")
              .agg(valid.alias("version")))
    known = F.col("version").isNotNull()
    return (costed.groupBy("product_number", F.year("day").alias("order_year"))
            .agg(F.sum("lines").alias("lines"), F.sum(F.when(known, 0).otherwise(F.col("lines"))).alias("uncosted_lines"),
                 F.sum(F.when(known, F.col("revenue"))).alias("revenue"),
                 F.sum(F.when(known, F.col("quantity") * F.col("version.cost"))).alias("cost"))
            .withColumn("margin", F.col("revenue") - F.col("cost")))

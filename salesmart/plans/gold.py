"""Gold layer: customer and product dimensions and the sales fact (a star schema).

Both dimensions number their rows with dense surrogate keys (1..N) using the
distributed key operator, and are checkpointed by it, so every report that
reuses a dimension in the same run reads the same keys. The fact replaces the
product and customer business keys of each clean sales line by those keys.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.codes import prefer_known
from salesmart.functions.text import match_key
from salesmart.operators.history import current_versions
from salesmart.operators.joins import MATCH, broadcast_if_small, enrich, join_by_id, with_match_key
from salesmart.operators.keys import assign_dense_keys
from salesmart.plans.silver import Silver
from salesmart.settings import AS_OF
from salesmart.sources.raw import RawTables

DIM_CUSTOMER_COLUMNS = ["customer_id", "customer_number", "first_name", "last_name", "country",
                        "marital_status", "gender", "birth_date", "create_date"]
DIM_PRODUCT_COLUMNS = ["product_id", "product_number", "product_name", "category_id", "category",
                       "sub_category", "maintenance", "product_cost", "product_line", "start_date"]
FACT_COLUMNS = ["order_number", "product_key", "customer_key", "order_date", "shipping_date",
                "due_date", "sales_amount", "quantity", "price"]


def build_dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Clean customers enriched with ERP birth date, gender and country.

    Both ERP lookups join on the same case-insensitive key, so the customers are
    shuffled once and both joins reuse that partitioning (or broadcast a lookup
    that turns out small at run time).
    """
    with_demographics = enrich(customers, demographics, "cst_key", "cid",
                               [F.col("bdate").alias("_bdate"), F.col("gen").alias("_gen")])
    joined = enrich(with_demographics, locations, "cst_key", "cid", [F.col("cntry").alias("_cntry")])
    rows = joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("_cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer_known("cst_gndr", "_gen").alias("gender"),
        F.col("_bdate").alias("birth_date"),
        F.col("cst_create_date").alias("create_date"),
    )
    order = [F.col(c).asc_nulls_first() for c in DIM_CUSTOMER_COLUMNS]
    return assign_dense_keys(rows, "customer_key", order).select("customer_key", *DIM_CUSTOMER_COLUMNS)


def build_dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with their category, subcategory and maintenance."""
    joined = enrich(current_versions(products), categories, "cat_id", "id", ["cat", "subcat", "maintenance"],
                    small=True)
    rows = joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("sub_category"),
        "maintenance",
        F.col("prd_cost").alias("product_cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )
    order = ([F.col("start_date").asc_nulls_first(), match_key("product_number").asc_nulls_first()]
             + [F.col(c).asc_nulls_first() for c in DIM_PRODUCT_COLUMNS if c != "start_date"])
    return assign_dense_keys(rows, "product_key", order).select("product_key", *DIM_PRODUCT_COLUMNS)


def build_fact_sales(sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame,
                     product_attrs: Sequence[str] = (), customer_attrs: Sequence[str] = (),
                     measured: bool = False) -> DataFrame:
    """One row per clean sales line with product and customer surrogate keys.

    ``product_attrs``/``customer_attrs`` carry dimension columns along the key
    lookups (the same rows a later join on the surrogate key would give), so
    reports over the star need no second join. With ``measured`` the lookups' sizes
    are taken first (cheap over checkpointed or stored dimensions), and a small
    lookup is broadcast so that the fact is not shuffled for it. If the customers are
    not small, the lines of a very large account are spread over many tasks.
    """
    prod = (dim_products.select(match_key("product_number").alias(MATCH), "product_key", *product_attrs)
            .filter(F.col(MATCH).isNotNull()))
    cust = (dim_customers.select(F.col("customer_id").alias("sls_cust_id"), "customer_key", *customer_attrs)
            .filter(F.col("sls_cust_id").isNotNull()))
    if measured:
        prod = broadcast_if_small(prod)
    # Customers come last, so that Spark leaves their join out where only distinct products or orders count.
    with_product = with_match_key(sales, "sls_prd_key").join(prod, MATCH, "left")
    with_customer = (join_by_id(with_product, cust, "sls_cust_id", spread_by="sls_ord_num") if measured
                     else with_product.join(cust, "sls_cust_id", "left"))
    return with_customer.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *product_attrs,
        *customer_attrs,
    )


class Star:
    """The star schema of one run: silver tables, both dimensions and the fact.

    Dimensions are built once per instance (their keys are materialized by the
    key operator) and shared by every report that uses this instance.
    """

    def __init__(self, raw: RawTables | None, as_of: _dt.datetime = AS_OF, silver=None):
        self.raw = raw
        self.as_of = as_of
        self.silver = silver if silver is not None else Silver(raw, as_of)
        self._dim_customers: DataFrame | None = None
        self._dim_products: DataFrame | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> "Star":
        return cls(RawTables(spark, folder), as_of)

    def _customers(self) -> DataFrame:
        if self._dim_customers is None:
            s = self.silver
            self._dim_customers = build_dim_customers(s.customers, s.demographics, s.locations)
        return self._dim_customers

    def _products(self) -> DataFrame:
        if self._dim_products is None:
            self._dim_products = build_dim_products(self.silver.products, self.silver.categories)
        return self._dim_products

    @property
    def dim_customers(self) -> DataFrame:
        return self._customers()

    @property
    def dim_products(self) -> DataFrame:
        return self._products()

    def build_dimensions(self) -> None:
        """Build both dimensions; their jobs are independent and run side by side."""
        if self._dim_customers is None and self._dim_products is None:
            with ThreadPoolExecutor(max_workers=2) as pool:
                for done in [pool.submit(self._customers), pool.submit(self._products)]:
                    done.result()

    def fact(self, product_attrs: Sequence[str] = (), customer_attrs: Sequence[str] = ()) -> DataFrame:
        self.build_dimensions()
        return build_fact_sales(self.silver.sales, self.dim_products, self.dim_customers, product_attrs, customer_attrs,
                                measured=True)

    @property
    def fact_sales(self) -> DataFrame:
        return self.fact()


# Query entry points: (spark, folder of raw tables) -> DataFrame.

def dim_customers(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Customer dimension with dense surrogate keys."""
    return Star.from_folder(spark, folder, as_of).dim_customers


def dim_products(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Product dimension of current versions with dense surrogate keys."""
    return Star.from_folder(spark, folder, as_of).dim_products


def fact_sales(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Sales fact with product and customer surrogate keys."""
    return Star.from_folder(spark, folder, as_of).fact_sales

"""Surrogate keys that never change, kept in a register from load to load.

Sales are stored with their business keys and get their surrogate keys from the register
when they are read. So a sale that came before its customer or product is linked once that arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.text import match_key
from salesmart.operators.keys import extend_keys
from salesmart.sources.store import TableStore


class KeyRegister:
    """Keys of customers (by id) and products (by number), stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = TableStore(spark, root)

    def _extend(self, name: str, members: DataFrame, order: F.Column) -> None:
        known = self.store.read("keys", name) if self.store.exists("keys", name) else None
        self.store.replace(extend_keys(known, members.where("member IS NOT NULL"), ["member"], "lasting_key", [order]), "keys", name)

    def load(self, customers: DataFrame, products: DataFrame, year: int | None) -> None:
        """Give keys to the members that raw customers and products bring for the first time, and note the year of the load.

        A load that stopped can run again: members that have a key keep it."""
        first = F.lit(year).cast("int").alias("first_year")
        self._extend("customer", customers.select(F.col("cst_id").cast("string").alias("member"), first), F.col("member").cast("long").asc())
        number = match_key(F.expr("substring(prd_key, 7)"))  # without the category in front of it
        self._extend("product", products.select(number.alias("member"), first), F.col("member").asc())

    def members(self) -> DataFrame:
        """Every member with its dimension, the year of its first load and its key."""
        parts = [self.store.read("keys", name).select(F.lit(name).alias("dimension"), "member", "first_year", "lasting_key")
                 for name in ("customer", "product")]
        return parts[0].union(parts[1])

    def with_sales(self, sales: DataFrame) -> DataFrame:
        """The members with their number of raw sales lines. Lines are counted for each key before the join."""
        named = sales.select(F.explode(F.array(
            F.struct(F.lit("customer").alias("dimension"), F.col("sls_cust_id").cast("string").alias("member")),
            F.struct(F.lit("product").alias("dimension"), match_key("sls_prd_key").alias("member")))).alias("named")).select("named.*")
        lines = named.groupBy("dimension", "member").agg(F.count("*").alias("sales_lines"))
        return self.members().join(lines, ["dimension", "member"], "left").na.fill(0, ["sales_lines"])

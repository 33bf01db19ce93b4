"""What each customer's record said in which period, kept up to date as records arrive, late ones included.

The stored states are one record for each customer and date. Successive equal states form
one period, so a late record only has to be put in its place: the periods of its customer
are then found anew from the states, and all others stay as they are.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.codes import CRM_GENDER, MARITAL_STATUS
from salesmart.operators.cleanse import decode, require_keys, trim_text
from salesmart.operators.history import latest_per_key
from salesmart.settings import checkpoint_dir
from salesmart.sources.raw import RawTables
from salesmart.sources.store import TableSet

VALUES = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]


def daily_states(records: DataFrame) -> DataFrame:
    """One raw record for each customer and date, chosen by the rule of the clean layer; undated ones count as one date."""
    return latest_per_key(require_keys(records, ["cst_id"]), ["cst_id", "cst_create_date"], "cst_create_date")


def periods(states: DataFrame) -> DataFrame:
    """Clean values of each customer by period. A customer has at most one state a day, so its window is short."""
    clean = trim_text(states, ["cst_firstname", "cst_lastname"])
    clean = decode(decode(clean, "cst_marital_status", MARITAL_STATUS), "cst_gndr", CRM_GENDER)
    order = Window.partitionBy("cst_id").orderBy(F.col("cst_create_date").asc_nulls_first())
    values = F.struct(*VALUES)
    begins = clean.withColumn("begins", ~values.eqNullSafe(F.lag(values).over(order))).where("begins")
    return begins.select("cst_id", F.col("cst_create_date").alias("valid_from"),
                         F.date_sub(F.lead("cst_create_date").over(order), 1).alias("valid_to"), *VALUES)


class CustomerHistory:
    """The stored history under ``root``: states and periods, replaced as one unit by each update."""

    def __init__(self, spark: SparkSession, root: str):
        self.tables = TableSet(spark, f"{root}/customer_history")

    def read(self) -> DataFrame:
        return self.tables.read(["periods"])["periods"]

    def update(self, records: DataFrame) -> None:
        """Add raw customer records. The order of updates and repeated records change nothing."""
        new = daily_states(records)
        if self.tables.current() is None:
            self.tables.replace({"states": lambda: new, "periods": lambda: periods(new)})
            return
        stored = self.tables.read(["states", "periods"])
        states = daily_states(stored["states"].unionByName(new))
        touched = new.select("cst_id").distinct()
        self.tables.replace({
            "states": lambda: states,
            "periods": lambda: stored["periods"].join(touched, "cst_id", "left_anti").unionByName(
                periods(states.join(touched, "cst_id", "left_semi")))})


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history of the raw customer records in ``folder``, stored anew and published by name."""
    history = CustomerHistory(spark, f"{checkpoint_dir(spark)}/{uuid4()}")
    history.update(RawTables(spark, folder).crm_cust_info)
    history.read().createOrReplaceTempView("customer_history")
    return history.read()

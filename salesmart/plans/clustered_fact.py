"""The sales fact in files that suit lookups by customer, by product and by day alike.

Each of the three columns is cut into ranges of about equal row counts. The bits of a row's
three range numbers, taken in turn, give its place on a curve, and rows that are
close on the curve share a file. So a file covers a small range of every column, and a reader
skips most files by the smallest and largest values that Parquet keeps.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans.gold import Star
from salesmart.settings import AS_OF
from salesmart.sources.store import TableStore

LOOKUPS = ("customer_key", "product_key", "order_date")

# Ranges of each column, as a power of two, and how exactly they are balanced.
RANGE_BITS, ERROR = 6, 0.002


def as_number(name: str) -> Column:
    return F.unix_date(name) if name == "order_date" else F.col(name)


def curve_place(fact: DataFrame, columns: tuple[str, ...] = LOOKUPS) -> Column:
    """A number that is close for rows with close values in all columns; missing values count as smallest."""
    numbers = fact.select([as_number(c).cast("double").alias(c) for c in columns])
    steps = [i / (1 << RANGE_BITS) for i in range(1, 1 << RANGE_BITS)]
    bits = []
    for c, limits in zip(columns, numbers.approxQuantile(list(columns), steps, ERROR)):
        # The limits are sorted, so the rows above each of them are those above as many limits.
        value = as_number(c)
        passed = F.size(F.filter(F.lit(sorted(limits) or [0.0]), lambda limit: limit < value))
        bits.append(F.when(F.col(c).isNull(), 0).otherwise(passed))
    return reduce(Column.bitwiseOR, [F.shiftleft(F.shiftright(number, bit).bitwiseAND(1), bit * len(columns) + i)
                                     for i, number in enumerate(bits) for bit in range(RANGE_BITS)])


def store_clustered(fact: DataFrame, store: TableStore, files: int) -> DataFrame:
    """Replace the stored fact by one in about ``files`` files along the curve, and return it.

    Rows with the same place may be many, so a hash of the row decides between them."""
    placed = fact.withColumn("place", curve_place(fact)).withColumn("tie", F.xxhash64(*fact.columns))
    store.replace(placed.repartitionByRange(files, "place", "tie").drop("place", "tie"), "gold", "clustered_fact_sales")
    return store.read("gold", "clustered_fact_sales")


def files_to_read(stored: DataFrame, columns: tuple[str, ...] = LOOKUPS) -> DataFrame:
    """For each column: rows, values and files, and how many files a lookup of one value must read on average."""
    by_file = stored.groupBy(F.input_file_name().alias("file")).agg(
        F.count("*").alias("rows"), *[f(as_number(c)).alias(f"{f.__name__}_{c}") for c in columns for f in (F.min, F.max)])
    ranges = by_file.collect()  # one row for each file
    found = []
    for c in columns:
        starts = F.lit([r[f"min_{c}"] for r in ranges if r[f"min_{c}"] is not None] or [0])
        ends = F.lit([r[f"max_{c}"] for r in ranges if r[f"max_{c}"] is not None] or [0])
        values = stored.select(as_number(c).alias("value")).where("value IS NOT NULL").distinct()
        begun, over = F.size(F.filter(starts, lambda x: x <= F.col("value"))), F.size(F.filter(ends, lambda x: x < F.col("value")))
        found.append(values.agg(F.lit(c).alias("column_name"), F.lit(sum(r.rows for r in ranges)).cast("long").alias("row_count"),
                                F.count("*").alias("distinct_values"), F.lit(len(ranges)).cast("long").alias("file_count"),
                                F.avg(begun - over).alias("mean_files")))
    return reduce(DataFrame.union, found)


def cluster_fact_sales(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF, files: int = 64) -> DataFrame:
    """Store the sales fact along the curve, and tell how few of its files each kind of lookup reads."""
    return files_to_read(store_clustered(Star.from_folder(spark, folder, as_of).fact_sales, TableStore(spark), files))

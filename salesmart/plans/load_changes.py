"""Lists what differs between two loads of the clean tables, by key.

Both loads are first summed up: each row has a digest, and the digests of all keys in a
bucket are added, so the order of rows doesn't matter. Only rows in buckets whose sums differ are then
compared value by value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.schemas import RAW_TABLES
from salesmart.sources.store import TableStore

# Key of each clean table.
KEYS = {"crm_cust_info": "cst_id", "crm_prd_info": "prd_id", "crm_sales_details": "sls_ord_num",
        "erp_cust_az12": "cid", "erp_loc_a101": "cid", "erp_px_cat_g1v2": "id"}

BUCKETS = 65_536


def differing_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """All rows of the buckets in which the loads differ: ``key_value``, the row's values, and how often each load has it."""

    def keyed(rows: DataFrame, load: int) -> DataFrame:
        values = [c for c in rows.columns if c != "dwh_create_date"]
        return rows.select(F.col(key).cast("string").alias("key_value"), F.struct(*values).alias("row"), F.lit(load).alias("load")).withColumn(
            "bucket", F.pmod(F.xxhash64("key_value"), F.lit(BUCKETS)))

    both = keyed(before, 0).unionByName(keyed(after, 1))
    sign = F.when(F.col("load") == 0, -1).otherwise(1)
    # Two digests, as decimals so that no sum overflows.
    digests = [F.sum(sign * F.xxhash64("row", F.lit(seed)).cast("decimal(20,0)")) for seed in (0, 1)]
    unequal = (both.groupBy("bucket").agg(F.sum(sign).alias("rows"), digests[0].alias("first"), digests[1].alias("second"))
               .where("rows != 0 OR first != 0 OR second != 0").select("bucket"))
    return (both.join(F.broadcast(unequal), "bucket", "left_semi")  # BUCKETS numbers at most
            .groupBy("key_value", "row").agg(F.count_if(F.col("load") == 0).alias("before"), F.count_if(F.col("load") == 1).alias("after")))


def changed_keys(rows: DataFrame) -> DataFrame:
    """Keys that have a row more often in one load than in the other."""
    keys = rows.groupBy("key_value").agg(F.sum("before").alias("rows_before"), F.sum("after").alias("rows_after"),
                                         F.max(F.col("before") != F.col("after")).alias("differs"))
    change = F.when(F.col("rows_before") == 0, "inserted").when(F.col("rows_after") == 0, "deleted").otherwise("changed")
    return keys.where("differs").select("key_value", change.alias("change"), "rows_before", "rows_after")


def compare_loads(before: TableStore, after: TableStore, result: TableStore) -> DataFrame:
    """Every key of the clean tables that was inserted, changed or deleted between two stored loads.

    The rows of the buckets that differ are stored in ``result`` as ``changes.<table>``, with how often each load has them."""
    found = []
    for table in RAW_TABLES:
        rows = differing_rows(before.read("silver", table.name), after.read("silver", table.name), KEYS[table.name])
        result.replace(rows, "changes", table.name)
        found.append(changed_keys(result.read("changes", table.name)).select(F.lit(table.name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, found)

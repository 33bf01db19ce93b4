"""Warns when a delivered file's amounts, quantities, prices or costs are distributed unlike those of earlier files.

Each file leaves a small quantile sketch for each column. Sketches can be merged, so a new
file is compared with all earlier ones without reading them again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.operators.joins import broadcast_if_small
from salesmart.schemas import CRM_PRD_INFO, CRM_SALES_DETAILS
from salesmart.sources.feeds import parse_all_feeds
from salesmart.sources.store import TableStore

WATCHED = {CRM_SALES_DETAILS: ("sls_sales", "sls_quantity", "sls_price"), CRM_PRD_INFO: ("prd_cost",)}

# Size of a sketch, and the points at which distributions are compared. Together they keep distances exact to 0.01.
SKETCH_SIZE, POINTS = 4000, 500

# A distance beyond this many times sqrt(1 / n + 1 / m) is drift (two-sample Kolmogorov-Smirnov test, about 0.1 percent by chance).
CRITICAL = 1.95


def summarize_files(lines: DataFrame) -> DataFrame:
    """For each file and watched column: arrival, number of values and their sketch, from all lines that aren't rejected."""
    parsed = parse_all_feeds(lines, specs=list(WATCHED))
    summaries = []
    for spec, columns in WATCHED.items():
        files = parsed.files.where(F.col("feed") == spec.feed).select("file_name", "landed_at")
        values = parsed[spec.name].lines.where("reason IS NULL").select("file_name", *columns)
        counts = [F.count(c).alias(f"count_{c}") for c in columns]
        sketches = values.groupBy("file_name").agg(
            *counts, *[F.kll_sketch_agg_bigint(F.col(c).cast("long"), SKETCH_SIZE).alias(f"sketch_{c}") for c in columns])
        with_files = files.join(sketches, "file_name", "left")  # header-only files too
        summaries += [with_files.select("file_name", "landed_at", F.lit(c).alias("column_name"),
                                        F.coalesce(f"count_{c}", F.lit(0)).cast("long").alias("value_count"), F.col(f"sketch_{c}").alias("sketch"))
                      for c in columns]
    return reduce(DataFrame.unionByName, summaries)


def distances(summaries: DataFrame) -> DataFrame:
    """Compare each file with all earlier ones. Only summaries are read, one row for each file and column."""
    earlier = Window.partitionBy("column_name").orderBy("landed_at", "file_name").rowsBetween(Window.unboundedPreceding, -1)
    compared = summaries.withColumn("earlier_count", F.coalesce(F.sum("value_count").over(earlier), F.lit(0))).withColumn(
        "earlier", F.kll_merge_agg_bigint("sketch").over(earlier))
    # Each distribution as POINTS values of equal weight; the distance is the largest gap between the running shares.
    ranks = F.lit([(i + 0.5) / POINTS for i in range(POINTS)])

    def points(sketch: str, step: int) -> F.Column:
        return F.transform(F.kll_sketch_get_quantile_bigint(sketch, ranks), lambda x: F.struct(x.alias("value"), F.lit(step).alias("step")))

    both = compared.where("value_count > 0 AND earlier_count > 0").select(
        "file_name", "column_name", F.explode(F.concat(points("sketch", 1), points("earlier", -1))).alias("point"))
    steps = both.groupBy("file_name", "column_name", "point.value").agg(F.sum("point.step").alias("step"))
    running = Window.partitionBy("file_name", "column_name").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    gaps = (steps.withColumn("gap", F.abs(F.sum("step").over(running))).groupBy("file_name", "column_name")
            .agg((F.max("gap") / POINTS).alias("distance")))
    limit = CRITICAL * F.sqrt(F.try_divide(F.lit(1), "value_count") + F.try_divide(F.lit(1), "earlier_count"))
    drifted = F.coalesce(F.col("distance") > limit, F.lit(False))
    return compared.join(gaps, ["file_name", "column_name"], "left").select(
        "file_name", "column_name", "value_count", "earlier_count", "distance", drifted.alias("drifted"))


class DriftMonitor:
    """Summaries of all files seen so far, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = TableStore(spark, root)

    def add(self, lines: DataFrame) -> None:
        """Summarize the files of landed lines. Of several copies of a file, the one that landed last counts."""
        new = summarize_files(lines)
        if self.store.exists("quality", "file_summaries"):
            known = self.store.read("quality", "file_summaries")
            both = known.unionByName(new)
            latest = both.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))
            new = both.join(broadcast_if_small(latest), ["file_name", "landed_at"], "left_semi").dropDuplicates(["file_name", "column_name"])
        self.store.replace(new.select("file_name", "landed_at", "column_name", "value_count", "sketch"), "quality", "file_summaries")

    def report(self) -> DataFrame:
        return distances(self.store.read("quality", "file_summaries"))

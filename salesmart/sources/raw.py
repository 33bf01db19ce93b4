"""Reader of the raw tables stored as Parquet, one folder per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.schemas import RAW_BY_NAME


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table, columns in layout order (raw tables are cast to their layout)."""
    df = spark.read.parquet(table_path(folder, name))
    spec = RAW_BY_NAME.get(name)
    if spec is None:
        return df
    return df.select(*[df[c.name].cast(c.spark_type).alias(c.name) for c in spec.columns])


class RawTables:
    """Lazy access to the six raw tables and the landing log under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    @property
    def crm_cust_info(self) -> DataFrame:
        return self["crm_cust_info"]

    @property
    def crm_prd_info(self) -> DataFrame:
        return self["crm_prd_info"]

    @property
    def crm_sales_details(self) -> DataFrame:
        return self["crm_sales_details"]

    @property
    def erp_cust_az12(self) -> DataFrame:
        return self["erp_cust_az12"]

    @property
    def erp_loc_a101(self) -> DataFrame:
        return self["erp_loc_a101"]

    @property
    def erp_px_cat_g1v2(self) -> DataFrame:
        return self["erp_px_cat_g1v2"]

    @property
    def feed_lines(self) -> DataFrame:
        return self["feed_lines"]

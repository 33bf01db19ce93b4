"""Stored warehouse tables with all-or-nothing replacement.

A table lives under ``<root>/<layer>/<name>/`` in two slots, ``a`` and ``b``.
A refresh writes the whole new content into the slot that is not current (a
failed write leaves that slot without its ``_SUCCESS`` marker) and only then
points the catalog table at it, so readers see either the previous table in
full or the new one, never an empty or partial table. The current slot is the
one whose ``_SUCCESS`` marker is newest, so a new application finds it again
without any other metadata. ``root`` defaults to the session's warehouse folder.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salesmart.settings import checkpoint_dir, warehouse_dir

SLOTS = ("a", "b")


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def success_time(spark: SparkSession, folder: str) -> int | None:
    """Modification time (ms) of a folder's ``_SUCCESS`` marker, or None."""
    p, fs = hadoop_path(spark, f"{folder}/_SUCCESS")
    return fs.getFileStatus(p).getModificationTime() if fs.exists(p) else None


@contextmanager
def written_once(df: DataFrame) -> Iterator[DataFrame]:
    """The rows from a copy in the shared checkpoint folder, for several outputs; the copy goes at the end.

    Cached rows would keep all partitions of their last shuffle, however few rows there are, and every output
    would run as many tasks and write as many files. A written copy has as many as its size needs."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/rows-{uuid4()}"
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder, files = hadoop_path(spark, path)
        files.delete(folder, True)


@dataclass
class WriteResult:
    table: str
    location: str
    rows: int
    duration_ms: int


class TableStore:
    """Stored tables of one warehouse, registered in the session catalog."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_dir(spark)).rstrip("/")

    def folder(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def current_slot(self, layer: str, name: str) -> str | None:
        stamped = [(success_time(self.spark, f"{self.folder(layer, name)}/{s}"), s) for s in SLOTS]
        stamped = [(t, s) for t, s in stamped if t is not None]
        return f"{self.folder(layer, name)}/{max(stamped)[1]}" if stamped else None

    def exists(self, layer: str, name: str) -> bool:
        return self.current_slot(layer, name) is not None

    def _partition_columns(self, location: str) -> list[str]:
        """Partition columns of a stored slot, from its nested ``name=value`` folders."""
        p, fs = hadoop_path(self.spark, location)
        columns: list[str] = []
        while True:
            parts = [st.getPath() for st in fs.listStatus(p)
                     if st.isDirectory() and "=" in st.getPath().getName()]
            if not parts:
                return columns
            columns.append(parts[0].getName().split("=", 1)[0])
            p = parts[0]

    def _register(self, layer: str, name: str, location: str, partition_by: list[str] | None = None,
                  columns: list[tuple[str, str]] | None = None) -> None:
        """Point the catalog table at a slot. With the ``columns`` (names and types) just written, no stored file is read for them."""
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer}")
        qualified = f"{layer}.{name}"
        if partition_by is None:
            partition_by = self._partition_columns(location)
        if partition_by:
            # Partitioned tables are registered afresh so the catalog lists the
            # partitions of the new slot.
            self.spark.sql(f"DROP TABLE IF EXISTS {qualified}")
            self.spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{location}'")
            self.spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")
        elif self.spark.catalog.tableExists(qualified) and self.spark.table(qualified).dtypes != (columns or self.spark.read.parquet(location).dtypes):
            # A new layout: the catalog would go on with the old columns.
            self.spark.sql(f"DROP TABLE {qualified}")
            self.spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{location}'")
        elif self.spark.catalog.tableExists(qualified):
            self.spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{location}'")
            self.spark.sql(f"REFRESH TABLE {qualified}")
        else:
            self.spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{location}'")

    def replace(self, df: DataFrame, layer: str, name: str,
                partition_by: list[str] | None = None) -> WriteResult:
        """Replace a table's whole content as one unit; returns rows written."""
        current = self.current_slot(layer, name)
        target_slot = "b" if current is not None and current.endswith("/a") else "a"
        target = f"{self.folder(layer, name)}/{target_slot}"
        observed = Observation(f"{layer}.{name}.{time.monotonic_ns()}")
        start = time.monotonic()
        writer = (df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
                  .option("partitionOverwriteMode", "static"))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        duration_ms = int((time.monotonic() - start) * 1000)
        self._register(layer, name, target, partition_by or [], df.dtypes)
        return WriteResult(f"{layer}.{name}", target, int(observed.get["rows"]), duration_ms)

    def _registered_location(self, qualified: str) -> str | None:
        if not self.spark.catalog.tableExists(qualified):
            return None
        for row in self.spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").collect():
            if row[0] == "Location":
                return row[1]
        return None

    def read(self, layer: str, name: str) -> DataFrame:
        """The current content of a stored table, (re)registering it in the catalog
        when the catalog does not point at this store's current slot."""
        qualified = f"{layer}.{name}"
        location = self.current_slot(layer, name)
        log = f"{self.folder(layer, name)}/log"
        if location is None and success_time(self.spark, log) is not None:
            return self.spark.read.parquet(log)
        if location is None:
            raise FileNotFoundError(f"no stored table {qualified} under {self.root}")
        registered = self._registered_location(qualified)
        if registered is None or registered.replace("file:", "").rstrip("/") != location.replace("file:", "").rstrip("/"):
            self._register(layer, name, location)
        return self.spark.table(qualified)

    def append(self, df: DataFrame, layer: str, name: str) -> int:
        """Append rows to an append-only log table (one folder, new files per call)."""
        folder = f"{self.folder(layer, name)}/log"
        observed = Observation(f"{layer}.{name}.append.{time.monotonic_ns()}")
        df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(folder)
        qualified = f"{layer}.{name}"
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer}")
        if self.spark.catalog.tableExists(qualified):
            self.spark.sql(f"REFRESH TABLE {qualified}")
        else:
            self.spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{folder}'")
        return int(observed.get["rows"])


class TableSet:
    """Tables that belong together, stored under one folder and replaced as one unit.

    Like a stored table, a set has two slots. A new set is written into the slot that is
    not current and marked when all its tables are complete. Readers take the slot that was
    marked last, so they see one run's tables or another's, never a mixture."""

    MARKER = "_COMPLETE"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def current(self) -> str | None:
        marked = []
        for slot in SLOTS:
            marker, files = hadoop_path(self.spark, f"{self.folder}/{slot}/{self.MARKER}")
            if files.exists(marker):
                with_time = files.getFileStatus(marker).getModificationTime()
                marked.append((with_time, f"{self.folder}/{slot}"))
        return max(marked)[1] if marked else None

    def replace(self, tables: dict[str, Callable[[], DataFrame]]) -> dict[str, int]:
        """Build and write the tables side by side, then make them the current set. Returns the rows of each."""
        current = self.current()
        target = f"{self.folder}/{'b' if current and current.endswith('/a') else 'a'}"

        def write(name: str) -> int:
            observed = Observation(f"{name}.{time.monotonic_ns()}")
            tables[name]().observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(f"{target}/{name}")
            return int(observed.get["rows"])

        with ThreadPoolExecutor(max_workers=4) as pool:
            rows = dict(zip(tables, pool.map(write, tables)))
        marker, files = hadoop_path(self.spark, f"{target}/{self.MARKER}")
        files.create(marker, True).close()
        return rows

    def read(self, names: Iterable[str]) -> dict[str, DataFrame]:
        current = self.current()
        if current is None:
            raise FileNotFoundError(f"no complete set of tables under {self.folder}")
        return {name: self.spark.read.parquet(f"{current}/{name}") for name in names}


class StoredTables:
    """Table access by name over one layer of a store (same interface as RawTables)."""

    def __init__(self, store: TableStore, layer: str):
        self.store = store
        self.layer = layer
        self.spark = store.spark

    def __getitem__(self, name: str) -> DataFrame:
        return self.store.read(self.layer, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

"""Stored tables in parts that change together under one commit record.

A part holds what one update brought to a table. An update writes new or changed parts
next to the old ones and commits them all with one small record; until then, readers and a
restarted update see the state before. Each part has two slots, so at most one old copy stays.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from salesmart.sources.store import SLOTS, hadoop_path


class PartStore:
    """Tables in parts under ``root``, as the last commit left them, with this update's own writes on top."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        folder, files = hadoop_path(spark, f"{self.root}/commits")
        names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
        self.commits = max((int(name) for name in names if name.isdigit()), default=0)
        # For each table, the slot of each of its parts.
        self.committed: dict[str, dict[str, str]] = {}
        if self.commits:
            self.committed = json.loads(spark.read.text(f"{self.root}/commits/{self.commits}", wholetext=True).first()[0])
        self.written: dict[str, dict[str, str]] = {}

    def parts(self, table: str, before: bool = False) -> dict[str, str]:
        """The slots of a table's parts; with ``before``, those of the last commit."""
        return self.committed.get(table, {}) | ({} if before else self.written.get(table, {}))

    def read(self, table: str, only: str | None = None, before: bool = False) -> DataFrame | None:
        """A table, or one of its parts; None if it has none yet."""
        folders = [f"{self.root}/{table}/{part}/{slot}" for part, slot in self.parts(table, before).items() if only in (None, part)]
        return self.spark.read.parquet(*folders) if folders else None

    def write(self, df: DataFrame, table: str, part: str) -> None:
        """Write one part into the slot that the last commit doesn't use."""
        slot = SLOTS[self.committed.get(table, {}).get(part) == SLOTS[0]]
        df.write.mode("overwrite").parquet(f"{self.root}/{table}/{part}/{slot}")
        self.written.setdefault(table, {})[part] = slot

    def commit(self) -> None:
        """Make all parts written so far the current ones, at once."""
        state = {table: self.parts(table) for table in self.committed | self.written}
        draft, files = hadoop_path(self.spark, f"{self.root}/commits/next")
        out = files.create(draft, True)
        out.write(bytearray(json.dumps(state).encode()))
        out.close()
        if not files.rename(draft, hadoop_path(self.spark, f"{self.root}/commits/{self.commits + 1}")[0]):
            raise RuntimeError(f"another update has made commit {self.commits + 1}")
        self.committed, self.written, self.commits = state, {}, self.commits + 1

"""Audit rows of the warehouse loads: one row per table attempted."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

AUDIT_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("error_class", T.StringType()),
    T.StructField("error_state", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("duration_ms", T.LongType()),
])


@dataclass
class AuditRow:
    layer: str
    table_name: str
    status: str
    row_count: int | None
    error_class: str | None
    error_state: str | None
    error_message: str | None
    duration_ms: int

    @classmethod
    def succeeded(cls, layer: str, table: str, rows: int, started: float) -> "AuditRow":
        return cls(layer, table, "succeeded", rows, None, None, None, _elapsed_ms(started))

    @classmethod
    def failed(cls, layer: str, table: str, error: BaseException, started: float) -> "AuditRow":
        condition = getattr(error, "getCondition", None)
        state = getattr(error, "getSqlState", None)
        error_class = (condition() if callable(condition) else None) or type(error).__name__
        return cls(layer, table, "failed", None, error_class, state() if callable(state) else None,
                   str(error).strip() or type(error).__name__,
                   _elapsed_ms(started))

    def as_tuple(self) -> tuple:
        return (self.layer, self.table_name, self.status, self.row_count, self.error_class, self.error_state,
                self.error_message, self.duration_ms)


class LoadFailed(RuntimeError):
    """A table of a layer load failed; earlier tables keep their new rows.

    ``audit`` holds the audit rows of the failed run, up to the failing table."""

    def __init__(self, message: str, audit: list[AuditRow]):
        super().__init__(message)
        self.audit = audit


def _elapsed_ms(started: float) -> int:
    return int((time.monotonic() - started) * 1000)


def audit_frame(spark: SparkSession, rows: list[AuditRow]) -> DataFrame:
    """The audit rows of one run as a DataFrame (a handful of rows per run)."""
    return spark.createDataFrame([r.as_tuple() for r in rows], AUDIT_SCHEMA)


def record_audit(store, rows: list[AuditRow]) -> None:
    """Append a run's audit rows to the stored audit log."""
    if rows:
        store.append(audit_frame(store.spark, rows), "audit", "load_log")

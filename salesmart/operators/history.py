"""Record history operators: newest record per key and product validity ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.operators.keys import dense_keys


def _newest_first(df: DataFrame, name: str) -> Column:
    """An ascending sort value that puts the newest value of a column first."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.DateType):
        return -F.unix_date(c)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return -F.unix_micros(c.cast("timestamp"))
    return -c


def latest_per_key(df: DataFrame, keys: Sequence[str], newest: str,
                   tie_break: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per key: the newest ``newest`` value, NULL counting as oldest.

    Ties (equal values, or all NULL) are broken by ``tie_break`` (by default the
    remaining columns in table order), ascending, NULL first; exact repeats give
    one row. Implemented as a grouped ``min`` over a struct of the sort values and
    the row, so each task pre-aggregates its rows before the shuffle: a key that
    holds a large share of the table sends one row per task, not all its rows.
    """
    cols = df.columns
    if tie_break is None:
        tie_break = [c for c in cols if c not in keys and c != newest]
    sort_value = F.struct(
        F.col(newest).isNull().alias("undated"),
        _newest_first(df, newest).alias("newest"),
        *[F.col(c).alias(f"t{i}") for i, c in enumerate(tie_break)],
    )
    row = F.struct(*[F.col(c) for c in cols])
    best = F.min(F.struct(sort_value.alias("o"), row.alias("r"))).alias("best")
    return df.groupBy(*keys).agg(best).select("best.r.*")


def with_neighbor(df: DataFrame, group_key: Column, order: Sequence[Column], columns: Sequence[str],
                  step: int = 1, prefix: str = "_next_") -> DataFrame:
    """Append, for each row, ``columns`` of the row ``step`` places later (or earlier,
    for a negative step) in its group's ``order``; NULL when there is no such row.

    A group with a key is one thing's history, so it is short, and a window takes the
    neighbour. Rows without a key form one group of any size: they are numbered with the
    distributed dense-key operator, and each is joined to the row at position + ``step``.
    """
    names = [f"{prefix}{c}" for c in columns]
    w = Window.partitionBy(group_key).orderBy(*order)
    shifted = [(F.lead(c, step) if step > 0 else F.lag(c, -step)).over(w).alias(n)
               for c, n in zip(columns, names)]
    keyed = df.filter(group_key.isNotNull()).select("*", *shifted)
    unkeyed = df.filter(group_key.isNull())
    if unkeyed.isEmpty():
        return keyed
    positioned, _ = dense_keys(unkeyed, "_pos", order, spread_ties=False)
    neighbor = positioned.select((F.col("_pos") - step).alias("_pos"), *[F.col(c).alias(n) for c, n in zip(columns, names)])
    return keyed.union(positioned.join(neighbor, "_pos", "left").select(*df.columns, *names))


def close_versions(df: DataFrame, group_key: Column, start: str, tie: str,
                   end_name: str = "end_date") -> DataFrame:
    """Close each version the day before the next version of its group starts.

    Versions of a group are ordered by the raw ``start`` (NULL first) and then
    ``tie``; the last version, or one followed by a NULL start, stays open (NULL
    end). Equal starts make the earlier version end the day before it begins.
    """
    order = [F.col(start).asc_nulls_first(), F.col(tie).asc_nulls_first()]
    with_next = with_neighbor(df, group_key, order, [start], prefix="_next_")
    return (with_next.withColumn(end_name, F.date_sub(F.col(f"_next_{start}").cast("date"), 1))
            .drop(f"_next_{start}"))


def current_versions(df: DataFrame, end: str = "prd_end_dt") -> DataFrame:
    """Versions that are still open (no end date)."""
    return df.filter(F.col(end).isNull())

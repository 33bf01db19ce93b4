"""Lookup joins that follow the source systems' key rules.

Business keys compare ignoring case and trailing spaces; NULL never matches;
a key with several lookup rows multiplies the row; unmatched rows keep NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.text import match_key

MATCH = "_match_key"

# Largest lookup, in bytes, that is copied to every task.
BROADCAST_MAX_BYTES = 64 << 20

# An id with this share of all rows is dealt over so many parts.
FREQUENT_SHARE, PARTS = 0.001, 64

_PART = "_id_part"


def measured_bytes(df: DataFrame) -> int:
    """Size of the rows: eight bytes a value, and the length of texts."""
    texts = [F.coalesce(F.octet_length(name), F.lit(0)) for name, kind in df.dtypes if kind == "string"]
    row = sum(texts, F.lit(8 * len(df.columns)).cast("bigint"))
    return df.agg(F.sum(row)).first()[0] or 0


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark ``df`` for broadcast only when its measured size is small; otherwise
    leave the strategy to the planner (sort-merge or a runtime broadcast)."""
    return F.broadcast(df) if measured_bytes(df) <= BROADCAST_MAX_BYTES else df


def join_by_id(df: DataFrame, lookup: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Left join ``lookup`` on the column ``key``, however many rows one id has.

    A small lookup is broadcast. Otherwise both sides are shuffled, and one task would get all
    rows of an id. So rows of frequent ids, and those without one, are dealt over several parts
    by their value of ``spread_by``, and each part gets its own copy of the id's lookup rows.
    """
    if measured_bytes(lookup) <= BROADCAST_MAX_BYTES:
        return df.join(F.broadcast(lookup), key, "left")
    # Has all frequent ids and perhaps a few others, which does no harm.
    frequent = F.col(key).isin([x for x in df.stat.freqItems([key], FREQUENT_SHARE).first()[0] if x is not None])
    part = F.pmod(F.xxhash64(spread_by), F.lit(PARTS)).cast("int")
    copies = F.when(frequent, F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    return (df.withColumn(_PART, F.when(F.col(key).isNull() | frequent, part).otherwise(F.lit(0)))
            .join(lookup.withColumn(_PART, F.explode(copies)), [key, _PART], "left").drop(_PART))


def with_match_key(df: DataFrame, key: str | Column) -> DataFrame:
    """Add the case- and trailing-space-insensitive key used by lookup joins."""
    return df.withColumn(MATCH, match_key(key))


def enrich(df: DataFrame, lookup: DataFrame, left_key: str | Column, right_key: str | Column,
           columns: list[str | Column], small: bool = False) -> DataFrame:
    """Left join ``lookup`` on business keys and add ``columns`` from it.

    With ``small`` the lookup is measured and broadcast if it is small indeed.
    Without it the planner decides, so a lookup that grows with the data is
    shuffled by key rather than copied to every task.
    """
    right = lookup.select(match_key(right_key).alias(MATCH), *columns).filter(F.col(MATCH).isNotNull())
    if small:
        right = broadcast_if_small(right)
    left = df if MATCH in df.columns else with_match_key(df, left_key)
    return left.join(right, MATCH, "left")

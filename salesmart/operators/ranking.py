"""Rank within groups (SQL ``rank()``, descending, NULLs last) at any group size.

A window partitioned by the group would sort each group in one task, and a group may
hold a large share of all rows. So the rank is computed from global positions: rows are
numbered by (group, value descending) with the distributed dense-key operator; a row's
rank is the first position of its (group, value) tie minus the first position of its
group, plus one. That takes two aggregations and two joins, none of which puts a whole
group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.keys import dense_keys

def rank_desc(df: DataFrame, groups: Sequence[str], value: str, name: str) -> DataFrame:
    """Append ``name`` = 1 + rows of the same group with a strictly greater ``value``;
    rows with NULL value rank after all non-NULL values of their group."""
    order = F.col(value).desc_nulls_last()
    positioned, _ = dense_keys(df, "_pos", [*(F.col(g).asc_nulls_first() for g in groups), order])
    starts = {"_group_start": list(groups), "_tie_start": [*groups, value]}
    for start, keys in starts.items():
        firsts = positioned.groupBy(*keys).agg(F.min("_pos").alias(start))
        renamed = firsts.select(*[F.col(k).alias(f"{start}_{i}") for i, k in enumerate(keys)], start)
        same = [F.col(k).eqNullSafe(F.col(f"{start}_{i}")) for i, k in enumerate(keys)]
        positioned = positioned.join(renamed, same, "inner") if keys else positioned.crossJoin(renamed)
    return positioned.select(*df.columns, (F.col("_tie_start") - F.col("_group_start") + 1).cast("int").alias(name))

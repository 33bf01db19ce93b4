"""Dense surrogate keys over a whole table, without a single-partition window.

``row_number() OVER (ORDER BY ...)`` with no partition sends every row to one
task. Here the rows are range-partitioned and sorted on the key order, each row
records its partition and its position in it, and the result is checkpointed
(range bounds are sampled, so two evaluations could split rows differently).
The row count of each partition - one number per partition - gives each
partition's first key; those offsets enter the plan as a literal array, so the
keyed rows need no join at all. The exact row count comes for free and serves
as a proven size bound for later broadcast decisions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.settings import checkpoint_dir

_PART, _POS, _TIE = "_key_part", "_key_pos", "_key_tie"


def dense_keys(df: DataFrame, key_name: str, order: Sequence[Column], num_partitions: int | None = None,
               spread_ties: bool = True) -> tuple[DataFrame, int]:
    """Number all rows 1 to N by ``order``; returns the keyed rows and N.

    ``order`` holds sort columns (ascending/descending and NULL placement as
    given). Rows equal on the whole order are numbered in an arbitrary order.
    With ``spread_ties`` a unique row id is appended to the range key so that
    many equal rows are split across partitions instead of landing in one task.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    sort_exprs = list(order)
    staged = df
    if spread_ties:
        staged = staged.withColumn(_TIE, F.monotonically_increasing_id())
        sort_exprs.append(F.col(_TIE).asc())
    # Without an explicit count, adaptive execution merges small neighbouring
    # ranges, so a small table is not spread over many tiny partitions.
    repartitioned = (staged.repartitionByRange(num_partitions, *sort_exprs) if num_partitions
                     else staged.repartitionByRange(*sort_exprs))
    ranged = (repartitioned.sortWithinPartitions(*sort_exprs)
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_POS, F.monotonically_increasing_id()))
    ranged = ranged.checkpoint(eager=True)
    counts = sorted((r[0], r[1]) for r in ranged.groupBy(_PART).count().collect())
    offsets, total = [0] * (counts[-1][0] + 1 if counts else 0), 0
    for part, rows in counts:
        offsets[part] = total
        total += rows
    if not offsets:
        return ranged.select(*df.columns, F.lit(None).cast("bigint").alias(key_name)), 0
    first_key = F.get(F.lit(offsets), F.col(_PART)).cast("bigint")
    local_pos = F.col(_POS) - F.shiftleft(F.col(_PART).cast("long"), 33)
    keyed = ranged.select(*df.columns, (first_key + local_pos + F.lit(1)).cast("bigint").alias(key_name))
    return keyed, total


def assign_dense_keys(df: DataFrame, key_name: str, order: Sequence[Column],
                      num_partitions: int | None = None, spread_ties: bool = True) -> DataFrame:
    """Rows of ``df`` with a ``bigint`` key 1..N appended (see :func:`dense_keys`)."""
    return dense_keys(df, key_name, order, num_partitions, spread_ties)[0]


def extend_keys(known: DataFrame | None, members: DataFrame, identity: Sequence[str], key_name: str, order: Sequence[Column]) -> DataFrame:
    """Keys that never change: known members keep theirs, and new ones get the next numbers, in ``order``.

    ``known`` is the result of the last call. A missing value in an ``identity`` column
    counts as a value. Members that are gone keep their keys."""
    highest = 0
    members = members.dropDuplicates(list(identity))
    if known is not None:
        highest = known.agg(F.max(key_name)).first()[0] or 0
        members = members.join(known, [members[c].eqNullSafe(known[c]) for c in identity], "left_anti")
    new = assign_dense_keys(members, key_name, order).withColumn(key_name, F.col(key_name) + F.lit(highest))
    return new if known is None else known.unionByName(new)

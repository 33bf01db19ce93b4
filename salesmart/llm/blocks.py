"""Searches in blocks: each block of rows becomes an index in one task, and the questions for it stream past."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def search_blocks(rows: DataFrame, build: Callable[[pa.Table], object], search: Callable[[object, pa.RecordBatch], pa.RecordBatch],
                  blocks: int, schema: str) -> DataFrame:
    """Build an index of each block and answer the block's questions with it.

    ``rows`` has a column ``block`` (0 to ``blocks`` - 1) and a boolean ``asks``. Rows that
    don't ask make up the block, so the caller bounds their number. Rows that ask come
    after them, in batches, so there may be any number. Each task holds one index at a time.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, index = None, [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            kinds = batch.column("block").to_numpy() * 2 + batch.column("asks").to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.diff(kinds, prepend=-1)).tolist()
            for start, stop in zip(starts, [*starts[1:], len(kinds)]):
                part, (current, asks) = batch.slice(start, stop - start), divmod(int(kinds[start]), 2)
                if current != block:
                    block, held, index = current, [], None
                if not asks:
                    held.append(part)
                    continue
                if index is None:
                    index, held = build(pa.Table.from_batches(held, batch.schema)), []
                yield search(index, part)

    # Four partitions for each block, so that few of them share one.
    return rows.repartition(4 * blocks, "block").sortWithinPartitions("block", "asks").mapInArrow(run, schema)

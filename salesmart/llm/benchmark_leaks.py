"""Benchmark passages in documents, found even if a few characters were changed.

Text and items are compared without case, punctuation and layout. A stretch of an item
that a document holds with few edits must share many q-grams with it (the q-gram lemma),
and they all lie near one diagonal: the difference of their places in both texts. So
shared q-grams are counted in overlapping bands of diagonals. Bands with enough of them
for the edit budget are aligned, and a match within the budget is a leak.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from salesmart.llm.texts import code_points, folded_points, read_documents, slices, texts_of

# Length of a q-gram, of a stretch that counts as a leak (or a whole item, if shorter), and edits in percent of it.
GRAM, STRETCH, EDITS = 12, 100, 6

# Characters of items that are sent to the workers at once. More items are taken in blocks, each with a pass over the documents.
BLOCK = 4_000_000

FILTER_BITS = 22


def normal_form(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters that count, where each stands in the joined texts, and where each text begins among them."""
    points = folded_points()[code_points("\n".join([*texts, ""]))]
    blank = points == ord(" ")
    begins = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)))
    keep = ~blank | ~np.concatenate(([True], blank[:-1]))
    keep[begins[1:] - 1] = True  # the end of each text
    places = np.flatnonzero(keep)
    return points[keep], places, np.searchsorted(places, begins)


def gram_hashes(points: np.ndarray) -> np.ndarray:
    """A hash of the q-gram from each place on, put together from hashes of its parts."""
    factor, sums, size, total, done = np.uint64(0x9E3779B97F4A7C15), points.astype(np.uint64) + np.uint64(1), 1, None, 0
    left = GRAM
    while True:
        if left & 1:
            part = sums[done:]
            total = part if total is None else total[:len(part)] * np.uint64(pow(int(factor), size, 1 << 64)) + part[:len(total)]
            done += size
        left >>= 1
        if not left:
            return total ^ (total >> np.uint64(29))
        if len(sums) <= size:
            return np.zeros(0, dtype=np.uint64)
        sums = sums[:-size] * np.uint64(pow(int(factor), size, 1 << 64)) + sums[size:]
        size *= 2


def _fingerprint(hashes: np.ndarray) -> np.ndarray:
    return (hashes * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - FILTER_BITS)).astype(np.intp)


@dataclass
class ItemIndex:
    """The q-grams of benchmark items: sorted hashes with the item and place of each."""

    ids: list
    points: np.ndarray
    begins: np.ndarray
    hashes: np.ndarray
    places: np.ndarray
    known: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[object, str]]) -> ItemIndex:
        points, _, begins = normal_form([text for _, text in items])
        hashes = gram_hashes(points)
        places = np.arange(len(hashes))
        inside = places + GRAM < begins[np.searchsorted(begins, places, side="right")] if len(items) else places < 0
        order = np.argsort(hashes[inside], kind="stable")
        known = np.zeros(1 << FILTER_BITS, dtype=bool)
        known[_fingerprint(hashes[inside])] = True
        return cls([i for i, _ in items], points, begins, hashes[inside][order], places[inside][order], known)

    def leaks(self, texts: list[str]) -> list[tuple[int, object, int, int, int]]:
        """Leaks in the texts: number of the text, item, first and last place in it, and edits. One for each text and item."""
        if not len(self.hashes) or not texts:
            return []
        points, origin, begins = normal_form(texts)
        hashes = gram_hashes(points)
        likely = np.flatnonzero(self.known[_fingerprint(hashes)])
        first = np.searchsorted(self.hashes, hashes[likely], side="left")
        count = np.searchsorted(self.hashes, hashes[likely], side="right") - first
        text_place = np.repeat(likely, count)
        within = np.arange(len(text_place)) - np.repeat(np.cumsum(count) - count, count)
        item_place = self.places[np.repeat(first, count) + within]
        text = np.searchsorted(begins, text_place, side="right") - 1
        item = np.searchsorted(self.begins, item_place, side="right") - 1
        # The diagonal; bands overlap by half, so that all q-grams of a match share one of them.
        budget = STRETCH * EDITS // 100
        band = (text_place - begins[text] - item_place + self.begins[item]) // (2 * budget + 1)
        found = []
        needed = np.array([self.least(min(STRETCH, size - 1)) for size in np.diff(self.begins)])
        for shift in (0, 1) if len(item) else ():
            order = np.lexsort((item_place, band + shift >> 1, item, text))
            keys = np.stack([text, item, band + shift >> 1])[:, order]
            edges = np.flatnonzero(np.concatenate(([True], (keys[:, 1:] != keys[:, :-1]).any(axis=0), [True])))
            enough = np.diff(edges) >= needed[keys[1, edges[:-1]]]
            found += [(int(text[order[a]]), int(item[order[a]]), order[a:b])
                      for a, b in zip(edges[:-1][enough], edges[1:][enough])]
        leaks: dict[tuple[int, int], tuple[int, int, int]] = {}
        for number, chosen, hits in found:
            if (number, chosen) not in leaks:
                match = self.align(points, begins[number], begins[number + 1], chosen, text_place[hits], item_place[hits])
                if match:
                    leaks[number, chosen] = match
        starts = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
        return [(number, self.ids[chosen], int(origin[a] - starts[number]), int(origin[b - 1] - starts[number]) + 1, edits)
                for (number, chosen), (a, b, edits) in sorted(leaks.items())]

    @staticmethod
    def least(size: int) -> int:
        """Q-grams that a stretch of this size must share with a text that has it within the edit budget."""
        return max(1, size - GRAM + 1 - GRAM * (size * EDITS // 100))

    def align(self, points: np.ndarray, low: int, high: int, item: int, text_places: np.ndarray,
              item_places: np.ndarray) -> tuple[int, int, int] | None:
        """The first stretch of the item that the text has within the budget: its place there, and the edits.

        Every start whose stretch shares enough q-grams is tried. From one start to the next, the fewest edits fall
        by one at most, so starts that can't be within the budget after a poor one are passed over.
        """
        begin, end = int(self.begins[item]), int(self.begins[item + 1]) - 1
        size = min(STRETCH, end - begin)
        budget = size * EDITS // 100
        shared, starts = np.unique(item_places), np.arange(begin, end - size + 1)
        count = np.searchsorted(shared, starts + size - GRAM, side="right") - np.searchsorted(shared, starts)
        shift = text_places - item_places
        nearest, farthest, possible = int(shift.min()) - budget, int(shift.max()) + budget, begin
        for start in starts[count >= self.least(size)].tolist():
            if start < possible:
                continue
            a, b = max(low, start + nearest), min(high - 1, start + size + farthest)
            edits, stop = fewest_edits(self.points[start:start + size], points[a:b])
            if edits <= budget:
                back = fewest_edits(self.points[start:start + size][::-1], points[a:a + stop][::-1])[1]
                return a + stop - back, a + stop, edits
            possible = start + edits - budget
        return None


def fewest_edits(pattern: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Fewest edits that turn the pattern into some part of the text, and where the first such part ends."""
    steps = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, dtype=np.int64)
    for i, sign in enumerate(pattern, 1):
        new = np.concatenate(([i], np.minimum(row[1:] + 1, row[:-1] + (text != sign))))
        row = np.minimum.accumulate(new - steps) + steps
    return int(row.min()), int(row.argmin())


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[object, str]]]:
    """The items in blocks of at most about BLOCK characters, one after another. Missing and empty texts have no part."""
    items = benchmark.where("length(text) > 0").select("item_id", "text")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK)
    numbered = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, blocks))))
    for block in range(blocks):
        yield [(r.item_id, r.text) for r in numbered.where(F.col("block") == block).toLocalIterator()]


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """Leaks of benchmark items (``item_id``, ``text``): the document's key, the item, place in the text and edits.

    There is one row for each document and item, and none for clean documents. Items
    shorter than a q-gram can't be told from chance and match nothing. Rows are searched
    one by one: a repeated row gives its leaks again, a missing key stays missing, and a
    missing text has none.
    """
    rows = docs.select(F.col(key), F.col("text"))
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"`{key}` {rows.schema[0].dataType.simpleString()}, item_id {item_type}, start int, end int, edits int"
    found = docs.sparkSession.createDataFrame([], schema)
    for items in item_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = ItemIndex.of(shared.value)
            for batch in slices(batches):
                leaks = index.leaks(texts_of(batch))
                columns = list(zip(*leaks)) or [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(columns[0], pa.int64())), pa.array(columns[1], kinds[1]),
                     *(pa.array(c, pa.int32()) for c in columns[2:])], names=names)

        names, kinds = found.columns, to_arrow_schema(found.schema).types
        found = found.union(rows.mapInArrow(run, schema))
    return found


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without a leak. Each row is judged by its own text, and returned as it is."""
    for items in item_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = ItemIndex.of(shared.value)
            for batch in slices(batches):
                clean = np.ones(batch.num_rows, dtype=bool)
                clean[[leak[0] for leak in index.leaks(texts_of(batch))]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds, at least in part."""
    return find_leaks(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))

"""Shared helpers: reading documents, stable folds, and Arrow batches cut by text size."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Kinds of code points in the tables of code_point_kinds().
OTHER, WHITE, LETTER, NUMBER = range(4)

# White space by Unicode's White_Space property: first and last code points of its ranges.
WHITE_SPACE = ((0x09, 0x0D), (0x20, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680), (0x2000, 0x200A),
               (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000))

# Letters and numbers that Unicode 16 added, or made letters, after version 15.1: first and last code points, in hexadecimal.
NEW_LETTERS = """1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B-1138B 1138E-1138E
    11390-113B5 113B7-113B7 113D1-113D1 113D3-113D3 11BC0-11BE0 13460-143FA 16100-1611D 16D40-16D6C 18CFF-18CFF 1E5D0-1E5ED 1E5F0-1E5F0"""
NEW_NUMBERS = "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA"

# The white space that separates words; every other character belongs to a word.
WORD_BREAKS = " \t\n\x0b\x0c\r"

# Text handled at once by a vectorised step, in bytes. A longer text is one step of its own.
SLICE_BYTES = 2_000_000


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def fold_of(key: str, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its key, as text, modulo the number of folds."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % F.lit(folds)


def sample_near(rows: DataFrame, group: str, expected: int, key: str = "doc_id") -> DataFrame:
    """About ``expected`` rows of each group, chosen by a hash of their key; all rows of smaller groups.

    Rows without a group go. The groups are counted first, and there are few of them.
    """
    slots = 1 << 30
    totals = {r[0]: r[1] for r in rows.where(F.col(group).isNotNull()).groupBy(group).count().toLocalIterator()}
    if not totals:
        return rows.limit(0)
    shares = [F.lit(x) for value, total in totals.items() for x in (value, min(slots, int(slots * expected / total)))]
    drawn = F.pmod(F.xxhash64(F.lit(17), F.col(key)), F.lit(slots))
    return rows.where(drawn < F.create_map(*shares)[F.col(group)])


@cache
def code_point_kinds() -> np.ndarray:
    """The kind (OTHER, WHITE, LETTER or NUMBER) of every code point, by Unicode 16 or Python's version if that is newer."""
    first = {"L": LETTER, "N": NUMBER}
    kinds = np.fromiter((first.get(unicodedata.category(chr(i))[0], OTHER) for i in range(sys.maxunicode + 1)),
                        dtype=np.uint8, count=sys.maxunicode + 1)
    for low, high in WHITE_SPACE:
        kinds[low:high + 1] = WHITE
    for ranges, kind in ((NEW_LETTERS, LETTER), (NEW_NUMBERS, NUMBER)):
        for low, high in (part.split("-") for part in ranges.split()):
            kinds[int(low, 16):int(high, 16) + 1] = kind
    return kinds


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")


def slices(batches: Iterable[pa.RecordBatch], text: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of one slice hold at most ``most`` bytes, or are a single text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def texts_of(batch: pa.RecordBatch, text: str = "text") -> list[str]:
    """The texts of a batch; a missing text counts as empty."""
    return [t or "" for t in batch.column(text).to_pylist()]


@cache
def folded_points() -> np.ndarray:
    """Each code point as it counts in comparisons: letters in lower case, numbers, and a space for all else."""
    kinds = code_point_kinds()
    folded = np.full(len(kinds), ord(" "), dtype=np.uint32)
    for point in np.flatnonzero((kinds == LETTER) | (kinds == NUMBER)).tolist():
        lower = chr(point).lower()
        folded[point] = ord(lower) if len(lower) == 1 else point
    return folded

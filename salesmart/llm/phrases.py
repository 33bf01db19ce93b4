"""Finds collocations: phrases whose words stand together more often than their parts would by chance.

Every word of a text begins one window of up to five words. Only these longest windows are
counted; where a piece of text ends, the window is filled up with empty words. Counts of all
shorter phrases are then sums over the windows that begin with them, which is what ROLLUP
computes. So no list of shorter phrases is ever made.

A phrase can't be more frequent than a part of it. So two passes first count runs of two and of
three words in tables of fixed size, and windows end where such a run is surely too rare.
Different runs may share a place in a table, which can only make a window longer than needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.texts import read_documents, slices
from salesmart.operators.joins import broadcast_if_small
from salesmart.settings import checkpoint_dir

# Occurrences of a phrase at least, and words in it at most.
LEAST, LONGEST = 100, 5

# Phrases reported for each language.
MOST = 2000

# Characters that end a piece of text; no phrase goes past them.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"

# Longest runs with a table, and places in a table as a power of two. As bits, it takes 8 MB in each task.
TABLE_WORDS, TABLE_BITS = 3, 26

# Text taken at once, in bytes.
SLICE_BYTES = 3_000_000

# An odd number that spreads hashes over a table.
SPREAD = np.uint64(0x9E3779B97F4A7C15)

END = b"\xff"  # occurs in no UTF-8 text
CLASSES = bytes.maketrans(PIECE_ENDS + b"\t", END * len(PIECE_ENDS) + b" ")

COLUMNS = [f"w{i}" for i in range(1, LONGEST + 1)]


class Slice:
    """The words of a batch of texts as numbers, with 0 after each piece of text."""

    def __init__(self, batch: pa.RecordBatch):
        numbers, words, lengths = {END: 0}, [], []
        for text in batch.column("text").to_pylist():
            parts = (text or "").encode("utf-8", "surrogatepass").lower().translate(CLASSES).replace(END, b" \xff ").split()
            parts.append(END)
            words += [numbers.setdefault(word, len(numbers)) for word in parts]
            lengths.append(len(parts))
        self.words = np.array(words, dtype=np.int64)
        languages = batch.column("lang").dictionary_encode()
        self.languages = languages.dictionary
        self.language = np.repeat(languages.indices.to_numpy().astype(np.int64), lengths)
        self.spellings = [b"", *list(numbers)[1:]]
        self.hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, numbers), dtype=np.uint64, count=len(numbers))

    def places(self, length: int) -> np.ndarray:
        """The place in a table of the run of ``length`` words that begins with each word; -1 where the piece ends before."""
        names = np.fromiter((xxhash.xxh3_64_intdigest(name) for name in self.languages.to_pylist()), dtype=np.uint64, count=len(self.languages))
        mixed, there = names[self.language], np.ones(len(self.words), dtype=bool)
        for lead in range(length):
            words = np.append(self.words[lead:], np.zeros(lead, dtype=np.int64))
            there &= words > 0
            mixed = (mixed + self.hashes[words]) * SPREAD
            mixed ^= mixed >> np.uint64(32)
        return np.where(there, (mixed * SPREAD >> np.uint64(64 - TABLE_BITS)).astype(np.int64), -1)

    def frequent(self, tables: list[np.ndarray]) -> list[np.ndarray]:
        """For runs of two words, of three and so on: whether the one that begins with each word may be frequent."""
        places = [self.places(length) for length in range(2, len(tables) + 2)]
        return [(p >= 0) & (table[p >> 3] >> (7 - (p & 7)) & 1).astype(bool) for p, table in zip(places, tables)]


def frequency_tables(texts: DataFrame, least: int) -> list[np.ndarray]:
    """Tables with a bit for each place: 1 if the runs of words there occur ``least`` times or more in all.

    The first is for two words. The others leave out runs with a part that is surely rare."""
    tables: list[np.ndarray] = []
    for length in range(2, TABLE_WORDS + 1):
        shared = texts.sparkSession.sparkContext.broadcast(tables)

        def run(batches: Iterable[pa.RecordBatch], length: int = length, shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, most=SLICE_BYTES):
                part = Slice(batch)
                places = part.places(length)
                for parts in part.frequent(shared.value)[-1:]:
                    places[~(parts & np.append(parts[1:], False))] = -1
                found, counts = np.unique(places[places >= 0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(counts)], names=["place", "n"])

        frequent = texts.mapInArrow(run, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        table = np.zeros(1 << TABLE_BITS, dtype=bool)
        # At most one row for each 65,536 places, read one after another.
        for row in frequent.groupBy(F.shiftright("place", 16)).agg(F.collect_list("place").alias("places")).toLocalIterator():
            table[row.places] = True
        tables = [*tables, np.packbits(table)]
    return tables


def longest_windows(texts: DataFrame, tables: list[np.ndarray]) -> DataFrame:
    """Windows of words (``w1`` to ``w5``, filled up with empty words) with the number of places where they begin."""
    shared = texts.sparkSession.sparkContext.broadcast(tables)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=SLICE_BYTES):
            part = Slice(batch)
            frequent, starts = part.frequent(shared.value), np.flatnonzero(part.words)
            if not len(starts):
                continue
            columns, codes, going = [part.words[starts]], part.language[starts], np.ones(len(starts), dtype=bool)
            for lead in range(1, LONGEST):
                length = min(lead, len(frequent)) + 1  # of the longest run with a table that ends here
                going[going] = frequent[length - 2][starts[going] + lead + 1 - length]
                column = np.zeros(len(starts), dtype=np.int64)
                column[going] = part.words[starts[going] + lead]
                columns.append(column)
            for column in columns:  # renumbered after each step, so that a code stands for exactly one window
                codes = np.unique(codes * len(part.spellings) + column, return_inverse=True)[1]
            first, counts = np.unique(codes, return_index=True, return_counts=True)[1:]
            spellings = pa.array(part.spellings, pa.binary())
            words = [spellings.take(pa.array(column[first])).cast(pa.string()) for column in columns]
            yield pa.RecordBatch.from_arrays([part.languages.take(pa.array(part.language[starts[first]])), *words, pa.array(counts)],
                                             names=["lang", *COLUMNS, "n"])

    return texts.mapInArrow(run, f"lang string, {', '.join(f'{c} string' for c in COLUMNS)}, n long")


def phrase_counts(windows: DataFrame, least: int) -> DataFrame:
    """All phrases with ``least`` occurrences or more as arrays of words, and, with an empty array, the words of each language."""
    rolled = windows.rollup("lang", *COLUMNS).agg(F.sum("n").alias("n"), F.grouping_id().alias("level"))
    # The level has a bit for each column that is summed over; the total of all languages has one more.
    size = F.lit(LONGEST) - F.bit_count("level")
    return (rolled.where((size >= 0) & ((size == 0) | (F.col("n") >= least)))
            .select("lang", F.slice(F.array(*COLUMNS), F.lit(1), size).alias("words"), "n").where(~F.array_contains("words", "")))


def scored(phrases: DataFrame) -> DataFrame:
    """Phrases of two words or more with the counts and the score of their weakest cut."""
    key = F.array_join("words", " ")
    parts = phrases.where(F.size("words") > 0).select("lang", key.alias("part"), F.col("n").alias("times"))
    totals = broadcast_if_small(phrases.where(F.size("words") == 0).select("lang", F.col("n").alias("total")))
    cuts = (phrases.where(F.size("words") > 1).select("lang", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
            .withColumn("first", F.array_join(F.slice("words", F.lit(1), F.col("k")), " "))
            .withColumn("rest", F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ")))
    cuts = (cuts.join(parts.toDF("lang", "first", "l"), ["lang", "first"]).join(parts.toDF("lang", "rest", "r"), ["lang", "rest"])
            .join(totals, "lang"))
    whole = {name: F.col(name).cast("decimal(19,0)") for name in ("a", "l", "r", "total")}  # products may pass 64 bits
    cuts = cuts.withColumn("above", F.lit(1000) * whole["a"] * whole["total"]).withColumn("below", whole["l"] * whole["r"])
    weakest = F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r", F.col("total").alias("n"))).alias("cut")
    return cuts.groupBy("lang", "words", "a").agg(weakest).select("lang", "words", "a", "cut.l", "cut.r", "cut.n", "cut.score")


def without_parts(candidates: DataFrame) -> DataFrame:
    """Drop phrases that never occur outside one longer phrase among the candidates."""
    size = F.size("words")
    starts = F.explode(F.sequence(F.lit(1), size - 1)).alias("start")
    longer = candidates.where(size > 2).select("words", "lang", F.col("a").alias("times"), starts)
    longest = F.least(size - 1, size - F.col("start") + 1)
    parts = (longer.select("lang", "words", "times", "start", F.explode(F.sequence(F.lit(2), longest)).alias("length"))
             .groupBy("lang", F.slice("words", F.col("start"), F.col("length")).alias("words")).agg(F.max("times").alias("times")))
    return candidates.join(parts, ["lang", "words"], "left").where(F.col("times").isNull() | (F.col("times") < F.col("a"))).drop("times")


def collocations(docs: DataFrame, text: str = "text", language: str = "lang", least: int = LEAST, most: int = MOST) -> DataFrame:
    """The ``most`` strongest phrases of each language: two to five words with ``least`` occurrences or more.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, and ``n`` all
    words of the language. ``score`` is 1000 * a * n / (l * r), rounded down. A phrase goes if
    a longer one has all its occurrences. Rows without a language form one named "und", a missing text
    has no words, and repeated rows count as often as they occur. Other columns are left out.
    """
    spark = docs.sparkSession
    folder = f"{checkpoint_dir(spark)}/phrases-{uuid4()}"
    texts = docs.select(F.coalesce(F.col(language).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    phrase_counts(longest_windows(texts, frequency_tables(texts, least)), least).write.parquet(f"{folder}/counts")
    scored(spark.read.parquet(f"{folder}/counts")).write.parquet(f"{folder}/scored")
    kept = without_parts(spark.read.parquet(f"{folder}/scored")).withColumn("phrase", F.array_join("words", " "))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language in the documents."""
    return collocations(read_documents(spark, folder))

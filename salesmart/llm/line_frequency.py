"""Quality of documents: rules on single texts, and lines that a host repeats across documents.

A line that many different documents of one host share is furniture: a menu, a notice, a
footer. Such lines are found by hashing each line in a normal form and counting the
different texts of the host that have it. A document that has too little text of its own
once they are gone is rejected.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.texts import WORD_BREAKS, read_documents, slices, texts_of
from salesmart.settings import checkpoint_dir

# Share of a host's different texts that may have a line in common, and how many may in any case; in more, the line is furniture.
MOST_SHARE, MOST_TEXTS = 0.05, 20

# Share of a document's words that must be left without such lines.
LEAST_LEFT = 0.3

# Rules on a single text: words at least, and percent of its words in repeated windows at most.
LEAST_WORDS, MOST_REPEATED, WINDOW = 10, 20, 5

SYMBOLS = "#*$%&|<>"


def repeated_words(words: list[bytes]) -> int:
    """Words in windows of five that the text has twice or more, the first included."""
    count = len(words) - WINDOW + 1
    if count < 2:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), dtype=np.int64, count=len(words))
    codes = ids[:count]
    for i in range(1, WINDOW):  # renumbered after each step, so that a code stands for exactly one window
        codes = np.unique(codes * len(numbers) + ids[i:count + i], return_inverse=True)[1]
    often = np.bincount(codes)[codes] > 1
    if not often.any():
        return 0
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    edges[:count] += often
    edges[WINDOW:] -= often
    return int((np.cumsum(edges) > 0).sum())


def measure(text: str) -> tuple:
    """Counts of one text, its hash, and the hashes of its lines in normal form with the words in them."""
    words = text.encode("utf-8", "surrogatepass").split()
    seen: set[str] = set()
    repeats, lines = 0, Counter()
    for line in text.split("\n"):
        parts = line.encode("utf-8", "surrogatepass").lower().split()
        if parts:
            repeats += line in seen
            seen.add(line)
            lines[xxhash.xxh3_64_intdigest(b" ".join(parts)) - (1 << 63)] += len(parts)
    return (len(words), len(text) - sum(map(text.count, WORD_BREAKS)), sum(map(text.count, SYMBOLS)), repeats,
            repeated_words(words), xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63),
            list(lines), list(lines.values()))


MEASURES = pa.schema([("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()), ("n_dup_lines", pa.int64()),
                      ("n_repeat_words", pa.int64()), ("text_hash", pa.int64()), ("lines", pa.list_(pa.int64())),
                      ("line_words", pa.list_(pa.int64()))])


def judge_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """Counts of each document and whether it is kept: one row for each row of ``docs``.

    ``n_furniture_words`` counts the words in lines that more than MOST_TEXTS and more
    than MOST_SHARE of the different texts of its host have; copies of a text count once. A missing text counts as empty
    and fails, and documents without a host form a host of their own. Repeated rows and
    missing keys come back as they are; other columns are left out.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = zip(*map(measure, texts_of(batch)))
            arrays = [pa.array(values, kind) for values, kind in zip(columns, MEASURES.types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *arrays], names=[key, "host", *MEASURES.names])

    rows = docs.select(F.col(key), F.col(host).cast("string").alias("host"), F.col(text).alias("text"))
    numbers = ", ".join(f"{name} long" for name in MEASURES.names[:-2])
    schema = f"`{key}` {rows.schema[0].dataType.simpleString()}, host string, {numbers}, lines array<long>, line_words array<long>"
    # Written once: the numbers of the rows must stay the same wherever the table is read below.
    measured = (rows.mapInArrow(run, schema).withColumn("host", F.coalesce("host", F.lit("")))
                .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    texts = measured.select("host", "text_hash").distinct().groupBy("host").agg(F.count("*").alias("texts"))
    furniture = (measured.select("host", "text_hash", F.explode("lines").alias("line")).distinct()
                 .groupBy("host", "line").count().where(F.col("count") > MOST_TEXTS)
                 .join(texts, "host").where(F.col("count") > MOST_SHARE * F.col("texts")).select("host", "line"))
    found = (measured.select("row", "host", F.explode(F.arrays_zip("lines", "line_words")).alias("at"))
             .select("row", "host", F.col("at.lines").alias("line"), F.col("at.line_words").alias("words"))
             .join(furniture, ["host", "line"]).groupBy("row").agg(F.sum("words").alias("n_furniture_words")))
    judged = (measured.drop("lines", "line_words", "text_hash", "host").join(found, "row", "left")
              .withColumn("n_furniture_words", F.coalesce("n_furniture_words", F.lit(0).cast("long"))))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    left = F.col("n_words") - F.col("n_furniture_words")
    return (judged.withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (left >= LEAST_LEFT * F.col("n_words"))).drop("row"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document, with its source as the host."""
    return judge_documents(read_documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_furniture_words")

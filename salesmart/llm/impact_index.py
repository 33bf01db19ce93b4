"""Exact nearest vectors by inner product, from an index ordered by impact.

Components are whole numbers. Each block of vectors is an index of postings (vector,
dimension, component), kept in segments of equal quantised size. A search adds up the
segments from the largest impact down. What a vector still has to come is bounded by the
length of its unread part, so after each step some vectors provably can't be among the
best. Once few are left, or all segments are read, the possible ones are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.blocks import search_blocks

# A component x counts as floor(SCALE * x).
SCALE = 1024

# Vectors in a block, and questions that are scored together.
BLOCK_VECTORS, TOGETHER = 16_384, 256

# Quantised impacts: a component's size has one of LEVELS values. A step reads the segments down to one of these levels.
LEVELS = 32
STEPS = (LEVELS // 2, LEVELS // 4, LEVELS // 8, 0)

# Largest component whose scores are sure to fit 64 bits, for vectors of up to 2,048 components.
LARGEST = 1 << 26


def matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors as rows; where lengths differ, missing components are 0."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    width = int(lengths.max(initial=0))
    rows = np.zeros((len(lengths), width), dtype=np.int64)
    rows[np.arange(width) < lengths[:, None]] = values
    if np.abs(rows).max(initial=0) > LARGEST:
        raise OverflowError(f"a component is beyond {LARGEST}, so scores may not fit 64 bits")
    return rows


class ImpactIndex:
    """Postings of one block of vectors, from the largest quantised impact to the smallest."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        sizes = np.abs(vectors)
        self.width = int(sizes.max(initial=0)) // LEVELS + 1
        levels = (sizes // self.width).astype(np.uint8).ravel()
        order = np.argsort(LEVELS - levels, kind="stable")
        self.rows, self.dimensions = np.divmod(order, max(1, vectors.shape[1]))
        # Postings of the segments from the top down to each level.
        self.through = np.bincount(levels, minlength=LEVELS)[::-1].cumsum()[::-1]

    def possible(self, questions: np.ndarray, own: np.ndarray, most: int) -> np.ndarray:
        """For each question, the vectors that may be among its ``most`` best. No other vector can be."""
        unread = self.vectors.astype(np.float64)
        scores = np.where(own, -np.inf, 0.0)
        lengths = np.sqrt((questions.astype(np.float64) ** 2).sum(axis=1))[:, None]
        done = 0
        for level in STEPS:
            segment = slice(done, done := int(self.through[level]))
            at = self.rows[segment], self.dimensions[segment]
            read = np.zeros_like(unread)
            exact = unread[at]
            read[at] = np.sign(exact) * (np.abs(exact) // self.width + 0.5) * self.width
            scores += questions @ read.T
            unread -= read
            # The slack covers rounding in the sums.
            slack = lengths * (np.sqrt((unread ** 2).sum(axis=1)) + 1e-6 * (1 + self.width * LEVELS))
            if scores.shape[1] <= most:
                return ~own
            surely = np.partition(scores - slack, -most, axis=1)[:, -most:].min(axis=1)
            members = (scores + slack >= surely[:, None]) & ~own
            if members.sum() <= 4 * most * len(questions):
                break
        return members

    def best(self, ids: np.ndarray, questions: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Question, vector and score of the ``most`` best vectors for each question; ties go to smaller ids."""
        width = max(questions.shape[1], self.vectors.shape[1])
        questions = np.pad(questions, ((0, 0), (0, width - questions.shape[1])))[:, :self.vectors.shape[1]]
        members = self.possible(questions, ids[:, None] == self.ids, most)
        found = []
        for question, vector, row in zip(ids, questions, members):
            at = np.flatnonzero(row)
            scores = self.vectors[at] @ vector
            first = np.lexsort((self.ids[at], -scores))[:most]
            found.append((np.full(len(first), question), self.ids[at[first]], scores[first]))
        return tuple(np.concatenate(column) for column in zip(*found))


def nearest_vectors(vectors: DataFrame, asks: Column, most: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``most`` vectors with the highest inner product for each row where ``asks`` is true, by rank.

    Returns ``query_id``, ``rank`` (from 1), the key of the vector found and ``score``. All
    rows with another key are candidates, and ties go to the smaller key. Rows without a key, without a vector
    or with a missing or infinite component take no part. A vector that is shorter than
    another counts as filled up with zeros. Of rows that ask with the same key, the one with
    the smallest vector counts; as candidates, repeated rows are found as often as they occur.
    Scores that may not fit 64 bits raise an error.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(F.lit(SCALE) * x.cast("double")))
    rows = vectors.where(F.col(key).isNotNull() & finite).select(
        F.col(key).cast("long").alias("id"), whole.alias("vector"), F.coalesce(asks, F.lit(False)).alias("asks"))
    blocks = max(1, -(-rows.count() // BLOCK_VECTORS))
    candidates = rows.select("id", "vector", F.lit(False).alias("asks"), F.pmod(F.monotonically_increasing_id(), F.lit(blocks)).alias("block"))
    questions = rows.where("asks").groupBy("id").agg(F.min("vector").alias("vector")).select(
        "id", "vector", F.lit(True).alias("asks"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))

    def build(block: pa.Table) -> ImpactIndex:
        return ImpactIndex(block.column("id").to_numpy(), matrix(block.column("vector").combine_chunks()))

    def search(index: ImpactIndex, part: pa.RecordBatch) -> pa.RecordBatch:
        ids, asked = part.column("id").to_numpy(), matrix(part.column("vector"))
        found = [index.best(ids[i:i + TOGETHER], asked[i:i + TOGETHER], most) for i in range(0, len(ids), TOGETHER)]
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["query_id", key, "score"])

    found = search_blocks(candidates.unionByName(questions), build, search, blocks, f"query_id long, `{key}` long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("query_id", "rank", key, "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors for every hundredth embedding, among all embeddings."""
    return nearest_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 100 == 0)

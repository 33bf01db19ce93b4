"""Groups of near-duplicate documents: shingle sets that overlap for the most part.

Equal sets count once. Of the others, MinHash signatures are cut into bands, and sets
that agree in a band are candidates. A pair's signatures are compared batch by batch.
After each, the pair goes if the posterior chance that it is similar enough is below a
set miss probability. The pairs left are confirmed on their full sets.

A band that many sets share is not turned into all its pairs. Its sets are compared with
one of them, the centre: the one that shares most bands with others, as the origin of many
edited copies does. That links nearly all that belong together. If sets around a centre are
still in different groups, all of them are compared block by block, so that no link
between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.texts import read_documents, slices, texts_of
from salesmart.settings import checkpoint_dir

# Percent of the shingles of either document that two linked documents share at least.
SIMILARITY = 80

# Words in a shingle, unless a caller says otherwise.
SHINGLE_WORDS = 5

# Bands of a signature and values in each. Two documents at the limit miss each other in
# every band with a chance of (1 - 0.8 ** 5) ** 24, or 1 in 14,000.
BANDS, ROWS = 24, 5

# Chance at which a pair that may still be similar is dropped for its signatures, and values compared at a time.
MISS, BATCH = 1e-5, 40


# Shingles of the documents that one task compares with as many others.
BLOCK_SHINGLES = 200_000


@cache
def _factors() -> tuple[np.ndarray, np.ndarray]:
    drawn = np.random.default_rng(20_03)
    return (drawn.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1),
            drawn.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64))


class Shingler:
    """Sets of hashed shingles; hashes of words are remembered."""

    def __init__(self, words: int):
        self.words = words
        self.known: dict[bytes, int] = {}

    def of(self, text: str) -> np.ndarray:
        """Sorted hashes of a text's distinct shingles. Fewer words than a shingle has are one shingle."""
        words = text.encode("utf-8", "surrogatepass").lower().split()
        if not words:
            return np.zeros(0, dtype=np.uint64)
        known = self.known
        if len(known) > 1_000_000:
            known.clear()
        hashes = []
        for word in words:
            value = known.get(word)
            if value is None:
                value = known[word] = xxhash.xxh3_64_intdigest(word)
            hashes.append(value)
        each = np.array(hashes, dtype=np.uint64)
        size = min(self.words, len(each))
        mixed = np.full(len(each) - size + 1, size, dtype=np.uint64)
        for i in range(size):
            mixed = (mixed ^ each[i:len(each) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(32)
        return np.unique(mixed)


def signature_of(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set."""
    factors, added = _factors()
    least = np.full(len(factors), np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), 2048):
        part = shingles[start:start + 2048]
        np.minimum(least, (part[None, :] * factors[:, None] + added[:, None]).min(axis=1), out=least)
    return least


def _band_keys(signature: np.ndarray) -> list[int]:
    bands = signature.reshape(BANDS, ROWS)
    return [xxhash.xxh3_64_intdigest(band.tobytes(), seed=i) - (1 << 63) for i, band in enumerate(bands)]


def sign(docs: DataFrame, words: int) -> DataFrame:
    """Each document's id, number of shingles, digest of the set, and band keys."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in slices(batches):
            sizes, digests, bands = [], [], []
            for text in texts_of(batch):
                shingles = shingler.of(text)
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                bands.append(_band_keys(signature_of(shingles)) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "digest", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_shingles long, digest binary, bands array<long>")


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """The hashed shingles of each document, and its signature in two bytes a value."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in slices(batches):
            sets = [shingler.of(text) for text in texts_of(batch)]
            offsets = np.concatenate(([0], np.cumsum([len(s) for s in sets])))
            values = np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64)
            signatures = [(signature_of(s) >> np.uint64(48)).astype("<u2").tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values)), pa.array(signatures, pa.binary())],
                names=["doc_id", "shingles", "signature"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, shingles array<long>, signature binary")


@cache
def _least_matches() -> list[int]:
    """For each number of values compared, the matches from which on a pair may still be similar.

    With every similarity equally likely at first, the chance that it is at least s after
    m matches among n values is that of m hits or fewer in n + 1 draws with chance s.
    """
    least = []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        chance, total, m = (1 - SIMILARITY / 100) ** (n + 1), 0.0, 0
        while total + chance < MISS:
            total += chance
            m += 1
            chance *= (n + 2 - m) / m * (SIMILARITY / 100) / (1 - SIMILARITY / 100)
        least.append(m)
    return least


def likely_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) that their signatures don't rule out."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = (np.frombuffer(b"".join(batch.column(i).to_pylist()), dtype="<u2").reshape(-1, BANDS * ROWS) for i in (2, 3))
            left, matches = np.arange(batch.num_rows), np.zeros(batch.num_rows, dtype=np.int64)
            for i, least in enumerate(_least_matches()):
                part = slice(i * BATCH, (i + 1) * BATCH)
                matches[left] += (first[left, part] == second[left, part]).sum(axis=1)
                left = left[matches[left] >= least]
            yield batch.select([0, 1]).take(pa.array(left))

    signatures = sets.select("doc_id", "signature")
    both = (pairs.join(signatures.toDF("a", "first"), "a").join(signatures.toDF("b", "second"), "b").select("a", "b", "first", "second"))
    return both.mapInArrow(run, "a long, b long")


def confirmed_links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets (``doc_id``, ``shingles``) are similar enough."""
    full = sets.select("doc_id", "shingles")
    both = pairs.join(full.toDF("a", "first"), "a").join(full.toDF("b", "second"), "b")
    shared = F.size(F.array_intersect("first", "second"))
    return both.where(100 * shared >= SIMILARITY * (F.size("first") + F.size("second") - shared)).select("a", "b")


def links_between_components(placed: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between documents of different components that share a centre.

    ``placed`` has doc_id, centre and component. Documents of a centre are dealt
    into blocks of about BLOCK_SHINGLES, and every two blocks meet in one task, so a
    group of any size is compared in full, and only links leave the tasks.
    """
    apart = placed.groupBy("centre").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("centre")
    left = placed.join(apart, "centre")
    sizes = sets.select("doc_id", F.size("shingles").alias("size"))
    blocks = left.join(sizes, "doc_id").groupBy("centre").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("long").alias("blocks"))
    dealt = (left.join(blocks, "centre").withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("doc_id", "component", "centre", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))

    def compare(group: pa.Table) -> pa.Table:
        ids, component = (group.column(c).to_numpy() for c in ("doc_id", "component"))
        shingles = group.column("shingles").combine_chunks()
        sizes = np.diff(shingles.offsets.to_numpy())
        values, column = np.unique(shingles.flatten().to_numpy(), return_inverse=True)
        row = np.repeat(np.arange(len(ids)), sizes)
        common = np.zeros((len(ids), len(ids)), dtype=np.float32)  # counts stay exact up to 2 ** 24
        order = np.argsort(column, kind="stable")
        for start in range(0, len(values), 4096):
            part = order[slice(*np.searchsorted(column[order], (start, start + 4096)))]
            present = np.zeros((len(ids), 4096), dtype=np.float32)
            present[row[part], column[part] - start] = 1
            common += present @ present.T
        union = sizes[:, None] + sizes[None, :] - common
        first, second = np.nonzero((100 * common >= SIMILARITY * union) & (component[:, None] < component[None, :]))
        # One link between two components is enough.
        _, one = np.unique(np.stack([component[first], component[second]]), axis=1, return_index=True)
        return pa.table({"a": ids[first[one]], "b": ids[second[one]]})

    return dealt.join(sets.drop("signature"), "doc_id").groupBy("centre", "low", "high").applyInArrow(compare, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """The smallest node (``component_id``) that each linked node (``doc_id``) reaches.

    Links (``a``, ``b``) are pointed at ever smaller neighbours until every node points
    at the smallest of its component. A node's links are never gathered in one place.
    """
    def turned(edges: DataFrame, both_ways: bool) -> DataFrame:
        """Point the neighbours of each node at the smallest of them: larger ones, or smaller ones and the node."""
        around = edges.union(edges.select("b", "a")) if both_ways else edges
        least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        moved = around.join(least, "a")
        if both_ways:
            return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.toDF("a", "b")).where("a != b")

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.toDF("doc_id", "component_id")
        before = state
        edges = turned(turned(edges, True), False).distinct().checkpoint()


def group_documents(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """Near-duplicate groups of ``docs`` (``doc_id``, ``text``), by shingles of so many words.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that the document
    reaches over links, or its own) and ``kept`` (whether it is that document). Words are
    lower-cased in A-Z. A text without words is linked with nothing. A row without an id
    has no component and is kept. Rows that repeat an id come back as often as they
    are there; different texts under one id stand for one document.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    signed = sign(docs, words).checkpoint()
    equal = signed.where("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    chosen = signed.join(equal, "digest").where("doc_id = first_id").select("doc_id", "bands").dropDuplicates(["doc_id"])
    bands = chosen.select("doc_id", F.explode("bands").alias("band"))
    shared = bands.join(bands.groupBy("band").count().where("count > 1"), "band").checkpoint()
    ranked = shared.join(shared.groupBy("doc_id").agg(F.sum("count").alias("neighbours")), "doc_id")
    centres = ranked.groupBy("band").agg(F.max_by("doc_id", "neighbours").alias("centre"))
    near = shared.join(centres, "band").select("doc_id", "centre").distinct().checkpoint()

    wanted = docs.join(near.select("doc_id").distinct(), "doc_id").select("doc_id", "text").dropDuplicates(["doc_id"])
    sets = shingle_sets(wanted, words).checkpoint()
    links = confirmed_links(likely_pairs(near.where("doc_id != centre").toDF("a", "b"), sets), sets).checkpoint()
    placed = near.join(components(links), "doc_id", "left").select("doc_id", "centre", F.coalesce("component_id", "doc_id").alias("component"))
    more = links_between_components(placed, sets)

    same = signed.join(equal, "digest").where("doc_id != first_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    groups = components(links.union(more).union(same))
    return (signed.select("doc_id", "n_shingles").join(groups, "doc_id", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def keep_one_of_each_group(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """The documents without their near duplicates: of each group, the one with the smallest id stays.

    Rows without an id stay. Of rows that repeat an id, one stays.
    """
    groups = group_documents(docs.where("doc_id is not null"), words)
    gone = groups.where("not kept").select("doc_id").distinct()
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    left = docs.join(gone, "doc_id", "left_anti")
    return left.join(repeated, "doc_id", "left_anti").union(left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all documents by shingles of two words."""
    return group_documents(read_documents(spark, folder), words=2)

"""Probability of texts under a maximum-entropy language model.

A token's probability is that of its class, given the tokens before it, times its own
within the class. The class comes from a softmax over hashed features: the last token,
the last two together, and tokens further back with others skipped. Their weights are
trained in rounds over all texts: each task makes gradient updates on its share of them,
starting from the same weights, and the results are averaged. Frequent tokens have classes of similar contexts; all others, and tokens never
seen, form the last class, in which counts alone decide.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.texts import fold_of, read_documents, slices, texts_of
from salesmart.settings import checkpoint_dir

# Frequent tokens that are known to every task; counts of the others are joined.
FREQUENT = 1 << 18

# Classes; the last one holds all tokens that are not frequent.
CLASSES = 24

# Hashed features, and how far back a feature's tokens stand.
FEATURES, REACH = 1 << 16, 4

# Rounds over the training texts, and tokens in one update.
ROUNDS, UPDATE = 3, 4096

# Tokens that one task trains on (about), and the least number of tasks.
SHARE, TASKS = 8_000_000, 6

# Numbers that describe a token's contexts when classes are formed, and how far from the token these reach.
CONTEXT_NUMBERS, NEAR = 16, 3

# Numbers in one row when results of tasks are added up.
PIECE = 1 << 13

# Different tokens that a task counts before it passes them on.
COUNTED = 500_000

# The token after the last word of a text.
END = b""


def tokens_of(text: str) -> list[bytes]:
    """Words between white space, in lower case for A-Z, and the end."""
    return [*text.encode("utf-8", "surrogatepass").lower().split(), END]


def count_tokens(docs: DataFrame) -> DataFrame:
    """How often each ``token`` stands in the texts: its ``count``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def passed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], names=["token", "count"])

        for batch in slices(batches):
            for text in texts_of(batch):
                seen.update(tokens_of(text))
            if len(seen) > COUNTED:
                yield passed()
                seen.clear()
        yield passed()

    return docs.select("text").mapInArrow(run, "token binary, count long").groupBy("token").agg(F.sum("count").alias("count"))


def features_of(ids: np.ndarray, place: np.ndarray) -> list[np.ndarray]:
    """Rows of the weights for each token, from the tokens before it in the same text; the last row is always on."""
    back = []
    for i in range(1, REACH + 1):
        before = np.full(len(ids), -2, dtype=np.int64)
        before[i:] = ids[:-i]
        before[place < i] = -2
        back.append(before + 3)

    def row(values: np.ndarray, kind: int) -> np.ndarray:
        mixed = (values.astype(np.uint64) * np.uint64(CLASSES) + np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(32)).astype(np.int64) % (FEATURES - 1)

    return [*(row(b, i) for i, b in enumerate(back)), row(back[0] * (FREQUENT + 3) + back[1], REACH), np.full(len(ids), FEATURES - 1)]


def class_chances(weights: np.ndarray, rows: list[np.ndarray]) -> np.ndarray:
    total = weights.take(rows[0], axis=0)
    for row in rows[1:]:
        total += weights.take(row, axis=0)
    total -= total.max(axis=1, keepdims=True)
    np.exp(total, out=total)
    total /= (total @ np.ones(total.shape[1], dtype=total.dtype))[:, None]
    return total


def sums_by_row(slope: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values of ``row``, and for each the sum of its lines of ``slope``."""
    order = np.argsort(row.astype(np.uint16 if FEATURES <= 1 << 16 else np.int64), kind="stable")
    ordered = row[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    count = np.diff(np.append(first, len(row)))
    sums = slope.take(order[first], axis=0)
    # Most values stand a few times: their second lines are added at once, then their third ones, and so on.
    more, done = np.flatnonzero(count > 1), 1
    while len(more) > 40:
        sums[more] += slope.take(order[first[more] + done], axis=0)
        done += 1
        more = more[count[more] > done]
    for i in more.tolist():
        sums[i] += slope.take(order[first[i] + done:first[i] + count[i]], axis=0).sum(axis=0)
    return ordered[first], sums


def update_weights(weights: np.ndarray, changed: np.ndarray, ids: np.ndarray, place: np.ndarray, classes: np.ndarray) -> None:
    """Gradient updates of ``weights`` over the tokens, with steps that shrink for weights often ``changed``."""
    for start in range(0, len(ids), UPDATE):
        low = max(0, start - REACH)
        rows = [r[start - low:] for r in features_of(ids[low:start + UPDATE], place[low:start + UPDATE])]
        slope = class_chances(weights, rows)
        slope[np.arange(len(slope)), classes[ids[start:start + UPDATE]]] -= 1
        for row in rows:
            used, step = sums_by_row(slope, row)
            squares = changed.take(used, axis=0) + step * step
            changed[used] = squares
            weights[used] = weights.take(used, axis=0) - 0.3 * step / np.sqrt(squares)


def add_contexts(contexts: np.ndarray, drawn: np.ndarray, ids: np.ndarray, place: np.ndarray) -> None:
    """Add to each token's line of ``contexts`` the ``drawn`` numbers of the tokens near it in the same text."""
    near = np.zeros((len(ids), drawn.shape[1]), dtype=np.float32)
    for start in range(0, len(ids), UPDATE):
        low, stop = max(0, start - NEAR), min(len(ids), start + UPDATE)
        values, places = drawn.take(ids[low:stop], axis=0, mode="wrap"), place[low:stop]
        for i in range(1, min(NEAR, len(values) - 1) + 1):
            # Pairs whose later token stands in this part; the earlier one may stand in the part before.
            together = (places[i:] >= i) & (np.arange(low + i, stop) >= start)
            near[low + i:stop] += values[:-i] * together[:, None]
            near[low:stop - i] += values[i:] * together[:, None]
    lines = ids % len(contexts)
    for number in range(drawn.shape[1]):
        contexts[:, number] += np.bincount(lines, near[:, number], len(contexts))


def pieces_of(values: np.ndarray) -> pa.RecordBatch:
    flat = values.astype(np.float32, copy=False).ravel()
    begins = range(0, len(flat), PIECE)
    return pa.RecordBatch.from_arrays([pa.array(begins, pa.int64()), pa.array([flat[i:i + PIECE].tobytes() for i in begins], pa.binary())],
                                      names=["begin", "numbers"])


def sum_of_pieces(pieces: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """The sum of what tasks passed on by pieces_of(). Tasks add up the pieces, so the driver gets one sum, however many there are."""
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for begin, numbers in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[begin] = sums.get(begin, 0) + np.frombuffer(numbers, dtype=np.float32).astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array([v.astype(np.float32).tobytes() for v in sums.values()], pa.binary())],
                                         names=["begin", "numbers"])

    total = np.zeros(shape[0] * shape[1], dtype=np.float32)
    for row in pieces.repartition("begin").mapInArrow(add, "begin long, numbers binary").collect():
        total[row.begin:row.begin + PIECE] += np.frombuffer(row.numbers, dtype=np.float32)
    return total.reshape(shape)


def form_classes(contexts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Classes of tokens with similar contexts, by k-means on their directions; frequent tokens weigh more."""
    centred = contexts - np.average(contexts, axis=0, weights=counts)
    centred /= np.linalg.norm(centred, axis=1, keepdims=True) + 1e-9
    share = np.sqrt(counts)[:, None]
    centres = centred[np.linspace(0, min(len(centred), 2000) - 1, CLASSES - 1).astype(int)]
    for _ in range(12):
        nearest = (centred @ centres.T).argmax(axis=1)
        sums = np.stack([np.bincount(nearest, (centred[:, i] * share[:, 0]), CLASSES - 1) for i in range(centred.shape[1])], axis=1)
        centres = (sums / (np.linalg.norm(sums, axis=1, keepdims=True) + 1e-9)).astype(np.float32)
    return np.append(nearest, CLASSES - 1)  # the last entry, also reached as -1, is for all other tokens


@dataclass
class LanguageModel:
    """What every task needs to score texts; its size is bounded by FREQUENT and FEATURES."""

    tokens: dict[bytes, int]
    counts: np.ndarray
    classes: np.ndarray
    weights: np.ndarray
    total: int
    kinds: int

    def ids(self, texts: list[str]) -> tuple[list[list[bytes]], np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of the texts, their numbers (-1 if not frequent), places in their text, and where texts begin."""
        words = [tokens_of(text) for text in texts]
        sizes = np.array([len(w) for w in words])
        begins = np.cumsum(sizes) - sizes
        known = self.tokens
        ids = np.fromiter((known.get(w, -1) for text in words for w in text), dtype=np.int64, count=sizes.sum())
        return words, ids, np.arange(len(ids)) - np.repeat(begins, sizes), begins

    def score(self, texts: list[str]) -> list[tuple]:
        """For each text: tokens, frequent ones, their part of both scores, and the other tokens with their numbers."""
        words, ids, place, begins = self.ids(texts)
        own = np.append(self.counts, 1)  # other tokens get their share within the class later
        in_class = np.bincount(self.classes[:-1], self.counts, CLASSES)
        in_class[-1] = 1
        model = np.log10(own / in_class[self.classes])[ids]
        for start in range(0, len(ids), 1 << 16):
            low = max(0, start - REACH)
            part = slice(low, start + (1 << 16))
            rows = [r[start - low:] for r in features_of(ids[part], place[part])]
            chances = class_chances(self.weights, rows)
            model[start:start + len(chances)] += np.log10(chances[np.arange(len(chances)), self.classes[ids[start:start + len(chances)]]] + 1e-30)
        if not self.total:
            model[:] = 0
        base = np.append(np.log10((self.counts + 0.5) / (self.total + 0.5 * (self.kinds + 1))), 0)[ids]
        frequent = ids >= 0
        sums = [np.add.reduceat(values, begins).tolist() for values in (frequent.astype(np.int64), base, model)]
        others = [Counter(w for w in text if w not in self.tokens) if known < len(text) else {} for text, known in zip(words, sums[0])]
        return [(len(w), *numbers, list(o), list(o.values())) for w, *numbers, o in zip(words, *sums, others)]


def least_frequent_count(counts: DataFrame) -> int:
    """The count from which on tokens are frequent: at most FREQUENT tokens have it, and none that stands once."""
    level = F.floor(F.log2("count") * 16)
    left, least = FREQUENT, 1 << 62
    levels = counts.where("count > 1").groupBy(level.alias("level")).agg(F.count("*").alias("tokens"), F.min("count").alias("least"))
    for row in sorted(levels.collect(), reverse=True):  # under a thousand
        left -= row.tokens
        if left < 0:
            break
        least = row.least
    return least


def train(docs: DataFrame, counts: DataFrame, least: int) -> LanguageModel:
    """Form classes and train the weights on all ``docs``, given their token counts.

    Tokens that stand at least ``least`` times are frequent.
    """
    spark = docs.sparkSession
    total, kinds = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    top = counts.where(F.col("count") >= least).toArrow()
    frequent = list(zip(top.column("token").to_pylist(), top.column("count").to_pylist()))
    model = LanguageModel({t: i for i, (t, _) in enumerate(frequent)}, np.array([c for _, c in frequent], dtype=np.float64),
                          np.full(len(frequent) + 1, CLASSES - 1), np.zeros((FEATURES, CLASSES), dtype=np.float32), total, kinds)
    if not frequent:
        return model
    shared = spark.sparkContext.broadcast(model)

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, ids, _, begins = shared.value.ids(texts_of(batch))
            yield pa.RecordBatch.from_arrays([pa.array([ids.astype("<i4").tobytes()], pa.binary()), pa.array([begins.astype("<i4").tobytes()], pa.binary())],
                                             names=["ids", "begins"])

    numbered = docs.select("text").mapInArrow(number, "ids binary, begins binary").repartition(max(TASKS, -(-total // SHARE))).checkpoint()

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, begins = (np.frombuffer(column[i].as_py(), "<i4").astype(np.int64) for column in batch.columns)
                yield ids, np.arange(len(ids)) - np.repeat(begins, np.diff(np.append(begins, len(ids))))

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn = np.random.default_rng(1).standard_normal((len(frequent) + 1, CONTEXT_NUMBERS), dtype=np.float32)
        contexts = np.zeros_like(drawn)
        for ids, place in read(batches):
            add_contexts(contexts, drawn, ids, place)
        yield pieces_of(contexts[:-1])

    pieces = "begin long, numbers binary"
    model.classes = form_classes(sum_of_pieces(numbered.mapInArrow(describe, pieces), (len(frequent), CONTEXT_NUMBERS)), model.counts)

    for _ in range(ROUNDS):
        state = spark.sparkContext.broadcast((model.weights, model.classes))

        def improve(batches: Iterable[pa.RecordBatch], state=state) -> Iterator[pa.RecordBatch]:
            weights, seen = state.value[0].copy(), 0
            changed = np.ones_like(weights)
            for ids, place in read(batches):
                update_weights(weights, changed, ids, place, state.value[1])
                seen += len(ids)
            if seen:
                yield pieces_of(weights * (seen / total))

        model.weights = sum_of_pieces(numbered.mapInArrow(improve, pieces), model.weights.shape)
    return model


def score_texts(docs: DataFrame, training: DataFrame, key: str = "doc_id") -> DataFrame:
    """Probability of each text under a model of the ``training`` texts: one row for each row of ``docs``.

    ``n_tokens`` and ``n_known`` count tokens and those that the training texts have.
    ``base_score`` is the log10 probability by counts alone, ``score`` that of the model,
    and ``train_tokens`` the size of the training texts. The end of a text is a token,
    and a missing text has no other. Without training texts, both scores are 0. Repeated
    rows and missing keys come back as they are, and other columns are left out.
    """
    checkpoint_dir(docs.sparkSession)
    counts = count_tokens(training).checkpoint()
    least = least_frequent_count(counts)
    model = train(training, counts, least)
    rare = counts.where(F.col("count") < least)
    kinds, mass, once, twice = rare.agg(F.count("*"), F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") == 1),
                                        F.count_if(F.col("count") == 2)).first()
    discount = once / (once + 2 * twice) if once else 0.5
    discount = min(discount, 0.95)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = zip(*shared.value.score(texts_of(batch)))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, kinds_of_columns))], names=names)

    names = [key, "n_tokens", "n_known", "base_score", "score", "others", "numbers"]
    kinds_of_columns = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary()), pa.list_(pa.int64())]
    rows = docs.select(F.col(key), "text")
    scored = rows.mapInArrow(run, f"`{key}` {rows.schema[0].dataType.simpleString()}, n_tokens long, n_known long, base_score double, "
                                  "score double, others array<binary>, numbers array<long>").withColumn("row", F.monotonically_increasing_id())
    # Each row is followed by one for each of its other tokens, whose counts are joined; then all are summed.
    none = F.array(F.struct(F.lit(None).cast("binary").alias("others"), F.lit(0).cast("long").alias("numbers")))
    parts = scored.select("row", key, "n_tokens", "n_known", "base_score", "score",
                          F.posexplode(F.concat(none, F.arrays_zip("others", "numbers"))).alias("part", "other"))
    first = F.col("part") == 0
    slim = parts.select("row", F.when(first, F.struct(key, "n_tokens", "n_known", "base_score", "score")).alias("whole"),
                        F.col("other.others").alias("token"), F.col("other.numbers").alias("number"))
    joined = slim.join(rare, "token", "left").withColumn("count", F.coalesce("count", F.lit(0)))

    def summed(value: Column) -> Column:
        return F.sum(F.when(F.col("token").isNotNull(), F.col("number") * value).otherwise(0))

    in_class = F.when(F.col("count") > 0, F.col("count") - discount).otherwise(discount * kinds + 0.5) / (mass + 0.5)
    sums = joined.groupBy("row").agg(
        F.max("whole").alias("whole"), summed(F.when(F.col("count") > 0, 1).otherwise(0)).alias("known"),
        summed(F.log10((F.col("count") + 0.5) / (model.total + 0.5 * (model.kinds + 1)))).alias("base"),
        summed(F.log10(in_class) if model.total else F.lit(0.0)).alias("model"))
    return sums.select(f"whole.{key}", "whole.n_tokens", (F.col("whole.n_known") + F.col("known")).alias("n_known"),
                       F.lit(model.total).cast("long").alias("train_tokens"), (F.col("whole.base_score") + F.col("base")).alias("base_score"),
                       (F.col("whole.score") + F.col("model")).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents, learned from the folds that are not held out."""
    docs = read_documents(spark, folder)
    held_out = F.coalesce(fold_of("doc_id", 5) == 1, F.lit(False))
    scores = score_texts(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

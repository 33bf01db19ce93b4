"""Toxicity of documents: toxic and ordinary Kneser-Ney models of spelling, compared.

Both models give the probability of a word's letters, each by the four signs before it.
They are counted in labelled texts, one class each. Where a class has too few counts,
both fall back on the same shorter spellings, counted over both classes by the number
of different signs they follow, so rare words do not tell the classes apart but
unseen forms of toxic words do. A word's evidence is the log of the ratio of the two
probabilities. Small evidence is left out. A text is judged by the mean evidence of its words: over the whole text,
and over the stretch where it is highest. A logistic curve, fitted on labelled texts
that the counts leave out, turns both means into a score.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.texts import fold_of, read_documents, sample_near, slices, texts_of

# Labelled documents to learn from, in each class (about, as a hash of the id chooses them).
DOCUMENTS_PER_CLASS = 8000

# Signs that mark the start and the end of a word, and signs that a letter is judged by.
START, END, CONTEXT = "\x02", "\x03", 4

# Share of each count that is set aside for spellings not seen.
DISCOUNT = 0.75

# Words in a stretch.
STRETCH = 100

# Evidence that one word can give at most, for or against, and choices for the least that
# counts. Rare words give some in any text, and less of it the more texts were counted.
MOST, LEAST = 8.0, (1.5, 2.0, 2.5, 3.0, 3.5, 4.0)

# A score from here on predicts that a text is toxic.
THRESHOLD = 0.7

WORDS = re.compile(r"[^\W\d_]+")

# Words whose evidence a worker remembers; when full, its memory starts anew.
REMEMBERED_WORDS = 500_000


def count_spellings(labelled: DataFrame) -> DataFrame:
    """Each letter of the words with up to four signs before it, and its number in either class.

    A word counts once for each different text that has it.
    """
    found = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1)))
    words = (labelled.groupBy(F.xxhash64("text")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic"))
             .select("toxic", F.explode(found).alias("word")).groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")))
    marked = words.withColumn("word", F.concat(F.lit(START), F.substring("word", 1, 60), F.lit(END)))
    grams = F.transform(F.sequence(F.lit(2), F.length("word")), lambda end: F.col("word").substr(
        F.greatest(F.lit(1), end - CONTEXT), F.least(end, F.lit(CONTEXT + 1))))
    return (marked.select("toxic", "all", F.explode(grams).alias("gram")).groupBy("gram")
            .agg(F.sum("toxic").cast("long").alias("toxic"), F.sum(F.col("all") - F.col("toxic")).cast("long").alias("ordinary")))


@dataclass
class SpellingEvidence:
    """Log of the ratio of toxic to ordinary probability, for spellings and for contexts whose next letter is new."""

    grams: dict[str, float]
    contexts: dict[str, float]
    weights: tuple[float, float, float] = (0.0, 0.0, 0.0)
    least: float = 0.0
    words: dict[str, float] = field(default_factory=dict, repr=False)

    def of_word(self, word: str) -> float:
        marked, total = f"{START}{word}{END}", 0.0
        for end in range(2, len(marked) + 1):
            gram = marked[max(0, end - CONTEXT - 1):end]
            found = self.grams.get(gram)
            total += self.contexts.get(gram[:-1], 0.0) if found is None else found
        return max(-MOST, min(MOST, total))

    def of_words(self, text: str) -> np.ndarray:
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        known, values = self.words, []
        for word in WORDS.findall(text.lower()):
            value = known.get(word)
            if value is None:
                value = known[word] = self.of_word(word)
            values.append(value)
        return np.array(values or [0.0])

    def score(self, text: str) -> float:
        bias, whole, stretch = self.weights
        a, b = means(self.of_words(text), self.least)
        return float(1 / (1 + np.exp(-np.clip(bias + whole * a + stretch * b, -30, 30))))


def means(evidence: np.ndarray, least: float) -> tuple[float, float]:
    """Mean evidence of a text's words, and the highest mean of a stretch of them."""
    sums = np.concatenate(([0.0], np.cumsum(np.where(np.abs(evidence) < least, 0, evidence))))
    size = min(STRETCH, len(evidence))
    return float(sums[-1]) / len(evidence), float((sums[size:] - sums[:-size]).max()) / size


def compare(counts: Iterable[tuple[str, int, int]]) -> SpellingEvidence:
    """Both models' ratio, from each spelling's number in toxic and in ordinary texts."""
    seen = {gram: (toxic, ordinary) for gram, toxic, ordinary in counts}
    shared: dict[str, float] = {"": 1 / 100}  # of shorter spellings: probability of the last letter
    level = set(seen)
    orders: list[dict[str, int]] = []
    for length in range(CONTEXT, 0, -1):
        longer = {g for g in level if len(g) == length + 1}
        follows: dict[str, int] = defaultdict(int)
        for gram in longer:
            follows[gram[1:]] += 1
        orders.append(follows)
        level |= set(follows)
    for follows in reversed(orders):
        total: dict[str, int] = defaultdict(int)
        kinds: dict[str, int] = defaultdict(int)
        for gram, number in follows.items():
            total[gram[:-1]] += number
            kinds[gram[:-1]] += 1
        for gram, number in follows.items():
            context = gram[:-1]
            below = shared.get(gram[1:], shared[""]) if len(gram) > 1 else shared[""]
            shared[gram] = (number - DISCOUNT + DISCOUNT * kinds[context] * below) / total[context]
    sums: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0, 0])  # letters and kinds after a context, by class
    for gram, both in seen.items():
        of = sums[gram[:-1]]
        for i, number in enumerate(both):
            of[i] += number
            of[i + 2] += number > 0
    rest = {c: [DISCOUNT * kinds / n if n else 1.0 for n, kinds in ((t, kt), (o, ko))] for c, (t, o, kt, ko) in sums.items()}
    grams = {}
    for gram, both in seen.items():
        context = gram[:-1]
        below = shared.get(gram[1:], shared[""])
        chance = [(max(n - DISCOUNT, 0) / total if total else 0) + left * below
                  for n, total, left in zip(both, sums[context], rest[context])]
        grams[gram] = float(np.log(chance[0] / chance[1]))
    return SpellingEvidence(grams, {c: float(np.log(t / o)) for c, (t, o) in rest.items()})


def fit_curve(means: np.ndarray, toxic: np.ndarray) -> tuple[float, tuple[float, float, float]]:
    """Loss and weights of a logistic curve over both means, each class weighing the same; slightly drawn to zero."""
    inputs = np.column_stack([np.ones(len(means)), means])
    share = np.where(toxic == 1, 0.5 / (toxic == 1).sum(), 0.5 / (toxic == 0).sum())
    weights = np.zeros(3)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (share * (chance - toxic)) + 1e-4 * weights
        bend = (inputs * (share * chance * (1 - chance))[:, None]).T @ inputs + 1e-4 * np.eye(3)
        weights -= np.linalg.solve(bend, slope)
    right = np.where(toxic == 1, 1, -1) * np.clip(inputs @ weights, -30, 30)
    return float((share * np.log1p(np.exp(-right))).sum()), tuple(map(float, weights))


def learn(docs: DataFrame, labels: DataFrame) -> SpellingEvidence:
    """Learn from labelled documents: ``docs`` has doc_id and text, ``labels`` has doc_id and toxic (0 or 1).

    At most about DOCUMENTS_PER_CLASS documents of each class are used, so the labels that
    are joined, the counts and the model stay small at any number of documents. Rows
    without a label teach nothing. Without both classes, every score is 0.5.
    """
    few = sample_near(labels.where("toxic in (0, 1) and doc_id is not null"), "toxic", DOCUMENTS_PER_CLASS)
    few = few.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = docs.select("doc_id", "text").join(F.broadcast(few), "doc_id").withColumn("left_out", fold_of("doc_id", 4) == 0)
    counts = count_spellings(texts.where(~F.col("left_out"))).where("toxic + ordinary > 1")
    model = compare((r.gram, r.toxic, r.ordinary) for r in counts.toLocalIterator(prefetchPartitions=True))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [[x for least in LEAST for x in means(evidence, least)]
                     for evidence in map(shared.value.of_words, texts_of(batch))]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float64())), batch.column("toxic")], names=["means", "toxic"])

    left_out = texts.where("left_out").select("text", F.col("toxic").cast("int").alias("toxic"))
    rows = left_out.mapInArrow(measure, "means array<double>, toxic int").collect()  # few, as the labels are
    toxic = np.array([r.toxic for r in rows])
    if len(set(toxic.tolist())) == 2:
        found = np.array([r.means for r in rows])
        fits = [(*fit_curve(found[:, 2 * i:2 * i + 2], toxic), least) for i, least in enumerate(LEAST)]
        _, model.weights, model.least = min(fits)
    return model


def score_texts(docs: DataFrame, model: SpellingEvidence, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's toxicity: its key, ``score`` from 0 to 1, and ``predicted`` (1 from THRESHOLD on).

    A missing text counts as empty. Rows are scored one by one: repeated rows and missing
    keys come back as they are, and other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = np.array([shared.value.score(t) for t in texts_of(batch)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array((scores >= THRESHOLD).astype("int32"))],
                                             names=[key, "score", "predicted"])

    rows = docs.select(F.col(key), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"`{key}` {rows.schema[0].dataType.simpleString()}, score double, predicted int")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of the folds that are not held out."""
    docs = read_documents(spark, folder)
    held_out = F.coalesce(fold_of("doc_id", 3) == 1, F.lit(False))
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    return score_texts(docs, learn(docs, labels)).select("doc_id", held_out.alias("held_out"), "score", "predicted")

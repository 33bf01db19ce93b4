"""Languages of documents, as a mixture whose shares are estimated for each document.

A language is a distribution over hashed character trigrams, counted in labelled texts.
A word's likelihood under a language is the product of its trigrams' probabilities.
Expectation-maximisation finds the shares of the languages that make a document's words
likeliest. A language joins a document's set only while it raises the log-likelihood by
more than a penalty that grows with the number of words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.texts import (LETTER, code_point_kinds, code_points, fold_of, read_documents, sample_near, slices,
                                 texts_of)

UNDETERMINED = "und"

# Hashed trigrams: the model holds this many numbers for each language.
BUCKETS = 1 << 16

# Labelled documents to learn from, in each language at most (about, as a hash of the id chooses them).
DOCUMENTS_PER_LANGUAGE = 4000

# Log-likelihood that another language must add, for each doubling of the number of words.
PENALTY = 3.0

# Steps of expectation-maximisation for a set of languages.
STEPS = 12


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the trigrams around each letter, where words start among them, and each word's text.

    Case is ignored, and whatever is not a letter counts as the end of a word.
    """
    joined = "\n".join(texts).lower() + "\n"
    lengths = [len(t) + 1 for t in texts]
    if len(joined) != sum(lengths):  # a few letters change their number in lower case
        texts = [t.lower() for t in texts]
        joined, lengths = "\n".join(texts) + "\n", [len(t) + 1 for t in texts]
    points = code_points(joined)
    letter = code_point_kinds()[points] == LETTER
    signs = np.concatenate(([0], np.where(letter, points, 0), [0])).astype(np.uint32)
    mixed = signs[:-2] * np.uint32(0x9E3779B1) ^ signs[1:-1] * np.uint32(0x85EBCA6B) ^ signs[2:] * np.uint32(0xC2B2AE35)
    mixed = (mixed ^ mixed >> 15) * np.uint32(0x2C1B3C6D)
    first = letter & ~np.concatenate(([False], letter[:-1]))
    rank = np.cumsum(letter) - 1
    text = np.repeat(np.arange(len(texts)), lengths)
    return (mixed >> 16)[letter].astype(np.intp), rank[first], text[first]


def learn(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, and the log-probabilities of trigrams in them: bounded by the number of languages.

    ``labelled`` has ``lang`` and ``text``, for a bounded number of documents.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            langs, texts = batch.column("lang").to_pylist(), texts_of(batch)
            for lang in set(langs):
                found, _, _ = trigrams([t for t, other in zip(texts, langs) if other == lang])
                seen[lang] = seen.get(lang, 0) + np.bincount(found, minlength=BUCKETS)
        for lang, counts in seen.items():
            found = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found, pa.int32()),
                                              pa.array(counts[found], pa.int64())], names=["lang", "bucket", "n"])

    counted = labelled.select("lang", "text").mapInArrow(count, "lang string, bucket int, n long")
    rows = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()  # BUCKETS for each language at most
    totals: dict[str, np.ndarray] = {}
    for lang in rows.column("lang").unique().to_pylist():
        own = rows.filter(pc.equal(rows.column("lang"), lang))
        totals[lang] = np.zeros(BUCKETS)
        totals[lang][own.column("bucket").to_numpy()] = own.column("n").to_numpy()
    langs = sorted(totals)
    counts = np.array([totals[lang] for lang in langs], dtype=np.float64).reshape(len(langs), BUCKETS)
    overall = counts.sum(axis=0) + 0.5
    smoothed = counts + 200 * overall / overall.sum()
    return langs, np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).T.astype(np.float32).copy()


def _fit(likelihood: np.ndarray, starts: np.ndarray, text: np.ndarray, allowed: np.ndarray,
         steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each text, and the log-likelihood of its words."""
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    words = np.diff(np.append(starts, len(text)))[:, None]
    for _ in range(steps):
        joint = likelihood * shares[text]
        joint /= joint.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(joint, starts, axis=0) / words
    mixed = (likelihood * shares[text]).sum(axis=1)
    return shares, np.add.reduceat(np.log(mixed), starts)


def shares_of(texts: list[str], model: np.ndarray) -> np.ndarray:
    """Shares of the model's languages in each text; all zero for a text without letters."""
    shares = np.zeros((len(texts), model.shape[1]))
    buckets, starts, text = trigrams(texts)
    if not len(starts) or not model.shape[1]:
        return shares
    words = np.add.reduceat(model[buckets], starts, axis=0)
    words -= words.max(axis=1, keepdims=True)
    likelihood = np.exp(np.maximum(words, -40)).astype(np.float64)
    present, first = np.unique(text, return_index=True)
    sizes = np.diff(np.append(first, len(text)))
    single = np.add.reduceat(np.log(likelihood), first, axis=0)
    best = single.argmax(axis=1)
    rows = np.arange(len(present))
    chosen = np.zeros((len(present), model.shape[1]), dtype=bool)
    chosen[rows, best] = True
    found, level = chosen.astype(np.float64), single[rows, best]
    active = rows[-level > PENALTY * np.log2(sizes + 1)]  # the rest can't gain enough from any other language
    full = np.zeros_like(found)
    for added in range(model.shape[1] - 1):
        if not len(active):
            break
        inside = np.isin(text, present[active])
        own = np.repeat(np.arange(len(active)), sizes[active])
        begins = np.cumsum(sizes[active]) - sizes[active]
        part = likelihood[inside]
        if not added:
            full[active] = _fit(part, begins, own, np.ones((len(active), model.shape[1])), 4)[0]
        more = np.where(chosen[active], -1, full[active]).argmax(axis=1)
        trial = chosen[active]
        trial[np.arange(len(active)), more] = True
        fitted, reached = _fit(part, begins, own, trial.astype(np.float64), STEPS)
        gained = reached - level[active] > PENALTY * np.log2(sizes[active] + 1)
        chosen[active[gained]], found[active[gained]], level[active[gained]] = trial[gained], fitted[gained], reached[gained]
        active = active[gained]
    shares[present] = found
    return shares


def label_languages(docs: DataFrame, labelled: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's languages: its key, ``lang_pred``, ``score`` and ``languages``.

    ``labelled`` holds the documents to learn from (``doc_id``, ``text``, ``lang``); rows
    without a language teach nothing, and at most about DOCUMENTS_PER_LANGUAGE of each
    language are used. ``lang_pred`` is the language with the largest share,
    which is ``score``, and the first by name if shares tie; ``languages`` maps the set
    found to its shares. A text that is missing or has no letter, and any text if nothing
    was learned, is ``und`` with score 0. Rows are treated one by one: repeated rows and
    missing keys come back as they are, and other columns are left out.
    """
    langs, model = learn(sample_near(labelled, "lang", DOCUMENTS_PER_LANGUAGE))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shares = shares_of(texts_of(batch), shared.value)
            best = shares.argmax(axis=1) if langs else np.zeros(len(shares), dtype=int)
            score = shares.max(axis=1, initial=0)
            names = [langs[b] if s > 0 else UNDETERMINED for b, s in zip(best, score)]
            sets = [[(langs[i], float(row[i])) for i in np.flatnonzero(row)] for row in shares]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(np.clip(score, 0, 1), pa.float64()),
                 pa.array(sets, pa.map_(pa.string(), pa.float64()))], names=[key, "lang_pred", "score", "languages"])

    rows = docs.select(F.col(key), F.col(text).alias("text"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"`{key}` {kind}, lang_pred string, score double, languages map<string, double>")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the folds that are not held out."""
    docs = read_documents(spark, folder)
    held_out = F.coalesce(fold_of("doc_id", 5) == 0, F.lit(False))
    found = label_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def keep_known_languages(docs: DataFrame, least_share: float = 0.5) -> DataFrame:
    """Documents written for the most part in one known language; the others go.

    A document stays if one language has at least ``least_share`` of its words, so texts
    that are missing or have no letter go. A missing ``lang`` becomes the language found;
    all else is returned as it is. Rows are judged one by one, repeated rows and those
    without an id too. Nothing stays if no document names its language.
    """
    langs, model = learn(sample_near(docs, "lang", DOCUMENTS_PER_LANGUAGE))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index("lang")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shares = shares_of(texts_of(batch), shared.value)
            if langs:
                names = pa.array(np.array(langs, dtype=object)[shares.argmax(axis=1)], pa.string())
                batch = batch.set_column(place, "lang", pc.coalesce(batch.column("lang").cast(pa.string()), names))
            yield batch.filter(pa.array(shares.max(axis=1, initial=0) >= least_share))

    return docs.mapInArrow(run, docs.schema)

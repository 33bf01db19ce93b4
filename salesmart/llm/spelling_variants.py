"""Groups spelling variants: words that differ by one letter follow the most frequent of their neighbours.

Of two words that are one edit apart, one half is the same in both. So each word looks for
words with its exact second half, and goes on through the first half with one error allowed,
then does the same from the other end. The words are searched in an FM-index: for each
block of the vocabulary, the sorted suffixes of all its words. A search holds the interval
of suffixes that begin with what it has read, and each further letter narrows the interval.
"""

from __future__ import annotations

from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.blocks import search_blocks
from salesmart.operators.joins import broadcast_if_small
from salesmart.settings import checkpoint_dir

# Runs of Latin letters, and the letters that get lower case.
WORD = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Shortest and rarest words of the vocabulary. A half must have two letters, so LEAST_LENGTH is 4 or more.
LEAST_LENGTH, LEAST_COUNT = 5, 3

# A word's form occurs at least this many times as often as the word.
LEAST_RATIO = 2

# About how many words an index holds. Endings that more words share are spread over several.
INDEX_WORDS = 25_000

# Letters searched at once, each word taken as long as the longest of them.
TOGETHER = 65_536


def words_of(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every word of every text, in lower case, with the key of its document. A missing text has none."""
    runs = F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0))
    return docs.select(key, F.explode(runs).alias("word"))


class SuffixIndex:
    """The FM-index of a list of different words, each ending in a delimiter."""

    def __init__(self, words: list[str]):
        letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype="<u4")
        self.alphabet = np.unique(letters)
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        ends = np.cumsum(lengths + 1) - 1
        text = np.zeros(int(lengths.sum()) + len(words), dtype=np.int64)  # 0 is the delimiter
        inside = np.ones(len(text), dtype=bool)
        inside[ends] = False
        text[inside] = np.searchsorted(self.alphabet, letters) + 1
        owner = np.repeat(np.arange(len(words)), lengths + 1)
        order = self.sorted_suffixes(text, ends[owner] - np.arange(len(text)))
        before = text[order - 1]  # the letter in front of each suffix; a delimiter where it is a whole word
        at = np.argsort(before, kind="stable")
        self.size = len(text)
        # A number for each letter and place, in order: its rank tells where the suffixes with one more letter in front lie.
        self.places = before[at] * (self.size + 1) + at
        self.before = before
        self.word = owner[order[at[:len(words)]]]

    @staticmethod
    def sorted_suffixes(text: np.ndarray, left: np.ndarray) -> np.ndarray:
        """Suffixes in order up to their delimiter; equal ones stay in the order of the text. ``left`` counts the letters up to it."""
        rank, reach = text, 1
        while True:
            # The next stretch of a suffix begins ``reach`` letters on, or there is none.
            following = np.zeros_like(rank)
            more = np.flatnonzero(left >= reach)
            following[more] = rank[more + reach] + 1
            both = rank * (int(rank.max(initial=0)) + 2) + following
            rank = np.unique(both, return_inverse=True)[1]
            reach *= 2
            if reach > int(left.max(initial=0)):
                return np.argsort(rank, kind="stable")

    def narrow(self, letters: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """New bounds of intervals of suffixes once ``letters`` stand in front of them."""
        return np.searchsorted(self.places, letters * (self.size + 1) + bounds)

    def codes(self, words: list[str], lengths: np.ndarray) -> np.ndarray:
        """The letters of each word from its end to its start; letters that the index lacks get a code without places."""
        letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype="<u4")
        at = np.minimum(np.searchsorted(self.alphabet, letters), len(self.alphabet) - 1)
        codes = np.where(self.alphabet[at] == letters, at + 1, len(self.alphabet) + 1)
        table = np.zeros((len(words), int(lengths.max(initial=0)) + 1), dtype=np.int64)
        rows = np.repeat(np.arange(len(words)), lengths)
        table[rows, np.cumsum(lengths)[rows] - 1 - np.arange(len(letters))] = codes
        return table

    def longer(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The letters in front of the suffixes of each interval: the interval's number and the letter, once each."""
        few = high - low <= len(self.alphabet)
        sizes = np.where(few, high - low, 0)
        row = np.repeat(np.arange(len(low)), sizes)
        place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[row]
        many = np.flatnonzero(~few)
        pairs = np.concatenate([row * (len(self.alphabet) + 1) + self.before[place],
                                (many[:, None] * (len(self.alphabet) + 1) + np.arange(1, len(self.alphabet) + 1)).ravel()])
        row, letter = np.divmod(np.unique(pairs), len(self.alphabet) + 1)
        return row[letter > 0], letter[letter > 0]

    def one_edit_away(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a word asked for and a word of the index: the same last ``exact`` letters, one edit in the rest."""
        none = np.zeros(0, dtype=np.int64)
        if not len(self.word):
            return none, none
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        codes = self.codes(words, lengths)
        # Searches without an error so far, and with one: word asked for, and the interval of suffixes.
        asked, low, high = np.arange(len(words)), np.zeros(len(words), dtype=np.int64), np.full(len(words), len(self.word))
        asked1, low1, high1 = none, none, none
        found = [none]
        for read in range(codes.shape[1]):
            open_ = np.flatnonzero(exact[asked] <= read)
            row, letter = self.longer(low[open_], high[open_])
            row = open_[row]
            more = asked[row], self.narrow(letter, low[row]), self.narrow(letter, high[row])
            live = more[2] > more[1]
            # A letter too many leaves the next one to be read; a wrong letter stands for it; a missing one skips it.
            wrong = live & (lengths[asked[row]] > read) & (letter != codes[asked[row], read])
            skips = open_[lengths[asked[open_]] > read]
            asked1, low1, high1 = (np.concatenate(c) for c in zip((asked1, low1, high1), [m[live] for m in more]))
            ended = lengths[asked1] == read
            first, last = self.narrow(np.zeros_like(low1[ended]), low1[ended]), self.narrow(np.zeros_like(low1[ended]), high1[ended])
            whole = last > first  # words differ, so at most one of them is the whole word
            found.append(asked1[ended][whole] * len(self.word) + self.word[first[whole]])
            going = ~ended
            letter = codes[asked1[going], read]
            asked1, low1, high1 = asked1[going], self.narrow(letter, low1[going]), self.narrow(letter, high1[going])
            asked1, low1, high1 = (np.concatenate(c) for c in zip((asked1, low1, high1), [m[wrong] for m in more],
                                                                 (asked[skips], low[skips], high[skips])))
            # In a word like "aaaa" many errors lead to the same place; one of them is enough.
            live, past = high1 > low1, self.size + 1
            places = np.unique((asked1[live] * past + low1[live]) * past + high1[live])
            asked1, low1, high1 = places // past // past, places // past % past, places % past
            going = lengths[asked] > read
            letter = codes[asked[going], read]
            asked, low, high = asked[going], self.narrow(letter, low[going]), self.narrow(letter, high[going])
            live = high > low
            asked, low, high = asked[live], low[live], high[live]
        return np.divmod(np.unique(np.concatenate(found)), len(self.word))


def neighbours(vocabulary: DataFrame) -> DataFrame:
    """For each ``word``: ``n_near``, the number of words one edit away, and ``best``, the most frequent of them with its ``n``."""
    # Each word is searched from its end, and turned round from its start.
    ends = vocabulary.select(F.explode(F.array(
        F.struct(F.lit(False).alias("turned"), F.col("word").alias("letters")),
        F.struct(F.lit(True).alias("turned"), F.reverse("word").alias("letters")))).alias("side"), "n").select("side.*", "n")
    ends = ends.withColumn("ending", F.right("letters", F.lit(2)))
    sizes = ends.groupBy("turned", "ending").agg(F.ceil(F.count("*") / F.lit(INDEX_WORDS)).alias("parts"))
    ends = ends.join(broadcast_if_small(sizes), ["turned", "ending"])
    blocks = max(1, -(-vocabulary.count() // INDEX_WORDS))

    def block(part) -> F.Column:
        # Both directions have blocks of their own: twice a number, and one more if turned.
        return F.pmod(F.xxhash64("ending", part), F.lit(blocks)) * 2 + F.col("turned").cast("long")

    held = ends.select("letters", "n", F.lit(False).alias("asks"), block(F.pmod(F.xxhash64("letters"), "parts")).alias("block"))
    # An ending in several parts asks each of them, once for each block they lie in.
    asking = ends.select("letters", "n", "turned", "ending", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    asking = asking.select("letters", "n", F.lit(True).alias("asks"), block(F.col("part")).alias("block")).distinct()

    def build(words: pa.Table) -> tuple[SuffixIndex, list[str], np.ndarray]:
        letters = words.column("letters").to_pylist()
        return SuffixIndex(letters), letters, words.column("n").to_numpy()

    def search(block: tuple[SuffixIndex, list[str], np.ndarray], part: pa.RecordBatch) -> pa.RecordBatch:
        (index, held, counts), asked, turned = block, part.column("letters").to_pylist(), part.column("block")[0].as_py() % 2
        near, best = np.zeros(len(asked), dtype=np.int64), [None] * len(asked)
        by_length, start = sorted(range(len(asked)), key=lambda i: -len(asked[i])), 0
        while start < len(asked):
            chosen = by_length[start:start + max(1, TOGETHER // len(asked[by_length[start]]))]
            start += len(chosen)
            words = [asked[i] for i in chosen]
            # The halves of a word: the first has the smaller part of an odd number of letters.
            exact = np.array([len(w) // 2 if turned else len(w) - len(w) // 2 for w in words])
            for i, j in zip(*(c.tolist() for c in index.one_edit_away(words, exact))):
                # Pairs that also share the first half are found from the start.
                if not turned and held[j].startswith(words[i][:len(words[i]) // 2]):
                    continue
                near[chosen[i]] += 1
                other = (-int(counts[j]), held[j][::-1] if turned else held[j])
                if best[chosen[i]] is None or other < best[chosen[i]]:
                    best[chosen[i]] = other
        return pa.RecordBatch.from_arrays(
            [pa.array([w[::-1] for w in asked] if turned else asked, pa.string()), part.column("n"), pa.array(near),
             pa.array([-b[0] if b else None for b in best], pa.int64()), pa.array([b[1] if b else None for b in best], pa.string())],
            names=["word", "n", "n_near", "best_n", "best"])

    found = search_blocks(held.unionByName(asking), build, search, 2 * blocks, "word string, n long, n_near long, best_n long, best string")
    best = F.min(F.when(F.col("best").isNotNull(), F.struct((-F.col("best_n")).alias("less"), "best")))
    return found.groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n", "n_near", F.struct(F.col("best.best").alias("word"), (-F.col("best.less")).alias("n")).alias("best"))


def with_roots(forms: DataFrame) -> DataFrame:
    """Add ``root``: the last word reached from each word by following ``form``.

    A form is more frequent than its word, so there are no circles, and each round doubles
    the steps taken. Results of the rounds go to the shared checkpoint folder.
    """
    spark = forms.sparkSession
    folder = f"{checkpoint_dir(spark)}/spelling-{uuid4()}"
    forms.select("word", F.col("form").alias("root")).where("root IS NOT NULL").write.parquet(f"{folder}/0")
    rounds = 0
    while True:
        links = spark.read.parquet(f"{folder}/{rounds}")
        following = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if links.join(following, "root", "left_semi").isEmpty():
            return forms.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))
        rounds += 1
        links.join(following, "root", "left").select("word", F.coalesce("further", "root").alias("root")).write.parquet(f"{folder}/{rounds}")


def spelling_variants(words: DataFrame, word: str = "word") -> DataFrame:
    """Words with their nearest frequent form and the root of their group, from one row for each occurrence.

    Keeps words of at least LEAST_LENGTH code points and LEAST_COUNT occurrences. ``n_near``
    counts the words that differ by one inserted, deleted or replaced code point. ``form`` is the most frequent of these
    (ties: the first in code-point order) if it occurs at least LEAST_RATIO times as often as the word, else null.
    ``root`` follows the forms to the last. Missing words don't count, and other columns are left out.
    """
    spark = words.sparkSession
    folder = f"{checkpoint_dir(spark)}/spelling-{uuid4()}"
    counted = words.groupBy(F.col(word).alias("word")).agg(F.count("*").alias("n"))
    counted.where((F.length("word") >= LEAST_LENGTH) & (F.col("n") >= LEAST_COUNT)).write.parquet(f"{folder}/vocabulary")
    near = neighbours(spark.read.parquet(f"{folder}/vocabulary"))
    enough = F.col("best.n") >= LEAST_RATIO * F.col("n")
    near.select("word", F.when(enough, F.col("best.word")).alias("form"), "n", "n_near",
                F.when(enough, F.col("best.n")).alias("form_n")).write.parquet(f"{folder}/forms")
    return with_roots(spark.read.parquet(f"{folder}/forms")).select("word", "form", "root", "n", "n_near", "form_n")

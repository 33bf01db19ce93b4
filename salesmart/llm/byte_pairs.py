"""Byte-level BPE encoding and decoding of whole documents.

A text is first cut into pieces: contractions, words, numbers and runs of other signs,
each with at most one leading space, and white space. No regular expression is run.
Every code point has a class, every class is a function from the scanner's state before
it to the state after it, and composing such functions is associative. The functions of
a whole batch are therefore composed in blocks side by side, which gives the state after
each code point, and the cuts follow from neighbouring states. The bytes of each piece
are then merged by rank, with the results cached.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.texts import LETTER, NUMBER, WHITE, code_point_kinds, code_points, read_documents, slices, texts_of

# Merged pieces kept by a worker; when full, the cache starts anew.
CACHED_PIECES = 400_000

# Bytes from which a piece is merged with a heap. Shorter ones are merged faster by plain search.
LONG_PIECE = 200

# Classes of code points. S ends a contraction at once ('s 't 'm 'd); R, V and L start a
# longer one ('re 've 'll), which E or L ends. END parts two documents.
SPACE, BLANK, WORD, DIGIT, SIGN, APOSTROPHE, S, R, V, L, E, END = range(12)

# States after a code point. QUOTE is an apostrophe that opens a piece, QUOTE_R to QUOTE_L
# the letter after it, and CLOSED the end of a contraction.
FRESH, IN_SPACE, IN_BLANK, IN_WORD, IN_DIGITS, IN_SIGNS, QUOTE, QUOTE_R, QUOTE_V, QUOTE_L, CLOSED = range(11)


def _next_state(state: int, kind: int) -> int:
    if kind == APOSTROPHE:
        return IN_SIGNS if state in (IN_SPACE, IN_SIGNS, QUOTE) else QUOTE
    if kind in (WORD, S, R, V, L, E):
        if state == QUOTE:
            return {S: CLOSED, R: QUOTE_R, V: QUOTE_V, L: QUOTE_L}.get(kind, IN_WORD)
        closes = {QUOTE_R: E, QUOTE_V: E, QUOTE_L: L}
        return CLOSED if closes.get(state) == kind else IN_WORD
    return {SPACE: IN_SPACE, BLANK: IN_BLANK, DIGIT: IN_DIGITS, SIGN: IN_SIGNS, END: FRESH}[kind]


@cache
def _scanner() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Class of each code point, function of each class, composition table, and results of each function."""
    classes = np.array([SIGN, BLANK, WORD, DIGIT], dtype=np.uint8)[code_point_kinds()]
    assert (WHITE, LETTER, NUMBER) == (1, 2, 3)
    for signs, kind in ((" ", SPACE), ("'", APOSTROPHE), ("stmd", S), ("r", R), ("v", V), ("l", L), ("e", E)):
        for sign in signs:
            classes[ord(sign)] = kind
    functions = [tuple(range(CLOSED + 1))]  # the identity, which pads the last block
    of_class = []
    for kind in range(END + 1):
        function = tuple(_next_state(state, kind) for state in range(CLOSED + 1))
        if function not in functions:
            functions.append(function)
        of_class.append(functions.index(function))
    known = {f: i for i, f in enumerate(functions)}
    for first in functions:  # grows until the composition of any two is known
        for second in functions[:END + 2]:
            both = tuple(second[s] for s in first)
            if both not in known:
                known[both] = len(functions)
                functions.append(both)
    table = np.array([[known[tuple(b[s] for s in a)] for b in functions] for a in functions], dtype=np.uint16)
    return classes, np.array(of_class, dtype=np.uint16), table, np.array(functions, dtype=np.uint8)


def _states(kinds: np.ndarray) -> np.ndarray:
    """The scanner's state after each code point: a scan over the composed functions of blocks."""
    _, of_class, table, results = _scanner()
    count, size = len(kinds), len(table)
    length = max(1, int(count ** 0.5))
    blocks = -(-count // length)
    grid = np.zeros(blocks * length, dtype=np.uint16)
    grid[:count] = of_class[kinds]
    grid = np.ascontiguousarray(grid.reshape(blocks, length).T)
    flat = table.ravel()
    for i in range(1, length):
        grid[i] = flat[grid[i - 1].astype(np.intp) * size + grid[i]]
    state, entered = FRESH, np.zeros(blocks, dtype=np.uint8)
    for block, function in enumerate(grid[-1].tolist()):
        entered[block] = state
        state = results[function, state]
    return results[grid, entered].T.ravel()[:count]


def piece_starts(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Positions where pieces start, given code points and the positions that part documents."""
    classes = _scanner()[0]
    kinds = classes[points]
    kinds[ends] = END
    states = _states(kinds)
    before = np.concatenate(([FRESH], states[:-1]))
    after = np.concatenate((states[1:], [FRESH]))
    group = np.array([0, 0, 1, 2, 3, 3, 1, 1, 1, 1, 1, 4], dtype=np.uint8)[kinds]  # white, letters, digits, signs, end
    group_before = np.concatenate(([4], group[:-1]))
    group_after = np.concatenate((group[1:], [4]))
    changed = group != group_before
    # A white run before other text gives up its last sign, which starts a piece of its own or joins the next one.
    white = changed | (group_after != 0) & (group_after != 4)
    contraction = (before == QUOTE) & ((states == CLOSED) | (states >= QUOTE_R) & (states <= QUOTE_L) & (after == CLOSED))
    other = (changed & ~contraction | (before == CLOSED)) & (before != IN_SPACE)
    return np.flatnonzero(np.where(group == 0, white, other) | (kinds == END))


class PairEncoder:
    """Encodes texts by the ranks of a byte-level BPE vocabulary, and decodes the ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.words = [b""] * (max(ranks.values(), default=-1) + 1)
        for word, rank in ranks.items():
            self.words[rank] = word
        self.lengths = np.array([len(w) for w in self.words], dtype=np.int64)
        self.cache: dict[bytes, bytes] = {}

    def merge(self, piece: bytes) -> bytes:
        """The ids of one piece, packed: the neighbours of lowest rank are joined until none has a rank."""
        ranks = self.ranks
        if piece in ranks:
            return ranks[piece].to_bytes(4, "little")
        if len(piece) >= LONG_PIECE:
            return self.merge_long(piece)
        none = len(self.words)
        parts = [piece[i:i + 1] for i in range(len(piece))]
        pairs = [ranks.get(piece[i:i + 2], none) for i in range(len(piece) - 1)]
        while pairs and (lowest := min(pairs)) != none:
            i = pairs.index(lowest)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
            if i < len(pairs):
                pairs[i] = ranks.get(parts[i] + parts[i + 1], none)
        return np.array([ranks[p] for p in parts], dtype="<u4").tobytes()

    def merge_long(self, piece: bytes) -> bytes:
        """The same for a long piece: a heap gives the next pair, so that time hardly grows faster than the piece."""
        ranks, size = self.ranks, len(piece)
        ends, before = [*range(1, size + 1), 0], [*range(-1, size)]  # of the part that starts at each place; 0 if none does

        def pair(first: int) -> int | None:
            """Rank and place of a part joined with the next one, as one number."""
            second = ends[first]
            rank = ranks.get(piece[first:ends[second]]) if second < size else None
            return None if rank is None else rank * size + first

        heap = [found for i in range(size) if (found := pair(i)) is not None]
        heapify(heap)
        while heap:
            lowest = heappop(heap)
            first = lowest % size
            if not ends[first] or pair(first) != lowest:  # one of the two has changed since
                continue
            second = ends[first]
            ends[first], ends[second] = ends[second], 0
            before[ends[first]] = first
            for changed in (before[first], first):
                if changed >= 0 and (found := pair(changed)) is not None:
                    heappush(heap, found)
        return np.array([ranks[piece[i:end]] for i, end in enumerate(ends) if end], dtype="<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, packed as little-endian unsigned 32-bit integers."""
        if not texts:
            return []
        joined = "\n".join(texts) + "\n"
        points = code_points(joined)
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        starts = piece_starts(points, ends)
        data = joined.encode("utf-8", "surrogatepass")
        offsets = starts
        if len(data) != len(points):
            width = 1 + (points >= 0x80).astype(np.int64) + (points >= 0x800) + (points >= 0x10000)
            offsets = (np.cumsum(width) - width)[starts]
        offsets = offsets.tolist()
        if len(self.cache) > CACHED_PIECES:
            self.cache.clear()
        cache, merged = self.cache, []
        for a, b in zip(offsets, [*offsets[1:], len(data)]):
            piece = data[a:b]
            ids = cache.get(piece)
            if ids is None:
                ids = self.merge(piece)
                if len(piece) <= 64:
                    cache[piece] = ids
            merged.append(ids)
        first, packed = 0, []
        for last in np.searchsorted(starts, ends).tolist():  # the piece at an end is the mark between documents
            packed.append(b"".join(merged[first:last]))
            first = last + 1
        return packed

    def token_ends(self, ids: bytes) -> bytes:
        """Where each token ends in the UTF-8 bytes of its text, packed like the ids."""
        return np.cumsum(self.lengths[np.frombuffer(ids, dtype="<u4")]).astype("<u4").tobytes()

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.words.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def parse_ranks(file: bytes) -> dict[bytes, int]:
    """The ranks in a vocabulary file: one base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines()) if token}


_ENCODERS: dict[str, PairEncoder] = {}


def _encoder(file: bytes) -> PairEncoder:
    """The worker's encoder of a vocabulary, kept between tasks together with its cache."""
    digest = hashlib.sha256(file).hexdigest()
    if digest not in _ENCODERS:
        _ENCODERS[digest] = PairEncoder(parse_ranks(file))
    return _ENCODERS[digest]


def read_vocabulary(path: str) -> bytes:
    """A vocabulary file's content. It is read once where the job starts and sent to the workers: under a few MB."""
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, vocabulary: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of each document: its key, ``token_ids`` and ``token_ends``.

    Both are packed little-endian unsigned 32-bit integers; ``token_ends`` are byte
    offsets in the UTF-8 text, by which tokens and text can be matched. A missing or
    empty text has no tokens. Rows are treated one by one, so repeated rows and missing
    keys come back as they are; other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in slices(batches):
            ids = encoder.encode(texts_of(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary()), pa.array(map(encoder.token_ends, ids), pa.binary())],
                names=[key, "token_ids", "token_ends"])

    rows = docs.select(F.col(key), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"`{key}` {rows.schema[0].dataType.simpleString()}, token_ids binary, token_ends binary")


def decode_tokens(tokens: DataFrame, vocabulary: bytes, key: str = "doc_id") -> DataFrame:
    """The UTF-8 bytes of encoded documents: their key, ``token_ids`` and ``decoded``."""
    shared = tokens.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in slices(batches, "token_ids", 4_000_000):
            texts = pa.array([encoder.decode(i or b"") for i in batch.column(1).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[key, "token_ids", "decoded"])

    rows = tokens.select(F.col(key), "token_ids")
    return rows.mapInArrow(run, f"`{key}` {rows.schema[0].dataType.simpleString()}, token_ids binary, decoded binary")


def default_vocabulary() -> str:
    """The vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_and_decode_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Per document the number of its tokens, and digests of the packed ids and of the decoded bytes."""
    file = read_vocabulary(vocabulary or default_vocabulary())
    tokens = encode_texts(read_documents(spark, folder), file)
    return decode_tokens(tokens, file).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))

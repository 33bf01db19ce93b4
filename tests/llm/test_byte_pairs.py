"""Byte-level BPE: the same ids as the tiktoken library, and an exact way back."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import tiktoken

from salesmart.llm import byte_pairs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SIGNS = ["'", "s", "t", "r", "e", "v", "l", "m", "d", " ", "\n", "\r\n", "\t", "a", "é", "1", "½", "!", "　",
         "中", "😀", "\x1c", "S", "'re"]


@pytest.fixture(scope="module")
def vocabulary() -> bytes:
    return byte_pairs.read_vocabulary(byte_pairs.default_vocabulary())


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_pairs.parse_ranks(vocabulary), special_tokens={})


def packed(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


def test_random_texts_encode_like_the_library(vocabulary, library):
    chosen = random.Random(1)
    texts = ["".join(chosen.choices(SIGNS, k=chosen.randint(0, 14))) for _ in range(20_000)]
    encoder = byte_pairs.PairEncoder(byte_pairs.parse_ranks(vocabulary))
    ids = encoder.encode(texts)
    assert ids == [packed(library.encode_ordinary(t)) for t in texts]
    assert [encoder.decode(i) for i in ids] == [t.encode() for t in texts]


def test_every_code_point_is_cut_like_the_library(vocabulary, library):
    points = [chr(i) for i in range(1, 0x110000) if not 0xD800 <= i < 0xE000]
    texts = ["a" + "a".join(points[i:i + 4096]) + "1" + "1".join(points[i:i + 4096]) for i in range(0, len(points), 4096)]
    encoder = byte_pairs.PairEncoder(byte_pairs.parse_ranks(vocabulary))
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids == packed(library.encode_ordinary(text)), hex(ord(text[1]))


def test_very_long_words(vocabulary, library):
    chosen = random.Random(2)
    encoder = byte_pairs.PairEncoder(byte_pairs.parse_ranks(vocabulary))
    texts = ["".join(chosen.choices(letters, k=size)) for letters in ("ACGT", "a", "-", "etaoinshr", "é中a")
             for size in (byte_pairs.LONG_PIECE - 1, byte_pairs.LONG_PIECE, 333, 20_000)]
    texts.append("".join(chosen.choices("ACGT", k=1_000_000)))
    assert encoder.encode(texts) == [packed(library.encode_ordinary(t)) for t in texts]


def test_documents_of_every_kind(spark, vocabulary, library):
    # Made-up rows: missing and empty texts, a repeated row, a missing key, a very long text.
    texts = {1: None, 2: "", 3: "It's here", None: "no key", 5: "they'll go " * 60_000}
    rows = [(k, t, "x") for k, t in texts.items()] + [(3, "It's here", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    tokens = byte_pairs.encode_texts(docs, vocabulary)
    got = tokens.collect()
    assert len(got) == 6
    for row in got:
        text = texts[row.doc_id] or ""
        assert bytes(row.token_ids) == packed(library.encode_ordinary(text))
        ends = np.frombuffer(bytes(row.token_ends), dtype="<u4")
        assert (ends[-1] if len(ends) else 0) == len(text.encode())
    decoded = {r.doc_id: bytes(r.decoded) for r in byte_pairs.decode_tokens(tokens, vocabulary).collect()}
    assert decoded == {k: (t or "").encode() for k, t in texts.items()}
    assert byte_pairs.encode_texts(docs.limit(0), vocabulary).count() == 0


def test_report_of_a_folder(spark, tmp_path, library):
    spark.createDataFrame([(7, "a b\n"), (8, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in byte_pairs.encode_and_decode_documents(spark, str(tmp_path)).collect()}
    ids = packed(library.encode_ordinary("a b\n"))
    assert got[7].n_tokens == len(ids) // 4 and got[7].ids_sha256 == hashlib.sha256(ids).hexdigest()
    assert got[7].decoded_sha256 == hashlib.sha256(b"a b\n").hexdigest()
    assert got[8].n_tokens == 0 and got[8].ids_sha256 == hashlib.sha256(b"").hexdigest()

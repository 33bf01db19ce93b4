"""The corpus pipeline: what each stage drops, and that clean documents reach the end."""

from __future__ import annotations

import random

import corpus_pipeline
from salesmart.llm.byte_pairs import decode_tokens, default_vocabulary, read_vocabulary
from salesmart.llm.repeated_lines import keep_new_text


def test_documents_through_all_stages(spark, tmp_path):
    chosen = random.Random(2)

    def prose(count: int) -> str:  # made-up words
        return " ".join("".join(chosen.choices("abcdefgh", k=chosen.randint(2, 7))) for _ in range(count))

    clean = {i: prose(80) for i in range(30)}
    item, passage = prose(40), prose(60)
    edited = clean[3].split()
    edited[40] = "changed"
    extra = {40: "12 34", 41: clean[5], 42: " ".join(edited), 43: f"{prose(20)} {item}", 44: f"{passage}\n{prose(9)}", 45: f"new words\n{passage}", 46: None}
    rows = [(i, t, "xx", "s", len(t or "")) for i, t in (clean | extra).items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    texts = {r.doc_id: bytes(r.decoded).decode() for r in decode_tokens(tokens, read_vocabulary(default_vocabulary())).collect()}
    assert texts == clean | {44: extra[44], 45: "new words"}


def test_lengths_follow_the_text(spark):
    passage = "word " * 60
    docs = spark.createDataFrame([(1, passage, 300, "a"), (2, f"x\n{passage}", 302, "b"), (3, passage, 300, "c"), (4, "", 0, "d")],
                                 "doc_id long, text string, n_chars long, deleted_lines string")
    assert sorted(map(tuple, keep_new_text(docs).collect())) == [(1, passage, 300, "a"), (2, "x", 1, "b"), (4, "", 0, "d")]

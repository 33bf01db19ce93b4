"""Language mixtures: accuracy on documents that were held out, and odd rows."""

from __future__ import annotations

from salesmart.llm import languages
from salesmart.llm.texts import read_documents
from tests.conftest import data_dir

COLUMNS = "doc_id long, text string, lang string, score string"

# Made-up training texts in two invented languages.
NORTH = "skolde vintrig hjorn skaldur vindrik thornheim skalde vintur"
SOUTH = "amora luna bella casamia doloro amora lunetta bellissima"


def labelled(spark):
    return spark.createDataFrame([(i, NORTH if i % 2 else SOUTH, "no" if i % 2 else "so", "x") for i in range(40)], COLUMNS)


def test_held_out_documents_get_their_language(spark):
    folder = data_dir("sf0.01")
    found = languages.document_languages(spark, folder)
    docs = read_documents(spark, folder)
    rows = found.where("held_out").join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows) > 100
    assert found.count() == docs.count()


def test_mixtures_and_odd_rows(spark):
    rows = [(1, NORTH, None, None), (2, f"{NORTH} {NORTH} {NORTH}\n{SOUTH} {SOUTH}", None, None), (3, None, None, None), (4, "", None, None),
            (5, "12 !? 3", None, None), (None, SOUTH, None, None), (1, NORTH, None, None), (6, f"{SOUTH} " * 20_000, None, None)]
    docs = spark.createDataFrame(rows, COLUMNS)
    got = languages.label_languages(docs, labelled(spark)).collect()
    assert sorted((r.doc_id or 0, r.lang_pred) for r in got) == [
        (0, "so"), (1, "no"), (1, "no"), (2, "no"), (3, "und"), (4, "und"), (5, "und"), (6, "so")]
    mixed = next(r for r in got if r.doc_id == 2)
    assert set(mixed.languages) == {"no", "so"} and abs(mixed.score - 0.6) < 0.05
    assert all((r.score == 0) == (r.lang_pred == "und") and 0 <= r.score <= 1 for r in got)
    nothing = languages.label_languages(docs, labelled(spark).limit(0))
    assert {(r.lang_pred, r.score) for r in nothing.collect()} == {("und", 0.0)}


def test_a_document_can_have_many_languages(spark):
    # Seven invented languages, each with letters of its own.
    texts = {f"l{i}": " ".join(f"{a}{b}{a}{b}{b}" for a in letters for b in letters if a != b)
             for i, letters in enumerate(("abcd", "efgh", "ijkl", "mnop", "qrst", "uvwx", "αβγδ"))}
    labelled = spark.createDataFrame([(i, text, lang, "x") for i, (lang, text) in enumerate(texts.items())] * 5, COLUMNS)
    docs = spark.createDataFrame([(1, "\n".join([*texts.values()] * 4), None, None)], COLUMNS)
    (found,) = languages.label_languages(docs, labelled).collect()
    assert set(found.languages) == set(texts) and all(abs(share - 1 / 7) < 0.02 for share in found.languages.values())


def test_filter_keeps_documents_of_a_known_language(spark):
    rows = [(100, SOUTH, None, None), (101, "4 5 6", "so", None), (102, None, "no", None), (None, NORTH, "no", None)]
    docs = labelled(spark).union(spark.createDataFrame(rows, COLUMNS))
    kept = languages.keep_known_languages(docs)
    assert kept.schema == docs.schema
    got = {r.doc_id: r.lang for r in kept.collect()}
    assert len(got) == 42 and got[100] == "so" and got[None] == "no"
    assert languages.keep_known_languages(docs.limit(0)).count() == 0

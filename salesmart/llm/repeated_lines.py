"""Passages of whole lines that documents repeat, deleted everywhere but where they stand first.

A passage is a run of consecutive lines with at least PASSAGE_WORDS words. Each document
is covered by windows of that many words, one forward and one backward from every line.
The smallest line hash of a window is its fingerprint. Two documents that share a passage
share all windows inside it, and so their fingerprints too. Windows whose fingerprint
stands in one place only are dropped. The others are joined by the digest of all their
lines. Where windows overlap, matches grow both ways to the whole common run, and every
line of it goes but for the first occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.texts import read_documents
from salesmart.settings import checkpoint_dir

# Words from which on a run of lines counts as a passage. A line's words are its spaces and one more.
PASSAGE_WORDS = 50


def _document_key() -> Column:
    return F.xxhash64("doc_id", "text")


def passage_windows(docs: DataFrame, words: int = PASSAGE_WORDS) -> DataFrame:
    """Windows of each document: places of its first and last line, fingerprint and digest.

    Blank lines are skipped, and so are white space around a line and carriage returns.
    """
    lines = (docs.select("doc_id", _document_key().alias("document"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
             .withColumn("line", F.expr("trim(' \\t\\r' FROM line)")).where("line != ''")
             .select("doc_id", "document", "place", F.xxhash64("line").alias("hash"),
                     (F.length("line") - F.length(F.replace("line", F.lit(" "))) + 1).cast("long").alias("words")))
    # Repeated rows are one document here.
    lines = lines.repartition("document").groupBy("document", "place").agg(*(F.first(c).alias(c) for c in ("doc_id", "hash", "words")))
    placed = (lines.withColumn("end", F.sum("words").over(Window.partitionBy("document").orderBy("place")))
              .withColumn("begin", F.col("end") - F.col("words")))
    within = Window.partitionBy("document")
    frames = (within.orderBy("begin").rangeBetween(0, words - 1), within.orderBy("end").rangeBetween(1 - words, 0))
    both = placed.select("doc_id", "document", *(
        F.struct(F.min("place").over(frame).alias("first"), F.max("place").over(frame).alias("last"),
                 F.min("hash").over(frame).alias("fingerprint"), F.xxhash64(F.collect_list("hash").over(frame)).alias("digest"),
                 F.sum("words").over(frame).alias("words")).alias(name) for name, frame in zip(("forward", "backward"), frames)))
    return (both.select("doc_id", "document", F.explode(F.array("forward", "backward")).alias("window"))
            .select("doc_id", "document", "window.*").where(F.col("words") >= words).drop("words"))


def repeated_places(docs: DataFrame, words: int = PASSAGE_WORDS) -> DataFrame:
    """For each document that repeats a passage, ``1`` for a line to delete and ``0`` for others up to the last of them."""
    checkpoint_dir(docs.sparkSession)
    windows = passage_windows(docs, words)
    repeated = windows.groupBy("fingerprint").agg(F.count("*").alias("seen")).where("seen > 1").select("fingerprint")
    # A missing id stands last. Documents of one id do not delete from each other, only from themselves.
    candidates = (windows.join(repeated, "fingerprint").drop("fingerprint")
                  .withColumn("doc_id", F.coalesce("doc_id", F.lit((1 << 63) - 1))).checkpoint())
    first = (candidates.groupBy("digest", "doc_id").agg(F.min("first").alias("first"))
             .groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.min_by("first", "doc_id").alias("first_place")))
    later = candidates.join(first, "digest").where("doc_id > first_id or first > first_place")
    places = (later.select("document", "first", "last").distinct().select("document", F.explode(F.sequence("first", "last")).alias("place"))
              .groupBy("document").agg(F.sort_array(F.collect_set("place")).alias("places")))
    return places.select("document", F.expr(
        "split(array_join(transform(places, (p, i) -> repeat('0', p - if(i = 0, 0, places[i - 1] + 1)) || '1'), ''), '')").alias("gone"))


def delete_repeated_passages(docs: DataFrame, words: int = PASSAGE_WORDS) -> DataFrame:
    """The documents without passages that stand earlier in the same or another document.

    Documents are ordered by ``doc_id``, a missing id last, and lines by their place.
    ``deleted_lines`` is added and counts what went; a column of that name is replaced,
    and all others stay. A text can become empty, and a missing one stays missing. Rows that
    share an id keep what they have in common, so a repeated row comes back as it was.
    """
    gone = repeated_places(docs, words).select(F.col("document").alias("__document"), F.col("gone").alias("__gone"))
    joined = docs.withColumn("__document", _document_key()).join(gone, "__document", "left")
    left = F.filter(F.split("text", "\n"), lambda line, i: F.coalesce(F.get("__gone", i), F.lit("0")) == "0")
    return (joined.withColumn("deleted_lines", F.coalesce(F.size(F.filter("__gone", lambda x: x == "1")), F.lit(0)))
            .withColumn("text", F.when(F.col("__gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")))
            .drop("__gone", "__document"))


def keep_new_text(docs: DataFrame, words: int = PASSAGE_WORDS) -> DataFrame:
    """The documents with only what no earlier document says; those that say nothing new go.

    ``n_chars``, if there, follows the text. Texts that were blank or missing before stay.
    """
    left = delete_repeated_passages(docs.withColumnRenamed("deleted_lines", "__own"), words)
    left = left.where("deleted_lines = 0 or text rlike '\\\\S'")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("deleted_lines") > 0, F.length("text")).otherwise(F.col("n_chars")))
    return left.drop("deleted_lines").withColumnRenamed("__own", "deleted_lines").select(docs.columns)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without repeated passages, and the number of lines deleted from it."""
    return delete_repeated_passages(read_documents(spark, folder)).select("doc_id", "text", "deleted_lines")

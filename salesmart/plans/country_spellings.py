"""Suggests the country that a rare spelling in the location feed stands for.

Only listed aliases are mapped to a standard name, so a mistyped country becomes one of
its own in every report. Here such spellings are matched with far more frequent ones a
few edits away. No two spellings are compared unless both give the same text after some
of their characters are deleted, as any two within that many edits do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.codes import NOT_AVAILABLE, standard_country
from salesmart.functions.text import match_key

# Most edits between a spelling and its suggestion, by the spelling's least length; shorter ones are codes, which all lie close together.
EDITS = {8: 2, 4: 1}

# A suggestion is at least this many times as frequent as the spelling.
TIMES = 20

# Width of the feed's country column. Longer texts are no names of countries.
WIDTH = 50


def edits_allowed(length: Column) -> Column:
    return F.coalesce(*(F.when(length >= least, edits) for least, edits in EDITS.items()), F.lit(0))


def without_characters(text: Column, most: int) -> Column:
    """The text, and all texts that are left when up to ``most`` of its characters are deleted."""
    def shorter(t: Column) -> Column:
        places = F.when(F.length(t) > 0, F.sequence(F.lit(1), F.length(t))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(t.substr(F.lit(1), i - 1), t.substr(i + 1, F.length(t))))

    found = newest = F.array(text)
    for _ in range(most):
        newest = F.array_distinct(F.flatten(F.transform(newest, shorter)))
        found = F.concat(found, newest)
    return F.array_distinct(found)


def suggest_countries(locations: DataFrame) -> DataFrame:
    """Spellings in ``cntry`` that look like a far more frequent country, with that country.

    Case, outer spaces and known aliases make no difference, and ``spelling`` is the most
    frequent form. The suggestion with the fewest edits is taken, then the most frequent,
    then the first by name. Blank and missing values, texts wider than the column and
    spellings without a suggestion give no row.
    """
    counted = locations.groupBy("cntry").agg(F.count("*").alias("rows")).select(standard_country("cntry").alias("spelling"), "rows")
    forms = (counted.where((F.col("spelling") != NOT_AVAILABLE) & (F.length("spelling") <= WIDTH))
             .groupBy("spelling").agg(F.sum("rows").alias("rows")).withColumn("name", match_key("spelling")))
    names = forms.groupBy("name").agg(F.sum("rows").alias("rows"), F.min(F.struct(-F.col("rows"), "spelling")).alias("top")).select(
        "name", "rows", F.col("top.spelling").alias("spelling"), edits_allowed(F.length("name")).alias("allowed"))
    texts = F.explode(without_characters(F.col("name"), max(EDITS.values()))).alias("part")
    rare = names.where("allowed > 0").select("name", "spelling", "rows", "allowed", texts)
    frequent = names.where(F.col("rows") >= TIMES).select(
        F.col("name").alias("country_name"), F.col("spelling").alias("country"), F.col("rows").alias("country_rows"), texts)
    edits = F.levenshtein("name", "country_name")
    near = rare.join(frequent, "part").where((F.col("country_rows") >= TIMES * F.col("rows")) & (edits <= F.col("allowed")))
    best = F.min(F.struct(edits.alias("edits"), (-F.col("country_rows")).alias("order"), "country_name", "country", "country_rows"))
    return near.groupBy("name", "spelling", "rows").agg(best.alias("best")).select(
        "spelling", "rows", "best.country", "best.country_rows", "best.edits")

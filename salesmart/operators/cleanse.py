"""Table-level cleansing operators.

Each operator takes a DataFrame and the columns to change and returns the
DataFrame with those columns replaced in place (other columns untouched, order
kept). All are single projections of built-in expressions, so a chain of them
stays inside one whole-stage-generated stage, without a shuffle.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.codes import NOT_AVAILABLE, lookup_code, prefer_known, standard_country
from salesmart.functions.dates import clock, int_to_date
from salesmart.functions.measures import repaired_amount, repaired_price
from salesmart.functions.text import strip_spaces, text_length


def replace_columns(df: DataFrame, new: Mapping[str, Column]) -> DataFrame:
    """Replace (or append) columns in one projection, keeping column order."""
    kept = [new[c].alias(c) if c in new else F.col(c) for c in df.columns]
    added = [e.alias(c) for c, e in new.items() if c not in df.columns]
    return df.select(*kept, *added)


def require_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of the key columns is NULL."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.filter(cond) if cond is not None else df


def trim_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove leading and trailing U+0020 spaces (tabs and non-breaking spaces stay)."""
    return replace_columns(df, {c: strip_spaces(c) for c in cols})


def decode(df: DataFrame, col: str, mapping: Mapping[str, str], default: str = NOT_AVAILABLE) -> DataFrame:
    """Map trimmed, upper-cased codes to labels; anything else, NULL included, to ``default``."""
    return replace_columns(df, {col: lookup_code(col, dict(mapping), default)})


def canonicalize(df: DataFrame, col: str, aliases: Mapping[str, str] | None = None,
                 blank: str = NOT_AVAILABLE) -> DataFrame:
    """Map known aliases to one name, blank or NULL to ``blank``, other values trimmed."""
    return replace_columns(df, {col: standard_country(col, dict(aliases), blank) if aliases
                                else standard_country(col, blank=blank)})


def split_key(df: DataFrame, col: str, prefix_col: str, prefix_len: int = 5, rest_from: int = 7) -> DataFrame:
    """Split a key: its first characters (``-`` made ``_``) become ``prefix_col``; the
    key keeps the characters from ``rest_from`` on (empty when shorter)."""
    prefix = F.replace(F.substring(col, 1, prefix_len), F.lit("-"), F.lit("_"))
    rest = F.expr(f"substring({col}, {rest_from})")
    return replace_columns(df, {prefix_col: prefix, col: rest})


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULLs of the given columns by constants."""
    return replace_columns(df, {c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def parse_int_dates(df: DataFrame, cols: Sequence[str], strict: bool = True) -> DataFrame:
    """Integer ``yyyyMMdd`` columns to dates; unusable values NULL, impossible ones fail when strict."""
    return replace_columns(df, {c: int_to_date(c, strict) for c in cols})


def reconcile(df: DataFrame, amount: str, quantity: str, price: str) -> DataFrame:
    """Repair amount and price together, both from the raw values of the row."""
    return replace_columns(df, {amount: repaired_amount(amount, quantity, price),
                                price: repaired_price(amount, quantity, price)})


def strip_prefix(df: DataFrame, col: str, when_length: int = 13, drop: int = 3) -> DataFrame:
    """Drop ``drop`` leading characters from values of exactly ``when_length`` characters
    (trailing spaces ignored), whatever those characters are."""
    stripped = F.expr(f"substring({col}, {drop + 1})")
    return replace_columns(df, {col: F.when(text_length(col) == when_length, stripped).otherwise(F.col(col))})


def remove_chars(df: DataFrame, col: str, chars: str) -> DataFrame:
    """Remove every occurrence of the given characters."""
    return replace_columns(df, {col: F.translate(col, chars, "")})


def null_after(df: DataFrame, col: str, as_of: _dt.datetime) -> DataFrame:
    """NULL out dates later than the run clock (the date taken at midnight)."""
    limit = clock(as_of)
    value = F.when(F.col(col).cast("timestamp_ntz") > limit, F.lit(None).cast(df.schema[col].dataType))
    return replace_columns(df, {col: value.otherwise(F.col(col))})


def to_dates(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop the time of day."""
    return replace_columns(df, {c: F.col(c).cast("date") for c in cols})


def prefer(df: DataFrame, out: str, primary: str, fallback: str, missing: str = NOT_AVAILABLE) -> DataFrame:
    """``out`` = primary unless it is missing, else fallback, else ``missing``."""
    return replace_columns(df, {out: prefer_known(primary, fallback, missing)})


def stamp(df: DataFrame, as_of: _dt.datetime, col: str = "dwh_create_date") -> DataFrame:
    """Append the run's load timestamp."""
    return df.withColumn(col, clock(as_of))

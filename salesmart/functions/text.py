"""Text expressions shared by the cleansing rules and the joins.

The source systems compare text ignoring case and trailing spaces, and their
trim removes only the plain space U+0020. Spark's ``trim``/``rtrim`` remove only
U+0020 as well, so tabs and non-breaking spaces survive, as they do upstream.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces (other blanks stay)."""
    return F.trim(col(c))


def match_key(c: str | Column) -> Column:
    """Join/grouping key that ignores case and trailing spaces; NULL stays NULL."""
    return F.upper(F.rtrim(col(c)))


def text_length(c: str | Column) -> Column:
    """Length in characters ignoring trailing U+0020 spaces."""
    return F.length(F.rtrim(col(c)))


def is_blank(c: str | Column) -> Column:
    """True for text that is empty or only U+0020 spaces (NULL gives NULL)."""
    return F.trim(col(c)) == F.lit("")


def is_padded(c: str | Column) -> Column:
    """True for text with a leading or trailing U+0020 space."""
    return col(c).startswith(" ") | col(c).endswith(" ")

"""Code lists of the source systems and the expressions that decode them.

A raw code is trimmed of spaces and upper-cased before lookup; anything not in
the list, NULL included, becomes the default label ``n/a``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.text import col, strip_spaces

NOT_AVAILABLE = "n/a"

# CRM marital status codes and their labels.
MARITAL_STATUS = {"S": "Single", "M": "Married"}

# CRM gender codes and their labels (the full words are not codes).
CRM_GENDER = {"F": "Female", "M": "Male"}

# CRM product line codes and their labels.
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}

# ERP gender codes and their labels (letters and full words, any case).
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}

# Country spellings of the ERP location feed that map to one standard name;
# other spellings pass through trimmed, with their case kept.
COUNTRY_ALIASES = {
    "US": "United States",
    "USA": "United States",
    "UNITED STATES": "United States",
    "DE": "Germany",
    "GERMANY": "Germany",
}

# Code lists reported by the decoding report: name, raw table, raw column, codes.
CODE_LISTS = (
    ("marital", "crm_cust_info", "cst_marital_status", MARITAL_STATUS),
    ("crm_gender", "crm_cust_info", "cst_gndr", CRM_GENDER),
    ("product_line", "crm_prd_info", "prd_line", PRODUCT_LINE),
    ("erp_gender", "erp_cust_az12", "gen", ERP_GENDER),
)


def lookup_code(c: str | Column, mapping: dict[str, str], default: str = NOT_AVAILABLE) -> Column:
    """Label of a code after trimming spaces and upper-casing; ``default`` otherwise."""
    key = F.upper(strip_spaces(c))
    expr = None
    for code, label in mapping.items():
        expr = F.when(key == F.lit(code), F.lit(label)) if expr is None else expr.when(key == F.lit(code), F.lit(label))
    return expr.otherwise(F.lit(default))


def standard_country(c: str | Column, aliases: dict[str, str] = COUNTRY_ALIASES,
                     blank: str = NOT_AVAILABLE) -> Column:
    """Map known aliases to one name, blank or NULL to ``blank``, else the trimmed text."""
    trimmed = strip_spaces(c)
    key = F.upper(trimmed)
    expr = None
    for alias, name in aliases.items():
        cond = key == F.lit(alias)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.when(col(c).isNull() | (trimmed == F.lit("")), F.lit(blank)).otherwise(trimmed)


def prefer_known(primary: str | Column, fallback: str | Column, missing: str = NOT_AVAILABLE) -> Column:
    """The primary value unless it is missing, else the fallback, else ``missing``."""
    return F.coalesce(F.nullif(col(primary), F.lit(missing)), col(fallback), F.lit(missing))

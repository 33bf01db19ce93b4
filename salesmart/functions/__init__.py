"""Column expressions: text keys, code lists, dates and measure repair."""

from salesmart.functions.codes import (
    COUNTRY_ALIASES,
    CRM_GENDER,
    ERP_GENDER,
    MARITAL_STATUS,
    NOT_AVAILABLE,
    PRODUCT_LINE,
    lookup_code,
    prefer_known,
    standard_country,
)
from salesmart.functions.dates import int_to_date, month_start, usable_int_date
from salesmart.functions.measures import repaired_amount, repaired_price
from salesmart.functions.text import is_blank, match_key, strip_spaces, text_length

__all__ = [
    "COUNTRY_ALIASES", "CRM_GENDER", "ERP_GENDER", "MARITAL_STATUS", "NOT_AVAILABLE",
    "PRODUCT_LINE", "lookup_code", "prefer_known", "standard_country", "int_to_date",
    "month_start", "usable_int_date", "repaired_amount", "repaired_price", "is_blank",
    "match_key", "strip_spaces", "text_length",
]

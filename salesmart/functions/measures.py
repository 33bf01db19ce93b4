"""Repair of the sales measures.

Amount and unit price are repaired together from the raw values of one line:
both expressions read the raw amount, quantity and price, so they must be
evaluated in one projection (a repaired amount must not feed the price rule).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.text import col


def expected_amount(quantity: str | Column, price: str | Column) -> Column:
    """quantity times the absolute price (integer; overflow fails under ANSI)."""
    return col(quantity) * F.abs(col(price))


def repaired_amount(amount: str | Column, quantity: str | Column, price: str | Column) -> Column:
    """The expected amount when the raw amount is missing, not positive or inconsistent.

    A comparison with NULL counts as false, so an unknown quantity keeps the amount.
    """
    s = col(amount)
    e = expected_amount(quantity, price)
    return F.when(s.isNull() | (s <= 0) | (s != e), e).otherwise(s)


def repaired_price(amount: str | Column, quantity: str | Column, price: str | Column) -> Column:
    """Absolute price; a zero or missing price is derived as amount div quantity.

    Division truncates toward zero and gives NULL for a NULL operand or zero quantity.
    """
    s, q, p = col(amount), col(quantity), col(price)
    derived = F.call_function("div", s, F.nullif(q, F.lit(0))).cast("int")
    return (F.when(p < 0, -p)
            .when(p.isNull() | (p == 0), derived)
            .otherwise(p))

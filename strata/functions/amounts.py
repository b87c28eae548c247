"""Repair rules for order-line amounts and prices.

Both rules read the raw values only; neither sees the other's result, which
is why they are built as two expressions over the same input columns rather
than chained ``withColumn`` calls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import col_of


def expected_amount(qty: str | Column, price: str | Column) -> Column:
    """quantity * |price|; NULL when either is NULL."""
    return col_of(qty) * F.abs(col_of(price))


def repaired_amount(amount: str | Column, qty: str | Column, price: str | Column) -> Column:
    """Use quantity * |price| when the amount is NULL, not positive, or differs from it."""
    s, q, p = col_of(amount), col_of(qty), col_of(price)
    expected = expected_amount(q, p)
    wrong = s.isNull() | (s <= 0) | (q.isNotNull() & p.isNotNull() & (s != expected))
    return F.when(wrong, expected).otherwise(s)


def repaired_price(amount: str | Column, qty: str | Column, price: str | Column) -> Column:
    """A NULL price becomes amount / quantity truncated toward zero (NULL when
    the quantity is 0); a price at or below zero becomes its absolute value."""
    s, q, p = col_of(amount), col_of(qty), col_of(price)
    return F.when(p.isNull(), _div_toward_zero(s, q)).when(p <= 0, F.abs(p)).otherwise(p)


def _div_toward_zero(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero, NULL when dividing by zero.

    For 32-bit operands the double quotient is close enough that the cast,
    which truncates, gives the exact integer result."""
    return F.try_divide(a.cast("long"), b.cast("long")).cast("long").cast("int")

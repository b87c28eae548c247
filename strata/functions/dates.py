"""Date expressions: raw ``yyyyMMdd`` integers, month arithmetic and ages."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import col_of

#: Format of the raw integer sales dates.
INT_DATE_FORMAT = "yyyyMMdd"


def int_date_text(c: str | Column) -> Column:
    """Decimal text of an integer date, minus sign included."""
    return col_of(c).cast("string")


def int_date_is_blank(c: str | Column) -> Column:
    """NULL, zero, or decimal text that is not eight characters: these become NULL."""
    c = col_of(c)
    return c.isNull() | (c == 0) | (F.length(int_date_text(c)) != 8)


def parse_int_date(c: str | Column, on_invalid: str = "error", name: str | None = None) -> Column:
    """Integer ``yyyyMMdd`` to DATE.

    NULL, 0 and values whose text is not eight characters give NULL.  An
    eight-character value that is no calendar date fails the query with
    ``on_invalid="error"`` and gives NULL with ``on_invalid="null"``.
    """
    c = col_of(c)
    parsed = F.try_to_date(int_date_text(c), INT_DATE_FORMAT)
    if on_invalid == "error":
        label = name or "date"
        parsed = F.coalesce(
            parsed,
            F.raise_error(F.concat(F.lit(f"{label}: not a calendar date yyyyMMdd: "), int_date_text(c))).cast("date"),
        )
    elif on_invalid != "null":
        raise ValueError(f"on_invalid must be 'error' or 'null', not {on_invalid!r}")
    return F.when(int_date_is_blank(c), F.lit(None).cast("date")).otherwise(parsed)


def int_date_problem(c: str | Column) -> Column:
    """Why a raw integer date does not convert: 'null', 'zero', 'length',
    'not_a_date', or NULL when it converts."""
    c = col_of(c)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(c == 0, F.lit("zero"))
        .when(F.length(int_date_text(c)) != 8, F.lit("length"))
        .when(F.try_to_date(int_date_text(c), INT_DATE_FORMAT).isNull(), F.lit("not_a_date"))
    )


def month_start(c: str | Column) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(col_of(c), "month")


def month_index(c: str | Column) -> Column:
    """year * 12 + month, so differences count calendar months."""
    c = col_of(c)
    return F.year(c) * 12 + F.month(c)


def whole_years(birth: str | Column, ref: _dt.date) -> Column:
    """Completed years from ``birth`` to ``ref``; NULL without a birth date."""
    b = col_of(birth)
    before_birthday = (F.month(b) > ref.month) | ((F.month(b) == ref.month) & (F.dayofmonth(b) > ref.day))
    return (F.lit(ref.year) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def ntz_literal(value: _dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal of a wall-clock time, independent of time zones."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")

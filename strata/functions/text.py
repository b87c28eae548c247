"""String expressions that follow the source system's comparison rules.

The source compares strings ignoring case and trailing spaces.  Joins and
groupings on such keys therefore compare ``upper(rtrim(x))`` while the
original value is what gets output.  All trimming here removes the space
character U+0020 only; tabs and other blanks stay.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_key(c: str | Column) -> Column:
    """Comparison form of a string key: upper-cased, trailing spaces removed."""
    return F.upper(F.rtrim(col_of(c)))


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing spaces."""
    return F.trim(col_of(c))


def has_leading_space(c: str | Column) -> Column:
    return col_of(c).startswith(" ")


def has_trailing_space(c: str | Column) -> Column:
    return col_of(c).endswith(" ")


def is_padded(c: str | Column, sides: str = "both") -> Column:
    """True when the value starts or ends with a space; NULL is never padded.

    ``sides="leading"`` only looks at the start, which is what a comparison
    that ignores trailing spaces sees.
    """
    c = col_of(c)
    if sides == "leading":
        flag = has_leading_space(c)
    elif sides == "trailing":
        flag = has_trailing_space(c)
    elif sides == "both":
        flag = has_leading_space(c) | has_trailing_space(c)
    else:
        raise ValueError(f"sides must be 'both', 'leading' or 'trailing', not {sides!r}")
    return F.coalesce(flag, F.lit(False))


def is_blank(c: str | Column) -> Column:
    """Non-NULL value that is empty or holds only spaces."""
    c = col_of(c)
    return c.isNotNull() & (F.trim(c) == F.lit(""))


def strip_prefix(c: str | Column, prefix: str) -> Column:
    """Remove one leading ``prefix``, compared ignoring case."""
    c = col_of(c)
    n = len(prefix)
    return F.when(F.upper(F.substring(c, 1, n)) == F.lit(prefix.upper()), F.substring(c, n + 1, 1 << 30)).otherwise(c)


def remove_chars(c: str | Column, chars: str) -> Column:
    """Remove every occurrence of each character in ``chars``."""
    return F.translate(col_of(c), chars, "")

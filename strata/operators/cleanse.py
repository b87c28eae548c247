"""Generic cleansing operators: ``DataFrame -> DataFrame`` over named columns.

They know no table; the silver jobs compose them.  Everything is built from
built-in expressions, so whole-stage codegen covers each operator and no row
enters a Python worker.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.dates import ntz_literal
from strata.functions import amounts, codes, dates, text
from strata.operators.sequence import neighbours
from strata.schemas import LOAD_TIMESTAMP


def _asc(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).asc_nulls_first()


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove rows whose business key has a NULL part."""
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return df.filter(cond)


def latest_per_key(df: DataFrame, keys: Sequence[str], recency: str, tiebreak: Sequence[str] | None = None) -> DataFrame:
    """Keep the newest whole row per key; NULL recency loses.

    Ties go to the row smallest in ``tiebreak`` (default: every other column
    in schema order), ascending with NULLs first, so the choice is
    deterministic.  Catalyst plans ``row_number() = 1`` as a group limit that
    also runs before the shuffle, so a key repeated on many rows is cut to one
    row per input partition before it is exchanged.
    """
    if tiebreak is None:
        tiebreak = [c for c in df.columns if c not in keys and c != recency]
    w = Window.partitionBy(*keys).orderBy(F.col(recency).desc_nulls_last(), *[_asc(c) for c in tiebreak])
    return df.withColumn("__rank", F.row_number().over(w)).filter(F.col("__rank") == 1).drop("__rank")


def trim_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Strip leading and trailing spaces from each column."""
    return df.withColumns({c: text.trim_spaces(c) for c in cols})


def map_code_columns(df: DataFrame, mappings: Mapping[str, Mapping[str, str]], trim: bool = True,
                     default: str = codes.UNKNOWN) -> DataFrame:
    """Replace each column's codes with labels; unknown codes and NULL take ``default``."""
    return df.withColumns({c: codes.map_codes(c, m, default=default, trim=trim) for c, m in mappings.items()})


def split_composite_key(df: DataFrame, col: str, prefix_col: str, rest_col: str,
                        prefix_len: int = 5, rest_from: int = 7) -> DataFrame:
    """Split ``CC-SS-rest`` keys: the first ``prefix_len`` characters with '-'
    replaced by '_' form ``prefix_col``; the text from position ``rest_from``,
    trailing spaces removed, forms ``rest_col`` ('' when the key is shorter)."""
    src = F.col(col)
    return df.withColumns({
        prefix_col: F.replace(F.substring(src, 1, prefix_len), F.lit("-"), F.lit("_")),
        rest_col: F.substring(F.rtrim(src), rest_from, 1 << 30),
    })


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL by a default per column; other values pass through."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def truncate_to_date(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop the time of day."""
    return df.withColumns({c: F.col(c).cast("date") for c in cols})


def derive_validity(df: DataFrame, group: Column, start: str, end: str, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Set ``end`` to the day before the next version's start within ``group``,
    NULL for the group's last version.  Versions are ordered by ``start`` and
    then ``tiebreak``, NULLs first; the incoming ``end`` is ignored.

    The largest group is measured first: groups that fit a task use a
    per-group window, and a group with a huge number of versions switches to
    a join on global positions that spreads it over many tasks
    (``sequence.neighbours``)."""
    out = neighbours(df, group, [start, *tiebreak], [start])
    return (out.withColumn(end, F.date_sub(F.col(f"__next_{start}").cast("date"), 1))
            .drop(f"__next_{start}", f"__prev_{start}"))


def parse_int_dates(df: DataFrame, cols: Iterable[str], on_invalid: str = "error") -> DataFrame:
    """Convert ``yyyyMMdd`` integer columns to DATE (see ``dates.parse_int_date``)."""
    return df.withColumns({c: dates.parse_int_date(c, on_invalid=on_invalid, name=c) for c in cols})


def repair_line_amounts(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Repair amount and price together from the raw values (one projection)."""
    return df.withColumns({
        amount: amounts.repaired_amount(amount, qty, price),
        price: amounts.repaired_price(amount, qty, price),
    })


def strip_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Remove one leading ``prefix`` (any case) so ids match the other system's keys."""
    return df.withColumn(col, text.strip_prefix(col, prefix))


def remove_chars(df: DataFrame, col: str, chars: str) -> DataFrame:
    """Remove every occurrence of the given characters."""
    return df.withColumn(col, text.remove_chars(col, chars))


def null_future_dates(df: DataFrame, col: str, as_of: _dt.datetime) -> DataFrame:
    """A date after the run's date becomes NULL; that date itself and old dates stay."""
    limit = F.lit(as_of.date())
    return df.withColumn(col, F.when(F.col(col) > limit, F.lit(None).cast("date")).otherwise(F.col(col)))


def with_load_timestamp(df: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Stamp every row with the run's load time."""
    return df.withColumn(LOAD_TIMESTAMP, ntz_literal(as_of))


def project(df: DataFrame, columns: Mapping[str, str | Column] | Sequence[str]) -> DataFrame:
    """Select, order and rename: a mapping of output name to source column."""
    if isinstance(columns, Mapping):
        return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(out) for out, src in columns.items()])
    return df.select(*columns)

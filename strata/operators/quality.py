"""Generic data-quality operators.

Each check returns the offending rows (an empty result is a pass), except
``distinct_values`` which lists a column's domain for review, and
``run_checks`` which turns a set of checks into one summary row per check.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import ntz_literal
from strata.functions.text import is_padded
from strata.operators.model import bounded_broadcast, broadcast_row_limit
from strata.session import ensure_checkpoint_dir


def check_unique(df: DataFrame, keys: Sequence[str], flag_null: bool = True,
                 count_name: str = "duplicate_count") -> DataFrame:
    """Key values held by more than one row, with their row count; with
    ``flag_null`` a NULL key is reported as well, even when it occurs once.

    The count is a hash aggregate with map-side combine, so a hot key costs
    one partial row per input partition in the shuffle."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    cond = F.col(count_name) > 1
    if flag_null:
        for k in keys:
            cond = cond | F.col(k).isNull()
    return counted.filter(cond)


def check_padded(df: DataFrame, cols: Sequence[str], sides: str = "both",
                 output: Sequence[str] | None = None) -> DataFrame:
    """Rows where any of ``cols`` starts or ends with a space; NULL never counts.

    ``sides="leading"`` reproduces a comparison with ``trim`` under rules
    that ignore trailing spaces, which only sees leading padding."""
    cond = reduce(lambda a, b: a | b, [is_padded(c, sides) for c in cols])
    return df.filter(cond).select(*(output or df.columns))


def distinct_values(df: DataFrame, col: str, allowed: Sequence[str] | None = None) -> DataFrame:
    """The column's distinct values (exact comparison, NULL is one value);
    with ``allowed``, only values outside it, NULL included."""
    values = df.select(col).distinct()
    if allowed is not None:
        values = values.filter(~F.coalesce(F.col(col).isin(list(allowed)), F.lit(False)))
    return values


def range_violation(col: str, low=None, high=None, flag_null: bool = False) -> Column:
    """True where ``col`` is below ``low`` or above ``high`` (or NULL with ``flag_null``)."""
    c = F.col(col)
    cond = F.lit(False)
    if low is not None:
        cond = cond | F.coalesce(c < F.lit(low), F.lit(False))
    if high is not None:
        cond = cond | F.coalesce(c > F.lit(high), F.lit(False))
    if flag_null:
        cond = cond | c.isNull()
    return cond


def check_range(df: DataFrame, col: str, low=None, high=None, flag_null: bool = False,
                output: Sequence[str] | None = None) -> DataFrame:
    """Rows with ``col`` below ``low`` or above ``high`` (bounds inclusive);
    with ``flag_null`` NULL is a violation too."""
    return df.filter(range_violation(col, low, high, flag_null)).select(*(output or df.columns))


def order_violation(pairs: Sequence[tuple[str, str]]) -> Column:
    """True where an earlier column is after its later one; NULLs pass."""
    return reduce(lambda a, b: a | b, [F.coalesce(F.col(a) > F.col(b), F.lit(False)) for a, b in pairs])


def check_order(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows where an earlier column is after its later one; NULLs pass."""
    return df.filter(order_violation(pairs))


def int_date_violation(col: str, low: int = 19000101, high: int = 20500101) -> Column:
    """True for an implausible raw ``yyyyMMdd`` integer; NULL passes."""
    c = F.col(col)
    bad = (c <= 0) | (F.length(c.cast("string")) != 8) | (c > high) | (c < low)
    return F.coalesce(bad, F.lit(False))


def check_int_dates(df: DataFrame, col: str, low: int = 19000101, high: int = 20500101) -> DataFrame:
    """Implausible raw ``yyyyMMdd`` integers: not positive, text not eight
    characters, or outside ``[low, high]``.  NULL passes; 0 is shown as NULL."""
    return df.filter(int_date_violation(col, low, high)).select(F.nullif(F.col(col), F.lit(0)).alias(col))


def check_line_amounts(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Distinct (amount, quantity, price) triples that are inconsistent
    (amount != quantity * price), NULL or not positive; sorted, NULLs first."""
    s, q, p = F.col(amount), F.col(qty), F.col(price)
    bad = (
        F.coalesce(s.cast("long") != q.cast("long") * p.cast("long"), F.lit(False))
        | s.isNull() | q.isNull() | p.isNull() | (s <= 0) | (q <= 0) | (p <= 0)
    )
    return (df.filter(bad).select(amount, qty, price).distinct()
            .orderBy(s.asc_nulls_first(), q.asc_nulls_first(), p.asc_nulls_first()))


def check_references(fact: DataFrame, links: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Fact rows whose key matches no row of its dimension (NULL never matches),
    for any of ``links`` = (fact key, dimension, dimension key).  Only the
    fact's own columns come back; each fact row at most once.

    Each dimension contributes only its distinct keys, broadcast when their
    count is within the broadcast limit.  Beyond it the fact's distinct keys go to the dimension
    instead, and only those without a row there, normally few, come back to the fact.  Whole
    fact rows are then not shuffled for the check."""
    out = fact
    flags = []
    for i, (fk, dim, dk) in enumerate(links):
        key, flag = f"__k{i}", f"__found{i}"
        keys = dim.select(F.col(dk).alias(key)).filter(F.col(key).isNotNull()).distinct()
        known = keys.count()
        if known > broadcast_row_limit(fact):
            ensure_checkpoint_dir(fact.sparkSession)
            used = fact.select(F.col(fk).alias(key)).filter(F.col(key).isNotNull()).distinct()
            keys, known = used.join(keys, key, "left_anti").checkpoint(), None
            flags.append(F.col(fk).isNull() | F.col(flag).isNotNull())
        else:
            flags.append(F.col(flag).isNull())
        keys = bounded_broadcast(keys.withColumn(flag, F.lit(True)), known_rows=known)
        out = out.join(keys, F.col(fk) == F.col(key), "left").drop(key)
    return out.filter(reduce(lambda a, b: a | b, flags)).select(*fact.columns)


@dataclass
class Check:
    """One named check.

    ``result`` holds the offending rows (or, with ``expected``, the listed
    values of ``column``).  A row-level check may also give its ``source``
    table and the ``predicate`` that flags a row; ``run_checks`` then counts
    all such checks of one table in a single aggregation pass."""

    name: str
    result: DataFrame
    expected: Sequence[str] | None = None
    column: str | None = None
    source: DataFrame | None = None
    predicate: Column | None = None

    def violations(self) -> Column:
        if self.expected is None:
            return F.count(F.lit(1))
        c = F.col(self.column)
        return F.count_if(~F.coalesce(c.isin(list(self.expected)), F.lit(False)))


def run_checks(checks: Sequence[Check], run_at: _dt.datetime | None = None) -> DataFrame:
    """One row per check: check_name, violation_count and passed.

    Row checks count their offending rows; value lists count listed values
    outside the expected set.  Row-level checks that name their source table
    are counted together, one ``count_if`` per check in one pass over each
    table; the other checks aggregate their own result.  All parts run as one
    job whose branches are unioned, in the order the checks were given."""
    parts, grouped = [], {}
    for chk in checks:
        if chk.source is not None and chk.predicate is not None:
            grouped.setdefault(id(chk.source), (chk.source, []))[1].append(chk)
    done = set()
    for chk in checks:
        if chk.source is not None and chk.predicate is not None:
            source, members = grouped[id(chk.source)]
            if id(source) in done:
                continue
            done.add(id(source))
            counts = source.agg(*[F.count_if(F.coalesce(m.predicate, F.lit(False))).cast("long").alias(f"c{i}")
                                  for i, m in enumerate(members)])
            stacked = F.explode(F.array(*[F.struct(F.lit(m.name).alias("check_name"),
                                                   F.col(f"c{i}").alias("violation_count"))
                                          for i, m in enumerate(members)]))
            parts.append(counts.select(stacked.alias("s")).select("s.check_name", "s.violation_count"))
        else:
            parts.append(chk.result.agg(chk.violations().cast("long").alias("violation_count"))
                         .select(F.lit(chk.name).alias("check_name"), "violation_count"))
    out = reduce(DataFrame.unionByName, parts)
    out = out.withColumn("passed", F.col("violation_count") == 0)
    if run_at is not None:
        out = out.withColumn("run_at", ntz_literal(run_at))
    return out

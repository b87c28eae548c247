"""Previous and next rows within a group, without a per-group window.

``lead``/``lag`` over ``Window.partitionBy(group)`` sends each whole group to
one task, so one group holding a large share of the rows becomes one huge
sort.  ``with_neighbours`` gives the same values from global positions
instead: every row gets its position in the total order (group, then
order), computed by the distributed dense-key operator, and the next row of
a row at position p is the row at p + 1 when it belongs to the same group.
That lookup is an equi-join on unique positions, so its partitions are
balanced however the groups are sized.  Identical rows are interchangeable,
so which copy sits first does not change the result as a multiset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.keys import add_surrogate_key
from strata.operators.model import bounded_broadcast

POSITION = "__pos"
GROUP = "__group"

#: Setting capping the rows of the largest group that may be handled by a
#: per-group window; beyond it the position join is used.
WINDOW_GROUP_ROWS_CONF = "strata.window.maxGroupRows"
DEFAULT_WINDOW_GROUP_ROWS = 1_000_000


def neighbours(df: DataFrame, group: Column, order: Sequence[str], columns: Sequence[str],
               rank: str | None = None) -> DataFrame:
    """``with_neighbours`` semantics, choosing the plan by measured group size.

    The largest group is counted first (a partial aggregate).  When it is
    within ``strata.window.maxGroupRows`` a per-group window does the work in
    one shuffle; otherwise the skew-proof position join runs."""
    limit = int(df.sparkSession.conf.get(WINDOW_GROUP_ROWS_CONF, str(DEFAULT_WINDOW_GROUP_ROWS)))
    largest = df.groupBy(group.alias(GROUP)).count().agg(F.max("count")).first()[0] or 0
    if largest > limit:
        return with_neighbours(df, group, order, columns, rank)
    w = Window.partitionBy(group).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    out = df.select("*", *[F.lead(c).over(w).alias(f"__next_{c}") for c in columns],
                    *[F.lag(c).over(w).alias(f"__prev_{c}") for c in columns])
    if rank:
        out = out.withColumn(rank, F.row_number().over(w).cast("int"))
    return out


def with_neighbours(df: DataFrame, group: Column, order: Sequence[str], columns: Sequence[str],
                    rank: str | None = None) -> DataFrame:
    """Add ``__next_<c>`` and ``__prev_<c>`` for each of ``columns``: the value
    on the following and preceding row of the same ``group`` in ``order``
    (ascending, NULLs first; NULL groups form one group), NULL at the group's
    ends.  With ``rank``, also add the row's 1-based position in its group."""
    cols = df.columns
    grouped = df.withColumn(GROUP, group)
    sort = [F.col(GROUP).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in order]
    keyed = add_surrogate_key(grouped, POSITION, sort)
    neighbour = keyed.select(F.col(POSITION).alias("__npos"), F.col(GROUP).alias("__ngroup"),
                             *[F.col(c).alias(f"__nval_{c}") for c in columns])
    nxt = keyed.join(neighbour, F.col("__npos") == F.col(POSITION) + 1, "left")
    nxt = nxt.select(*cols, GROUP, POSITION, *[
        F.when(F.col("__ngroup").eqNullSafe(F.col(GROUP)), F.col(f"__nval_{c}")).alias(f"__next_{c}")
        for c in columns])
    prev = nxt.join(neighbour, F.col("__npos") == F.col(POSITION) - 1, "left")
    out = prev.select(*cols, GROUP, POSITION, *[F.col(f"__next_{c}") for c in columns], *[
        F.when(F.col("__ngroup").eqNullSafe(F.col(GROUP)), F.col(f"__nval_{c}")).alias(f"__prev_{c}")
        for c in columns])
    if rank:
        firsts = keyed.groupBy(F.col(GROUP).alias("__fgroup")).agg(F.min(POSITION).alias("__first"))
        out = out.join(bounded_broadcast(firsts), F.col(GROUP).eqNullSafe(F.col("__fgroup")), "left")
        out = out.withColumn(rank, (F.col(POSITION) - F.col("__first") + 1).cast("int")).drop("__first", "__fgroup")
    return out.drop(GROUP, POSITION)

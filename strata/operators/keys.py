"""Dense surrogate keys 1..N in a global order, computed in parallel.

``row_number() OVER (ORDER BY ...)`` without a partition runs in a single
task.  ``add_surrogate_key`` gives the same numbers with every step spread
over the cluster:

1. Identical rows are collapsed to one row with a copy count.  The count is a
   hash aggregate with map-side combine, so even a row repeated across a third
   of the input is one row per input partition before the shuffle.
2. The distinct rows are range-partitioned and sorted on the full order
   (caller's order, then every column), which splits any hot order value,
   because distinct rows differ somewhere in the tie-breakers.
3. Copies are expanded again in place and each row gets its position inside
   its partition.  The result is pinned with a reliable checkpoint: range
   boundaries are sampled, so a recomputation could otherwise cut partitions
   differently from the pass that counted them.
4. Per-partition row counts (one number per partition, so bounded by the
   partition count) become running offsets in a small local table that is
   broadcast to every row.

Exact duplicates receive consecutive keys; which copy gets which key cannot
be told apart, so the result is the same multiset of rows on every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir

_COPIES = "__copies"
_PART = "__part"
_ROWID = "__rowid"
_OFFSET = "__offset"


def _order_expr(c: str | Column) -> Column:
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def add_surrogate_key_counted(df: DataFrame, name: str, order_by: Sequence[str | Column],
                              num_partitions: int | None = None) -> tuple[DataFrame, int]:
    """``add_surrogate_key`` that also returns the number of rows N."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    cols = df.columns
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [_order_expr(c) for c in order_by] + [F.col(c).asc_nulls_first() for c in cols]

    distinct_rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias(_COPIES))
    ranged = distinct_rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    expanded = ranged.select(*cols, F.explode(F.sequence(F.lit(1), F.col(_COPIES).cast("int"))).alias(_COPIES))
    positioned = expanded.select(
        *cols,
        F.spark_partition_id().alias(_PART),
        F.monotonically_increasing_id().alias(_ROWID),
    )
    pinned = positioned.checkpoint(eager=True)

    # One row per partition: the partition sizes are computed once, and their
    # running offsets travel as a small local table.
    sizes = sorted((r[0], r[1]) for r in pinned.groupBy(_PART).agg(F.count(F.lit(1))).collect())
    offsets, total = [], 0
    for part, rows in sizes:
        offsets.append((part, total))
        total += rows
    offset_table = spark.createDataFrame(offsets, f"{_PART} int, {_OFFSET} bigint")
    local = F.col(_ROWID) - F.shiftleft(F.col(_PART).cast("long"), 33)
    keyed = pinned.join(F.broadcast(offset_table), _PART)
    return keyed.select((F.col(_OFFSET) + local + 1).cast("long").alias(name), *cols), total


def add_surrogate_key(df: DataFrame, name: str, order_by: Sequence[str | Column],
                      num_partitions: int | None = None) -> DataFrame:
    """Prepend ``name`` (BIGINT) numbering all rows 1..N in ``order_by`` order.

    ``order_by`` items are column names (ascending, NULLs first) or sort
    expressions.  Every column is appended as a tie-breaker, ascending with
    NULLs first, so the order is total up to identical rows.
    """
    return add_surrogate_key_counted(df, name, order_by, num_partitions)[0]


def add_running_total(df: DataFrame, name: str, group: str, order: str, size: str,
                      num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``size`` over all rows of the group that come before this one in ``order``.

    Works for groups of any size: rows are range-partitioned by group and order, totals are
    computed inside each partition, and the partitions' sums, a table of at most one row for each
    partition and group, give the rest.  ``order`` must be unique in its group."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pinned = df.repartitionByRange(parts, group, order).withColumn(_PART, F.spark_partition_id()).checkpoint(eager=True)
    ahead = Window.partitionBy(group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = pinned.groupBy(group, _PART).agg(F.sum(size).alias(_OFFSET)).select(
        group, _PART, F.coalesce(F.sum(_OFFSET).over(ahead), F.lit(0)).alias(_OFFSET))
    within = Window.partitionBy(group, _PART).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (pinned.join(F.broadcast(offsets), [group, _PART])
            .withColumn(name, F.col(_OFFSET) + F.coalesce(F.sum(size).over(within), F.lit(0))).drop(_PART, _OFFSET))

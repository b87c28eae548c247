"""Exact running totals over groups of any size.

A window over a whole group puts the group into one task.  Here every group is
cut into buckets by the leading order column; the buckets' totals, a small
table, give each bucket its offset, and windows only run inside buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Buckets that a group is cut into.
BUCKETS = 512


def hash_order(*columns: str | Column, seed: int) -> Column:
    """A seeded pseudo-random value from 0 up to 1 that depends on the columns alone."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))).cast("double")


def running_total(rows: DataFrame, group: Sequence[str], order: Sequence[str], size: Column, name: str,
                  buckets: int = BUCKETS) -> DataFrame:
    """Add ``name``: the summed ``size`` of the rows before this one in its group.

    ``order[0]`` is a number from 0 to 1 that spreads a group evenly; ties are
    settled by the rest of ``order``.  ``rows`` must be a stored table, and
    the group's columns must not be NULL."""
    rows = rows.withColumns({"__bucket": F.least(F.floor(F.col(order[0]) * buckets), F.lit(buckets - 1)).cast("int"),
                             "__size": size.cast("bigint")})
    keys = [*group, "__bucket"]
    ahead = Window.partitionBy(*group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(*keys).agg(F.sum("__size").alias("__total"))
               .select(*keys, F.coalesce(F.sum("__total").over(ahead), F.lit(0)).alias("__offset")))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(offsets, keys)
            .withColumn(name, F.col("__offset") + F.coalesce(F.sum("__size").over(within), F.lit(0)))
            .drop("__bucket", "__size", "__offset"))


def source_key(column: Column) -> Column:
    """A source's name as a key without NULL, which sorts last."""
    return F.coalesce(F.concat(F.lit("a"), column.cast("string")), F.lit("b"))

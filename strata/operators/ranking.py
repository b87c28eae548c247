"""Global ranks and running totals without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row into one task.
``count_below`` instead counts, for each row, the rows with a strictly
smaller (or larger) value using only distributed steps:

1. a histogram of distinct values with their row counts (hash aggregate
   with map-side combine, so repeated values cost nothing extra);
2. the histogram is range-partitioned and sorted, pinned with a reliable
   checkpoint, and each partition's running total is computed inside it;
3. per-partition totals (one number per partition) become running offsets
   in a small local table broadcast to every row;
4. rows pick up their value's count with an equi-join on the value.

A histogram whose measured size is small is ranked with one window over it
instead, which needs no checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.model import bounded_broadcast
from strata.session import ensure_checkpoint_dir


#: Histograms with at most this many distinct values are ranked in one small
#: window; larger ones take the distributed path.
SMALL_HISTOGRAM_ROWS = 200_000


def value_counts_below(df: DataFrame, col: str, descending: bool = False,
                       num_partitions: int | None = None) -> DataFrame:
    """Distinct non-NULL values of ``col`` with ``below`` = rows holding a
    strictly smaller value (strictly larger with ``descending``).

    The histogram's size is measured first: up to ``SMALL_HISTOGRAM_ROWS``
    distinct values are ranked with one window over the histogram (its size
    is that proven bound); beyond it the range-partitioned path runs."""
    spark = df.sparkSession
    order = F.col(col).desc() if descending else F.col(col).asc()
    hist = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("__n"))
    if hist.count() <= SMALL_HISTOGRAM_ROWS:
        before = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return hist.select(col, F.coalesce(F.sum("__n").over(before), F.lit(0)).cast("long").alias("below"))
    ensure_checkpoint_dir(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = hist.repartitionByRange(parts, order).sortWithinPartitions(order)
    pinned = ranged.withColumn("__part", F.spark_partition_id()).checkpoint(eager=True)
    within = Window.partitionBy("__part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = pinned.withColumn("__local", F.coalesce(F.sum("__n").over(within), F.lit(0)))
    # One number per partition: running offsets travel as a small local table.
    totals = sorted((r[0], r[1]) for r in pinned.groupBy("__part").agg(F.sum("__n")).collect())
    rows, seen = [], 0
    for part, n in totals:
        rows.append((part, seen))
        seen += n
    offsets = spark.createDataFrame(rows, "__part int, __offset bigint")
    return (local.join(F.broadcast(offsets), "__part")
            .select(col, (F.col("__offset") + F.col("__local")).cast("long").alias("below")))


def count_below(df: DataFrame, col: str, out: str, descending: bool = False) -> DataFrame:
    """Add ``out`` = number of rows whose ``col`` is strictly smaller (larger
    with ``descending``); NULL values get NULL."""
    below = value_counts_below(df, col, descending).withColumnRenamed("below", out)
    below = bounded_broadcast(below)
    return df.join(below, col, "left")

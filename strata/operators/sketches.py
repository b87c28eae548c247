"""Bounded-memory summaries for approximate answers.

Distinct counts and quantiles use Spark's built-in sketches
(HyperLogLog++ in ``approx_count_distinct`` and the Greenwald-Khanna style
summary in ``percentile_approx``).  Heavy hitters use a Misra-Gries summary:
each partition streams its Arrow batches through a summary of at most ``k``
counters, and the per-partition summaries are merged by adding counters and
subtracting the (k+1)-th largest.  Every count is an underestimate by at most
N / (k + 1) for N input rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(c: str | Column, relative_error: float = 0.01) -> Column:
    """HyperLogLog++ estimate of distinct non-NULL values (relative standard error)."""
    return F.approx_count_distinct(c, rsd=relative_error)


def approx_quantiles(c: str | Column, quantiles: list[float], rank_error: float = 0.001) -> Column:
    """Quantile estimates whose rank error is at most ``rank_error``."""
    accuracy = max(1, int(round(1.0 / rank_error)))
    return F.percentile_approx(c, quantiles, accuracy)


def _summariser(k: int, key: str):
    """Per-partition Misra-Gries pass over Arrow batches.

    Self-contained (only pandas), so Python workers need nothing but pandas."""
    def reduce_to_k(counts: pd.Series) -> pd.Series:
        # Keep at most k counters: subtract the (k+1)-th largest count.
        if len(counts) <= k:
            return counts
        top = counts.nlargest(k + 1)
        kept = top.iloc[:k] - top.iloc[-1]
        return kept[kept > 0]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch[key].value_counts()
            summary = reduce_to_k(summary.add(counts, fill_value=0).astype("int64"))
        yield pd.DataFrame({key: summary.index.astype(object), "count": summary.values.astype("int64")})
    return run


def misra_gries(df: DataFrame, key: str, k: int) -> DataFrame:
    """Items with their Misra-Gries counts: at most ``k`` rows, each count an
    underestimate by at most N / (k + 1) for the N non-NULL rows.

    Memory per task is bounded by ``k`` plus one batch's distinct items; the
    merged counters (``k`` per partition) are added with a hash aggregate and
    cut back to ``k`` by subtracting the (k+1)-th largest sum."""
    values = df.select(F.col(key)).filter(F.col(key).isNotNull())
    schema = f"{key} {values.schema[key].dataType.simpleString()}, count long"
    partial = values.mapInPandas(_summariser(k, key), schema)
    merged = partial.groupBy(key).agg(F.sum("count").alias("count"))
    # The k + 1 largest sums (a top-k per partition, then merged): k + 1 numbers.
    top = [r[0] for r in merged.select("count").orderBy(F.col("count").desc()).limit(k + 1).collect()]
    floor = int(top[-1]) if len(top) == k + 1 else 0
    return merged.select(key, (F.col("count") - F.lit(floor)).alias("count")).filter(F.col("count") > 0)

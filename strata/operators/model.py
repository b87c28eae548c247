"""Dimensional-modelling operators: enrichment joins, source preference,
current-version filters and surrogate-key lookups.

String keys are matched the way the sources compare them: ignoring case and
trailing spaces (``match_key``).  NULL keys never match.  A lookup side is
broadcast only when its row count has been checked against a limit;
otherwise the join stays a shuffle join and adaptive execution splits skewed
partitions of the large side at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import match_key

#: Setting that caps how many rows a lookup side may have to be broadcast.
BROADCAST_ROWS_CONF = "strata.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 2_000_000


#: Settings for keys that hold a large part of a lookup: the least size of a lookup in which
#: they are searched for, and the rows of one key that a task may join.
SKEW_BYTES_CONF, DEFAULT_SKEW_BYTES = "strata.skew.minBytes", 256 << 20
SKEW_ROWS_CONF, DEFAULT_SKEW_ROWS = "strata.skew.keyRows", 100_000


def broadcast_row_limit(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))


def bounded_broadcast(df: DataFrame, max_rows: int | None = None, known_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    The row count is measured (or passed in when already known), so the
    broadcast never grows past the limit however large the data gets; beyond
    it the plain DataFrame is returned and the join shuffles.
    """
    limit = broadcast_row_limit(df) if max_rows is None else max_rows
    # A plain count is a distributed partial aggregate; counting a limit would
    # funnel up to ``limit`` rows per partition into a single task.
    rows = known_rows if known_rows is not None else df.count()
    return F.broadcast(df) if rows <= limit else df


def prefer_source(primary: str | Column, fallback: str | Column, missing: str = "N/A") -> Column:
    """``primary`` unless it is ``missing`` or NULL; else ``fallback``; else ``missing``."""
    p = F.col(primary) if isinstance(primary, str) else primary
    f = F.col(fallback) if isinstance(fallback, str) else fallback
    return F.when(p.isNotNull() & (p != F.lit(missing)), p).otherwise(F.coalesce(f, F.lit(missing)))


def current_rows(df: DataFrame, end: str) -> DataFrame:
    """Keep only open-ended versions."""
    return df.filter(F.col(end).isNull())


def spread_null_key(df: DataFrame, key: Column, name: str) -> DataFrame:
    """Add join key ``name`` and NULL flag ``name__null`` for ``key``.

    A NULL key never matches, but in a shuffle join every NULL would hash to
    the same partition.  NULL keys are therefore replaced by a hash of the
    row (a deterministic value, so recomputation after a lost task gives the
    same rows) and flagged; the lookup side's flag is always false, so the
    flag keeps them from matching."""
    salt = F.xxhash64(*[F.col(c) for c in df.columns]).cast("string")
    return df.withColumns({
        name: F.when(key.isNull(), salt).otherwise(key.cast("string")),
        f"{name}__null": key.isNull(),
    })


def _lookup_side(df: DataFrame, key: Column, name: str, cols: Sequence[tuple[str, str]]) -> DataFrame:
    return (df.select(key.cast("string").alias(name), *[F.col(c).alias(a) for c, a in cols])
            .filter(F.col(name).isNotNull()).withColumn(f"{name}__null", F.lit(False)))


def _join_condition(left: str, right: str) -> Column:
    return (F.col(left) == F.col(right)) & (F.col(f"{left}__null") == F.col(f"{right}__null"))


def heavy_keys(lookup: DataFrame, key: str) -> DataFrame | None:
    """Keys with more rows in ``lookup`` than a task should join, and the ``parts`` to split them into.

    ``None`` if there are none.  Small lookups are not searched, as none of their keys can hold
    much.  The keys found are fewer than the lookup's rows divided by the limit."""
    conf = lookup.sparkSession.conf
    size = lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if int(str(size)) < int(conf.get(SKEW_BYTES_CONF, str(DEFAULT_SKEW_BYTES))):
        return None
    limit = int(conf.get(SKEW_ROWS_CONF, str(DEFAULT_SKEW_ROWS)))
    found = lookup.groupBy(key).count().filter(F.col("count") > limit).select(
        F.col(key).alias("__heavy"), F.ceil(F.col("count") / limit).cast("int").alias("__parts")).collect()
    return lookup.sparkSession.createDataFrame(found, "__heavy string, __parts int") if found else None


def left_join_split(left: DataFrame, right: DataFrame, left_key: str, right_key: str, heavy: DataFrame) -> DataFrame:
    """Left join in which the rows of each heavy key are dealt to several tasks.

    The left row goes to every part of its key.  Parts without a match are dropped, since a
    heavy key has matches in others.  ``right`` must be read from storage, so that a
    repeated task deals its rows alike."""
    def parts(df: DataFrame, key: str) -> DataFrame:
        return df.join(F.broadcast(heavy), F.col(key) == F.col("__heavy"), "left").drop("__heavy")

    left = parts(left, left_key).withColumn("__part", F.explode(F.sequence(F.lit(0), F.coalesce("__parts", F.lit(1)) - 1)))
    right = parts(right, right_key).withColumn(
        "__rpart", F.pmod(F.monotonically_increasing_id(), F.coalesce("__parts", F.lit(1))).cast("int")).drop("__parts")
    joined = left.join(right, _join_condition(left_key, right_key) & (F.col("__part") == F.col("__rpart")), "left")
    return joined.filter(F.col("__parts").isNull() | F.col(right_key).isNotNull()).drop("__part", "__rpart", "__parts")


def enrich(df: DataFrame, lookup: DataFrame, left_key: str, right_key: str,
           columns: Sequence[str], string_key: bool = True, prefix: str = "__r_",
           broadcast_lookup: bool = False, key_column: str | None = None) -> DataFrame:
    """Left-join attributes of ``lookup`` onto ``df``; unmatched rows keep NULLs
    and a key matching several lookup rows multiplies the row.

    ``key_column`` names a join key already added to ``df`` with
    ``spread_null_key`` (so several enrichments on the same key reuse one
    partitioning); otherwise the key is derived from ``left_key``.  Keys that hold very many
    rows of a large lookup are split over tasks (``left_join_split``).
    """
    rk = match_key(right_key) if string_key else F.col(right_key)
    right = _lookup_side(lookup, rk, f"{prefix}key", [(c, f"{prefix}{c}") for c in columns])
    if broadcast_lookup:
        right = bounded_broadcast(right)
    if key_column:
        left, lname = df, key_column
    else:
        lk = match_key(left_key) if string_key else F.col(left_key)
        lname = f"{prefix}lkey"
        left = spread_null_key(df, lk, lname)
    heavy = None if broadcast_lookup else heavy_keys(right, f"{prefix}key")
    if heavy is None:
        joined = left.join(right, _join_condition(lname, f"{prefix}key"), "left")
    else:
        joined = left_join_split(left, right, lname, f"{prefix}key", heavy)
    out = joined.drop(f"{prefix}key", f"{prefix}key__null")
    if not key_column:
        out = out.drop(lname, f"{lname}__null")
    return out.withColumnsRenamed({f"{prefix}{c}": c for c in columns})


def lookup_surrogate_key(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, key: str,
                         string_key: bool = True, dim_rows: int | None = None) -> DataFrame:
    """Add ``key`` from ``dim`` to each fact row by natural key; a miss gives NULL.

    Only the natural and surrogate key of the dimension travel; the dimension
    is broadcast when ``dim_rows`` (or its measured count) is within the
    broadcast limit.  Otherwise the join shuffles: NULL natural keys are
    spread over partitions (``spread_null_key``) and adaptive execution
    splits the partitions of hot keys.
    """
    lk = match_key(fact_key) if string_key else F.col(fact_key)
    rk = match_key(dim_key) if string_key else F.col(dim_key)
    right = bounded_broadcast(_lookup_side(dim, rk, "__dkey", [(key, key)]), known_rows=dim_rows)
    left = spread_null_key(fact, lk, "__fkey")
    return (left.join(right, _join_condition("__fkey", "__dkey"), "left")
            .drop("__fkey", "__fkey__null", "__dkey", "__dkey__null"))

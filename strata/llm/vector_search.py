"""Exact search for the vectors with the highest inner products.

1. Queries are dealt to blocks and all vectors to shards, both of bounded size.
2. Every block meets every shard in a tile, which is one matrix product; only the
   ``k`` best of each query leave it.
3. The tiles' lists are merged level by level, ``FAN_IN`` shards at a time, so no task
   gets more than that many lists of a query.

Entries are rounded down to whole steps first, so scores are exact whole numbers.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.scratch import ScratchTables, pin
from strata.llm.vectors import is_usable, matrix, whole_steps

#: Rows of a tile: queries, and vectors they are compared with.
BLOCK_ROWS, SHARD_ROWS = 4096, 8192
#: Shards whose lists are merged in one step.
FAN_IN = 64

#: Scores that a task holds at once.
_SCORES = 1 << 22


def exact_type(asked: np.ndarray, held: np.ndarray) -> type:
    """The fastest kind of number that holds every score times the number of rows exactly."""
    most = asked.shape[1] * int(np.abs(asked).max()) * int(np.abs(held).max()) + 1
    bits = (most * (len(held) + 1)).bit_length()
    return np.float64 if bits <= 53 else np.int64 if bits <= 63 else object


def best_of_tile(asked: np.ndarray, held: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For every row of ``asked`` the places of its ``k`` best rows of ``held``, and their scores.

    Equal scores go to the earlier row.  That is part of the number compared, so that a
    partial selection suffices however many scores are equal."""
    count = len(held)
    kind, k = exact_type(asked, held), min(k, count)
    across, earlier = held.astype(kind).T, np.arange(count)[::-1].astype(kind)
    places, scores = [], []
    step = max(1, _SCORES // count)
    for at in range(0, len(asked), step):
        ranked = asked[at:at + step].astype(kind) @ across * count + earlier
        chosen = np.argpartition(ranked, count - k, axis=1)[:, count - k:]
        places.append(chosen)
        scores.append(np.take_along_axis(ranked, chosen, axis=1) // count)
    return np.concatenate(places), np.concatenate(scores).astype(np.int64)


def tile_lists(asking: DataFrame, held: DataFrame, k: int) -> DataFrame:
    """``query, query_id, shard, vec_id, score``: the best rows of every tile for each of its queries."""
    id_kind = held.schema["vec_id"].dataType.simpleString()
    names = ["query", "query_id", "shard", "vec_id", "score"]

    def run(queries: pa.Table, shard: pa.Table) -> pa.Table:
        if not queries.num_rows or not shard.num_rows:
            return queries.select(["query", "query_id", "shard", "query_id", "query"]).slice(0, 0).rename_columns(names)
        shard = shard.sort_by("vec_id")
        asked, others = queries["asked"].combine_chunks(), shard["steps"].combine_chunks()
        width = max(int(c.value_lengths().to_numpy().max()) for c in (asked, others))
        # One more than asked for, as the query itself may be among them.
        places, scores = best_of_tile(matrix(asked, max(width, 1)), matrix(others, max(width, 1)), k + 1)
        query, place = np.repeat(np.arange(len(places)), places.shape[1]), places.ravel()
        other = queries["query"].to_numpy()[query] != shard["row"].to_numpy()[place]
        query, place = pa.array(query[other]), pa.array(place[other])
        return pa.table([queries["query"].take(query), queries["query_id"].take(query), queries["shard"].take(query),
                         shard["vec_id"].take(place), pa.array(scores.ravel()[other])], names=names)

    return asking.groupBy("block", "shard").cogroup(held.groupBy("block", "shard")).applyInArrow(
        run, f"query bigint, query_id {id_kind}, shard int, vec_id {id_kind}, score bigint")


def merge_lists(lists: DataFrame, k: int, shards: int) -> DataFrame:
    """The ``k`` best of every query over all shards, with their ``rank``."""
    while True:
        shards = math.ceil(shards / FAN_IN)
        lists = lists.withColumn("shard", F.floor(F.col("shard") / FAN_IN).cast("int"))
        best = Window.partitionBy("query", "shard").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
        lists = lists.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
        if shards <= 1:
            return lists


def search(vectors: DataFrame, queries: Column, k: int = 5, scale: int = 256,
           id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest inner products with each query.

    ``queries`` says which rows of ``vectors`` are queries; each is compared with all rows
    but itself.  Returns ``query_id, rank, vec_id, score`` with ranks from 1; equal scores
    go to the smaller id, NULL ids last.  Entries are multiplied by ``scale`` and rounded down.
    Vectors that are NULL or hold a NULL or non-finite entry take no part, a shorter vector
    counts as if it went on with zeros, and rows with a repeated id are vectors of their
    own.  A query with fewer than ``k`` others gets all of them; an empty table gives no
    rows.  A score beyond 64 bits fails.  Other columns are ignored."""
    tables = ScratchTables(vectors.sparkSession)
    stored = tables.write("vectors", vectors.filter(is_usable(F.col(vector_column))).select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("vec_id"),
        F.coalesce(queries, F.lit(False)).alias("asks"), whole_steps(F.col(vector_column), scale).alias("steps")))
    asking, total = stored.agg(F.count_if("asks"), F.count("*")).first()
    blocks, shards = max(1, math.ceil(asking / BLOCK_ROWS)), max(1, math.ceil(total / SHARD_ROWS))

    def part(parts: int) -> Column:
        return F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int")

    def each(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    asked = stored.filter("asks").select(F.col("row").alias("query"), F.col("vec_id").alias("query_id"), F.col("steps").alias("asked"),
                                         part(blocks).alias("block"), each(shards).alias("shard"))
    held = stored.select("row", "vec_id", "steps", part(shards).alias("shard"), each(blocks).alias("block"))
    lists = tile_lists(asked, held, k)
    found = pin(merge_lists(lists, k, shards).select("query_id", "rank", "vec_id", "score"))
    tables.drop()
    return found

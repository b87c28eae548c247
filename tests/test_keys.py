"""Dense surrogate keys and distributed ranks against single-task windows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.keys import add_surrogate_key
from strata.operators.ranking import count_below


def _rows(n: int, seed: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        a = rnd.choice([None, 1, 2, 3, 4, 5])
        b = rnd.choice([None, "x", "y", "Y", "z "])
        rows.append((a, b, rnd.randint(0, 3)))
    # a hot group of identical rows, as one repeated record would make
    rows += [(7, "hot", 1)] * 200
    return rows


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_keys_match_row_number(spark, parts):
    df = spark.createDataFrame(_rows(500, parts), "a int, b string, c int")
    keyed = add_surrogate_key(df, "k", ["a", F.upper("b").asc_nulls_first()], num_partitions=parts)
    order = [F.col("a").asc_nulls_first(), F.upper("b").asc_nulls_first(), F.col("a").asc_nulls_first(),
             F.col("b").asc_nulls_first(), F.col("c").asc_nulls_first()]
    expected = df.withColumn("k", F.row_number().over(Window.orderBy(*order)).cast("long"))
    got = sorted(tuple(r) for r in keyed.select("k", "a", "b", "c").collect())
    want = sorted(tuple(r) for r in expected.select("k", "a", "b", "c").collect())
    assert got == want
    assert [r[0] for r in got] == list(range(1, len(got) + 1))


def test_keys_on_empty_input(spark):
    df = spark.createDataFrame([], "a int")
    assert add_surrogate_key(df, "k", ["a"]).count() == 0


def test_key_assignment_has_no_single_partition_exchange(spark):
    df = spark.createDataFrame(_rows(100, 1), "a int, b string, c int")
    plan = add_surrogate_key(df, "k", ["a"])._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan.split("Scan ExistingRDD")[0].replace("BroadcastExchange", "")


@pytest.mark.parametrize("small", [200_000, 2])
def test_count_below_matches_rank(spark, monkeypatch, small):
    from strata.operators import ranking
    monkeypatch.setattr(ranking, "SMALL_HISTOGRAM_ROWS", small)
    rnd = random.Random(3)
    df = spark.createDataFrame([(i, rnd.choice([None, 1, 2, 2, 3, 9])) for i in range(300)], "id int, v int")
    got = {r.id: r.w for r in count_below(df, "v", "w").collect()}
    rows = df.collect()
    for r in rows:
        want = None if r.v is None else sum(1 for o in rows if o.v is not None and o.v < r.v)
        assert got[r.id] == want
    got_desc = {r.id: r.w for r in count_below(df, "v", "w", descending=True).collect()}
    for r in rows:
        want = None if r.v is None else sum(1 for o in rows if o.v is not None and o.v > r.v)
        assert got_desc[r.id] == want


@pytest.mark.parametrize("window_limit", ["1000000", "0"])
def test_neighbours_same_by_window_and_by_position(spark, window_limit):
    from strata.operators.sequence import WINDOW_GROUP_ROWS_CONF, neighbours
    rnd = random.Random(5)
    rows = [(i, rnd.choice([None, "a", "b", "hot"]), rnd.choice([None, 1, 2, 3, 4])) for i in range(400)]
    rows += [(1000 + i, "hot", i % 7) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, g string, v int")
    spark.conf.set(WINDOW_GROUP_ROWS_CONF, window_limit)
    try:
        got = {r.id: (r["__next_v"], r["__prev_v"], r.pos) for r in
               neighbours(df, F.col("g"), ["v", "id"], ["v"], rank="pos").collect()}
    finally:
        spark.conf.unset(WINDOW_GROUP_ROWS_CONF)
    ordered = sorted(rows, key=lambda r: ((r[1] is not None, r[1] or ""), (r[2] is not None, r[2] or 0), r[0]))
    for i, r in enumerate(ordered):
        same = [o for o in ordered if o[1] == r[1]]
        k = same.index(r)
        nxt = same[k + 1][2] if k + 1 < len(same) else None
        prv = same[k - 1][2] if k > 0 else None
        assert got[r[0]] == (nxt, prv, k + 1)

"""Each quality check flags a failing input and passes a clean one."""

from __future__ import annotations

import datetime as dt

from strata.operators import quality


def test_unique_check_reports_repeats_and_null(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k int")
    got = sorted((r.k is None, r.k, r.duplicate_count) for r in quality.check_unique(df, ["k"]).collect())
    assert got == [(False, 1, 2), (True, None, 1)]
    assert quality.check_unique(df.filter("k = 2"), ["k"]).count() == 0


def test_padding_sides(spark):
    df = spark.createDataFrame([(" a",), ("a ",), ("a",), (None,)], "c string")
    assert quality.check_padded(df, ["c"]).count() == 2
    assert quality.check_padded(df, ["c"], sides="leading").count() == 1


def test_value_lists_and_ranges(spark):
    df = spark.createDataFrame([("Yes",), ("yes",), (None,), ("No",)], "m string")
    assert {r.m for r in quality.distinct_values(df, "m", ["Yes", "No"]).collect()} == {"yes", None}
    nums = spark.createDataFrame([(-1,), (0,), (None,)], "c int")
    assert quality.check_range(nums, "c", low=0, flag_null=True).count() == 2


def test_date_order_and_raw_dates(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 2), dt.date(2024, 1, 1), None),
                                (dt.date(2024, 1, 1), None, dt.date(2024, 1, 5))], "o date, s date, d date")
    assert quality.check_order(df, [("o", "s"), ("o", "d")]).count() == 1
    raw = spark.createDataFrame([(0,), (-1,), (2024,), (20600101,), (18991231,), (20240101,), (None,)], "d int")
    got = [r.d for r in quality.check_int_dates(raw, "d").collect()]
    assert sorted(got, key=lambda v: (v is not None, v)) == [None, -1, 2024, 18991231, 20600101]


def test_line_amounts_and_references(spark):
    df = spark.createDataFrame([(20, 2, 10), (20, 2, 10), (0, 0, 10), (None, 1, 1)], "s int, q int, p int")
    assert [tuple(r) for r in quality.check_line_amounts(df, "s", "q", "p").collect()] == [(None, 1, 1), (0, 0, 10)]
    fact = spark.createDataFrame([(1, 1), (2, None), (3, 9)], "c int, p int")
    dim_c = spark.createDataFrame([(1,), (2,), (3,)], "c int")
    dim_p = spark.createDataFrame([(1,)], "p int")
    got = sorted(r.c for r in quality.check_references(fact, [("c", dim_c, "c"), ("p", dim_p, "p")]).collect())
    assert got == [2, 3]


def test_suite_counts_value_lists_outside_expected(spark):
    values = spark.createDataFrame([("Yes",), ("yes",), (None,)], "m string")
    rows = spark.createDataFrame([(1,)], "x int")
    out = {r.check_name: r for r in quality.run_checks([
        quality.Check("values", values, ["Yes", "No"], "m"), quality.Check("rows", rows)]).collect()}
    assert out["values"].violation_count == 2 and not out["values"].passed
    assert out["rows"].violation_count == 1

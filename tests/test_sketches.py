"""Approximate metrics against exact brute-force answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from conftest import data_dir
from strata.plans import approx
from strata.plans.silver import EXAMPLE_AS_OF, silver_sales
from strata.sources.tables import read_source


def test_heavy_hitters_report_exactly_the_products_over_one_percent(spark):
    # Made-up skewed lines: one product holds a third of all rows.
    rows = [("HOT",)] * 3000 + [(f"P{i % 150}",) for i in range(5000)] + [("WARM",)] * 120 + [(None,)] * 50
    df = spark.createDataFrame(rows, "sls_prd_key string").repartition(7)
    n = 8120
    got = {r.sls_prd_key: r for r in approx.approx_heavy_hitter_products(df).collect()}
    exact = {k: c for k, c in [("HOT", 3000), ("WARM", 120)]}
    for i in range(150):
        exact[f"P{i}"] = exact.get(f"P{i}", 0) + len(range(i, 5000, 150))
    for key, count in exact.items():
        if count / n >= 0.01:
            assert key in got
        if count / n < 0.009:
            assert key not in got
    for key, r in got.items():
        assert abs(r.approx_lines - exact[key]) <= 0.001 * n
        assert math.isclose(r.share, r.approx_lines / n)


def test_heavy_hitters_on_sales(spark):
    sales = read_source(spark, data_dir("sf0.01"), "crm_sales_details")
    n = sales.filter(F.col("sls_prd_key").isNotNull()).count()
    exact = {r[0]: r[1] for r in sales.filter(F.col("sls_prd_key").isNotNull()).groupBy("sls_prd_key").count().collect()}
    got = {r.sls_prd_key: r.approx_lines for r in approx.approx_heavy_hitter_products(sales).collect()}
    assert {k for k, c in exact.items() if c / n >= 0.01} <= set(got)
    assert all(exact[k] / n >= 0.009 and abs(v - exact[k]) <= 0.001 * n for k, v in got.items())


def test_distinct_customers_within_five_percent(spark):
    sales = read_source(spark, data_dir("sf0.01"), "crm_sales_details")
    got = {r.order_month: r for r in approx.approx_monthly_distinct_customers(sales).collect()}
    exact = (sales.select(F.trunc(F.try_to_date(F.col("sls_order_dt").cast("string"), "yyyyMMdd"), "month")
                          .alias("m"), "sls_cust_id", "sls_order_dt")
             .filter(F.col("m").isNotNull() & (F.length(F.col("sls_order_dt").cast("string")) == 8))
             .groupBy("m").agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("sls_cust_id").alias("d")).collect())
    assert len(exact) == len(got)
    for r in exact:
        assert got[r.m].lines == r.lines
        assert abs(got[r.m].approx_customers - r.d) <= 0.05 * r.d


def test_order_value_quantiles_within_rank_error(spark):
    sales = silver_sales(read_source(spark, data_dir("sf0.01"), "crm_sales_details"), EXAMPLE_AS_OF)
    got = {r.order_month: r for r in approx.approx_order_value_quantiles(sales).collect()}
    orders = (sales.filter(F.col("sls_ord_num").isNotNull()).groupBy("sls_ord_num")
              .agg(F.sum("sls_sales").alias("v"), F.min("sls_order_dt").alias("d"))
              .filter(F.col("v").isNotNull() & F.col("d").isNotNull())
              .select(F.trunc("d", "month").alias("m"), "v").collect())
    by_month: dict = {}
    for r in orders:
        by_month.setdefault(r.m, []).append(r.v)

    def exact_q(values, q):
        values = sorted(values)
        need = q * len(values)
        for v in values:
            if sum(1 for x in values if x <= v) >= need:
                return v
        return values[-1]

    for m, values in by_month.items():
        assert got[m].orders == len(values)
        for q, est in ((0.5, got[m].p50), (0.9, got[m].p90)):
            assert exact_q(values, max(q - 0.01, 0)) <= est <= exact_q(values, min(q + 0.01, 1))

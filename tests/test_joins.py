"""Joins give the same rows whether lookups are broadcast, shuffled or split.  The rows are made up for the test."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from strata.operators import model, quality
from strata.plans import audits, reports
from strata.plans.gold import build_gold_model
from strata.plans.silver import SILVER_TRANSFORMS
from strata.schemas import BRONZE
from test_star_schema import AS_OF, ROWS, rows

NO_BROADCAST = {model.BROADCAST_ROWS_CONF: "0", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
SPLIT = NO_BROADCAST | {model.SKEW_BYTES_CONF: "0", model.SKEW_ROWS_CONF: "1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def settings(spark):
    changed = {}

    def change(conf):
        for key, value in conf.items():
            changed.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)
    yield change
    for key, value in changed.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.mark.parametrize("conf", [{}, NO_BROADCAST, SPLIT], ids=["broadcast", "shuffled", "split"])
def test_gold_tables_by_every_join(spark, settings, conf):
    settings(conf)
    twice = ROWS | {"erp_loc_a101": [("CU-1", "DE"), ("CU1", "US"), ("CU-2", " "), (None, "DE")]}
    silver = {t: SILVER_TRANSFORMS[t](spark.createDataFrame(twice[t], BRONZE[t]), AS_OF) for t in twice}
    gold = build_gold_model(silver)
    assert rows(gold.dim_customers, "customer_key", "customer_id", "gender", "country") == [
        (1, 1, "Female", "Germany"), (2, 1, "Female", "USA"), (3, 2, "Male", "N/A")]
    fact = gold.fact_sales
    assert rows(fact, "order_number", "product_key", "customer_key", "sales_amount") == [
        ("SO1", 2, 1, 10), ("SO1", 2, 2, 10), ("SO2", 1, 3, 12), ("SO3", None, None, 9)]
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert ("SortMergeJoin" in plan) == bool(conf)
    assert rows(reports.customer_report(gold), "customer_key", "orders", "total_sales") == [(1, 1, 10), (2, 1, 10), (3, 1, 12)]
    assert rows(audits.fact_fanout_lines(silver["crm_sales_details"], gold), "sls_ord_num") == [("SO1",)]


def test_null_keys_never_match(spark):
    left = spark.createDataFrame([(1, None), (2, "a"), (3, None), (4, "A ")], "id int, k string")
    right = spark.createDataFrame([("a", 10), (None, 99)], "k string, key int")
    out = model.lookup_surrogate_key(left, right, "k", "k", "key", dim_rows=10**9)
    assert sorted((r.id, r.key) for r in out.collect()) == [(1, None), (2, 10), (3, None), (4, 10)]


def test_a_common_key_is_split_over_tasks(spark, settings, tmp_path):
    settings(SPLIT | {model.SKEW_ROWS_CONF: "200"})
    left = spark.createDataFrame([(i, f"K{i}") for i in range(50)] + [(50, None)], "id int, k string")
    common = F.when(F.col("id") % 3 == 0, F.lit("k7 ")).otherwise(F.concat(F.lit("K"), F.col("id") % 40))
    spark.range(9000).select(common.alias("key"), F.lit(1).alias("v")).write.parquet(f"{tmp_path}/lookup")
    lookup = spark.read.parquet(f"{tmp_path}/lookup")
    joined = model.enrich(left, lookup, "k", "key", ["v"])
    found = {r.id: (r["count"], r.v) for r in joined.groupBy("id", "v").count().collect()}
    assert len(found) == 51 and found[7] == (3150, 1) and found[8] == (150, 1)
    assert all(found[i] == (1, None) for i in [*range(40, 51)])
    shares = [r[0] for r in joined.filter("id = 7").groupBy(F.spark_partition_id()).count().select("count").collect()]
    assert len(shares) > 4 and max(shares) < 3150 / 2


def test_costs_of_a_day_are_looked_up_in_one_join(spark):
    day = date(2024, 1, 5)
    sales = spark.createDataFrame([("p1", day, 10, 2), ("P1 ", day, 5, 1), ("P1", day, None, 1), ("P2", day, 7, 1)],
                                  "sls_prd_key string, sls_order_dt date, sls_sales int, sls_quantity int")
    products = spark.createDataFrame([("P1", date(2024, 1, 1), None, 3), ("p1", date(2024, 1, 5), date(2024, 1, 5), 4), ("P2", date(2024, 2, 1), None, 1)],
                                     "prd_key string, prd_start_dt date, prd_end_dt date, prd_cost int")
    found = reports.product_margin_by_year(sales, products)
    assert sorted(tuple(r) for r in found.collect()) == [("P1", 2024, 3, 2, 15, 12, 3), ("P2", 2024, 1, 0, None, None, None)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def test_orders_are_paired_in_as_many_tasks_as_asked_for(spark):
    items = spark.createDataFrame([(f"SO{i}", product) for i in range(40) for product in "ABC"], "order string, product string")
    pairs = reports.order_pairs(items, tasks=37)
    assert pairs.rdd.getNumPartitions() == 37
    assert sorted(tuple(r) for r in pairs.groupBy("product_a", "product_b").count().collect()) == [("A", "B", 40), ("A", "C", 40), ("B", "C", 40)]


def test_references_to_a_large_dimension_leave_fact_rows_in_place(spark, settings):
    settings(NO_BROADCAST | {model.BROADCAST_ROWS_CONF: "3"})
    fact = spark.createDataFrame([("a", 1), ("b", 9), ("b", 9), ("c", None), ("d", 4)], "line string, k long")
    dim = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 4, None)], "key long")
    found = quality.check_references(fact, [("k", dim, "key")])
    assert sorted((r.line, r.k) for r in found.collect()) == [("b", 9), ("b", 9), ("c", None)]
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()

"""Layer loads: full refresh, idempotent reruns, and failures that keep old tables."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from conftest import data_dir
from strata.plans import loads
from strata.schemas import TABLE_ORDER
from strata.sources.tables import read_extract_lines, read_sources
from strata.sources.warehouse import Warehouse

AS_OF = dt.datetime(2025, 1, 1, 12, 0, 0)


def _snapshot(warehouse, layer, table):
    return sorted((tuple(r) for r in warehouse.table(layer, table).collect()), key=repr)


def test_refresh_twice_gives_identical_tables(spark):
    warehouse = Warehouse(spark, root=tempfile.mkdtemp(prefix="wh-"), namespace_prefix="t1_")
    lines = read_extract_lines(spark, data_dir("sf0.001"))
    first = sorted(tuple(r) for r in loads.warehouse_refresh(lines, warehouse, AS_OF).collect())
    assert len(first) == 15
    before = {(layer, t): _snapshot(warehouse, layer, t)
              for layer, t in [("bronze", "crm_sales_details"), ("silver", "crm_prd_info"),
                               ("gold", "dim_customers"), ("gold", "fact_sales")]}
    second = sorted(tuple(r) for r in loads.warehouse_refresh(lines, Warehouse(spark, warehouse.root, "t1_"),
                                                              AS_OF).collect())
    assert first == second
    for key, rows in before.items():
        assert _snapshot(warehouse, *key) == rows
    # the refreshed row counts are those of the stored tables
    for layer, table, count in first:
        assert warehouse.table(layer, table).count() == count


def test_bronze_load_stops_at_a_table_over_max_errors(spark):
    warehouse = Warehouse(spark, root=tempfile.mkdtemp(prefix="wh-"), namespace_prefix="t2_")
    lines = read_extract_lines(spark, data_dir("odd"))
    loads.load_bronze(lines, warehouse, max_errors=None)
    old = {t: _snapshot(warehouse, "bronze", t) for t in TABLE_ORDER}
    report = {r.table_name: r for r in loads.load_bronze(lines, warehouse, max_errors=None).collect()}
    failing = next((t for t in TABLE_ORDER if report[t].rows_rejected > 0), None)
    if failing is None:
        pytest.skip("no rejected lines in this sample")
    limit = report[failing].rows_rejected - 1
    with pytest.raises(loads.LoadError) as err:
        loads.load_bronze(lines, warehouse, max_errors=limit)
    assert err.value.table == failing
    for t in TABLE_ORDER:
        assert _snapshot(warehouse, "bronze", t) == old[t]


def test_failed_silver_table_keeps_previous_contents(spark):
    warehouse = Warehouse(spark, root=tempfile.mkdtemp(prefix="wh-"), namespace_prefix="t3_")
    bronze = read_sources(spark, data_dir("sf0.001"))
    loads.load_silver(bronze, warehouse, AS_OF)
    old_sales = _snapshot(warehouse, "silver", "crm_sales_details")
    old_products = _snapshot(warehouse, "silver", "crm_prd_info")
    # Made-up defect for the test: one order date that is no calendar date.
    from pyspark.sql import functions as F
    broken = dict(bronze)
    broken["crm_sales_details"] = bronze["crm_sales_details"].withColumn(
        "sls_order_dt", F.when(F.col("sls_quantity") == 1, F.lit(20240231)).otherwise(F.col("sls_order_dt")))
    broken["crm_prd_info"] = bronze["crm_prd_info"].limit(3)
    with pytest.raises(loads.LoadError) as err:
        loads.load_silver(broken, warehouse, AS_OF)
    assert err.value.table == "crm_sales_details"
    assert _snapshot(warehouse, "silver", "crm_sales_details") == old_sales
    assert _snapshot(warehouse, "silver", "crm_prd_info") != old_products


def test_bronze_load_report_mode_returns_the_tables_loaded_before_the_failure(spark):
    warehouse = Warehouse(spark, root=tempfile.mkdtemp(prefix="wh-"), namespace_prefix="t4_")
    lines = read_extract_lines(spark, data_dir("odd"))
    full = {r.table_name: r.rows_rejected for r in loads.load_bronze(lines, warehouse, max_errors=None).collect()}
    failing = next((t for t in TABLE_ORDER if full[t] > 0), None)
    if failing is None:
        pytest.skip("no rejected lines in this sample")
    report = loads.load_bronze(lines, warehouse, max_errors=full[failing] - 1, on_error="report").collect()
    assert [r.table_name for r in report] == TABLE_ORDER[:TABLE_ORDER.index(failing)]
    stored = loads.stored_rejects(warehouse).filter(f"table_name = '{failing}'").count()
    assert stored == full[failing]


def test_layers_tables_and_views(spark):
    from strata.schemas import SILVER
    warehouse = Warehouse(spark, root=tempfile.mkdtemp(prefix="wh-"), namespace_prefix="t5_")
    warehouse.create_layers()
    warehouse.create_table("silver", "crm_prd_info", SILVER["crm_prd_info"])
    stored = spark.table("t5_silver.crm_prd_info")
    assert stored.count() == 0
    assert [f.name for f in stored.schema.fields] == [f.name for f in SILVER["crm_prd_info"].fields]
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    result = warehouse.replace("silver", "scratch_table", df)
    assert result.rows == 1 and spark.table("t5_silver.scratch_table").count() == 1
    warehouse.publish_view(df, "t5_view")
    assert spark.table("t5_view").count() == 1
    warehouse.create_layers(reset=True)
    assert not spark.catalog.tableExists("t5_silver.scratch_table")
    assert warehouse.table("silver", "scratch_table").count() == 0

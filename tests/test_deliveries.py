"""Loading and comparing consecutive deliveries.  Lines written out here are made up for the test."""

from collections import Counter, defaultdict
from datetime import date
import tempfile

import pytest

from conftest import data_dir
from strata import jobs
from strata.plans import deliveries, loads
from strata.plans.gold import dim_customers
from strata.plans.silver import SILVER_TRANSFORMS
from strata.schemas import BRONZE, TABLE_ORDER
from strata.sources import extracts
from strata.sources.tables import read_deliveries
from strata.sources.warehouse import AUDIT, Warehouse

JAN, FEB, MAR, APR = (date(2024, month, 1) for month in (1, 2, 3, 4))


def delivered(spark, *days):
    """A delivery for each ``(day, {file: lines})``; line 1 of a file is its header."""
    rows = [(day, name, n, line) for day, files in days for name, lines in files.items() for n, line in enumerate(["header", *lines], 1)]
    return spark.createDataFrame(rows, "delivered_on date, file_name string, line_no bigint, line string")


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def by_day(request, spark):
    """A sample's deliveries, and the bronze rows of each delivery loaded by itself."""
    lines = read_deliveries(spark, data_dir(request.param))
    days = sorted({r[0] for r in lines.select("delivered_on").collect()})
    alone = {day: {t: extracts.accepted_rows(extracts.parse_extract_lines(lines.filter(f"delivered_on = '{day}'").drop("delivered_on"), t), t)
                   for t in BRONZE} for day in days}
    return lines, alone


def test_changes_equal_counting_each_delivery(by_day):
    lines, alone = by_day
    expected, before = {}, defaultdict(Counter)
    for day, tables in alone.items():
        for table, frame in tables.items():
            now = Counter(map(tuple, frame.collect()))
            expected[day, table] = (now.total(), (now - before[table]).total(), (before[table] - now).total(), (now & before[table]).total())
            before[table] = now
    assert {(r[0], r[1]): tuple(r[2:]) for r in deliveries.delivery_changes(lines).collect()} == expected


def test_shifted_keys_equal_building_each_dimension(by_day):
    lines, alone = by_day
    expected, before, last = set(), {}, None
    for day, tables in alone.items():
        silver = {t: SILVER_TRANSFORMS[t](tables[t], jobs.AS_OF) for t in ("crm_cust_info", "erp_cust_az12", "erp_loc_a101")}
        now = defaultdict(set)
        for row in dim_customers(*silver.values()).select("customer_id", "customer_key").collect():
            now[row.customer_id].add(row.customer_key)
        expected |= {(day, last, i, min(before[i]), min(keys), len(before[i]), len(keys))
                     for i, keys in now.items() if i in before and before[i] != keys}
        before, last = now, day
    assert expected and {tuple(r) for r in deliveries.customer_key_stability(lines).collect()} == expected


def test_changes_of_single_rows(spark):
    category = "erp/PX_CAT_G1V2_1.csv"
    lines = delivered(spark, (JAN, {category: ["A,x,y,Yes", "A,x,y,Yes", "B,,y,No"]}),
                      (FEB, {"erp/PX_CAT_G1V2_7.csv": ["B,,y,No", "A,x,y,Yes", "too,few"]}), (MAR, {"erp/LOC_A101_1.csv": ["CU-1,DE"]}))
    found = {(r[0], r[1]): tuple(r[2:]) for r in deliveries.delivery_changes(lines.unionByName(lines)).collect()}
    assert len(found) == 18
    assert [found[day, "erp_px_cat_g1v2"] for day in (JAN, FEB, MAR)] == [(3, 3, 0, 0), (2, 0, 1, 2), (0, 0, 2, 0)]
    assert found[MAR, "erp_loc_a101"] == (1, 1, 0, 0)
    assert deliveries.delivery_changes(lines.limit(0)).count() == 0
    assert deliveries.customer_key_stability(lines.limit(0)).count() == 0


def test_history_keeps_failures_of_both_layers(spark):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), "h_")
    sale = "SO1,P1,1,{},20240107,20240108,10,2,5".format
    lines = delivered(
        spark, (JAN, {"crm/sales_details_1.csv": [sale(20240105)]}),
        (FEB, {"crm/sales_details_1.csv": [sale(20240231)], "crm/cust_info_1.csv": ["1,CU1,A,B,S,F,2024-01-01"]}),
        (MAR, {"crm/cust_info_1.csv": ["2,CU2,A,B,S,F,2024-01-01"], "crm/prd_info_1.csv": ["x", "y", "z"]}),
        (APR, {"erp/LOC_A101_1.csv": ["CU-1,DE", "CU-2"]}))
    for calls in (1, 2):
        found = {(r.delivered_on, r.layer, r.table_name): r for r in loads.load_deliveries(lines, warehouse, jobs.AS_OF, max_errors=2).collect()}
        assert len(found) == 48 and len({r.run_id for r in found.values()}) == 4
        assert warehouse.table(AUDIT, loads.HISTORY_TABLE).count() == 48 * calls

    def told(day, layer):
        return [(found[day, layer, t].status, found[day, layer, t].rows_loaded, found[day, layer, t].rows_rejected) for t in TABLE_ORDER]

    loaded, skipped = ("loaded", 0, 0), ("skipped", None, None)
    assert told(JAN, "bronze") == [loaded, loaded, ("loaded", 1, 0), loaded, loaded, loaded]
    assert told(FEB, "silver") == [("loaded", 1, None), ("loaded", 0, None), ("failed", None, None)] + [skipped] * 3
    assert "20240231" in found[FEB, "silver", "crm_sales_details"].error
    assert told(MAR, "bronze") == [("loaded", 1, 0), ("failed", None, 3)] + [skipped] * 4 and told(MAR, "silver") == [skipped] * 6
    assert "3 rejected lines" in found[MAR, "bronze", "crm_prd_info"].error
    assert told(APR, "bronze")[4] == ("loaded", 1, 1)
    assert all(r.seconds <= r.layer_seconds and (r.error is None) == (r.status != "failed") for r in found.values())
    assert [r.reason for r in loads.stored_rejects(warehouse).collect()] == ["expected 2 fields, found 1"]


def test_failed_and_skipped_tables_keep_their_contents(spark):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), "k_")
    good = {"crm/cust_info_1.csv": ["1,CU1,A,B,S,F,2024-01-01"], "crm/prd_info_1.csv": ["1,AA-BB-P,N,1,R,2024-01-01,"], "erp/LOC_A101_1.csv": ["CU-1,DE"]}
    bad = {"crm/cust_info_1.csv": ["2,CU2,A,B,S,F,2024-01-01"], "crm/prd_info_1.csv": ["x"], "erp/LOC_A101_1.csv": ["CU-9,FR"]}
    loads.load_deliveries(delivered(spark, (JAN, good), (FEB, bad)), warehouse, jobs.AS_OF, max_errors=0)
    assert [r.cst_id for r in warehouse.table("bronze", "crm_cust_info").collect()] == [2]
    assert [r.prd_key for r in warehouse.table("bronze", "crm_prd_info").collect()] == ["AA-BB-P"]
    assert [r.cid for r in warehouse.table("bronze", "erp_loc_a101").collect()] == ["CU-1"]
    assert [r.cst_id for r in warehouse.table("silver", "crm_cust_info").collect()] == [1]


def test_reset_leaves_no_old_rows(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    warehouse = Warehouse(spark, root, "r_")
    loads.load_deliveries(delivered(spark, (JAN, {"crm/cust_info_1.csv": ["1,CU1,A,B,S,F,2024-01-01"]})), warehouse, jobs.AS_OF)
    loads.publish_gold(loads.stored_layer(warehouse, "silver"), warehouse)
    found = {(r.layer, r.table_name): (r.rows_before, r.rows_after) for r in loads.reset_warehouse(Warehouse(spark, root, "r_")).collect()}
    assert len(found) == 15 and {after for _, after in found.values()} == {0}
    assert {k for k, (before, _) in found.items() if before} == {
        ("bronze", "crm_cust_info"), ("silver", "crm_cust_info"), ("gold", "dim_customers")}
    later = Warehouse(spark, root, "r_")
    assert {layer: {t: s.simpleString() for t, s in ((t, later.table(layer, t).schema) for t in TABLE_ORDER)} for layer in ("bronze",)} == {
        "bronze": {t: s.simpleString() for t, s in BRONZE.items()}}
    assert spark.table("r_silver.crm_cust_info").count() == 0 and not spark.catalog.tableExists("r_gold.dim_customers")
    assert later.table(AUDIT, loads.HISTORY_TABLE).count() == 12

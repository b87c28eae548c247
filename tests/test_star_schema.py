"""Silver and gold tables against rows written by hand.  The customers and products are made up for the test."""

from datetime import date, datetime

import pytest

from strata.plans import audits, checks, reports
from strata.plans.gold import build_gold_model
from strata.plans.silver import SILVER_TRANSFORMS
from strata.schemas import BRONZE

AS_OF = datetime(2025, 1, 1, 12)
ROWS = {
    "crm_cust_info": [
        (1, "CU1", " Ann ", "Lee", "s", "F ", date(2020, 1, 1)), (1, "CU1", "Anna", "Lee", "M", None, date(2021, 1, 1)),
        (2, "cu2", "Bo", None, "?", "m", None), (None, "CU9", "X", "Y", "S", "F", date(2020, 1, 1))],
    "crm_prd_info": [
        (10, "AA-BB-P1", "Old", None, "R ", datetime(2020, 1, 1), None), (11, "AA-BB-P1", "New", 7, "m", datetime(2021, 6, 1, 8), None),
        (12, "CC-DD-P2", "Two", 5, "x", datetime(2020, 1, 1), datetime(2019, 1, 1))],
    "crm_sales_details": [
        ("SO1", "P1", 1, 20210105, 20210107, 0, 10, 2, 5), ("SO2", "P2", 2, 20210105, 2021, None, None, 3, -4),
        ("SO3", "P9", 7, 20210105, 20210107, 20210109, 9, 2, None)],
    "erp_cust_az12": [("NASCU1", date(1990, 5, 1), "female"), ("CU2", date(2090, 1, 1), "F")],
    "erp_loc_a101": [("CU-1", "DE"), ("CU-2", " ")],
    "erp_px_cat_g1v2": [("AA_BB", "Bikes", "Road", "Yes")],
}


@pytest.fixture(scope="module")
def silver(spark):
    return {t: SILVER_TRANSFORMS[t](spark.createDataFrame(ROWS[t], BRONZE[t]), AS_OF) for t in ROWS}


@pytest.fixture(scope="module")
def gold(silver):
    return build_gold_model(silver)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_silver_rows(silver):
    assert rows(silver["crm_cust_info"], "cst_id", "cst_firstname", "cst_marital_status", "cst_gndr") == [
        (1, "Anna", "Married", "N/A"), (2, "Bo", "N/A", "Male")]
    assert rows(silver["crm_prd_info"], "prd_id", "prd_cat_id", "prd_key", "prd_cost", "prd_end_dt") == [
        (10, "AA_BB", "P1", 0, date(2021, 5, 31)), (11, "AA_BB", "P1", 7, None), (12, "CC_DD", "P2", 5, None)]
    assert rows(silver["crm_sales_details"], "sls_ord_num", "sls_ship_dt", "sls_due_dt", "sls_sales", "sls_price") == [
        ("SO1", date(2021, 1, 7), None, 10, 5), ("SO2", None, None, 12, 4), ("SO3", date(2021, 1, 7), date(2021, 1, 9), 9, 4)]
    assert rows(silver["erp_cust_az12"], "cid", "bdate", "gen") == [("CU1", date(1990, 5, 1), "Female"), ("CU2", None, "Female")]


def test_gold_rows(gold):
    assert rows(gold.dim_customers, "customer_key", "customer_id", "gender", "country", "birth_date") == [
        (1, 1, "Female", "Germany", date(1990, 5, 1)), (2, 2, "Male", "N/A", None)]
    assert rows(gold.dim_products, "product_key", "product_id", "category") == [(1, 12, None), (2, 11, "Bikes")]
    assert rows(gold.fact_sales, "order_number", "product_key", "customer_key", "sales_amount") == [
        ("SO1", 2, 1, 10), ("SO2", 1, 2, 12), ("SO3", None, None, 9)]


def test_check_suites(spark, silver, gold):
    raw = spark.createDataFrame(ROWS["crm_sales_details"], BRONZE["crm_sales_details"])
    found = {r.check_name: r.violation_count for r in checks.silver_check_suite(silver, raw, AS_OF).collect()}
    assert len(found) == 16 and {k: n for k, n in found.items() if n} == {"check_raw_due_dates": 1, "check_sales_amounts": 1}
    assert {r.check_name: r.violation_count for r in checks.gold_check_suite(gold).collect()} == {
        "check_customer_key_unique": 0, "check_product_key_unique": 0, "check_fact_references": 1}


def test_product_margin(silver):
    # SO1: 2 units at 0 (no cost sent); SO2: 3 at 5; SO3 has no product version.
    assert rows(reports.product_margin_by_year(silver["crm_sales_details"], silver["crm_prd_info"]), "*") == [
        ("P1", 2021, 1, 1, 10, 0, 10), ("P2", 2021, 1, 1, 12, 15, -3), ("P9", 2021, 1, 0, None, None, None)]


def test_margin_counts_a_line_once_under_two_valid_versions(spark):
    sales = spark.createDataFrame(
        [("p1 ", date(2021, 1, 5), 10, 2), ("P1", date(2021, 1, 5), None, 2), ("P1", date(2019, 1, 5), 7, 1), (None, date(2021, 1, 5), 1, 1)],
        "sls_prd_key string, sls_order_dt date, sls_sales int, sls_quantity int")
    products = spark.createDataFrame(
        [("P1", date(2020, 1, 1), None, 3), ("P1", date(2020, 6, 1), date(2021, 1, 5), 4), ("P1", None, None, 9)],
        "prd_key string, prd_start_dt date, prd_end_dt date, prd_cost int")
    assert rows(reports.product_margin_by_year(sales, products), "*") == [
        ("P1", 2019, 1, 0, None, None, None), ("P1", 2021, 2, 1, 10, 8, 2)]


def test_product_category_mismatch(spark):
    products = spark.createDataFrame(
        [(1, 10, "P1", "AA_BB", "Bikes", "Road"), (2, 11, "p1 ", "CC_DD", None, None), (3, 12, "P2", "AA_BB", "Bikes", "Road"),
         (4, 13, "P2", "aa_bb", "Bikes", "Road"), (5, 14, None, "AA_BB", "Bikes", "Road"), (6, 15, None, "CC_DD", None, None)],
        "product_key long, product_id long, product_number string, category_id string, category string, subcategory string")
    assert rows(audits.product_category_mismatch(products), "product_key", "category_ids") == [(1, 2), (2, 2)]


def test_customer_source_reconciliation(spark):
    customers = spark.createDataFrame([("CU1", "Male"), ("cu2 ", "N/A"), ("CU3", None), (None, "Male")], "cst_key string, cst_gndr string")
    demographics = spark.createDataFrame([("CU1", "Female"), ("CU1", "Male"), ("CU2", "Male"), ("CU3", "Male")], "cid string, gen string")
    locations = spark.createDataFrame([("CU1",), ("CU2",), ("CU4",)], "cid string")
    assert rows(audits.customer_source_reconciliation(customers, demographics, locations), "*") == [
        ("CU1", 1, 2, 1, True), ("CU3", 1, 1, 0, False), ("CU4", 0, 0, 1, False)]


def test_one_dimension_needs_no_other_tables(silver):
    only = {t: silver[t] for t in ("crm_prd_info", "erp_px_cat_g1v2")}
    assert checks.check_product_key_unique(build_gold_model(only).dim_products).count() == 0


def test_pairs_of_a_large_order_are_spread(spark):
    items = spark.createDataFrame([("SO1", f"P{i:02}") for i in range(40)] + [("SO2", "P00"), ("SO2", "P01")], "order string, product string")
    whole = rows(reports.order_pairs(items), "*")
    assert len(whole) == 40 * 39 // 2 + 1
    assert rows(reports.order_pairs(items, block=6), "*") == whole

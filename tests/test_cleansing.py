"""Edge cases of the cleansing rules on small hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.functions import codes
from strata.operators import cleanse
from strata.plans import silver

AS_OF = dt.datetime(2025, 1, 1, 12, 0, 0)


def test_amount_and_price_repair_truth_table(spark):
    # (sales, quantity, price) -> (repaired sales, repaired price)
    cases = [
        ((20, 2, 10), (20, 10)), ((None, 2, 10), (20, 10)), ((0, 2, 10), (20, 10)), ((-20, 2, 10), (20, 10)),
        ((25, 2, 10), (20, 10)), ((20, 2, -10), (20, 10)), ((20, 2, None), (20, 10)), ((25, 2, None), (25, 12)),
        ((-25, 2, None), (None, -12)), ((None, 2, None), (None, None)), ((20, 2, 0), (0, 0)),
        ((20, 0, None), (20, None)), ((20, 0, 10), (0, 10)), ((20, None, 10), (20, 10)), ((20, -2, 10), (-20, 10)),
        ((-7, 2, None), (None, -3)),
    ]
    df = spark.createDataFrame([c[0] for c in cases], "s int, q int, p int")
    got = cleanse.repair_line_amounts(df, "s", "q", "p").collect()
    assert [(r.s, r.p) for r in got] == [c[1] for c in cases]


@pytest.mark.parametrize("value,label", [
    ("S", "Single"), ("s", "Single"), ("S ", "Single"), (" S", "N/A"), ("Single", "N/A"), (None, "N/A"),
    ("M", "Married"), ("m  ", "Married")])
def test_marital_status_ignores_only_trailing_spaces(spark, value, label):
    df = spark.createDataFrame([(value,)], "c string")
    assert df.select(codes.map_codes("c", codes.MARITAL_STATUS, trim=False)).first()[0] == label


@pytest.mark.parametrize("mapping,value,label", [
    (codes.PRODUCT_LINE, "R ", "Road"), (codes.PRODUCT_LINE, " r", "Road"), (codes.PRODUCT_LINE, "Z", "N/A"),
    (codes.PRODUCT_LINE, None, "N/A"), (codes.ERP_GENDER, "Male", "Male"), (codes.ERP_GENDER, "MALE", "Male"),
    (codes.ERP_GENDER, " m ", "Male"), (codes.ERP_GENDER, " ", "N/A"), (codes.ERP_GENDER, "U", "N/A"),
    (codes.COUNTRY, " us ", "USA"), (codes.COUNTRY, "DE", "Germany"), (codes.COUNTRY, "United Kingdom", "UK"),
    (codes.COUNTRY, "UK", "N/A"), (codes.COUNTRY, "FR", "N/A"), (codes.COUNTRY, None, "N/A")])
def test_trimmed_code_mappings(spark, mapping, value, label):
    df = spark.createDataFrame([(value,)], "c string")
    assert df.select(codes.map_codes("c", mapping, trim=True)).first()[0] == label


def test_composite_key_split(spark):
    df = spark.createDataFrame([("AA-BB-X-1",), ("AA-BB",), (None,), ("CY-RB-R01  ",)], "k string")
    got = cleanse.split_composite_key(df, "k", "cat", "rest").select("cat", "rest").collect()
    assert [tuple(r) for r in got] == [("AA_BB", "X-1"), ("AA_BB", ""), (None, None), ("CY_RB", "R01")]


def test_int_dates(spark):
    df = spark.createDataFrame([(20240229,), (0,), (1998,), (202401311,), (None,), (-1,)], "d int")
    got = [r[0] for r in cleanse.parse_int_dates(df, ["d"]).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None]


@pytest.mark.parametrize("bad", [20240231, -1234567])
def test_eight_character_non_date_fails_the_job(spark, bad):
    df = spark.createDataFrame([(bad,)], "d int")
    with pytest.raises(Exception, match="not a calendar date"):
        cleanse.parse_int_dates(df, ["d"]).collect()
    assert cleanse.parse_int_dates(df, ["d"], on_invalid="null").first()[0] is None


def test_prefix_and_hyphen_removal(spark):
    df = spark.createDataFrame([("NASCU1",), ("nasCU1",), ("CU1",), ("NASNAS1",), ("XNAS1",), (None,)], "cid string")
    assert [r[0] for r in cleanse.strip_prefix(df, "cid", "NAS").collect()] == ["CU1", "CU1", "CU1", "NAS1", "XNAS1",
                                                                                None]
    df2 = spark.createDataFrame([("CU-0-1",)], "cid string")
    assert cleanse.remove_chars(df2, "cid", "-").first()[0] == "CU01"


def test_future_birth_dates(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 2),), (dt.date(2025, 1, 1),), (dt.date(1910, 1, 1),)], "b date")
    got = [r[0] for r in cleanse.null_future_dates(df, "b", AS_OF).collect()]
    assert got == [None, dt.date(2025, 1, 1), dt.date(1910, 1, 1)]


def test_customer_dedup_picks_latest_and_breaks_ties(spark):
    rows = [
        (1, "K1", "a", "x", "S", "M", dt.date(2020, 1, 1)),
        (1, "K1", "b", "x", "S", "M", dt.date(2020, 2, 1)),
        (1, "K1", "c", "x", "S", "M", None),
        (2, "K2", "z", "x", "M", "F", None),
        (3, "K3b", "a", "x", "M", "F", dt.date(2021, 1, 1)),
        (3, "K3a", "a", "x", "M", "F", dt.date(2021, 1, 1)),
        (3, "K3a", "a", "x", "M", "F", dt.date(2021, 1, 1)),
        (None, "K4", " pad ", "x", "S", "M", dt.date(2021, 1, 1)),
    ]
    bronze = spark.createDataFrame(rows, "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
                                         "cst_marital_status string, cst_gndr string, cst_create_date date")
    got = {r.cst_id: r for r in silver.silver_customers(bronze, AS_OF).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1].cst_firstname == "b"
    assert got[2].cst_firstname == "z"
    assert got[3].cst_key == "K3a"
    assert got[1].dwh_create_date == AS_OF


def test_product_validity_uses_raw_key_and_next_start(spark):
    schema = ("prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
              "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz")
    rows = [
        (1, "AA-BB-X-1", "n", None, "R ", dt.datetime(2023, 3, 1), dt.datetime(2000, 1, 1)),
        (2, "aa-bb-X-1 ", "n", 5, "m", dt.datetime(2024, 3, 1, 10, 30), None),
        (3, "CC-DD-X-1", "n", -5, None, dt.datetime(2023, 3, 1), None),
        (4, "EE-FF-Y", "n", 0, "T", dt.datetime(2022, 1, 1), None),
        (5, "EE-FF-Y", "n", 0, "T", dt.datetime(2022, 1, 1), None),
    ]
    out = {r.prd_id: r for r in silver.silver_products(spark.createDataFrame(rows, schema), AS_OF).collect()}
    assert out[1].prd_end_dt == dt.date(2024, 2, 29) and out[2].prd_end_dt is None
    assert out[3].prd_end_dt is None and out[3].prd_cat_id == "CC_DD" and out[3].prd_key == "X-1"
    assert out[1].prd_cost == 0 and out[3].prd_cost == -5
    assert out[1].prd_line == "Road" and out[2].prd_line == "Mountain" and out[3].prd_line == "N/A"
    assert out[2].prd_start_dt == dt.date(2024, 3, 1)
    # equal starts: the first version ends the day before it starts
    assert out[4].prd_end_dt == dt.date(2021, 12, 31) and out[5].prd_end_dt is None


def test_silver_sales_reads_raw_values_only(spark):
    schema = ("sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, sls_ship_dt int, "
              "sls_due_dt int, sls_sales int, sls_quantity int, sls_price int")
    df = spark.createDataFrame([("SO1", "P", 1, 20240101, 0, 2024, -25, 2, None)], schema)
    r = silver.silver_sales(df, AS_OF).first()
    assert (r.sls_sales, r.sls_price) == (None, -12)
    assert r.sls_order_dt == dt.date(2024, 1, 1) and r.sls_ship_dt is None and r.sls_due_dt is None


def test_no_python_in_silver_plans(spark):
    schema = ("sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, sls_ship_dt int, "
              "sls_due_dt int, sls_sales int, sls_quantity int, sls_price int")
    df = spark.createDataFrame([("SO1", "P", 1, 20240101, 20240102, 20240103, 10, 1, 10)], schema)
    plan = silver.silver_sales(df, AS_OF)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_load_timestamp_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("AC_BR", "Acc", "Racks", "Yes")], "id string, cat string, subcat string, "
                                                                    "maintenance string")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert silver.silver_categories(df, AS_OF).first().dwh_create_date == AS_OF
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")

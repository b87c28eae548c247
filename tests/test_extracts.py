"""Parsing raw extract lines into typed bronze rows and quarantined rejects."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.sources import extracts

LINES = "file_name string, line_no bigint, line string"


def _parse(spark, table, lines):
    parsed = extracts.parse_extract_lines(spark.createDataFrame(lines, LINES), table)
    return (sorted(tuple(r) for r in extracts.accepted_rows(parsed, table).collect()),
            sorted((r.file_name, r.line_no, r.reason) for r in extracts.rejected_lines(parsed, table).collect()))


def test_category_lines_keep_values_as_sent(spark):
    # Made-up extract lines for the test: header with a byte-order mark, CRLF
    # and plain endings, quotes and padding, an empty field, a repeated line
    # and a trailing empty line.
    f = "source_erp/PX_CAT_G1V2_0000001.csv"
    lines = [(f, 1, "﻿ID,CAT,SUBCAT,MAINTENANCE\r"), (f, 2, 'AC_BR,"Acc", Racks ,Yes\r'),
             (f, 3, "AC_BS,Acc,,No"), (f, 3, "AC_BS,Acc,,No"), (f, 4, "AC_XX,Acc,Too,Many,Fields"),
             (f, 5, "AC_YY,Acc"), (f, 6, "AC_ZZ," + "x" * 51 + ",a,No"), (f, 7, "")]
    accepted, rejected = _parse(spark, "erp_px_cat_g1v2", lines)
    assert accepted == [("AC_BR", '"Acc"', " Racks ", "Yes"), ("AC_BS", "Acc", None, "No")]
    assert [(r[1], r[2].split(":")[0].split(" ")[0]) for r in rejected] == [(4, "expected"), (5, "expected"),
                                                                           (6, "cat")]


def test_typed_fields(spark):
    # Made-up CRM product lines: good and bad integers, dates and timestamps.
    f = "source_crm/prd_info_0000002.csv"
    lines = [(f, 1, "prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt"),
             (f, 2, "1,CY-RB-R1,Bike,-0012,R ,2020-02-29,\r"),
             (f, 3, "2,CY-RB-R1,Bike, 12,R,2020-02-29,"),
             (f, 4, "3,CY-RB-R1,Bike,12,R,2021-02-29,"),
             (f, 5, "4,CY-RB-R1,Bike,99999999999,R,2021-01-01,"),
             (f, 6, "5,CY-RB-R1,Bike,1,R,2021-01-01 10:00:00,"),
             (f, 7, "x6,CY-RB-R1,Bike,1,R,2021-01-01,")]
    accepted, rejected = _parse(spark, "crm_prd_info", lines)
    assert accepted == [(1, "CY-RB-R1", "Bike", -12, "R ", dt.datetime(2020, 2, 29), None)]
    assert [r[1] for r in rejected] == [3, 4, 5, 6, 7]


def test_files_route_by_name_stem(spark):
    lines = [("a/sales_details_1.csv", 2, "SO1,P,1,20240101,20240102,20240103,10,1,10"),
             ("a/cust_info_1.csv", 2, "1,CU1,A,B,S,M,2020-01-01")]
    accepted, _ = _parse(spark, "crm_sales_details", lines)
    assert accepted == [("SO1", "P", 1, 20240101, 20240102, 20240103, 10, 1, 10)]
    assert spark.createDataFrame(lines, LINES).select(extracts.file_stem()).collect()[1][0] == "cust_info"


def test_accepted_plus_rejected_equals_distinct_data_lines(spark):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    lines = spark.read.parquet(f"{folder}/extract_lines.parquet")
    for table, stem in extracts.EXTRACT_STEMS.items():
        parsed = extracts.parse_extract_lines(lines, table)
        total = parsed.count()
        accepted = extracts.accepted_rows(parsed, table).count()
        rejected = extracts.rejected_lines(parsed, table).count()
        assert accepted + rejected == total


def test_load_from_csv_files(spark, tmp_path):
    # Made-up extract files for the test: CRLF endings, a final line without a
    # newline, an upper-case header, and one line with a bad integer.
    crm = tmp_path / "source_crm"
    erp = tmp_path / "source_erp"
    crm.mkdir()
    erp.mkdir()
    (crm / "cust_info_0000001.csv").write_bytes(
        b"cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date\r\n"
        b"1,CU1, Ann ,Lee,S,F,2020-01-01\r\n2x,CU2,Bo,Ng,M,M,2020-01-02\r\n3,CU3,Cy,Ox,,,\r\n")
    (erp / "PX_CAT_G1V2_0000001.csv").write_bytes(b"ID,CAT,SUBCAT,MAINTENANCE\nAC_BR,Acc,Racks,Yes")
    from strata.plans import loads
    from strata.sources.warehouse import Warehouse
    warehouse = Warehouse(spark, root=str(tmp_path / "warehouse"), namespace_prefix="csv_")
    with pytest.raises(loads.LoadError):
        loads.load_bronze_files(spark, str(tmp_path), warehouse, max_errors=0)
    report = {r.table_name: r for r in loads.load_bronze_files(spark, str(tmp_path), warehouse).collect()}
    assert (report["crm_cust_info"].rows_loaded, report["crm_cust_info"].rows_rejected) == (2, 1)
    assert report["erp_px_cat_g1v2"].rows_loaded == 1
    rows = sorted(tuple(r) for r in warehouse.table("bronze", "crm_cust_info").collect())
    assert rows == [(1, "CU1", " Ann ", "Lee", "S", "F", dt.date(2020, 1, 1)), (3, "CU3", "Cy", "Ox", None, None, None)]
    parsed = extracts.read_extract(spark, str(tmp_path), "crm_cust_info")
    assert extracts.rejected_lines(parsed, "crm_cust_info").first().line_no == 3


def test_line_numbers_across_file_splits(spark, tmp_path):
    # Made-up extract file large enough to be read in many small splits.
    lines = ["id,cat,subcat,maintenance"] + [f"C{i:05d},Cat {i},Sub,{'Yes' if i % 2 else 'No'}" for i in range(3000)]
    (tmp_path / "PX_CAT_G1V2_0000009.csv").write_text("\r\n".join(lines) + "\r\n")
    (tmp_path / "LOC_A101_0000001.csv").write_text("cid,country\nCU-1,DE\nCU-2,US")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        got = extracts.read_extract_files(spark, str(tmp_path))
        assert got.rdd.getNumPartitions() > 5
        rows = {(r.file_name.rsplit("/", 1)[-1], r.line_no): r.line for r in got.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    for n, text in enumerate(lines, start=1):
        assert rows[("PX_CAT_G1V2_0000009.csv", n)] == text + "\r"
    assert rows[("LOC_A101_0000001.csv", 3)] == "CU-2,US"
    assert ("PX_CAT_G1V2_0000009.csv", len(lines) + 1) not in rows or rows[
        ("PX_CAT_G1V2_0000009.csv", len(lines) + 1)] == ""

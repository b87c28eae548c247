"""Customer history and quality alerts over deliveries.  Lines written out here are made up for the test."""

import logging
import tempfile
from datetime import timedelta

from conftest import data_dir
from strata import jobs
from strata.plans import alerts
from strata.plans.customer_history import STATE, TABLE, extend_customer_history
from strata.plans.deliveries import delivered_rows
from strata.plans.gold import dim_customers
from strata.plans.silver import SILVER_TRANSFORMS
from strata.schemas import BRONZE
from strata.sources import extracts
from strata.sources.tables import read_deliveries
from strata.sources.warehouse import AUDIT, Warehouse
from test_deliveries import APR, FEB, JAN, MAR, delivered

CUSTOMER_TABLES = ("crm_cust_info", "erp_cust_az12", "erp_loc_a101")


def new_warehouse(spark, prefix):
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), prefix)


def test_valid_rows_of_each_day_are_its_customers(spark):
    lines = read_deliveries(spark, data_dir("sf0.001")).unionByName(read_deliveries(spark, data_dir("odd"))).distinct()
    days = sorted({r[0] for r in lines.select("delivered_on").collect()})
    history = extend_customer_history(lines, new_warehouse(spark, "ch_"), jobs.AS_OF).collect()
    assert len({r.durable_key for r in history}) == len({r.customer_id for r in history}) < len(history)
    for day in days:
        alone = lines.filter(f"delivered_on = '{day}'").drop("delivered_on")
        silver = [SILVER_TRANSFORMS[t](extracts.accepted_rows(extracts.parse_extract_lines(alone, t), t), jobs.AS_OF) for t in CUSTOMER_TABLES]
        expected = {}
        for row in dim_customers(*silver).orderBy("customer_key").collect():
            expected.setdefault(row.customer_id, tuple(row[c] for c in STATE))
        valid = [r for r in history if r.valid_from <= day and (r.valid_to is None or day <= r.valid_to)]
        assert len(valid) == len(expected) and {r.customer_id: tuple(r[c] for c in STATE) for r in valid} == expected


def test_later_deliveries_extend_the_history(spark):
    def crm(*names):
        return {"crm/cust_info_1.csv": [f"{i},CU{i},{name},B,S,F,2024-01-01" for i, name in enumerate(names, 1) if name]}

    lines = delivered(spark, (JAN, crm("Ann", "Bea")), (FEB, crm("Ann", "")), (MAR, crm("Anna", "Bea")), (APR, crm("Anna", "Bea")))
    expected = {(1, "Ann", JAN, MAR - timedelta(1)), (1, "Anna", MAR, None), (2, "Bea", JAN, FEB - timedelta(1)), (2, "Bea", MAR, None)}
    warehouse = new_warehouse(spark, "cx_")
    for day in (JAN, FEB, MAR, APR, APR):
        given = lines.filter(f"delivered_on <= '{day}'")
        closed = [f for f in (warehouse.current("gold", TABLE) or []) if f.endswith("is_current=false")]
        found = extend_customer_history(given, warehouse, jobs.AS_OF)
        assert set(closed) <= set(warehouse.current("gold", TABLE))  # the past is not written again
    for rows in (found, warehouse.table("gold", TABLE), extend_customer_history(lines, warehouse, jobs.AS_OF, rebuild=True)):
        versions = [(r.customer_id, r.first_name, r.valid_from, r.valid_to) for r in rows.collect()]
        assert len(versions) == 4 and set(versions) == expected
    assert extend_customer_history(lines.limit(0), new_warehouse(spark, "cy_"), jobs.AS_OF).count() == 0


def test_alerts_tell_violations_and_checks_that_cannot_run(spark, caplog):
    sale = "SO1,P1,1,{},20240107,20240108,10,2,5".format
    people = ["1,CU1 ,A,B,S,F,2024-01-01"]
    lines = delivered(spark, (JAN, {"crm/sales_details_1.csv": [sale(20240105), sale(20240110)], "crm/cust_info_1.csv": people}),
                      (FEB, {"crm/sales_details_1.csv": [sale(20240231)], "crm/cust_info_1.csv": ["1,CU1,A,B,S,F,2024-01-01", "too,few"]}))
    warehouse = new_warehouse(spark, "qa_")
    with caplog.at_level(logging.WARNING, logger=alerts.__name__):
        found = {(r.delivered_on, r.check_name): tuple(r[2:]) for r in alerts.check_deliveries(lines.unionByName(lines), warehouse, jobs.AS_OF).collect()}
    assert len(found) == 38 and warehouse.table(AUDIT, alerts.TABLE).count() == 38
    assert found[JAN, "check_sales_date_order"] == (1, None, True) and found[FEB, "check_sales_date_order"] == (None, 1, True)
    assert found[JAN, "check_customer_key_padding"] == (1, None, True) and found[FEB, "check_customer_key_padding"] == (0, 1, False)
    assert found[JAN, "check_fact_references"] == (2, None, True) and found[FEB, "check_fact_references"] == (None, 2, True)
    assert found[FEB, "check_customer_key_unique"] == (0, 0, False)
    assert len(caplog.records) == sum(alert for _, _, alert in found.values())


def test_lines_are_parsed_once_for_all_deliveries(spark, monkeypatch):
    parsed = []
    monkeypatch.setattr(alerts, "delivered_rows", lambda lines, table: parsed.append(table) or delivered_rows(lines, table))
    people = {"crm/cust_info_1.csv": ["1,CU1,A,B,S,F,2024-01-01"]}
    found = alerts.check_deliveries(delivered(spark, (JAN, people), (FEB, people), (MAR, people)), new_warehouse(spark, "qo_"), jobs.AS_OF)
    assert found.count() == 57 and sorted(parsed) == sorted(BRONZE)

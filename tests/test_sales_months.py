"""The sales table stored by order month.  Lines written out here are made up for the test."""

import tempfile
from collections import Counter, defaultdict

from conftest import data_dir
from strata import jobs
from strata.plans import deliveries
from strata.plans.sales_months import TABLE, refresh_sales_months
from strata.plans.silver import silver_sales
from strata.sources.tables import read_deliveries
from strata.sources.warehouse import Warehouse
from test_deliveries import FEB, JAN, MAR, delivered


def by_month(rows):
    months = defaultdict(Counter)
    for row in rows:
        months[row.sls_order_dt and row.sls_order_dt.replace(day=1)][tuple(row)] += 1
    return months


def total(lines):
    known = [row[6] * n for row, n in lines.items() if row[6] is not None]
    return sum(known) if known else None


def test_table_equals_each_applied_delivery(spark):
    lines = read_deliveries(spark, data_dir("odd"))
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), "sm_")
    before, applied = defaultdict(Counter), 0
    for day in deliveries.delivery_days(lines):
        alone = lines.filter(f"delivered_on = '{day}'")
        bronze = deliveries.delivered_rows(alone, "crm_sales_details").drop("delivered_on")
        report = {r.order_month: tuple(r[2:]) for r in refresh_sales_months(alone, warehouse, jobs.AS_OF).collect()}
        if not deliveries.has_impossible_dates(bronze):
            now, applied = by_month(silver_sales(bronze, jobs.AS_OF).collect()), applied + 1
            assert report == {m: (before[m].total(), now[m].total(), total(before[m]), total(now[m]))
                              for m in set(before) | set(now) if before[m] != now[m]}
            before = now
        else:
            assert not report
        stored = by_month(warehouse.table("silver", TABLE).collect())
        assert {m: c for m, c in stored.items() if c} == {m: c for m, c in before.items() if c}
    assert applied


def test_unchanged_months_and_skipped_deliveries(spark):
    sale = "SO{},P1,1,{},20240307,20240308,10,2,5".format
    name = "crm/sales_details_1.csv"
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), "sn_")
    first = delivered(spark, (JAN, {name: [sale(1, 20240105), sale(2, 20240205), sale(3, 0)]}))
    assert refresh_sales_months(first, warehouse, jobs.AS_OF).count() == 3
    folders = warehouse.current("silver", TABLE)
    later = delivered(spark, (FEB, {name: [sale(1, 20240231)]}), (MAR, {name: [sale(3, 0), sale(1, 20240105), sale(1, 20240105)]}))
    found = {r.order_month: tuple(r[2:]) for r in refresh_sales_months(later, warehouse, jobs.AS_OF).collect()}
    assert found == {JAN: (1, 2, 10, 20), FEB: (1, 0, 10, None)}
    kept = set(folders) & set(warehouse.current("silver", TABLE))
    assert [f.rsplit("=", 1)[-1] for f in kept] == ["none"] and warehouse.table("silver", TABLE).count() == 3
    assert refresh_sales_months(later.limit(0), warehouse, jobs.AS_OF).count() == 0

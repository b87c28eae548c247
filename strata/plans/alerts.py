"""Quality checks of every delivery, kept in an audit table, with an alert for each result above its threshold."""

from __future__ import annotations

import datetime as _dt
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators import quality
from strata.plans import checks
from strata.plans.deliveries import DAY, delivered_rows, delivery_days, has_impossible_dates
from strata.plans.gold import build_gold_model
from strata.plans.silver import build_silver
from strata.schemas import BRONZE
from strata.sources.warehouse import AUDIT, Warehouse

TABLE = "delivery_checks"
RESULTS = f"{DAY} date, check_name string, violation_count bigint, previous_count bigint, alert boolean"

#: Checks that read the silver sales table, which a delivery with impossible dates doesn't get.
SALES_CHECKS = ("check_sales_date_order", "check_sales_amounts", "check_fact_references")

#: Tables whose cleansing compares rows with each other, and so shuffles them.
SHUFFLED = ("crm_cust_info", "crm_prd_info")

#: Deliveries that are checked side by side; the many small jobs of one leave most of a cluster idle.
DELIVERIES_AT_ONCE = 3

log = logging.getLogger(__name__)


def _in_few_pieces(rows: DataFrame) -> DataFrame:
    """Rows dealt to as many pieces as the cluster works on at a time, so that small deliveries don't bring many tiny tasks."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)


def violations(bronze: dict[str, DataFrame], as_of: _dt.datetime) -> dict[str, int | None]:
    """Violations of each silver and gold check on one delivery; ``None`` for checks that can't run.

    Several checks read each silver table, so the tables are kept on disk meanwhile."""
    layer = build_silver(bronze, as_of)
    silver = {table: (_in_few_pieces(layer[table]) if table in SHUFFLED else layer[table]).persist(StorageLevel.DISK_ONLY) for table in BRONZE}
    every = checks.silver_checks(silver, bronze["crm_sales_details"], as_of) + checks.gold_checks(build_gold_model(silver))
    left_out = SALES_CHECKS if has_impossible_dates(bronze["crm_sales_details"]) else ()
    counts = quality.run_checks([check for check in every if check.name not in left_out]).collect()
    for table in silver.values():
        table.unpersist()
    return {check.name: None for check in every} | {r.check_name: r.violation_count for r in counts}


def check_deliveries(deliveries: DataFrame, warehouse: Warehouse, as_of: _dt.datetime, threshold: int = 0) -> DataFrame:
    """Run all checks on each delivery by itself.

    Returns the rows added to the audit table: the violations, those of the delivery before, and whether they
    raise an alert, which is also logged as a warning.  A check that can't run raises one too.  Lines are parsed once
    for all deliveries, and sorted by day so that a delivery reads little of the others.  The driver holds one
    number per delivery and check."""
    days = delivery_days(deliveries)
    delivered = {t: _in_few_pieces(delivered_rows(deliveries, t)).sortWithinPartitions(DAY).persist(StorageLevel.DISK_ONLY) for t in BRONZE}

    def violations_on(day: _dt.date) -> dict[str, int | None]:
        return violations({t: rows.filter(F.col(DAY) == F.lit(day)).drop(DAY) for t, rows in delivered.items()}, as_of)

    in_session = inheritable_thread_target(deliveries.sparkSession)
    with ThreadPoolExecutor(DELIVERIES_AT_ONCE) as pool:
        list(pool.map(in_session(DataFrame.count), delivered.values()))
        results = list(pool.map(in_session(violations_on), days))
    for table in delivered.values():
        table.unpersist()
    rows, before = [], {}
    for day, found in zip(days, results):
        for name, count in found.items():
            alert = count is None or count > threshold
            rows.append((day, name, count, before.get(name), alert))
            if alert:
                log.warning("delivery of %s: %s %s", day, name, "could not run" if count is None else f"found {count} violations")
        before = found
    return warehouse.append(AUDIT, TABLE, deliveries.sparkSession.createDataFrame(rows, RESULTS))

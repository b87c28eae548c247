"""A silver sales table stored by order month, of which a delivery replaces only the months that it changes."""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import month_start
from strata.plans.deliveries import DAY, delivered_rows, delivery_days, has_impossible_dates
from strata.plans.silver import silver_sales
from strata.schemas import LOAD_TIMESTAMP, SILVER
from strata.sources.warehouse import Stored, Warehouse

TABLE, MONTH = "sales_by_month", "order_month"
REPORT = f"{DAY} date, {MONTH} date, rows_before bigint, rows_after bigint, sales_before bigint, sales_after bigint"

log = logging.getLogger(__name__)


def changed_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Months whose order lines differ, repeated lines counted, with rows and sales on both sides.

    Load times are not compared.  Lines without an order date form the month NULL."""
    columns = [c for c in after.columns if c != LOAD_TIMESTAMP]
    sides = before.select(*columns, F.lit(1).alias("old"), F.lit(0).alias("new")).unionByName(
        after.select(*columns, F.lit(0).alias("old"), F.lit(1).alias("new")))
    lines = sides.groupBy(*columns).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))

    def sales(side: str):
        return F.sum(F.when(F.col(side) > 0, F.col("sls_sales").cast("long") * F.col(side)))

    return lines.groupBy(month_start("sls_order_dt").alias(MONTH)).agg(
        F.sum("old").alias("rows_before"), F.sum("new").alias("rows_after"), sales("old").alias("sales_before"),
        sales("new").alias("sales_after"), F.bool_or(F.col("old") != F.col("new")).alias("changed")).filter("changed").drop("changed")


def _label(month: _dt.date | None) -> str:
    return month.isoformat()[:7] if month else "none"


def apply_delivery(bronze_sales: DataFrame, warehouse: Warehouse, as_of: _dt.datetime) -> list[tuple]:
    """Bring the table to the state of one delivery; the changed months, as ``changed_months`` gives them.

    Changed months are written anew and exchanged in one step, so readers see all of the delivery or nothing, and the
    folders of other months stay as they are.  The driver holds one row per changed month."""
    sales, held = silver_sales(bronze_sales, as_of), warehouse.stored("silver", TABLE)
    months = [tuple(row) for row in changed_months(warehouse.read(held), sales).collect()]
    if not months:
        return []
    labels = [_label(month[0]) for month in months]
    label = F.coalesce(F.date_format("sls_order_dt", "yyyy-MM"), F.lit("none"))
    folder = warehouse.new_folder("silver", TABLE)
    warehouse.write(sales.withColumn(MONTH, label).filter(F.col(MONTH).isin(labels)).hint("rebalance", F.col(MONTH)), folder, partition_by=[MONTH])
    old = [stored for stored in held.folders if stored.rsplit("=", 1)[-1] in labels]
    if not warehouse.swap("silver", TABLE, old, Stored(warehouse.partitions(folder, f"{MONTH}=*"), sales.schema)):
        raise RuntimeError(f"{TABLE} was changed by another load; nothing was replaced")
    return months


def refresh_sales_months(deliveries: DataFrame, warehouse: Warehouse, as_of: _dt.datetime, rebuild: bool = False) -> DataFrame:
    """Apply deliveries in the order of their days and report how each changed month moved.

    A delivery with impossible dates is skipped with a warning.  ``rebuild`` starts from an empty table."""
    warehouse.create_layers()
    if rebuild or not warehouse.exists("silver", TABLE):
        warehouse.create_table("silver", TABLE, SILVER["crm_sales_details"])
    report = []
    for day in delivery_days(deliveries):
        bronze = delivered_rows(deliveries.filter(F.col(DAY) == F.lit(day)), "crm_sales_details").drop(DAY).persist(StorageLevel.DISK_ONLY)
        if has_impossible_dates(bronze):
            log.warning("delivery of %s skipped: it holds dates that don't exist", day)
        else:
            report += [(day, *month) for month in apply_delivery(bronze, warehouse, as_of)]
        bronze.unpersist()
    return deliveries.sparkSession.createDataFrame(report, REPORT)

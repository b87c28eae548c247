"""What changes from one delivery of the extracts to the next.

Every delivery is complete and replaces the one before, so a load alone doesn't tell
what is new.  All deliveries are compared at once: each row counts for its own delivery and,
with the opposite sign, for the next one, so one grouping lines up both sides however many
deliveries there are.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import int_date_problem
from strata.functions.text import match_key
from strata.operators import cleanse, model
from strata.operators.keys import add_running_total
from strata.schemas import BRONZE
from strata.sources import extracts

DAY = "delivered_on"


def delivery_days(deliveries: DataFrame) -> list[_dt.date]:
    """The days of all deliveries, in order."""
    return [r[0] for r in deliveries.select(DAY).distinct().orderBy(DAY).collect()]


def _day_after(days: list[_dt.date], steps: int = 1) -> Column:
    """The delivery after (or, with ``steps=-1``, before) that of a row; NULL if there is none."""
    pairs = zip(days, days[1:]) if steps == 1 else zip(days[1:], days)
    known = [F.lit(day) for pair in pairs for day in pair]
    return F.create_map(*known)[F.col(DAY)] if known else F.lit(None).cast("date")


def delivered_rows(deliveries: DataFrame, table: str) -> DataFrame:
    """Typed rows of one table in all deliveries; each delivered line counts once, rejected ones don't."""
    return extracts.accepted_rows(extracts.parse_extract_lines(deliveries, table, keep=[DAY]), table, keep=[DAY])


def has_impossible_dates(bronze_sales: DataFrame) -> bool:
    """Whether the silver sales load fails: eight digits that are no calendar date."""
    bad = [F.coalesce(int_date_problem(c) == "not_a_date", F.lit(False)) for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")]
    return not bronze_sales.filter(reduce(lambda a, b: a | b, bad)).isEmpty()


def _table_changes(deliveries: DataFrame, table: str, days: list[_dt.date]) -> DataFrame:
    columns = [f.name for f in BRONZE[table].fields]
    sides = F.explode(F.array(F.struct(F.col(DAY).alias("day"), F.lit(1).alias("now"), F.lit(0).alias("before")),
                              F.struct(_day_after(days).alias("day"), F.lit(0).alias("now"), F.lit(1).alias("before"))))
    counts = (delivered_rows(deliveries, table).select(*columns, sides.alias("side")).filter("side.day IS NOT NULL")
              .groupBy("side.day", *columns).agg(F.sum("side.now").alias("now"), F.sum("side.before").alias("before")))
    return counts.groupBy(F.col("day").alias(DAY), F.lit(table).alias("table_name")).agg(
        F.sum("now").alias("row_count"), F.sum(F.greatest(F.col("now") - F.col("before"), F.lit(0))).alias("added"),
        F.sum(F.greatest(F.col("before") - F.col("now"), F.lit(0))).alias("removed"),
        F.sum(F.least("now", "before")).alias("unchanged"))


def delivery_changes(deliveries: DataFrame) -> DataFrame:
    """Rows of each source table that a delivery adds, removes and keeps, against the delivery before it.

    Rows are equal when all columns are, NULLs included, and repeated rows count as often
    as they occur.  The first delivery adds everything."""
    days = delivery_days(deliveries)
    found = reduce(DataFrame.unionByName, [_table_changes(deliveries, table, days) for table in BRONZE])
    every = deliveries.sparkSession.createDataFrame([(day, table) for day in days for table in BRONZE], f"{DAY} date, table_name string")
    counts = ["row_count", "added", "removed", "unchanged"]
    return every.join(found, [DAY, "table_name"], "left").select(DAY, "table_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])


def _rows_per_id(rows: DataFrame, name: str) -> DataFrame:
    """How many ERP rows of a delivery hold each customer number."""
    return rows.groupBy(F.concat_ws(" ", DAY, match_key("cid")).alias("id"), F.col("cid").isNull().alias("blank")).agg(
        F.count("*").alias(name)).filter("NOT blank")


def customer_keys(deliveries: DataFrame) -> DataFrame:
    """Per delivery and customer, the smallest surrogate key and the number of rows that the customer dimension gives them.

    Keys are positions by customer id, so they follow from the number of rows of all smaller ids; the dimensions
    themselves are not built.  A customer has a row for every pair of matching ERP rows."""
    customers = cleanse.drop_null_keys(delivered_rows(deliveries, "crm_cust_info"), ["cst_id"])
    customers = cleanse.latest_per_key(customers, [DAY, "cst_id"], "cst_create_date").select(
        DAY, F.col("cst_id").alias("customer_id"), F.when(F.col("cst_key").isNotNull(), F.concat_ws(" ", DAY, match_key("cst_key"))).alias("id"))
    demographics = _rows_per_id(cleanse.strip_prefix(delivered_rows(deliveries, "erp_cust_az12"), "cid", "NAS"), "births")
    locations = _rows_per_id(cleanse.remove_chars(delivered_rows(deliveries, "erp_loc_a101"), "cid", "-"), "places")
    matched = model.enrich(customers, demographics, "id", "id", ["births"], string_key=False)
    matched = model.enrich(matched, locations, "id", "id", ["places"], string_key=False)
    sized = matched.select(DAY, "customer_id", (F.coalesce("births", F.lit(1)) * F.coalesce("places", F.lit(1))).alias("rows"))
    return add_running_total(sized, "before", DAY, "customer_id", "rows").select(
        DAY, "customer_id", (F.col("before") + 1).alias("key"), "rows")


def customer_key_stability(deliveries: DataFrame) -> DataFrame:
    """Customers whose surrogate keys differ from those after the delivery before.

    Keys shift when customers with smaller ids arrive or leave, so facts and dimensions of different refreshes
    must not be mixed.  Customers missing from one of the two deliveries are left out."""
    days = delivery_days(deliveries)
    held, none = F.struct("key", "rows"), F.lit(None).cast("struct<key: bigint, rows: bigint>")
    sides = F.explode(F.array(F.struct(F.col(DAY).alias("day"), held.alias("now"), none.alias("before")),
                              F.struct(_day_after(days).alias("day"), none.alias("now"), held.alias("before"))))
    both = (customer_keys(deliveries).select("customer_id", sides.alias("side")).filter("side.day IS NOT NULL")
            .groupBy(F.col("side.day").alias(DAY), "customer_id").agg(F.max("side.now").alias("now"), F.max("side.before").alias("before")))
    return both.filter("now != before").select(
        DAY, _day_after(days, -1).alias("previous_delivered_on"), "customer_id", F.col("before.key").alias("previous_key"),
        F.col("now.key").alias("current_key"), F.col("before.rows").alias("previous_rows"), F.col("now.rows").alias("current_rows"))

"""Every state of each customer over all deliveries, for reports on customers as they were.

The history is a gold table.  Rows that are valid now are stored apart from the closed ones, so a new delivery
rewrites the current customers only and leaves the past untouched.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.text import match_key
from strata.operators import model
from strata.plans.deliveries import DAY, delivered_rows, delivery_days
from strata.plans.silver import silver_customers, silver_demographics, silver_locations
from strata.sources.warehouse import Stored, Warehouse

TABLE = "dim_customer_history"
STATE = ["customer_number", "first_name", "last_name", "country", "marital_status", "gender", "birth_date", "create_date"]


def _snapshot_key(column: str):
    """A customer number within its delivery; NULL stays NULL."""
    return F.when(F.col(column).isNotNull(), F.concat_ws(" ", DAY, match_key(column)))


def customer_states(deliveries: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """One row per delivery and customer, with the attributes that the customer dimension gives them.

    Where ERP rows repeat a customer, the dimension has several rows; the first of them counts.  It is found by
    reducing each ERP table to its smallest values per customer before the join, so repeated ids multiply nothing."""
    keep = [DAY]
    customers = silver_customers(delivered_rows(deliveries, "crm_cust_info"), as_of, keep).withColumn("id", _snapshot_key("cst_key"))
    demographics = silver_demographics(delivered_rows(deliveries, "erp_cust_az12"), as_of, keep)
    locations = silver_locations(delivered_rows(deliveries, "erp_loc_a101"), as_of, keep)
    # Inside a struct NULL is the smallest value, as in the order of the dimension's rows.
    demographics = demographics.groupBy(_snapshot_key("cid").alias("id")).agg(
        F.min(F.struct("gen", "bdate")).alias("by_gender"), F.min(F.struct("bdate")).alias("by_birth"))
    locations = locations.groupBy(_snapshot_key("cid").alias("id")).agg(F.min(F.struct("country")).alias("place"))
    rows = model.enrich(customers, demographics, "id", "id", ["by_gender", "by_birth"], string_key=False)
    rows = model.enrich(rows, locations, "id", "id", ["place"], string_key=False)
    gender_known = F.coalesce(F.col("cst_gndr") != "N/A", F.lit(False))
    return rows.select(
        DAY, F.col("cst_id").alias("customer_id"), F.col("cst_key").alias("customer_number"), F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"), F.col("place.country").alias("country"), F.col("cst_marital_status").alias("marital_status"),
        model.prefer_source("cst_gndr", "by_gender.gen").alias("gender"),
        F.when(gender_known, F.col("by_birth.bdate")).otherwise(F.col("by_gender.bdate")).alias("birth_date"),
        F.col("cst_create_date").alias("create_date"))


def _versions(states: DataFrame, days: list[_dt.date]) -> DataFrame:
    """Join a customer's equal states of consecutive steps; step ``n`` is the n-th of ``days``, step 0 what was valid before."""
    order = Window.partitionBy("customer_id").orderBy("step")
    state = F.struct(*STATE)
    goes_on = (F.lag("step").over(order) == F.col("step") - 1) & F.lag(state).over(order).eqNullSafe(state)
    numbered = states.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("version", F.sum("starts").over(order))
    found = numbered.groupBy("customer_id", "version", *STATE).agg(F.min("since").alias("valid_from"), F.max("step").alias("last"))
    following = F.get(F.array(*[F.lit(day) for day in days]).cast("array<date>"), F.col("last"))
    return found.select(F.col("customer_id").alias("durable_key"), "customer_id", *STATE, "valid_from", F.date_sub(following, 1).alias("valid_to"))


def extend_customer_history(deliveries: DataFrame, warehouse: Warehouse, as_of: _dt.datetime, rebuild: bool = False) -> DataFrame:
    """Add all deliveries later than the history's last change to it and return the whole history.

    Each row is an unbroken run of deliveries with the same state: ``valid_from`` is the first of them and ``valid_to``
    the day before the delivery that ended it, NULL while it lasts.  ``durable_key`` is the source's customer id: it is unique and
    lasting, so customers who return need no search through all who ever left.  ``rebuild`` starts from an empty history.
    Fails without changing anything if another load changes the history meanwhile."""
    warehouse.create_layers()
    held = None if rebuild else warehouse.stored("gold", TABLE)
    folders = held.folders if held else []
    current = [folder for folder in folders if folder.endswith("is_current=true")]
    if folders:
        seen = warehouse.read(held).agg(F.greatest(F.max("valid_from"), F.date_add(F.max("valid_to"), 1))).first()[0]
        deliveries = deliveries.filter(F.col(DAY) > F.lit(seen))
    days = delivery_days(deliveries)
    step = F.array_position(F.array(*[F.lit(day) for day in days]).cast("array<date>"), F.col(DAY)).cast("int")
    states = customer_states(deliveries, as_of).select("customer_id", *STATE, F.col(DAY).alias("since"), step.alias("step"))
    if current:
        before = warehouse.read(Stored(current, held.schema))
        states = states.unionByName(before.select("customer_id", *STATE, F.col("valid_from").alias("since"), F.lit(0).alias("step")))
    versions = _versions(states, days)
    folder = warehouse.new_folder("gold", TABLE)
    warehouse.write(versions.withColumn("is_current", F.col("valid_to").isNull()), folder, partition_by=["is_current"])
    new = Stored(warehouse.partitions(folder, "is_current=*"), versions.schema)
    if held is None:
        warehouse.publish("gold", {TABLE: new})
    elif not warehouse.swap("gold", TABLE, current, new):
        raise RuntimeError(f"{TABLE} was changed by another load; nothing was added")
    return warehouse.read(Stored([f for f in folders if f not in current] + new.folders, versions.schema))

"""Layer loads: bronze from raw extracts, silver from bronze, gold from silver,
and the whole warehouse refresh.

Every load is a full refresh of each table, in a fixed order, through
a new version of it, so a failed table keeps its previous contents and re-running on the same input leaves the same tables.
A layer's load stops at the first table that fails.  What became of every table is added to the load history,
which keeps the runs of all sessions.
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.dates import ntz_literal
from strata.plans import checks
from strata.plans.gold import GoldModel, dim_customers, dim_products, fact_sales
from strata.plans.silver import SILVER_TRANSFORMS, resolve_as_of
from strata.schemas import BRONZE, SILVER, TABLE_ORDER
from strata.session import run_id
from strata.sources import extracts
from strata.sources.warehouse import AUDIT, STAR_TABLES, Stored, Warehouse, WriteResult

REJECTS_TABLE, HISTORY_TABLE = "extract_rejects", "load_history"
DEFAULT_MAX_ERRORS = 10


class LoadError(RuntimeError):
    """A table failed its load; earlier tables of the layer are already replaced."""

    def __init__(self, table: str, message: str, audit: list[dict]):
        super().__init__(f"{table}: {message}")
        self.table = table
        self.audit = audit


class TooManyRejects(RuntimeError):
    """A source table has more unreadable lines than a load accepts."""

    def __init__(self, rejected: int, max_errors: int):
        super().__init__(f"{rejected} rejected lines exceed max_errors={max_errors}")
        self.rejected = rejected


@dataclass
class TableLoad:
    """What became of one table in a layer's load: ``loaded``, ``failed`` or, after a failure, ``skipped``."""

    layer: str
    table_name: str
    status: str = "skipped"
    rows_loaded: int | None = None
    rows_rejected: int | None = None
    seconds: float = 0.0
    error: str | None = None
    cause: Exception | None = None


BRONZE_AUDIT = "table_name string, rows_loaded bigint, rows_rejected bigint, seconds double"
SILVER_AUDIT = "table_name string, rows_loaded bigint, seconds double"
ROW_COUNTS = "table_name string, row_count bigint"
REFRESH_REPORT = "layer string, table_name string, row_count bigint"
LOAD_HISTORY = ("run_id string, delivered_on date, layer string, table_name string, status string, rows_loaded bigint, "
                "rows_rejected bigint, seconds double, layer_seconds double, error string")
REJECTED = T.StructType().add("file_name", "string").add("line_no", "long").add("line", "string").add("reason", "string")


def _audit_frame(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    names = T.StructType.fromDDL(schema).fieldNames()
    return spark.createDataFrame([tuple(r[name] for name in names) for r in rows], schema)


# ----- runs of a layer -----------------------------------------------------------

def run_layer(layer: str, load_table: Callable[[str], tuple[int, int | None]]) -> list[TableLoad]:
    """Load a layer's tables in order up to the first that fails.

    ``load_table`` returns a table's loaded and rejected rows."""
    loads = [TableLoad(layer, table) for table in TABLE_ORDER]
    for load in loads:
        start = time.monotonic()
        try:
            load.rows_loaded, load.rows_rejected = load_table(load.table_name)
            load.status = "loaded"
        except Exception as error:
            load.status, load.cause = "failed", error
            load.error = next(iter(str(error).splitlines()), "") or repr(error)
            load.rows_rejected = getattr(error, "rejected", None)
            break
        finally:
            load.seconds = time.monotonic() - start
    return loads


def record_loads(warehouse: Warehouse, loads: list[TableLoad], run: str | None = None, delivered_on: _dt.date | None = None) -> DataFrame:
    """Add a run's tables to the load history, and return them as stored."""
    whole = {layer: sum(x.seconds for x in loads if x.layer == layer) for layer in {x.layer for x in loads}}
    rows = [{**{k: v for k, v in vars(x).items() if k != "cause"}, "run_id": run or warehouse.run, "delivered_on": delivered_on,
             "layer_seconds": whole[x.layer]} for x in loads]
    return warehouse.append(AUDIT, HISTORY_TABLE, _audit_frame(warehouse.spark, rows, LOAD_HISTORY).coalesce(1))


def _report(warehouse: Warehouse, loads: list[TableLoad], on_error: str, schema: str) -> DataFrame:
    """Record a layer's load; return its loaded tables, or raise if one failed."""
    record_loads(warehouse, loads)
    loaded = [vars(x) for x in loads if x.status == "loaded"]
    failed = next((x for x in loads if x.status == "failed"), None)
    if failed and on_error == "raise":
        raise LoadError(failed.table_name, failed.error, loaded) from failed.cause
    return _audit_frame(warehouse.spark, loaded, schema)


# ----- bronze ----------------------------------------------------------------

def load_bronze_table(lines: DataFrame, table: str, warehouse: Warehouse,
                      max_errors: int | None = DEFAULT_MAX_ERRORS) -> tuple[WriteResult, int]:
    """Parse one table's extract lines, quarantine the rejects and replace the bronze table
    by the accepted rows.  Also returns the number of rejects.

    One write splits the lines by outcome, so each is written once; publishing names
    the two parts.  With more than ``max_errors`` rejects (``None``: no limit) the table stays as it
    was and ``TooManyRejects`` is raised; the rejects are still quarantined so they can be inspected."""
    start, folder = time.monotonic(), warehouse.new_folder("bronze", table)
    counts = warehouse.write(extracts.split_by_outcome(extracts.parse_extract_lines(lines, table)), folder,
                             {"rejected": F.count_if(F.col("outcome") == "rejected")}, partition_by=["outcome"])
    rejected = int(counts["rejected"])
    warehouse.publish("bronze", {f"{REJECTS_TABLE}_{table}": warehouse.part(f"{folder}/outcome=rejected", REJECTED)}, register=False)
    if max_errors is not None and rejected > max_errors:
        raise TooManyRejects(rejected, max_errors)
    accepted = warehouse.part(f"{folder}/outcome=accepted", BRONZE[table])
    warehouse.publish("bronze", {table: accepted})
    return WriteResult("bronze", table, int(counts["rows"]) - rejected, time.monotonic() - start, warehouse.read(accepted)), rejected


def _load_bronze_tables(lines: DataFrame, warehouse: Warehouse, max_errors: int | None) -> list[TableLoad]:
    warehouse.create_layers()
    ranges = extracts.file_ranges(lines)

    def load(table: str) -> tuple[int, int]:
        result, rejected = load_bronze_table(extracts.lines_of_table(lines, table, ranges), table, warehouse, max_errors)
        return result.rows, rejected

    return run_layer("bronze", load)


def load_bronze(lines: DataFrame, warehouse: Warehouse, max_errors: int | None = DEFAULT_MAX_ERRORS,
                on_error: str = "raise") -> DataFrame:
    """Load the six source tables from extract lines, in order.

    ``on_error="raise"`` raises ``LoadError`` for the first failing table (earlier tables
    stay loaded, that and later tables keep their previous contents);
    ``"report"`` stops there too but returns the audit so far."""
    return _report(warehouse, _load_bronze_tables(lines, warehouse, max_errors), on_error, BRONZE_AUDIT)


def load_bronze_files(spark: SparkSession, extract_dir: str, warehouse: Warehouse,
                      max_errors: int | None = DEFAULT_MAX_ERRORS, on_error: str = "raise") -> DataFrame:
    """``load_bronze`` from the CSV extract files under ``extract_dir``."""
    return load_bronze(extracts.read_extract_files(spark, extract_dir), warehouse, max_errors, on_error)


def extract_rejects(lines: DataFrame) -> DataFrame:
    """Every rejected extract line with its table and reason."""
    return extracts.all_rejected_lines(lines)


def _read_rejects(warehouse: Warehouse, stored: dict[str, Stored]) -> DataFrame:
    return reduce(DataFrame.unionByName, [
        warehouse.read(held).select(F.lit(table).alias("table_name"), *REJECTED.fieldNames()) for table, held in stored.items()])


def stored_rejects(warehouse: Warehouse) -> DataFrame:
    """The rejected lines of each table's last bronze load."""
    stored = {t: warehouse.stored("bronze", f"{REJECTS_TABLE}_{t}") for t in TABLE_ORDER}
    return _read_rejects(warehouse, {t: held for t, held in stored.items() if held})


def store_rejects(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Quarantine the rejected lines of all tables, without loading the tables."""
    folder = warehouse.new_folder("bronze", REJECTS_TABLE)
    warehouse.write(extracts.all_rejected_lines(lines), folder, partition_by=["table_name"])
    stored = {t: warehouse.part(f"{folder}/table_name={t}", REJECTED) for t in TABLE_ORDER}
    for table, held in stored.items():
        warehouse.publish("bronze", {f"{REJECTS_TABLE}_{table}": held}, register=False)
    return _read_rejects(warehouse, stored)


# ----- silver ----------------------------------------------------------------

def _load_silver_tables(bronze: dict[str, DataFrame], warehouse: Warehouse, as_of: _dt.datetime | None) -> list[TableLoad]:
    as_of = resolve_as_of(as_of)
    warehouse.create_layers()
    return run_layer("silver", lambda t: (warehouse.replace("silver", t, SILVER_TRANSFORMS[t](bronze[t], as_of)).rows, None))


def load_silver(bronze: dict[str, DataFrame], warehouse: Warehouse, as_of: _dt.datetime | None = None,
                on_error: str = "raise") -> DataFrame:
    """Rebuild the six silver tables, in order, with one load time.

    A failing table (for example a sales date that is no calendar date) ends the load: it and
    later tables keep their previous contents.  ``on_error`` works as in ``load_bronze``."""
    return _report(warehouse, _load_silver_tables(bronze, warehouse, as_of), on_error, SILVER_AUDIT)


# ----- deliveries --------------------------------------------------------------

def load_deliveries(deliveries: DataFrame, warehouse: Warehouse, as_of: _dt.datetime | None = None,
                    max_errors: int | None = DEFAULT_MAX_ERRORS) -> DataFrame:
    """Take every delivery, in order of its day, through the bronze and silver loads.

    A delivery whose load fails ends there, without an error; the next one starts anew.  Returns the load history of these runs:
    for each delivery twelve tables with their status, rows, rejects, seconds and error."""
    days = [r[0] for r in deliveries.select("delivered_on").distinct().orderBy("delivered_on").collect()]
    runs = []
    for day in days:
        lines = deliveries.filter(F.col("delivered_on") == F.lit(day)).select(*extracts.LINE_COLUMNS)
        loads = _load_bronze_tables(lines, warehouse, max_errors)
        if all(x.status == "loaded" for x in loads):
            loads += _load_silver_tables(stored_layer(warehouse, "bronze"), warehouse, as_of)
        else:
            loads += [TableLoad("silver", table) for table in TABLE_ORDER]
        runs.append(run_id())
        record_loads(warehouse, loads, runs[-1], day)
    if not runs:
        return _audit_frame(warehouse.spark, [], LOAD_HISTORY)
    return warehouse.table(AUDIT, HISTORY_TABLE).filter(F.col("run_id").isin(runs))


def stored_layer(warehouse: Warehouse, layer: str) -> dict[str, DataFrame]:
    """The six stored tables of a layer, with their declared schemas."""
    schemas = BRONZE if layer == "bronze" else SILVER
    return {t: warehouse.table(layer, t).select(*[F.col(f.name).cast(f.dataType) for f in schemas[t].fields])
            for t in TABLE_ORDER}


# ----- gold ------------------------------------------------------------------

def publish_gold(silver: dict[str, DataFrame], warehouse: Warehouse) -> dict[str, WriteResult]:
    """Publish both dimensions and the fact from one silver snapshot, together.

    The fact is built from the dimensions just written.  If any of the three
    fails, all gold tables stay as they were."""
    warehouse.create_layers()

    def fact(written: dict[str, WriteResult]) -> DataFrame:
        customers, products = written["dim_customers"], written["dim_products"]
        return fact_sales(silver["crm_sales_details"], products.data, customers.data, products.rows, customers.rows)

    return warehouse.replace_star({
        "dim_customers": lambda _: dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"]),
        "dim_products": lambda _: dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"]),
        "fact_sales": fact,
    })


def stored_gold(warehouse: Warehouse, silver: dict[str, DataFrame]) -> GoldModel:
    """The stored gold tables as a model for checks and reports."""
    customers = warehouse.table("gold", "dim_customers")
    products = warehouse.table("gold", "dim_products")
    return GoldModel(silver, customers, products, warehouse.table("gold", "fact_sales"),
                     customers.count(), products.count())


def store_check_results(results: DataFrame, warehouse: Warehouse, suite: str, run_at: _dt.datetime) -> DataFrame:
    """Append a suite's results, stamped with the run, to its history table."""
    stamped = results.withColumn("run_id", F.lit(warehouse.run)).withColumn(
        "run_at", ntz_literal(run_at))
    return warehouse.append(AUDIT, f"{suite}_results", stamped).select("check_name", "violation_count", "passed")


def create_tables(warehouse: Warehouse) -> None:
    """Create the layers, and every declared bronze and silver table that is missing."""
    warehouse.create_layers()
    for layer, schemas in (("bronze", BRONZE), ("silver", SILVER)):
        for table, schema in schemas.items():
            if not warehouse.exists(layer, table):
                warehouse.create_table(layer, table, schema)


# ----- whole refresh -------------------------------------------------------------

def warehouse_refresh(lines: DataFrame, warehouse: Warehouse, as_of: _dt.datetime | None = None,
                      max_errors: int | None = None) -> DataFrame:
    """Create the warehouse and run bronze, silver and gold loads and both check
    suites, each layer reading the tables the previous one just wrote.

    Returns one row per written table with its row count.  Every step fully
    replaces its tables from the previous layer, so a refresh stopped at any
    point and run again ends with the same tables."""
    as_of = resolve_as_of(as_of)
    create_tables(warehouse)
    bronze_audit = load_bronze(lines, warehouse, max_errors=max_errors).collect()
    bronze = stored_layer(warehouse, "bronze")
    silver_audit = load_silver(bronze, warehouse, as_of).collect()
    silver = stored_layer(warehouse, "silver")
    gold_results = publish_gold(silver, warehouse)
    gold = stored_gold(warehouse, silver)
    store_check_results(checks.silver_check_suite(silver, bronze["crm_sales_details"], as_of), warehouse,
                        "silver_check_suite", as_of)
    store_check_results(checks.gold_check_suite(gold), warehouse, "gold_check_suite", as_of)
    rows = ([{"layer": "bronze", "table_name": r["table_name"], "row_count": r["rows_loaded"]} for r in bronze_audit]
            + [{"layer": "silver", "table_name": r["table_name"], "row_count": r["rows_loaded"]} for r in silver_audit]
            + [{"layer": "gold", "table_name": r.table, "row_count": r.rows} for r in gold_results.values()])
    return _audit_frame(warehouse.spark, rows, REFRESH_REPORT)


def reset_warehouse(warehouse: Warehouse) -> DataFrame:
    """Empty all layers and create the declared tables anew.

    Returns for every table of the layers that held data the rows readable under its name before and afterwards."""
    names = {"bronze": TABLE_ORDER, "silver": TABLE_ORDER, "gold": STAR_TABLES}
    held = [(layer, name) for layer, tables in names.items() for name in tables if warehouse.exists(layer, name)]

    def counts() -> dict[tuple[str, str], int]:
        each = [warehouse.table(layer, name).agg(F.count("*").alias("rows")).select(F.lit(layer).alias("layer"), F.lit(name).alias("name"), "rows")
                for layer, name in held]
        return {(layer, name): rows for layer, name, rows in reduce(DataFrame.unionByName, each).collect()} if each else {}

    before = counts()
    warehouse.create_layers(reset=True)
    for layer, schemas in (("bronze", BRONZE), ("silver", SILVER)):
        for table, schema in schemas.items():
            warehouse.create_table(layer, table, schema)
    after = counts()
    rows = [{"layer": layer, "table_name": name, "rows_before": before[layer, name], "rows_after": after[layer, name]} for layer, name in held]
    return _audit_frame(warehouse.spark, rows, "layer string, table_name string, rows_before bigint, rows_after bigint")

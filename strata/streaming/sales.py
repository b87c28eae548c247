"""Continuous ingest of sales extract lines.

``start_bronze_sales_stream`` appends parsed sales lines to the bronze sales
table as extract files arrive.  Each (file, line number) is kept exactly
once: the stream drops repeats with streaming state that has no watermark,
so a line is never discarded for arriving late, and the table's log takes every
micro-batch once, also when it is replayed after a failure.  Rejected lines go
to the table's quarantine the same way.

``start_daily_sales_stream`` maintains daily totals from the same lines: a
streaming aggregation by order date with no watermark, so old lines arriving
late update their day.  The state holds one row per calendar day.

Progress lives in the checkpoint folder; a restarted query resumes from it
without losing or repeating lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strata.functions import amounts
from strata.functions.dates import parse_int_date
from strata.plans import loads
from strata.schemas import BRONZE
from strata.sources import extracts
from strata.sources.warehouse import Stored, Warehouse
from strata.streaming.inputs import checkpoint_for, landed_table, start

SALES, DAILY = "crm_sales_details", "daily_sales"
LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


def read_lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                      file_glob: str | None = None) -> DataFrame:
    """Extract lines (file_name, line_no, line) arriving as Parquet files in the
    folder ``path`` (only file names matching ``file_glob`` when given)."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def new_sales_lines(lines: DataFrame) -> DataFrame:
    """Sales extract lines, each (file, line number) once however often it arrives."""
    sales = lines.filter(extracts.file_stem() == F.lit("sales_details"))
    return sales.dropDuplicates(["file_name", "line_no"])


def start_bronze_sales_stream(lines: DataFrame, warehouse: Warehouse, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append accepted sales lines to bronze, and rejected ones to their quarantine."""
    def write_batch(batch: DataFrame, progress: dict) -> None:
        # A replayed batch writes to the same folder again.
        folder = f"{warehouse.path('bronze', SALES)}/{checkpoint.rsplit('/', 1)[-1]}-{progress['batch']:08d}"
        warehouse.write(extracts.split_by_outcome(extracts.parse_lines(batch, BRONZE[SALES], dedupe=False)), folder,
                        partition_by=["outcome"])
        rejected = warehouse.part(f"{folder}/outcome=rejected", loads.REJECTED)
        warehouse.publish("bronze", {f"{loads.REJECTS_TABLE}_{SALES}": rejected}, append=True, register=False, stream=progress)
        warehouse.publish("bronze", {SALES: warehouse.part(f"{folder}/outcome=accepted", BRONZE[SALES])}, append=True, stream=progress)

    return start(new_sales_lines(lines), write_batch, checkpoint, available_now)


def daily_sales(lines: DataFrame) -> DataFrame:
    """Streaming daily totals of repaired sales by order date.

    Lines whose order date does not convert are left out instead of failing
    the stream."""
    parsed = extracts.parse_lines(new_sales_lines(lines), BRONZE[SALES], dedupe=False)
    accepted = extracts.accepted_rows(parsed, SALES)
    s, q, p = "sls_sales", "sls_quantity", "sls_price"
    rows = accepted.select(parse_int_date("sls_order_dt", on_invalid="null").alias("order_date"),
                           amounts.repaired_amount(s, q, p).alias("sales"), F.col(q).alias("quantity"))
    return (rows.filter(F.col("order_date").isNotNull()).groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.col("sales").cast("long")).alias("total_sales"),
                 F.sum(F.col("quantity").cast("long")).alias("total_quantity")))


def start_daily_sales_stream(lines: DataFrame, warehouse: Warehouse, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the gold table ``daily_sales`` equal to the daily totals of all lines seen so far.

    The aggregate runs in complete mode (one row per day, so the state and
    each rewrite stay small) and every batch replaces the table."""
    def write_batch(batch: DataFrame, progress: dict) -> None:
        folder = warehouse.new_folder("gold", DAILY)
        warehouse.write(batch, folder)
        warehouse.publish("gold", {DAILY: Stored([folder], batch.schema)}, stream=progress)

    return start(daily_sales(lines), write_batch, checkpoint, available_now, mode="complete")


def stream_bronze_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the bronze sales stream over ``{folder}/extract_lines.parquet`` until
    all available input is processed, and return the bronze sales rows."""
    warehouse, landed = Warehouse(spark), landed_table(spark, folder, "extract_lines")
    warehouse.create_layers()
    checkpoint = checkpoint_for(warehouse, "bronze_sales", "bronze", SALES, landed.files)
    lines = read_lines_stream(spark, landed.path, file_glob=landed.file_name)
    start_bronze_sales_stream(lines, warehouse, checkpoint).awaitTermination()
    return warehouse.table("bronze", SALES)


def stream_daily_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily sales stream over ``{folder}/extract_lines.parquet`` until
    all available input is processed, and return the daily totals."""
    warehouse, landed = Warehouse(spark), landed_table(spark, folder, "extract_lines")
    warehouse.create_layers()
    checkpoint = checkpoint_for(warehouse, "daily_sales", "gold", DAILY, landed.files)
    lines = read_lines_stream(spark, landed.path, file_glob=landed.file_name)
    start_daily_sales_stream(lines, warehouse, checkpoint).awaitTermination()
    return warehouse.table("gold", DAILY)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over the extract_lines table: the final state.
# --------------------------------------------------------------------------

STREAM_BRONZE_SALES_SQL = extracts.bronze_table_sql(SALES)

STREAM_DAILY_SALES_SQL = f"""
SELECT order_date, CAST(count(*) AS BIGINT) AS lines, CAST(sum(sales) AS BIGINT) AS total_sales,
       CAST(sum(sls_quantity) AS BIGINT) AS total_quantity
FROM (
  SELECT CASE WHEN sls_order_dt IS NULL OR sls_order_dt = 0 OR length(CAST(sls_order_dt AS VARCHAR)) <> 8 THEN NULL
              ELSE CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS order_date,
         CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                   OR (sls_quantity IS NOT NULL AND sls_price IS NOT NULL AND sls_sales <> sls_quantity * abs(sls_price))
              THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS sales,
         sls_quantity
  FROM ({STREAM_BRONZE_SALES_SQL}) b) d
WHERE order_date IS NOT NULL
GROUP BY order_date"""

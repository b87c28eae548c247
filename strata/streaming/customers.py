"""Continuous upsert of CRM customer records into silver.

The stream keeps, per customer id, the record that wins under the silver
ordering (latest create date, NULL dates last, ties by the remaining columns
ascending).  That choice is a ``min`` over an ordering key, which is
associative and commutative, so the maintained table does not depend on the
order or batching in which records arrive.  The streaming aggregation runs
in update mode: each micro-batch emits the current winner of every id it
touched, and ``upsert_batch`` replaces those ids in the silver table.

The table is cut into buckets by a hash of the id, and a batch rewrites only those
it touches.  A bucket that outgrows its limit is written as two or more finer ones, so
their number follows the table's size and a small batch stays a small rewrite.  The table's
log takes each batch once and shows readers all of it or nothing.
"""

from __future__ import annotations

import datetime as _dt
import math
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.dates import ntz_literal
from strata.functions import codes
from strata.plans.silver import EXAMPLE_AS_OF
from strata.schemas import BRONZE, LOAD_TIMESTAMP, SILVER
from strata.sources.warehouse import Stored, Warehouse
from strata.streaming.inputs import checkpoint_for, landed_table, start

CUSTOMERS = "crm_cust_info"
#: Rows that a bucket may hold before it is split.
BUCKET_ROWS = 1_000_000
_RAW = [f.name for f in BRONZE[CUSTOMERS].fields]
_OTHERS = [c for c in _RAW if c not in ("cst_id", "cst_create_date")]


def winner_key() -> Column:
    """Ordering key whose minimum is the record silver keeps for an id."""
    return F.struct(
        F.col("cst_create_date").isNull().alias("k0"),
        F.date_diff(F.lit(_dt.date(9999, 12, 31)), F.col("cst_create_date")).alias("k1"),
        *[F.col(c).alias(c) for c in _OTHERS],
        F.col("cst_create_date").alias("cst_create_date"))


def latest_records(customers: DataFrame) -> DataFrame:
    """Per customer id, the winning raw record (works on batch and streaming input)."""
    winners = (customers.filter(F.col("cst_id").isNotNull())
               .groupBy("cst_id").agg(F.min(winner_key()).alias("w")))
    return winners.select("cst_id", *[F.col(f"w.{c}").alias(c) for c in _OTHERS + ["cst_create_date"]])


def to_silver(records: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Silver form of winning records."""
    return records.select(
        "cst_id", "cst_key", F.trim("cst_firstname").alias("cst_firstname"), F.trim("cst_lastname").alias("cst_lastname"),
        codes.map_codes("cst_marital_status", codes.MARITAL_STATUS, trim=False).alias("cst_marital_status"),
        codes.map_codes("cst_gndr", codes.CRM_GENDER, trim=False).alias("cst_gndr"),
        "cst_create_date", ntz_literal(as_of).alias(LOAD_TIMESTAMP))


def held_buckets(folders: Sequence[str]) -> dict[tuple[int, int], str]:
    """Folders by level and bucket.  A table that was loaded as a whole is the only bucket of level 0."""
    places = (re.search(r"level=(\d+)/bucket=(\d+)$", folder) for folder in folders)
    return {(int(p[1]), int(p[2])) if p else (0, 0): folder for p, folder in zip(places, folders, strict=True)}


def place_among(buckets: Iterable[tuple[int, int]]) -> Column:
    """``level`` and ``bucket`` of a customer: of the given bucket that covers the id, else a new one of the finest level."""
    by_level: dict[int, list[int]] = {}
    for level, bucket in buckets:
        by_level.setdefault(level, []).append(bucket)

    def place(level: int) -> Column:
        bucket = F.xxhash64("cst_id").bitwiseAND(F.lit((1 << level) - 1).cast("bigint"))
        return F.struct(F.lit(level).alias("level"), bucket.alias("bucket"))

    found = place(max(by_level))
    for level, held in by_level.items():
        found = F.when(place(level)["bucket"].isin(held), place(level)).otherwise(found)
    return found


def placed(rows: DataFrame, buckets: Iterable[tuple[int, int]]) -> DataFrame:
    return rows.withColumn("__place", place_among(buckets)).select("*", "__place.level", "__place.bucket").drop("__place")


def upsert_batch(batch: DataFrame, progress: dict, warehouse: Warehouse, as_of: _dt.datetime, bucket_rows: int = BUCKET_ROWS) -> None:
    """Replace the rows of the batch's ids in the silver table, rewriting only their buckets."""
    updates, schema = to_silver(batch, as_of).persist(), SILVER[CUSTOMERS]
    while True:
        folders = warehouse.current("silver", CUSTOMERS) or []
        anew = progress["batch"] == 0  # a new checkpoint reads all input again
        buckets = {} if anew else held_buckets(folders)
        touched = {(r.level, r.bucket) for r in placed(updates, buckets or [(0, 0)]).select("level", "bucket").distinct().collect()}
        old = folders if anew else [folder for place, folder in buckets.items() if place in touched]
        merged = updates
        if old and not anew:
            kept = warehouse.read(Stored(old, schema)).join(updates.select("cst_id"), "cst_id", "left_anti")
            merged = kept.unionByName(updates)
        finer = []
        for level, bucket, rows in placed(merged, touched or [(0, 0)]).groupBy("level", "bucket").count().collect():
            more = max(0, math.ceil(math.log2(rows / bucket_rows)))
            finer += [(level + more, bucket + (i << level)) for i in range(1 << more)]
        folder = warehouse.new_folder("silver", CUSTOMERS)
        warehouse.write(placed(merged, finer or [(0, 0)]).repartition("level", "bucket"), folder, partition_by=["level", "bucket"])
        if warehouse.swap("silver", CUSTOMERS, old, Stored(warehouse.partitions(folder, "level=*/bucket=*"), schema), progress):
            break
    updates.unpersist()


def start_customer_upsert_stream(customers: DataFrame, warehouse: Warehouse, checkpoint: str, as_of: _dt.datetime = EXAMPLE_AS_OF,
                                 bucket_rows: int = BUCKET_ROWS, available_now: bool = True) -> StreamingQuery:
    """Upsert the winning record of each arriving customer id into silver."""
    def write_batch(batch: DataFrame, progress: dict) -> None:
        upsert_batch(batch, progress, warehouse, as_of, bucket_rows)

    return start(latest_records(customers), write_batch, checkpoint, available_now, mode="update")


def read_customer_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                         file_glob: str | None = None) -> DataFrame:
    """CRM customer records arriving as Parquet files in the folder ``path``."""
    reader = spark.readStream.schema(BRONZE[CUSTOMERS])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def stream_customer_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the upsert stream over ``{folder}/crm_cust_info.parquet`` until all
    available input is processed, and return the maintained silver table."""
    warehouse, landed = Warehouse(spark), landed_table(spark, folder, CUSTOMERS)
    warehouse.create_layers()
    checkpoint = checkpoint_for(warehouse, "customer_upsert", "silver", CUSTOMERS, landed.files)
    customers = read_customer_stream(spark, landed.path, file_glob=landed.file_name)
    start_customer_upsert_stream(customers, warehouse, checkpoint).awaitTermination()
    return warehouse.table("silver", CUSTOMERS)

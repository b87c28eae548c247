"""Streams end equal to the batch jobs however input arrives, and resume after a restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, rows_of_spark
from strata import jobs
from strata.plans import loads
from strata.plans.silver import EXAMPLE_AS_OF, silver_customers
from strata.schemas import BRONZE
from strata.session import WAREHOUSE_ROOT_CONF
from strata.sources.tables import read_source
from strata.sources.warehouse import Stored, Warehouse
from strata.streaming import customers, sales


def _write_pieces(df, folder, pieces):
    """Split a table into files that arrive one by one, in shuffled order, with
    some rows delivered twice."""
    os.makedirs(folder, exist_ok=True)
    tagged = df.withColumn("__piece", F.abs(F.xxhash64(*df.columns)) % pieces)
    paths = []
    for i in reversed(range(pieces)):
        part = tagged.filter(F.col("__piece") == i).drop("__piece")
        if i % 2 == 0:
            part = part.unionByName(tagged.filter(F.col("__piece") == (i + 1) % pieces).drop("__piece"))
        path = os.path.join(folder, f"piece_{pieces - i:03d}")
        part.coalesce(1).write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def _arrive(spark, src_dirs, landing):
    """Move finished piece files into the landing folder, one at a time."""
    os.makedirs(landing, exist_ok=True)
    for n, d in enumerate(src_dirs):
        for f in os.listdir(d):
            if f.endswith(".parquet"):
                os.rename(os.path.join(d, f), os.path.join(landing, f"{n:03d}-{f}"))
                yield


def _warehouse(spark, scratch):
    warehouse = Warehouse(spark, f"{scratch}/warehouse", "s_")
    warehouse.create_layers()
    return warehouse


def test_bronze_sales_stream_equals_batch_load_with_restart(spark):
    scratch = tempfile.mkdtemp(prefix="stream-")
    lines = spark.read.parquet(f"{data_dir('odd')}/extract_lines.parquet")
    pieces = _write_pieces(lines, f"{scratch}/pieces", 6)
    landing, warehouse = f"{scratch}/landing", _warehouse(spark, scratch)
    arrivals = _arrive(spark, pieces, landing)
    next(arrivals)
    for _ in range(3):  # first run, then restarts from the same checkpoint
        q = sales.start_bronze_sales_stream(sales.read_lines_stream(spark, landing, 1), warehouse, f"{scratch}/checkpoint")
        q.awaitTermination()
        for _ in range(3):
            next(arrivals, None)
    assert len(warehouse.current("bronze", sales.SALES)) > 1
    assert_same_rows(rows_of_spark(warehouse.table("bronze", sales.SALES)), rows_of_spark(jobs.bronze_sales(spark, data_dir("odd"))))
    rejected = jobs.extract_rejects(spark, data_dir("odd")).filter(F.col("table_name") == sales.SALES)
    assert_same_rows(rows_of_spark(loads.stored_rejects(warehouse)), rows_of_spark(rejected))


def test_a_batch_is_taken_once(spark):
    warehouse = _warehouse(spark, tempfile.mkdtemp(prefix="stream-"))
    written = Stored([warehouse.new_folder("bronze", "t")], spark.range(3).schema)
    warehouse.write(spark.range(3), written.folders[0])
    for batch, rows in ((0, 3), (0, 3), (1, 6), (1, 6), (0, 6)):
        warehouse.publish("bronze", {"t": written}, append=True, stream={"checkpoint": "a", "batch": batch})
        assert warehouse.table("bronze", "t").count() == rows
    warehouse.publish("bronze", {"t": written}, append=True, stream={"checkpoint": "b", "batch": 0})
    assert warehouse.table("bronze", "t").count() == 3


def test_daily_sales_stream_counts_each_line_once(spark):
    scratch = tempfile.mkdtemp(prefix="stream-")
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/extract_lines.parquet")
    pieces = _write_pieces(lines, f"{scratch}/pieces", 4)
    landing, warehouse = f"{scratch}/landing", _warehouse(spark, scratch)
    for _ in _arrive(spark, pieces, landing):
        pass
    q = sales.start_daily_sales_stream(sales.read_lines_stream(spark, landing, 1), warehouse, f"{scratch}/checkpoint")
    q.awaitTermination()
    got = warehouse.table("gold", sales.DAILY)
    bronze = jobs.bronze_sales(spark, data_dir("sf0.001"))
    from strata.functions import amounts
    from strata.functions.dates import parse_int_date
    want = (bronze.select(parse_int_date("sls_order_dt", on_invalid="null").alias("order_date"),
                          amounts.repaired_amount("sls_sales", "sls_quantity", "sls_price").alias("s"),
                          "sls_quantity")
            .filter(F.col("order_date").isNotNull()).groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.col("s").cast("long")).alias("total_sales"),
                 F.sum(F.col("sls_quantity").cast("long")).alias("total_quantity")))
    assert_same_rows(rows_of_spark(got.select("order_date", "lines", "total_sales", "total_quantity")),
                     rows_of_spark(want))


def test_customer_upsert_is_independent_of_arrival_order(spark):
    scratch = tempfile.mkdtemp(prefix="stream-")
    raw = read_source(spark, data_dir("odd"), "crm_cust_info")
    pieces = _write_pieces(raw, f"{scratch}/pieces", 5)
    landing, warehouse = f"{scratch}/landing", _warehouse(spark, scratch)
    for _ in _arrive(spark, pieces, landing):
        pass
    q = customers.start_customer_upsert_stream(customers.read_customer_stream(spark, landing, 1), warehouse, f"{scratch}/checkpoint",
                                               bucket_rows=700)
    q.awaitTermination()
    want = silver_customers(raw, EXAMPLE_AS_OF)
    assert_same_rows(rows_of_spark(warehouse.table("silver", customers.CUSTOMERS)), rows_of_spark(want))
    assert len(warehouse.current("silver", customers.CUSTOMERS)) >= want.count() / 700


def test_a_small_batch_rewrites_few_buckets(spark):
    """The customers are made up for the test."""
    warehouse = _warehouse(spark, tempfile.mkdtemp(prefix="stream-"))

    def batch(ids, name):
        rows = [(i, f"CU{i}", name, "B", "S", "F", None) for i in ids]
        return customers.latest_records(spark.createDataFrame(rows, BRONZE["crm_cust_info"]))

    for number, (ids, name) in enumerate([(range(400), "a"), (range(400, 440), "b"), ([7], "c"), ([], "d")]):
        before = set(warehouse.current("silver", customers.CUSTOMERS) or [])
        customers.upsert_batch(batch(ids, name), {"checkpoint": "x", "batch": number}, warehouse, EXAMPLE_AS_OF, bucket_rows=20)
        after = set(warehouse.current("silver", customers.CUSTOMERS))
    assert before == after and len(after) > 20
    customers.upsert_batch(batch([7], "e"), {"checkpoint": "x", "batch": 4}, warehouse, EXAMPLE_AS_OF, bucket_rows=20)
    assert len(after - set(warehouse.current("silver", customers.CUSTOMERS))) == 1
    names = {r.cst_id: r.cst_firstname for r in warehouse.table("silver", customers.CUSTOMERS).collect()}
    assert names == {i: "e" if i == 7 else "a" if i < 400 else "b" for i in range(440)}


def test_stream_goes_on_after_new_files_and_starts_over_after_others(spark):
    folder, root = tempfile.mkdtemp(prefix="stream-"), tempfile.mkdtemp(prefix="wh-")
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/extract_lines.parquet")
    landing = f"{folder}/extract_lines.parquet"
    spark.conf.set(WAREHOUSE_ROOT_CONF, root)
    try:
        def run():
            found = sales.stream_bronze_sales_job(spark, folder)
            return found.count(), len(Warehouse(spark).current("bronze", sales.SALES))

        def expected():
            return jobs.extracts.accepted_rows(jobs.extracts.parse_extract_lines(spark.read.parquet(landing), sales.SALES), sales.SALES).count()

        lines.filter("line_no % 2 = 0").coalesce(1).write.parquet(landing)
        assert run() == run() == (expected(), 1)
        lines.filter("line_no % 2 = 1").coalesce(1).write.mode("append").parquet(landing)
        assert run() == (expected(), 2)  # only the new file was read
        loads.load_bronze_table(lines.limit(0), sales.SALES, Warehouse(spark))
        assert run() == (expected(), 1)  # another job had replaced the table
        lines.filter("line_no < 30").coalesce(1).write.mode("overwrite").parquet(landing)
        assert run() == (expected(), 1)
    finally:
        spark.conf.unset(WAREHOUSE_ROOT_CONF)

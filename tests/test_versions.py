"""Publishing of table versions: what readers see while loads run or fail."""

import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from strata import jobs
from strata.plans import loads
from strata.plans.silver import silver_from_sources
from strata.sources.warehouse import Stored, Warehouse
from strata.streaming import sales
from conftest import data_dir


@pytest.fixture
def warehouse(spark):
    return Warehouse(spark, root=tempfile.mkdtemp(prefix="wh-"), namespace_prefix="v_")


def numbers(spark, n):
    return spark.range(n).withColumnRenamed("id", "k")


def failing(df):
    return df.withColumn("k", F.when(F.col("k") >= 0, F.raise_error(F.lit("broken"))).cast("bigint"))


def test_earlier_result_stays_readable(spark, warehouse):
    warehouse.create_layers()
    warehouse.replace("silver", "t", numbers(spark, 3))
    before = warehouse.table("silver", "t")
    other = Warehouse(spark, warehouse.root, "v_")
    other.replace("silver", "t", numbers(spark, 5))
    assert before.count() == 3 and warehouse.table("silver", "t").count() == 5
    with pytest.raises(Exception, match="broken"):
        warehouse.replace("silver", "t", failing(numbers(spark, 9)))
    assert warehouse.table("silver", "t").count() == 5 and spark.table("v_silver.t").count() == 5


def test_load_that_finishes_last_is_read(spark, warehouse):
    warehouse.create_layers()
    first, second = (Warehouse(spark, warehouse.root, "v_") for _ in range(2))
    folder = first.new_folder("silver", "o")  # starts before the second load and ends after it
    second.replace("silver", "o", numbers(spark, 2))
    first.write(numbers(spark, 4), folder)
    first.publish("silver", {"o": Stored([folder], numbers(spark, 4).schema)})
    assert warehouse.table("silver", "o").count() == spark.table("v_silver.o").count() == 4


def test_loads_that_finish_together_are_all_kept(spark, warehouse):
    def add(n):
        Warehouse(spark, warehouse.root, "v_").append("audit", "together", numbers(spark, n))

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(add, range(1, 9)))
    assert warehouse.table("audit", "together").count() == 36


def test_a_load_returns_its_own_rows(spark, warehouse):
    warehouse.create_layers()
    mine = warehouse.replace("silver", "m", numbers(spark, 2)).data
    Warehouse(spark, warehouse.root, "v_").replace("silver", "m", numbers(spark, 5))
    assert mine.count() == 2


def test_failed_fact_leaves_all_gold_tables(spark, warehouse):
    silver = silver_from_sources(spark, data_dir("sf0.001"), jobs.AS_OF)
    loads.publish_gold(silver, warehouse)
    names = ("dim_customers", "dim_products", "fact_sales")
    before = {n: warehouse.current("gold", n) for n in names}
    broken = silver["crm_sales_details"].withColumn("sls_sales", F.raise_error(F.lit("broken")).cast("int"))
    with pytest.raises(Exception, match="broken"):
        loads.publish_gold({**silver, "crm_sales_details": broken}, warehouse)
    assert {n: warehouse.current("gold", n) for n in names} == before
    warehouse.create_layers(reset=True)
    assert [warehouse.table("gold", n).count() for n in names] == [0, 0, 0]


def test_clean_extracts_have_no_rejects(spark, warehouse):
    lines = spark.createDataFrame([("erp/PX_CAT_G1V2_1.csv", 1, "ID,CAT,SUBCAT,MAINTENANCE"), ("erp/PX_CAT_G1V2_1.csv", 2, "A_B,c,d,Yes")],
                                  "file_name string, line_no bigint, line string")
    warehouse.create_layers()
    assert loads.store_rejects(lines, warehouse).count() == 0


def test_stream_reads_folder_of_parts_and_replaced_input(spark):
    folder = tempfile.mkdtemp(prefix="stream-")
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/extract_lines.parquet")
    lines.repartition(4).write.parquet(f"{folder}/extract_lines.parquet")
    total = sales.stream_daily_sales_job(spark, folder).agg(F.sum("lines")).first()[0]
    assert total == sales.stream_daily_sales_job(spark, data_dir("sf0.001")).agg(F.sum("lines")).first()[0]
    lines.filter("line_no < 20").write.mode("overwrite").parquet(f"{folder}/extract_lines.parquet")
    assert 0 < sales.stream_daily_sales_job(spark, folder).agg(F.sum("lines")).first()[0] < total

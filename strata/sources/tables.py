"""Reading source tables stored as Parquet, one folder per table.

``read_source(spark, folder, name)`` reads ``{folder}/{name}.parquet`` and
binds it to the declared schema: columns are selected by name and cast, so a
scan reads only the columns a query uses and filters reach the Parquet
reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.schemas import BRONZE


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A bronze source table with its declared column names and types."""
    df = read_parquet_table(spark, folder, name)
    schema = BRONZE[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All six bronze source tables, keyed by table name."""
    return {name: read_source(spark, folder, name) for name in BRONZE}


def read_extract_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw extract files as text lines: file_name, line_no, line."""
    return read_parquet_table(spark, folder, "extract_lines").select(
        F.col("file_name").cast("string"), F.col("line_no").cast("long"), F.col("line").cast("string"))


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Raw extract lines of consecutive deliveries: delivered_on, file_name, line_no, line."""
    return read_parquet_table(spark, folder, "extract_deliveries").select(
        F.col("delivered_on").cast("date"), F.col("file_name").cast("string"), F.col("line_no").cast("long"), F.col("line").cast("string"))

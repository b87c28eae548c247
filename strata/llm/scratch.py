"""Intermediate tables of one run on shared storage.

Operators that read a derived table several times write it once, so that a
lost executor costs a re-read and never a recomputation with other partition
contents.  Tables go under the cluster's checkpoint folder, which driver and
executors share, into a folder that only this run uses and that ``drop``
removes again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.session import ensure_checkpoint_dir, run_id


class ScratchTables:
    """Written intermediate tables, dropped together when the run is done."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/tables-{run_id()}"

    def write(self, name: str, df: DataFrame, compression: str = "zstd") -> DataFrame:
        """Write ``df`` and return the written table with the same columns."""
        path = f"{self.folder}/{name}"
        df.write.option("compression", compression).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self) -> None:
        """Remove this run's folder; call it once nothing reads the tables any more."""
        path, files = self._place()
        files.delete(path, True)

    def drop_at_exit(self) -> None:
        """Remove this run's folder when the application ends, for results that go on reading it."""
        path, files = self._place()
        files.deleteOnExit(path)

    def _place(self):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())


def pin(df: DataFrame) -> DataFrame:
    """Cut the lineage of a slim table with a reliable checkpoint."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)

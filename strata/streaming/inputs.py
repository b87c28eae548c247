"""Tables as streaming input, and where a stream goes on.

A stream's checkpoint records which files it has read.  It is only worth going on from while the table still
holds what the stream wrote, and while the files it has read are unchanged.  New files are what a stream waits for;
a replaced or missing one, or a table loaded anew by another job, makes it start over with a new checkpoint, whose
first batch replaces the table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from strata.session import run_id
from strata.sources.commits import CommitLog
from strata.sources.warehouse import Warehouse

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
#: Keeps state on disk, so it can outgrow an executor's memory.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass
class Landed:
    """A table's folder to watch, the file name to watch for (``None``: all), and its files with their sizes and times."""

    path: str
    file_name: str | None
    files: dict[str, str]


def landed_table(spark: SparkSession, folder: str, table: str) -> Landed:
    """``{folder}/{table}.parquet``, stored as one file or as a folder of part files."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{table}.parquet")
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    held = {f.getPath().toString(): f"{f.getLen()} {f.getModificationTime()}" for f in files.listStatus(place)
            if f.getPath().getName()[0] not in "._"}  # markers, which every write renews
    if files.getFileStatus(place).isDirectory():
        return Landed(place.toString(), None, held)
    return Landed(folder, f"{table}.parquet", held)


def checkpoint_for(warehouse: Warehouse, stream: str, layer: str, table: str, files: dict[str, str]) -> str:
    """The checkpoint that a stream into ``layer.table`` goes on from, or a new one."""
    progress = CommitLog(warehouse.spark, f"{warehouse.root}/_streams/{stream}/inputs")
    last = progress.last()[1]
    written = warehouse.log(layer, table).last()[1].get("stream") or {}
    goes_on = (last and written.get("checkpoint") == last["checkpoint"]
               and all(files.get(name) == state for name, state in last["files"].items()))
    checkpoint = last["checkpoint"] if goes_on else f"{warehouse.root}/_streams/{stream}/{run_id()}"
    progress.add(lambda _: {"checkpoint": checkpoint, "files": files})
    return checkpoint


def start(rows: DataFrame, write_batch, checkpoint: str, available_now: bool, mode: str = "append") -> StreamingQuery:
    """Run ``write_batch(batch, progress)`` on every micro-batch, with state kept in RocksDB.

    ``progress`` is what the table's log needs to take each batch once."""
    spark = rows.sparkSession
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        writer = (rows.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
                  .foreachBatch(lambda batch, number: write_batch(batch, {"checkpoint": checkpoint, "batch": number})))
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()
    finally:
        spark.conf.set(STATE_STORE, before)

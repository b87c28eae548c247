"""The layered warehouse on shared storage: namespaces, tables and safe replacement.

Every load writes a Parquet folder of its own.  When all its files are complete, the load adds
an entry to the table's log (``commits``) that names the folders the table now consists of.  So the
load that finishes last is read, whatever the clocks of its machine say; a load that fails leaves the table as it
was, and results read earlier stay readable.  The three gold tables share one log and change in one
entry, so the fact's keys always belong to the dimensions beside it.  Tables that only grow, such as
histories and streamed tables, add a folder with each entry.

Folders of earlier versions are kept for running readers; removing them is left to the storage's own
retention rules.  Tables are also registered in the session catalog as external tables of the ``bronze``,
``silver`` and ``gold`` namespaces.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.session import run_id, warehouse_root
from strata.sources.commits import CommitLog

LAYERS = ("bronze", "silver", "gold")

#: Namespace of load and check histories, which outlive a reset of the layers.
AUDIT = "audit"

#: Gold tables that are only published together, and the name of their log.
STAR_TABLES, STAR = ("dim_customers", "dim_products", "fact_sales"), "star_schema"


@dataclass
class WriteResult:
    """A table as one load wrote it, whatever is published later."""

    layer: str
    table: str
    rows: int
    seconds: float
    data: DataFrame


@dataclass
class Stored:
    """Written data that a log entry can name."""

    folders: list[str]
    schema: T.StructType

    def entry(self) -> dict:
        return {"folders": self.folders, "schema": self.schema.jsonValue()}


class Warehouse:
    """Bronze, silver and gold tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None, namespace_prefix: str = ""):
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")
        self.prefix = namespace_prefix
        self.run = run_id()
        self.made: list[str] = []

    # -- names and paths ------------------------------------------------------
    def namespace(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def qualified(self, layer: str, name: str) -> str:
        return f"{self.namespace(layer)}.{name}"

    def path(self, layer: str, name: str) -> str:
        """Folder of a table's data and log."""
        return f"{self.root}/{layer}/{name}"

    def new_folder(self, layer: str, name: str) -> str:
        folder = f"{self.path(layer, name)}/{self.run}-{uuid.uuid4().hex[:8]}"
        self.made.append(folder)
        return folder

    def _group(self, layer: str, name: str) -> str:
        return STAR if layer == "gold" and name in STAR_TABLES else name

    def log(self, layer: str, name: str) -> CommitLog:
        return CommitLog(self.spark, f"{self.path(layer, self._group(layer, name))}/_log")

    # -- reading --------------------------------------------------------------
    def stored(self, layer: str, name: str) -> Stored | None:
        """What a table consists of now."""
        held = self.log(layer, name).last()[1].get("tables", {}).get(name)
        return held and Stored(held["folders"], T.StructType.fromJson(held["schema"]))

    def current(self, layer: str, name: str) -> list[str] | None:
        """Folders of a table's current version."""
        held = self.stored(layer, name)
        return held and held.folders

    def exists(self, layer: str, name: str) -> bool:
        return self.stored(layer, name) is not None

    def read(self, held: Stored) -> DataFrame:
        if not held.folders:
            return self.spark.createDataFrame([], held.schema)
        return self.spark.read.schema(held.schema).parquet(*held.folders)

    def table(self, layer: str, name: str) -> DataFrame:
        """Full scan of a table's current version."""
        held = self.stored(layer, name)
        if held is None:
            raise LookupError(f"{self.qualified(layer, name)} has never been loaded")
        return self.read(held)

    # -- namespaces -------------------------------------------------------------
    def create_layers(self, reset: bool = False) -> None:
        """Create the three namespaces.  With ``reset`` all their tables become empty (see ``empty_layers``)."""
        for layer in LAYERS:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.namespace(layer)}")
        if reset:
            self.empty_layers()

    def tables(self, layer: str) -> list[str]:
        """Names of all tables that a layer holds."""
        logs = CommitLog(self.spark, f"{self.root}/{layer}")
        found = logs.files.globStatus(logs._path(f"{logs.folder}/*/_log")) or []
        groups = sorted(f.getPath().getParent().getName() for f in found)
        return [name for group in groups for name in CommitLog(self.spark, f"{self.root}/{layer}/{group}/_log").last()[1]["tables"]]

    def empty_layers(self) -> None:
        """Leave every table of the three layers without rows, for readers of all sessions, and
        drop its registration.

        Data that this warehouse object wrote itself is deleted; folders of other runs, which
        may still be read, stay for the storage's retention rules."""
        for layer in LAYERS:
            for name in self.tables(layer):
                self.publish(layer, {n: Stored([], self.stored(layer, n).schema)
                                     for n in (STAR_TABLES if self._group(layer, name) == STAR else [name])}, register=False)
            for table in self.spark.catalog.listTables(self.namespace(layer)):
                if (table.tableType or "").upper() == "EXTERNAL":
                    self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(layer, table.name)}")
        for folder in self.made:
            self._delete(folder)
        self.made.clear()

    def _delete(self, folder: str) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    # -- writes --------------------------------------------------------------
    def write(self, df: DataFrame, folder: str, metrics: dict | None = None, partition_by: Sequence[str] = ()) -> dict:
        """Write ``df`` without publishing it; return the metrics observed on the way (``rows`` and ``metrics``)."""
        seen = Observation(f"rows_{uuid.uuid4().hex}")
        wanted = [F.count(F.lit(1)).alias("rows")] + [value.alias(name) for name, value in (metrics or {}).items()]
        writer = df.observe(seen, *wanted).write.mode("overwrite")
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(folder)
        return dict(seen.get)

    def folder_exists(self, folder: str) -> bool:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        return bool(path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path))

    def partitions(self, folder: str, pattern: str) -> list[str]:
        """Folders that a partitioned write made, such as ``level=*/bucket=*``."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{pattern}")
        found = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
        return [f.getPath().toString() for f in found]

    def part(self, folder: str, schema: T.StructType) -> Stored:
        """One partition of a written folder, which is missing if the partition has no rows."""
        return Stored([folder] if self.folder_exists(folder) else [], schema)

    def publish(self, layer: str, tables: dict[str, Stored], append: bool = False, register: bool = True,
                stream: dict | None = None) -> None:
        """Make written data the tables' contents, or with ``append`` add it to them, in one entry.

        ``stream`` is the progress of a stream that writes the tables: its ``checkpoint`` and
        ``batch``.  A batch that the log already holds is not added again, and batch 0 of a
        checkpoint replaces what the table held."""
        def entry(last: dict) -> dict | None:
            before = last.get("stream")
            if stream and before and before["checkpoint"] == stream["checkpoint"] and before["batch"] >= stream["batch"]:
                return None
            grow = append and not (stream and stream["batch"] == 0)
            held = last.get("tables", {}) if grow else {}
            return {"tables": {name: Stored(held.get(name, {}).get("folders", []) + new.folders, new.schema).entry()
                               for name, new in tables.items()}, "stream": stream}

        self.log(layer, next(iter(tables))).add(entry)
        for name in tables if register else ():
            self._register(layer, name)

    def swap(self, layer: str, name: str, old: Sequence[str], new: Stored, stream: dict | None = None) -> bool:
        """Put ``new`` in the place of some of a table's folders.

        Returns whether that was possible: not if another writer has replaced one of them.  A stream's batch that the
        log already holds changes nothing."""
        possible = True

        def entry(last: dict) -> dict | None:
            nonlocal possible
            before, held = last.get("stream"), last.get("tables", {}).get(name, {}).get("folders", [])
            if stream and before and before["checkpoint"] == stream["checkpoint"] and before["batch"] >= stream["batch"]:
                return None
            possible = set(old) <= set(held)
            kept = [folder for folder in held if folder not in old]
            return {"tables": {name: Stored(kept + new.folders, new.schema).entry()}, "stream": stream} if possible else None

        self.log(layer, name).add(entry)
        self._register(layer, name)
        return possible

    def _register(self, layer: str, name: str) -> None:
        """Show a table in the catalog.  One of several folders has no place there and is read by ``table``."""
        held, qualified = self.stored(layer, name), self.qualified(layer, name)
        self.spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        if len(held.folders) <= 1:
            place = held.folders[0] if held.folders else f"{self.path(layer, name)}/_no_rows"
            self.spark.catalog.createTable(qualified, path=place, source="parquet", schema=held.schema, recursiveFileLookup="true")

    def create_table(self, layer: str, name: str, schema: T.StructType) -> None:
        """Create the table empty with its declared schema, replacing any earlier one."""
        self.publish(layer, {name: Stored([], schema)})

    def replace(self, layer: str, name: str, df: DataFrame, register: bool = True) -> WriteResult:
        """Replace all rows of a table by a new version, written once."""
        start, folder = time.monotonic(), self.new_folder(layer, name)
        rows, held = self.write(df, folder)["rows"], Stored([folder], df.schema)
        self.publish(layer, {name: held}, register=register)
        return WriteResult(layer, name, int(rows), time.monotonic() - start, self.read(held))

    def append(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Add rows to a table that only grows, and return them as stored."""
        folder = self.new_folder(layer, name)
        df.write.parquet(folder)
        self.publish(layer, {name: Stored([folder], df.schema)}, append=True, register=False)
        return self.read(Stored([folder], df.schema))

    def replace_star(self, tables: dict[str, Callable[[dict[str, WriteResult]], DataFrame]]) -> dict[str, WriteResult]:
        """Write the gold tables in order and publish them together.

        Each builder gets the results of those before it."""
        results: dict[str, WriteResult] = {}
        written: dict[str, Stored] = {}
        for name, build in tables.items():
            start, folder, df = time.monotonic(), self.new_folder("gold", STAR), build(results)
            rows, written[name] = int(self.write(df, folder)["rows"]), Stored([folder], df.schema)
            results[name] = WriteResult("gold", name, rows, time.monotonic() - start, self.read(written[name]))
        self.publish("gold", written)
        return results

    # -- views ---------------------------------------------------------------
    def publish_view(self, df: DataFrame, name: str) -> None:
        """Replace a named session view."""
        df.createOrReplaceTempView(name)

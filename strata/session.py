"""Spark session defaults and the shared folders a run writes to.

Every job in this package is a plain DataFrame program; the only session
settings it relies on are the ones below.  On a cluster they normally come
from the cluster's own configuration and ``get_session`` only fills in what is
missing.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark.sql import SparkSession

#: Session settings the jobs are tuned for.  AQE re-plans joins and coalesces
#: small shuffle partitions at run time and splits skewed join partitions; ANSI
#: mode turns integer overflow and bad casts into errors instead of wrong values.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Writes split by a column with few values then need no sort.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}

#: Setting that names the root folder of the bronze, silver and gold layers.
WAREHOUSE_ROOT_CONF = "strata.warehouse.root"


def get_session(app_name: str = "strata", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Return the active session, creating one with the package defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the layered warehouse.

    ``strata.warehouse.root`` wins; otherwise the session's
    ``spark.sql.warehouse.dir``, which a cluster points at shared storage.
    """
    root = spark.conf.get(WAREHOUSE_ROOT_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure reliable checkpoints have a shared folder and return it.

    The folder named by ``spark.checkpoint.dir`` is used when the cluster sets
    one.  Only when nothing is set does the run take a folder under the
    warehouse root, which is shared storage as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = f"{warehouse_root(spark)}/_checkpoints"
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def run_id() -> str:
    """A fresh identifier for folders a single run creates."""
    return f"{_dt.datetime.now(_dt.timezone.utc).strftime('%Y%m%dT%H%M%S')}-{os.getpid()}-{uuid.uuid4().hex[:8]}"

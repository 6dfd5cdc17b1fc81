"""Session set-up and the shared folders that jobs write to.

Jobs that store tables, logs, snapshots or streaming checkpoints put them
under one shared root.  On a cluster that root must be visible to every
executor, so it is read from the session: ``ledgerflow.warehouse.dir`` when
set, otherwise the folder named by ``spark.checkpoint.dir``.  Only a local
session without either setting gets a private folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "ledgerflow.warehouse.dir"

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "ledgerflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or a folder set with
    ``setCheckpointDir``).  A local session without one gets a fresh private
    folder; a cluster session without one is an error, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerflow-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder shared by all executors")


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of stored tables, logs and snapshots."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/warehouse"


def source_warehouse(spark: SparkSession, source_dir: str) -> str:
    """Warehouse folder for jobs over one source folder.

    Jobs over different source folders (for example two data sizes) keep
    their stored tables apart, while reruns over one folder find theirs.
    """
    base = os.path.basename(source_dir.rstrip("/")) or "source"
    base = re.sub(r"[^A-Za-z0-9_.-]", "_", base)
    digest = hashlib.sha1(source_dir.encode("utf-8")).hexdigest()[:10]
    return f"{warehouse_root(spark)}/{base}-{digest}"


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the warehouse for one run's outputs."""
    return f"{warehouse_root(spark)}/runs/{purpose}-{uuid.uuid4().hex[:12]}"

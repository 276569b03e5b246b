"""Session helpers: building a session, and the shared folders jobs write to.

Library jobs never pick a machine-local folder on a cluster. Lineage cuts go to
``spark.checkpoint.dir`` and tables to ``spark.sql.warehouse.dir``, both of which
a cluster names as shared storage; without a named warehouse, tables go beside the
lineage cuts. Only a ``local`` master may fall back to a
fresh temporary folder, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "cartlens",
                  shuffle_partitions: int | None = None, warehouse: str | None = None,
                  checkpoints: str | None = None) -> SparkSession:
    """Return a session with adaptive execution on and the web UI off.

    ``warehouse`` and ``checkpoints`` name the shared folders for tables and
    lineage cuts; a cluster normally sets both itself.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Streaming state (seen transaction IDs, per-key store state) lives in
        # RocksDB on local disk with changelog checkpoints, not in the JVM heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if warehouse:
        conf["spark.sql.warehouse.dir"] = warehouse
    if checkpoints:
        conf["spark.checkpoint.dir"] = checkpoints
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session.

    Uses the folder already set on the context, else ``spark.checkpoint.dir``.
    A local session without either gets a fresh temporary folder; a cluster
    session without either is an error, since a local folder would not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running cartlens jobs")
        configured = tempfile.mkdtemp(prefix="cartlens-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def _is_default_warehouse(spark: SparkSession, path: str) -> bool:
    """Whether the table folder is the one Spark picks when none is named: in the working directory."""
    started_in = spark.sparkContext._jvm.java.lang.System.getProperty("user.dir")
    return os.path.normpath(path.removeprefix("file:")) in (
        os.path.abspath("spark-warehouse"), os.path.join(started_in, "spark-warehouse"))


def warehouse_dir(spark: SparkSession) -> str:
    """The session's table folder, ``spark.sql.warehouse.dir``.

    The default lies under the working directory of one machine, where executors would each
    write to their own disk. Unless the session runs in a single process that can write there,
    tables then go beside the lineage cuts, to the shared folder that ``spark.checkpoint.dir`` names.
    """
    path = spark.conf.get("spark.sql.warehouse.dir")
    if not _is_default_warehouse(spark, path):
        return path
    folder = path.removeprefix("file:")
    single = _is_local(spark) and not spark.sparkContext.master.startswith("local-cluster")
    if single and os.access(folder if os.path.exists(folder) else os.path.dirname(folder), os.W_OK):
        return path
    # Spark keeps the checkpoints of each session in a folder of their own below the one named.
    return os.path.join(os.path.dirname(checkpoint_dir(spark).rstrip("/")), "cartlens-warehouse")


def job_root(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder under the warehouse where a job keeps its tables for one data folder.

    It is the same on every run, so a job finds what it stored before.
    """
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return os.path.join(warehouse_dir(spark), "cartlens_jobs", f"{job}-{source}")


def new_run_root(spark: SparkSession, label: str) -> str:
    """A fresh folder for the tables of one job run, under the warehouse."""
    return os.path.join(warehouse_dir(spark), "cartlens_runs", f"{label}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Cut ``df`` from its lineage: write it once as Parquet under the checkpoint folder and read it back.

    One job, columnar and compressed, on the shared storage the cluster names
    in ``spark.checkpoint.dir``; recomputation after a lost executor restarts
    from these files rather than from the sources.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), "cartlens-cuts", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.parquet(path)

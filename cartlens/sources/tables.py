"""Table sinks: versioned snapshots, appends with defaults, clustered writes.

Tables are Parquet folders addressed by path, so they work on any shared file
system Spark can write to. Nothing stored is ever removed here: a table that is
replaced gets a new version beside the old ones, and readers take the newest
complete version.
"""

from __future__ import annotations

import datetime as _dt
import os
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.columns import ts_ntz
from cartlens.session import materialize
from cartlens.sources import schemas


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder, or any path matching a pattern, exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.globStatus(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is a folder of part files rather than a single file."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory())


def file_stamp(spark: SparkSession, path: str) -> str:
    """What tells a rewritten file from the one before: its length and time of change."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    status = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath)
    return f"{status.getLen()}-{status.getModificationTime()}"


def new_version(path: str) -> str:
    """A folder for the next version of what is kept at ``path``; later names sort last."""
    return os.path.join(path, f"version-{time.time_ns():020d}")


def latest_version(spark: SparkSession, path: str) -> str:
    """The newest version at ``path`` whose write was completed."""
    jvm = spark.sparkContext._jvm
    done = jvm.org.apache.hadoop.fs.Path(path, "version-*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    if not found:
        raise FileNotFoundError(f"no complete table at {path}")
    return max(status.getPath().getParent().toString() for status in found)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of a table written by ``snapshot_table``."""
    return spark.read.parquet(latest_version(spark, path))


def snapshot_table(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as the table at ``path``, in place of any earlier table, and read it back.

    Running it twice leaves the same table, not twice the rows. ``df`` may read
    the table it replaces, and a write that stops midway leaves the old one in
    force. Superseded versions stay until the owner of the folder removes them.
    """
    version = new_version(path)
    df.write.parquet(version)
    return df.sparkSession.read.parquet(version)


def upsert_table(rows: DataFrame, path: str, keys: list[str], keep: Sequence[str] = ()) -> DataFrame:
    """Update the table at ``path`` by ``keys`` and return it: known rows take the new values, others are added.

    Columns in ``keep`` retain their first value. Stored rows without a counterpart in ``rows``
    stay as they are. ``rows`` holds each key once. The table gets a new version, so readers
    see all of an update or nothing.
    """
    spark = rows.sparkSession
    if not path_exists(spark, os.path.join(path, "version-*", "_SUCCESS")):
        return snapshot_table(rows, path)
    same = [F.col(f"new.{k}").eqNullSafe(F.col(f"old.{k}")) for k in keys]
    both = read_table(spark, path).withColumn("stored", F.lit(True)).alias("old").join(
        rows.withColumn("given", F.lit(True)).alias("new"), same, "full")
    return snapshot_table(both.select(*[
        F.when(F.col("new.given") & ~(F.lit(c in keep) & F.col("old.stored").isNotNull()), F.col(f"new.{c}"))
        .otherwise(F.col(f"old.{c}")).alias(c) for c in rows.columns]), path)


def append_table(df: DataFrame, path: str) -> None:
    """Append the rows of ``df`` to the table at ``path``; earlier rows are kept."""
    df.write.mode("append").parquet(path)


def store_defaults(rows: DataFrame, load_time: _dt.datetime, user: str,
                   version: int = 1) -> DataFrame:
    """Fill the bookkeeping columns of store rows given without them.

    feature_store_id gets a fresh unique identifier; version, activity flag,
    timestamps, validity and user take their defaults. Other columns are copied.
    """
    have = set(rows.columns)
    fill = {
        "feature_store_id": F.expr("uuid()"),
        "feature_version": F.lit(version),
        "is_active": F.lit(True),
        "created_at": ts_ntz(load_time),
        "updated_at": ts_ntz(load_time),
        "valid_from": ts_ntz(load_time),
        "valid_to": F.lit(None),
        "created_by": F.lit(user),
        "computation_method": F.lit(None),
        "source_tables": F.lit(None),
    }
    cols = []
    for field in schemas.FEATURE_STORE.fields:
        if field.name in have and field.name != "feature_store_id":
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in fill:
            cols.append(fill[field.name].cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return rows.select(*cols)


def append_with_defaults(rows: DataFrame, path: str, load_time: _dt.datetime,
                         user: str) -> DataFrame:
    """Append store rows with defaults filled to the store at ``path``; return the appended rows.

    The filled rows are checkpointed before the write, so the identifiers
    returned are exactly those stored.
    """
    filled = materialize(store_defaults(rows, load_time, user))
    append_table(filled, path)
    return filled


def clustered_write(df: DataFrame, path: str, keys: list[str], mode: str = "error",
                    partitions: int | None = None) -> None:
    """Write ``df`` range-partitioned and sorted on ``keys``.

    Each file covers a narrow, sorted range of the keys, so a lookup by the
    leading key skips most files and row groups through their min/max
    statistics, with no folder per key value.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
       .write.mode(mode).parquet(path))


def table_folder(root: str, name: str) -> str:
    return os.path.join(root, name)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` cut from its lineage: written once under the session's checkpoint folder."""
    return materialize(df)


def append_with_checkpoint(df: DataFrame, path: str) -> DataFrame:
    """Append ``df`` to ``path`` and return exactly the rows written.

    Nondeterministic columns (generated identifiers) are fixed by a checkpoint
    first, so the returned rows equal the stored ones.
    """
    fixed = checkpointed(df)
    append_table(fixed, path)
    return fixed

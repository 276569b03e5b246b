"""An updatable table on plain Parquet: an append-only change log read as latest-per-key.

Each micro-batch's updated rows go to their own ``batch_id=N`` folder. Readers
take, per key, one row of the highest batch, so a batch replayed after a failure
adds equal rows and changes no result (exactly-once together with the stream
checkpoint). Nothing is ever rewritten in place, so an update costs only the size
of the changes.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_writer(path: str):
    """A ``foreachBatch`` function appending each batch's rows under its batch number."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(os.path.join(path, f"batch_id={batch_id}"))
    return write


def read_current(spark: SparkSession, path: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Latest row of every key in a change log."""
    log = spark.read.parquet(path)
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in columns]), F.col("batch_id")).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in columns])


def _complete(spark: SparkSession, path: str, batch: str) -> list[str]:
    """Folders of finished writes of some batches."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, f"batch-{batch}/try-*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    return [status.getPath().getParent().toString() for status in found or []]


def write_once(rows: Callable[[], DataFrame], path: str, batch_id: int) -> DataFrame:
    """Write the rows of a batch under its number, unless that was done before, and return what is stored.

    A write that was cut short is left aside and not read.
    """
    spark = SparkSession.active()
    done = _complete(spark, path, str(batch_id))
    if not done:
        done = [os.path.join(path, f"batch-{batch_id}", f"try-{uuid.uuid4().hex[:12]}")]
        rows().write.parquet(done[0])
    return spark.read.parquet(done[0])


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All rows that ``write_once`` stored, each once."""
    return spark.read.parquet(*_complete(spark, path, "*"))

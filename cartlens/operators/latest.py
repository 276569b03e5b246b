"""Latest row per key and version history over append-only tables.

The store never updates a row: a load is superseded by the next load of the
same key. "Current" is therefore derived on read, with a grouped aggregate
whose map-side partial step keeps one candidate per key and task.

Copies of one load (same key and ordering value) should be equal. When they
are not, ``prefer`` decides which copy stands for the load, so the choice is
deterministic and independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str,
                   value_cols: Sequence[str], prefer: Sequence[Column] = ()) -> DataFrame:
    """Per key, the row with the largest ``order_col``, then the largest ``prefer`` values."""
    keys = list(keys)
    rank = F.struct(F.col(order_col).alias("_o"), *[c.alias(f"_p{i}") for i, c in enumerate(prefer)])
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in value_cols], F.col(order_col)), rank).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in value_cols],
                         F.col(f"_row.{order_col}").alias(order_col))


def version_history(df: DataFrame, keys: Sequence[str], order_col: str,
                    value_cols: Sequence[str], prefer: Sequence[Column] = ()) -> DataFrame:
    """One row per (key, ``order_col``) with version number, successor and activity.

    Rows equal in key and ``order_col`` are copies of one load and count once
    (the copy ranked highest by ``prefer`` stands for it). version = 1 + the
    number of earlier loads of the key; ``valid_to`` = the next later load's
    ``order_col``, NULL for the latest; ``is_active`` = no later load. Window
    partitions hold the loads of one key only. The rows are shuffled once, on
    the key: both the per-load step and the window then reuse that
    partitioning (copies are rare, so a map-side step would save little).
    """
    keys = list(keys)
    df = df.repartition(*keys)
    if prefer:
        rank = F.struct(*[c.alias(f"_p{i}") for i, c in enumerate(prefer)])
        loads = df.groupBy(*keys, order_col).agg(
            F.max_by(F.struct(*[F.col(c) for c in value_cols]), rank).alias("_row"))
        loads = loads.select(*keys, order_col, *[F.col(f"_row.{c}").alias(c) for c in value_cols])
    else:
        loads = df.groupBy(*keys, order_col).agg(*[F.first(c).alias(c) for c in value_cols])
    w = Window.partitionBy(*keys).orderBy(order_col)
    return (loads
            .withColumn("feature_version", F.row_number().over(w).cast("int"))
            .withColumn("valid_to", F.lead(order_col).over(w))
            .withColumn("is_active", F.col("valid_to").isNull()))

"""Typed scans of the raw tables.

Each reader selects the declared columns with explicit casts, so a column
projection or filter placed after it still reaches the Parquet scan
(``ReadSchema`` / ``PushedFilters``). Values are kept exactly as stored: no
trimming, re-casing, clipping, deduplication or NULL replacement.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of the Parquet table ``name`` in a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def _typed(df: DataFrame, schema: T.StructType, defaults: dict[str, Column] | None = None) -> DataFrame:
    defaults = defaults or {}
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            cols.append(defaults[field.name].cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def typed_transactions(df: DataFrame) -> DataFrame:
    """Give a purchase DataFrame the 15-column transaction schema.

    A feed without ``discount_percentage`` reads it as 0.00; a NULL discount in
    the feed stays NULL.
    """
    return _typed(df, schemas.TRANSACTIONS, {"discount_percentage": F.lit(0)})


def scan_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Read the purchase feed at ``path`` as a typed transaction table."""
    return typed_transactions(spark.read.parquet(path))


def scan_demographics(spark: SparkSession, path: str) -> DataFrame:
    """Read shopper profiles at ``path`` with the 9-column profile schema."""
    return _typed(spark.read.parquet(path), schemas.DEMOGRAPHICS)


def scan_products(spark: SparkSession, path: str) -> DataFrame:
    """Read the product catalog at ``path`` with the 8-column catalog schema."""
    return _typed(spark.read.parquet(path), schemas.PRODUCTS)


def scan_store_loads(spark: SparkSession, path: str) -> DataFrame:
    """Read an append-only store table in long format."""
    return _typed(spark.read.parquet(path), schemas.STORE_LOADS)


def scan_feature_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read the feature request table."""
    return _typed(spark.read.parquet(path), schemas.FEATURE_REQUESTS)


class RawTables:
    """The raw tables of one data folder, read lazily with their schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    def transactions(self) -> DataFrame:
        return scan_transactions(self.spark, self.path("purchases"))

    def demographics(self) -> DataFrame:
        return scan_demographics(self.spark, self.path("shoppers"))

    def products(self) -> DataFrame:
        return scan_products(self.spark, self.path("products"))

    def store_loads(self) -> DataFrame:
        return scan_store_loads(self.spark, self.path("store_loads"))

    def feature_requests(self) -> DataFrame:
        return scan_feature_requests(self.spark, self.path("feature_requests"))

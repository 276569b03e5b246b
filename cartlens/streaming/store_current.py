"""Current value of every stored feature, upserted as store loads stream in.

Per (customer, group, name) the streaming aggregation state holds the set of
distinct load times seen and the best row so far: the latest ``valid_from``,
and among copies of that load the one carrying a value, then the latest
write. The rule does not depend on arrival order, so an older load arriving
late never replaces a newer one, and a replayed copy changes nothing. The
per-key state is bounded by the number of loads of one feature of one
customer, and everything runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlens.functions.columns import json_number, json_text
from cartlens.sources import schemas
from cartlens.streaming.changelog import batch_writer, read_current

KEY = ["customer_id", "feature_group", "feature_name"]
CURRENT_COLUMNS = ["feature_value", "feature_data_type", "feature_version", "valid_from"]


def current_stream(spark: SparkSession, source: str, files_per_batch: int | None = None,
                   pattern: str | None = None) -> DataFrame:
    """The streaming upsert of store loads read from the Parquet files in folder ``source``.

    ``pattern`` restricts the files to names matching a glob.
    """
    reader = spark.readStream.schema(schemas.STORE_LOADS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    loads = reader.parquet(source)
    rank = F.struct(F.col("valid_from").alias("o"), F.col("feature_value").isNotNull().alias("v"),
                    F.col("created_at").alias("c"), F.col("feature_store_id").alias("i"))
    best = F.struct("feature_value", "feature_data_type", "valid_from")
    agg = loads.groupBy(*KEY).agg(F.max_by(best, rank).alias("best"),
                                  F.collect_set("valid_from").alias("loads"))
    return agg.select(*KEY, F.col("best.feature_value").alias("feature_value"),
                      F.col("best.feature_data_type").alias("feature_data_type"),
                      F.size("loads").cast("int").alias("feature_version"),
                      F.col("best.valid_from").alias("valid_from"))


def start_current(spark: SparkSession, source: str, table: str, checkpoint: str,
                  files_per_batch: int | None = None, available_now: bool = True,
                  pattern: str | None = None) -> StreamingQuery:
    """Start the query upserting current feature values into the change log at ``table``."""
    writer = (current_stream(spark, source, files_per_batch, pattern).writeStream
              .outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(batch_writer(table)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_store_current(spark: SparkSession, table: str) -> DataFrame:
    """Current value per stored feature, with decoded values."""
    current = read_current(spark, table, KEY, CURRENT_COLUMNS)
    return current.select(*KEY, json_number("feature_value").alias("value_num"),
                          json_text("feature_value").alias("value_text"), "feature_data_type",
                          F.col("feature_version").cast("int").alias("feature_version"), "valid_from")

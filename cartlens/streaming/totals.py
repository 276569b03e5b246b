"""Per-customer purchase totals kept current while the purchase feed streams in.

The stream drops purchases at or after the cut-off, removes re-delivered
copies with a stateful deduplication on transaction_id (no watermark: a copy
is recognised however late it arrives, and no genuine row is ever dropped as
late), and maintains count, revenue and first/last purchase per customer in
the aggregation state. State lives in the checkpoint, so a restarted query
resumes without double counting. The sum and count state of a hot customer
is one row, however many purchases it has.

The deduplication state holds every transaction ID seen. When the feed
guarantees that copies arrive within a horizon of the original's arrival
(``created_at``, which copies keep), ``dedup_within`` bounds that state with a
watermark on ``created_at``: a copy older than the watermark is recognised as
stale and dropped, and genuine rows, whose ``created_at`` is their arrival
time, are never late.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlens import defaults
from cartlens.functions.columns import date_lit, net_amount, ts_ntz
from cartlens.sources import schemas
from cartlens.streaming.changelog import batch_writer, read_current

TOTAL_COLUMNS = ["total_transactions", "total_revenue", "first_purchase_date", "last_purchase_date"]


def totals_stream(spark: SparkSession, source: str, as_of: _dt.datetime = defaults.AS_OF,
                  files_per_batch: int | None = None, pattern: str | None = None,
                  dedup_within: str | None = None) -> DataFrame:
    """The streaming aggregate of purchases read from the Parquet files in folder ``source``.

    ``pattern`` restricts the files to names matching a glob.
    """
    reader = spark.readStream.schema(schemas.TRANSACTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    feed = reader.parquet(source)
    rows = (feed.where(F.col("transaction_date") < ts_ntz(as_of))
            .select("transaction_id", "customer_id", "transaction_date", "product_price",
                    "quantity", "discount_percentage", "created_at"))
    if dedup_within:
        # Watermarks need a zoned timestamp; this reads the wall-clock value as UTC, independent
        # of the session time zone.
        arrival = F.timestamp_micros(F.expr(
            "timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', created_at)"))
        purchases = (rows.withColumn("_arrival", arrival).withWatermark("_arrival", dedup_within)
                     .dropDuplicatesWithinWatermark(["transaction_id"]))
    else:
        purchases = rows.dropDuplicates(["transaction_id"])
    return purchases.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum(net_amount()).alias("total_revenue"),
        F.min("transaction_date").alias("first_purchase_date"),
        F.max("transaction_date").alias("last_purchase_date"))


def start_totals(spark: SparkSession, source: str, table: str, checkpoint: str,
                 as_of: _dt.datetime = defaults.AS_OF, files_per_batch: int | None = None,
                 available_now: bool = True, pattern: str | None = None,
                 dedup_within: str | None = None) -> StreamingQuery:
    """Start the query writing changed customer totals to the change log at ``table``."""
    writer = (totals_stream(spark, source, as_of, files_per_batch, pattern, dedup_within).writeStream
              .outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(batch_writer(table)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_totals(spark: SparkSession, table: str, as_of: _dt.datetime = defaults.AS_OF) -> DataFrame:
    """Current totals per customer, with days since the last purchase at ``as_of``."""
    current = read_current(spark, table, ["customer_id"], TOTAL_COLUMNS)
    return current.select(
        "customer_id", F.col("total_transactions").cast("long").alias("total_transactions"),
        F.col("total_revenue").cast("double").alias("total_revenue"),
        "first_purchase_date", "last_purchase_date",
        F.datediff(date_lit(as_of), F.to_date("last_purchase_date")).alias("days_since_last_purchase"))

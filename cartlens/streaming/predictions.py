"""High-value predictions for feature requests as they arrive.

Each micro-batch of requests is joined with one row per customer that holds all its loads, and
every request picks the values valid at its own moment. So neither the order of arrival nor
later loads change an answer. Answers and usage log of a batch are written to a folder of its
number; a batch that is replayed after a stop and was complete is not written again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlens.functions import rules
from cartlens.functions.columns import json_number
from cartlens.operators.skew import skew_aware_join
from cartlens.plans.store import customer_loads, load_at
from cartlens.sources import schemas
from cartlens.streaming.changelog import write_once

#: The stored features behind a prediction, by group and name.
INPUTS = [("rfm", "recency_score"), ("rfm", "frequency_score"), ("rfm", "monetary_score"), ("aggregation", "total_revenue")]


def predict_requests(requests: DataFrame, store_rows: DataFrame) -> DataFrame:
    """One answer per request from the customer's features at ``requested_at``; unknown ones count as missing."""
    loads = customer_loads(store_rows.filter(F.col("feature_name").isin([name for _, name in INPUTS])), requests)

    def value(group: str, name: str) -> Column:
        own = F.filter("features", lambda f: (f["feature_group"] == group) & (f["feature_name"] == name))
        return json_number(F.get(F.transform(own, lambda f: load_at(f["loads"], F.col("requested_at"))["feature_value"]), 0))
    known = skew_aware_join(requests, loads, ["customer_id"], "left").withColumns(
        {name: value(group, name) for group, name in INPUTS})
    names = [name for _, name in INPUTS]
    found = sum((F.col(name).isNotNull().cast("int") for name in names), F.lit(0))
    return known.withColumn("answer", rules.score_struct(*names)).select(
        *requests.columns, found.alias("features_found"), "answer.*")


def start_predictions(spark: SparkSession, source: str, store_rows: Callable[[], DataFrame], answers: str, usage_log: str,
                      checkpoint: str, files_per_batch: int | None = None, available_now: bool = True,
                      pattern: str | None = None) -> StreamingQuery:
    """Answer the inference requests that arrive as Parquet files in folder ``source``.

    ``store_rows`` is called for every batch, so new loads are seen without a restart.
    """
    reader = spark.readStream.schema(schemas.FEATURE_REQUESTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)

    def answer(batch: DataFrame, batch_id: int) -> None:
        answered = write_once(lambda: predict_requests(batch, store_rows()), answers, batch_id)
        write_once(lambda: answered.select(
            F.expr("uuid()").alias("log_id"), "request_id", "customer_id", F.lit("rfm").alias("feature_group"),
            F.array(*[F.lit(name) for _, name in INPUTS]).alias("feature_names"),
            F.col("requested_at").alias("access_timestamp"), "access_purpose", "model_id", "user_id"), usage_log, batch_id)

    writer = (reader.parquet(source).where(F.col("access_purpose") == "inference").writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(answer))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

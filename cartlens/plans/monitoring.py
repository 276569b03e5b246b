"""Checks on a feature store in use: drift between loads, agreement with purchases, usage, segment moves."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens import defaults
from cartlens.functions.columns import ts_ntz
from cartlens.operators.running import running_totals
from cartlens.plans.features import KEY as CUSTOMER
from cartlens.plans.history import feature_history
from cartlens.plans.store import (AGGREGATION_FEATURES, KEY, RFM_FEATURES, copy_preference, decode_values,
                                  feature_versions, long_rows)
from cartlens.session import materialize

FEATURE = ["feature_group", "feature_name"]


def single_loads(store_rows: DataFrame) -> DataFrame:
    """One row per customer, feature and load; of several copies the preferred one."""
    best = F.max_by(F.struct("feature_value", "feature_data_type"), F.struct(*copy_preference()))
    return store_rows.groupBy(*KEY, "valid_from").agg(best.alias("_row")).select(*KEY, "valid_from", "_row.*")


def feature_drift(store_rows: DataFrame, threshold: float = defaults.DRIFT_THRESHOLD) -> DataFrame:
    """Per feature and load but the first, how far its values moved from those of the load before.

    For numbers ``drift`` is the largest difference between the two shares of values up to any
    number, for texts half the sum of the differences between the shares of each text. Values
    are counted first. The shares of numbers then add up along one sorted order that spreads
    over many tasks. NULL where a load holds no values.
    """
    values = decode_values(single_loads(store_rows))
    counted = materialize(values.groupBy(*FEATURE, "valid_from", "feature_data_type", "value_num", "value_text").agg(
        F.count("*").alias("n")))
    number = F.col("feature_data_type") == "numeric"
    given = F.when(number, F.col("value_num").isNotNull()).otherwise(F.col("value_text").isNotNull())
    missing = F.col("value_num").isNull() & F.col("value_text").isNull()
    in_time = Window.partitionBy(*FEATURE).orderBy("valid_from")
    loads = counted.groupBy(*FEATURE, "valid_from").agg(
        F.sum("n").alias("customers"), F.sum(F.when(missing, F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(given, F.col("n")).otherwise(0)).alias("held"))
    loads = materialize(loads.select(*loads.columns, F.lead("valid_from").over(in_time).alias("next_load"), *[
        F.lag(c).over(in_time).alias(f"previous_{c}") for c in ("valid_from", "customers", "nulls", "held")]))

    # Each load is compared with the one before and with the one after it.
    sides = F.array(F.struct(F.col("valid_from").alias("load"), F.col("n").alias("new"), F.lit(0).cast("long").alias("old")),
                    F.struct(F.col("next_load").alias("load"), F.lit(0).cast("long").alias("new"), F.col("n").alias("old")))
    paired = counted.filter(given).join(loads.select(*FEATURE, "valid_from", "next_load"), [*FEATURE, "valid_from"]).select(
        *FEATURE, "value_num", "value_text", number.alias("number"), F.inline(sides)).filter("load is not null").groupBy(
        *FEATURE, "load", "number", "value_num", "value_text").agg(F.sum("new").alias("new"), F.sum("old").alias("old"))
    below = running_totals(paired.filter("number").select(*FEATURE, "load", "value_num", "new", "old"),
                           [*FEATURE, "load"], ["value_num"], sums=["new", "old"])
    totals = loads.select(*FEATURE, F.col("valid_from").alias("load"), "held", "previous_held")
    apart = F.abs(F.try_divide("new", "held") - F.try_divide("old", "previous_held"))

    def distances(shares: DataFrame, distance) -> DataFrame:
        return shares.join(totals, [*FEATURE, "load"]).groupBy(*FEATURE, F.col("load").alias("valid_from")).agg(
            distance.alias("drift"))
    drift = distances(below, F.max(apart)).unionByName(distances(paired.filter("not number"), F.sum(apart) / 2))
    return loads.filter("previous_valid_from is not null").join(drift, [*FEATURE, "valid_from"], "left").select(
        *FEATURE, "valid_from", "previous_valid_from", "customers", "previous_customers",
        (F.col("nulls") * 100.0 / F.col("customers")).alias("null_percentage"),
        (F.col("previous_nulls") * 100.0 / F.col("previous_customers")).alias("previous_null_percentage"),
        "drift", F.coalesce(F.col("drift") > threshold, F.lit(False)).alias("is_drifted"))


def drift_findings(drift: DataFrame, checked_at: _dt.datetime) -> DataFrame:
    """Rows for the table of quality metrics, with an ID, the check time and a description of what drifted."""
    told = F.format_string("%s.%s moved by %.3f since the load before", "feature_group", "feature_name", "drift")
    return drift.select(F.expr("uuid()").alias("metric_id"), ts_ntz(checked_at).alias("check_timestamp"), *drift.columns,
                        F.when(F.col("is_drifted"), told).alias("anomaly_description"))


def segment_migration(store_rows: DataFrame) -> DataFrame:
    """Per load, how many customers moved from one lifecycle segment to another, or stayed.

    A customer is compared with the own load before, however long ago. NULL is a segment too.
    """
    segments = feature_versions(store_rows.filter(
        (F.col("feature_group") == "rfm") & (F.col("feature_name") == "customer_lifecycle_segment")))
    before = Window.partitionBy(*KEY).orderBy("valid_from")
    moved = segments.select("valid_from", "feature_version", F.lag("value_text").over(before).alias("from_segment"),
                            F.col("value_text").alias("to_segment")).filter("feature_version > 1")
    counts = moved.groupBy("valid_from", "from_segment", "to_segment").agg(F.count("*").alias("customers"))
    left = F.sum("customers").over(Window.partitionBy("valid_from", "from_segment"))
    return counts.withColumn("share_percentage", F.col("customers") * 100.0 / left)


def feature_usage(requests: DataFrame, served: DataFrame, store_rows: DataFrame) -> DataFrame:
    """Per stored feature, the requests that got a value of it and who made them; zeros for unused ones."""
    used = served.select("request_id", *FEATURE).join(
        requests.select("request_id", "customer_id", "model_id", "user_id", "requested_at"), "request_id")
    usage = used.groupBy(*FEATURE).agg(
        F.count("*").alias("requests"), F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("model_id").alias("models"), F.count_distinct("user_id").alias("users"),
        F.max("requested_at").alias("last_used_at"))
    return store_rows.select(*FEATURE).distinct().join(usage, FEATURE, "left").fillna(
        0, ["requests", "customers", "models", "users"])


def compared_values(store_rows: DataFrame, transactions: DataFrame) -> DataFrame:
    """Every stored value beside the one that follows from the purchases before its load, with a ``verdict``.

    ``matching`` (numbers at most 0.01 apart), ``differing``, ``missing`` in the store, or ``unexpected`` there.
    """
    loads = [row[0] for row in store_rows.select("valid_from").distinct().orderBy("valid_from").collect()]
    stored = decode_values(single_loads(store_rows)).select(
        *KEY, "valid_from", F.lit(True).alias("stored"), F.col("value_num").alias("stored_num"),
        F.col("value_text").alias("stored_text"))
    if not loads:
        history = feature_history(transactions.limit(0), [defaults.AS_OF])
    else:
        history = feature_history(transactions, loads)
    expected = decode_values(long_rows(history, AGGREGATION_FEATURES + RFM_FEATURES, [CUSTOMER, "as_of"])).select(
        *KEY, F.col("as_of").alias("valid_from"), F.lit(True).alias("expected"), F.col("value_num").alias("expected_num"),
        F.col("value_text").alias("expected_text"))
    close = F.coalesce(F.abs(F.col("stored_num") - F.col("expected_num")) <= 0.01 + 1e-9,
                       F.col("stored_num").isNull() & F.col("expected_num").isNull())
    verdict = (F.when(F.col("stored").isNull(), "missing").when(F.col("expected").isNull(), "unexpected")
               .when(close & F.col("stored_text").eqNullSafe(F.col("expected_text")), "matching").otherwise("differing"))
    return stored.join(expected, [*KEY, "valid_from"], "full").withColumn("verdict", verdict).drop("stored", "expected")


def audit_summary(compared: DataFrame) -> DataFrame:
    """Per load and feature, how many customers' values fall under each verdict."""
    counts = {v: F.count_if(F.col("verdict") == v) for v in ("matching", "differing", "missing", "unexpected")}
    return compared.groupBy("valid_from", *FEATURE).agg(*[c.alias(v) for v, c in counts.items()], F.count("*").alias("n")).select(
        "valid_from", *FEATURE, *counts, (F.col("matching") * 100.0 / F.col("n")).alias("match_percentage"))

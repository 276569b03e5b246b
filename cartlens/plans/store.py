"""Long-format feature store: loads, versions, current and historical reads, lookups.

The store is append-only. Each row is one feature of one customer from one
load, with the value as JSON text (a bare number or a quoted string) and the
load's cut-off in ``valid_from``. Version numbers, activity and end of
validity are derived on read from the load order, so a reload never needs an
UPDATE: it appends, and the previous load of the same key stops being current.

A ``FeatureStore`` reads the union of read-only history tables (for instance a
delivered ``store_loads`` table) and the folder it writes itself.
"""

from __future__ import annotations

import datetime as _dt
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens import defaults
from cartlens.functions.columns import (json_number, json_number_decimal, json_text,
                                        round_half_up, to_json_value, ts_ntz)
from cartlens.operators.latest import latest_per_key, version_history
from cartlens.operators.ranking import grouped_exact_percentiles
from cartlens.operators.skew import skew_aware_join
from cartlens.session import materialize
from cartlens.sources import schemas
from cartlens.sources.tables import clustered_write, path_exists, store_defaults, upsert_table

KEY = ["customer_id", "feature_group", "feature_name"]
STORE_COLUMNS = [f.name for f in schemas.STORE_LOADS.fields]
LOAD_COLUMNS = ["customer_id", "feature_group", "feature_name", "value_num", "value_text",
                "feature_data_type", "feature_version", "is_active", "valid_from", "valid_to"]

# Stored features: (group, name, type tag, lineage note), in load order.
AGGREGATION_FEATURES = [
    ("aggregation", "total_revenue", "numeric", "sum of net purchase amounts"),
    ("aggregation", "total_transactions", "numeric", "number of distinct purchases"),
    ("aggregation", "avg_order_value", "numeric", "mean net purchase amount"),
    ("behavioral", "preferred_category", "categorical", "most frequent category"),
    ("behavioral", "preferred_device", "categorical", "most frequent device"),
    ("temporal", "days_since_last_purchase", "numeric",
     "days from the last purchase to the cut-off"),
]
RFM_FEATURES = [
    ("rfm", "recency_score", "numeric", "fifth by days since the last purchase"),
    ("rfm", "frequency_score", "numeric", "fifth by number of purchases"),
    ("rfm", "monetary_score", "numeric", "fifth by revenue"),
    ("rfm", "rfm_segment", "categorical", "the three scores as one code"),
    ("rfm", "customer_lifecycle_segment", "categorical", "first matching rule on the three scores"),
    ("rfm", "churn_risk", "categorical", "band of days since the last purchase"),
]
SOURCE_TABLE = "purchases"

# Registered feature definitions: (group, name, description, type tag, category,
# refresh frequency). rfm_segment is stored but not registered.
REGISTRY = [
    ("aggregation", "total_revenue", "Total net revenue of the customer", "numeric", "transactional", "daily"),
    ("aggregation", "total_transactions", "Number of distinct purchases", "numeric", "transactional", "daily"),
    ("aggregation", "avg_order_value", "Mean net amount per purchase", "numeric", "transactional", "daily"),
    ("behavioral", "preferred_category", "Most frequent product category", "categorical", "behavioral", "weekly"),
    ("behavioral", "preferred_device", "Most frequent device", "categorical", "behavioral", "weekly"),
    ("temporal", "days_since_last_purchase", "Days from the last purchase to the cut-off", "numeric", "temporal", "daily"),
    ("rfm", "recency_score", "Recency quintile, 1 most recent", "numeric", "segmentation", "weekly"),
    ("rfm", "frequency_score", "Frequency quintile, 1 most frequent", "numeric", "segmentation", "weekly"),
    ("rfm", "monetary_score", "Monetary quintile, 1 highest spending", "numeric", "segmentation", "weekly"),
    ("rfm", "customer_lifecycle_segment", "Lifecycle label from the RFM scores", "categorical", "segmentation", "weekly"),
    ("rfm", "churn_risk", "Churn band from days since the last purchase", "categorical", "risk", "daily"),
]
REGISTRY_OWNER = "ML Team"
REGISTRY_TEAM = "Analytics"

# Wide matrix columns: feature name -> Spark type of the column.
MATRIX_COLUMNS = [
    ("total_revenue", "decimal(18,2)"),
    ("total_transactions", "int"),
    ("avg_order_value", "decimal(18,2)"),
    ("days_since_last_purchase", "int"),
    ("recency_score", "int"),
    ("frequency_score", "int"),
    ("monetary_score", "int"),
    ("preferred_category", "string"),
    ("preferred_device", "string"),
    ("customer_lifecycle_segment", "string"),
    ("churn_risk", "string"),
]


class FeatureStore:
    """An append-only store: the folder it writes plus read-only history tables."""

    def __init__(self, spark: SparkSession, path: str, history: Sequence[DataFrame] = ()):
        self.spark = spark
        self.path = path
        self.history = list(history)

    def own_rows(self) -> DataFrame | None:
        if not path_exists(self.spark, self.path):
            return None
        return self.spark.read.parquet(self.path).select(*STORE_COLUMNS)

    def rows(self) -> DataFrame:
        """Every stored row, in the delivered 11-column layout."""
        parts = [h.select(*STORE_COLUMNS) for h in self.history]
        own = self.own_rows()
        if own is not None:
            parts.append(own)
        if not parts:
            return self.spark.createDataFrame([], schemas.STORE_LOADS)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def append_load(self, rows: DataFrame, as_of: _dt.datetime) -> DataFrame:
        """Append the load taken at ``as_of`` and return it whole, as stored."""
        self.append_loads(rows, [as_of])
        return self.spark.read.parquet(self.path).where(F.col("valid_from") == ts_ntz(as_of))

    def append_loads(self, rows: DataFrame, times: Sequence[_dt.datetime]) -> None:
        """Append loads taken at some ``times``, but for rows whose key already has one of its time.

        Reappending them is a no-op, so a rerun after a stop never duplicates a load.
        Only stored rows of the same times are compared. The new rows are clustered
        by customer and group for lookups.
        """
        loaded = F.col("valid_from").isin([ts_ntz(t) for t in times])
        existing = self.rows().where(loaded).select(*KEY, "valid_from")
        fresh = materialize(rows.join(existing, [*KEY, "valid_from"], "left_anti"))
        clustered_write(fresh, self.path, ["customer_id", "feature_group"], mode="append")


def copy_preference() -> list[Column]:
    """Which copy stands for a load when copies disagree: one with a value, then the latest write."""
    return [F.col("feature_value").isNotNull(), F.col("created_at"), F.col("feature_store_id")]


def decode_values(df: DataFrame, value_col: str = "feature_value") -> DataFrame:
    """Add ``value_num`` (JSON numbers) and ``value_text`` (unquoted JSON strings)."""
    return (df.withColumn("value_num", json_number(value_col))
            .withColumn("value_text", json_text(value_col)))


def current_rows(store_rows: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """Per (customer, group, name), the load with the latest valid_from not after ``as_of``.

    With ``as_of`` None, the latest load of all. Copies of one load count once.
    The ``valid_from`` filter reaches the Parquet scan.
    """
    rows = store_rows
    if as_of is not None:
        rows = rows.where(F.col("valid_from") <= ts_ntz(as_of))
    return latest_per_key(rows, KEY, "valid_from", ["feature_value", "feature_data_type"],
                          copy_preference())


def valid_features(store_rows: DataFrame, as_of: _dt.datetime | None = defaults.AS_OF) -> DataFrame:
    """Current rows at ``as_of`` with decoded values."""
    return decode_values(current_rows(store_rows, as_of)).select(
        *KEY, "value_num", "value_text", "feature_data_type", "valid_from")


def point_in_time_features(store_rows: DataFrame,
                           moment: _dt.datetime = defaults.POINT_IN_TIME) -> DataFrame:
    """Every stored feature as it stood at ``moment``; later loads never change it."""
    return valid_features(store_rows, moment)


def feature_versions(store_rows: DataFrame) -> DataFrame:
    """Version number, end of validity and activity of every load of every feature."""
    hist = version_history(store_rows, KEY, "valid_from", ["feature_value", "feature_data_type"],
                           copy_preference())
    return decode_values(hist).select(
        *KEY, "valid_from", "value_num", "value_text", "feature_version", "is_active", "valid_to")


def get_customer_features(valid: DataFrame, customer_id: str) -> DataFrame:
    """All current features of one customer, by group and name."""
    return (valid.where(F.col("customer_id") == customer_id)
            .select("feature_group", "feature_name", "value_num", "value_text",
                    "feature_data_type", "valid_from")
            .orderBy("feature_group", "feature_name"))


def get_features_by_group(valid: DataFrame, customer_id: str, group: str) -> DataFrame:
    """Current features of one customer in one group, by name."""
    return (valid.where((F.col("customer_id") == customer_id) & (F.col("feature_group") == group))
            .select("feature_name", "value_num", "value_text", "valid_from")
            .orderBy("feature_name"))


def get_specific_features(valid: DataFrame, customer_id: str, names: Sequence[str]) -> DataFrame:
    """Named current features of one customer; unknown or repeated names add nothing."""
    return (valid.where((F.col("customer_id") == customer_id) & F.col("feature_name").isin(list(names)))
            .select("feature_name", "value_num", "value_text"))


def get_batch_features(valid: DataFrame, customers: DataFrame) -> DataFrame:
    """Current features of every customer listed in ``customers`` (a customer_id column)."""
    wanted = customers.select("customer_id").distinct()
    return (valid.join(wanted, "customer_id", "left_semi")
            .orderBy("customer_id", "feature_group", "feature_name")
            .select("customer_id", "feature_name", "value_num", "value_text"))


def _matrix_value(name: str, spark_type: str) -> Column:
    is_name = F.col("feature_name") == name
    if spark_type == "string":
        return F.max(F.when(is_name, json_text("feature_value"))).alias(name)
    exact = json_number_decimal("feature_value")
    if spark_type.startswith("decimal"):
        value = F.round(exact, 2).cast(spark_type)
    else:
        value = F.round(exact, 0).cast(spark_type)
    return F.max(F.when(is_name, value)).alias(name)


def feature_matrix(current: DataFrame) -> DataFrame:
    """Pivot current store rows (with ``feature_value``) into one typed row per customer.

    A grouped aggregate per customer with one conditional ``max`` per column, so
    partial aggregation applies; missing, NULL or wrongly typed values are NULL.
    """
    return current.groupBy("customer_id").agg(*[_matrix_value(n, t) for n, t in MATRIX_COLUMNS])


def unpivot_matrix(matrix: DataFrame) -> DataFrame:
    """Long (customer_id, feature_name, value_num, value_text) rows of a feature matrix."""
    numeric = [n for n, t in MATRIX_COLUMNS if t != "string"]
    text = [n for n, t in MATRIX_COLUMNS if t == "string"]
    nums = matrix.unpivot("customer_id", [F.col(c).cast("double").alias(c) for c in numeric],
                          "feature_name", "value_num").withColumn("value_text", F.lit(None).cast("string"))
    txts = matrix.unpivot("customer_id", [F.col(c).alias(c) for c in text],
                          "feature_name", "value_text").withColumn("value_num", F.lit(None).cast("double"))
    return nums.unionByName(txts).where(F.col("value_num").isNotNull() | F.col("value_text").isNotNull())


def store_coverage(current: DataFrame) -> DataFrame:
    """Current rows and distinct customers per feature group."""
    return (current.groupBy("feature_group")
            .agg(F.count(F.lit(1)).alias("feature_count"),
                 F.count_distinct("customer_id").alias("customer_count"))
            .orderBy("feature_group"))


def approx_store_coverage(current: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Exact current rows and a HyperLogLog++ estimate of distinct customers per group."""
    return (current.groupBy("feature_group")
            .agg(F.count(F.lit(1)).alias("feature_count"),
                 F.greatest(F.approx_count_distinct("customer_id", rsd), F.lit(1)).cast("long")
                 .alias("customer_count"))
            .orderBy("feature_group"))


def sample_entity_features(current: DataFrame) -> DataFrame:
    """All current features of the customer with the smallest ID, by group and name."""
    first = current.agg(F.min("customer_id").alias("customer_id"))
    return (decode_values(current.join(F.broadcast(first), "customer_id", "left_semi"))
            .select("customer_id", "feature_group", "feature_name", "value_num", "value_text", "valid_from")
            .orderBy("feature_group", "feature_name"))


def customer_loads(store_rows: DataFrame, customers: DataFrame) -> DataFrame:
    """All loads of each of the ``customers`` in one row: ``features`` lists group, name and ``loads``.

    A customer's row grows with the number of loads only, not with purchases or requests.
    """
    wanted = store_rows.join(customers.select("customer_id").distinct(), "customer_id", "left_semi")
    load = F.struct("valid_from", *[c.alias(f"prefer_{i}") for i, c in enumerate(copy_preference())], "feature_value")
    loads = wanted.repartition("customer_id").groupBy(*KEY).agg(F.collect_list(load).alias("loads"))
    return loads.groupBy("customer_id").agg(
        F.collect_list(F.struct("feature_group", "feature_name", "loads")).alias("features"))


def load_at(loads: str | Column, moment: str | Column) -> Column:
    """The latest of some ``loads`` not after ``moment``, and of its copies the preferred one; NULL if there is none."""
    moment = F.col(moment) if isinstance(moment, str) else moment
    return F.array_max(F.filter(loads, lambda load: load["valid_from"] <= moment))


def log_feature_access(requests: DataFrame, current: DataFrame) -> DataFrame:
    """One usage-log row per request with the current feature names of its customer and group.

    Names are distinct and sorted; an empty list when nothing matches (also
    for a NULL or unknown group). The request's own name list is ignored.
    """
    held = (current.groupBy("customer_id", "feature_group")
            .agg(F.sort_array(F.collect_set("feature_name")).alias("_names")))
    joined = skew_aware_join(requests, held, ["customer_id", "feature_group"], "left")
    return joined.select(
        F.expr("uuid()").alias("log_id"),
        "request_id", "customer_id", "feature_group",
        F.coalesce(F.col("_names"), F.array().cast("array<string>")).alias("feature_names"),
        F.col("requested_at").alias("access_timestamp"),
        "access_purpose", "model_id", "user_id")


def serve_requests(requests: DataFrame, store_rows: DataFrame) -> DataFrame:
    """Answer each request with the stored values valid at its request time.

    A request names a customer, a group (NULL: every group) and a list of
    names (NULL: every name; empty: none). Matching is exact. Each request
    meets one row with all loads of its customer and picks from it.
    """
    held = customer_loads(store_rows, requests)
    asked = requests.select("request_id", "requested_at", "customer_id",
                            F.col("feature_group").alias("_asked_group"), "feature_names")
    wanted = skew_aware_join(asked, held, ["customer_id"]).select(
        "request_id", "requested_at", "customer_id", "_asked_group", "feature_names", F.explode("features").alias("f")).where(
        (F.col("_asked_group").isNull() | (F.col("_asked_group") == F.col("f.feature_group")))
        & (F.col("feature_names").isNull() | F.array_contains(F.col("feature_names"), F.col("f.feature_name"))))
    served = wanted.withColumn("_load", load_at("f.loads", "requested_at")).where("_load is not null")
    return decode_values(served.withColumn("feature_value", F.col("_load.feature_value"))).select(
        "request_id", "customer_id", F.col("f.feature_group").alias("feature_group"),
        F.col("f.feature_name").alias("feature_name"), "value_num", "value_text", F.col("_load.valid_from").alias("valid_from"))


def served_usage_log(requests: DataFrame, served: DataFrame) -> DataFrame:
    """One log row per request, matched or not, with its sorted distinct matched names."""
    names = served.groupBy("request_id").agg(F.sort_array(F.collect_set("feature_name")).alias("_names"))
    return requests.join(names, "request_id", "left").select(
        F.expr("uuid()").alias("log_id"), "request_id", "customer_id", "feature_group",
        F.coalesce(F.col("_names"), F.array().cast("array<string>")).alias("feature_names"),
        F.col("requested_at").alias("access_timestamp"), "access_purpose", "model_id", "user_id")


def _value_counts() -> list[Column]:
    """Rows, NULL values and distinct values (numbers by value, text exactly) of decoded store rows."""
    value = F.coalesce(F.concat(F.lit("n:"), F.col("value_num").cast("string")), F.concat(F.lit("t:"), F.col("value_text")))
    return [F.count(F.lit(1)).alias("total_records"), F.count_if(F.col("feature_value").isNull()).alias("null_count"),
            F.count_distinct(value).alias("unique_count")]


def _percentage(count: str) -> Column:
    return round_half_up(F.col(count) * F.lit(100.0) / F.col("total_records"), 2)


def feature_quality(current: DataFrame, null_share_limit: float = 50.0) -> DataFrame:
    """Profile each stored feature over current rows.

    Counts, NULL share, distinct values (numbers by value, text exactly),
    numeric range, mean, interpolated median and sample deviation, text range,
    and an anomaly flag for constant features or a NULL share above
    ``null_share_limit`` percent. The median uses the distributed ranking.
    """
    decoded = decode_values(current)
    numeric = F.col("feature_data_type") == "numeric"
    categorical = F.col("feature_data_type") == "categorical"
    num = F.when(numeric, F.col("value_num"))
    txt = F.when(categorical, F.col("value_text"))
    stats = decoded.groupBy("feature_group", "feature_name").agg(
        *_value_counts(),
        F.min(num).alias("min_num"), F.max(num).alias("max_num"),
        F.min(txt).alias("min_text"), F.max(txt).alias("max_text"),
        F.avg(num).alias("mean_value"),
        F.stddev_samp(num).alias("std_dev"))
    medians = grouped_exact_percentiles(
        decoded.where(numeric).withColumn("_key", F.concat_ws("|", *KEY)),
        ["feature_group", "feature_name"], "value_num", "_key", [0.5], ["median_value"])
    out = stats.join(medians, ["feature_group", "feature_name"], "left")
    null_pct, uniq_pct = _percentage("null_count"), _percentage("unique_count")
    return out.select(
        "feature_group", "feature_name", "total_records", "null_count",
        null_pct.alias("null_percentage"), "unique_count", uniq_pct.alias("uniqueness_percentage"),
        "min_num", "max_num", "min_text", "max_text", "mean_value", "median_value", "std_dev",
        ((F.col("unique_count") <= 1) | (null_pct > null_share_limit)).alias("has_anomalies"))


# --- loading ----------------------------------------------------------------

def long_rows(wide: DataFrame, specs: Sequence[tuple[str, str, str, str]],
              keep: Sequence[str] = ("customer_id",)) -> DataFrame:
    """Wide per-customer features to long rows with group, type tag, JSON value and lineage."""
    entries = []
    for group, name, tag, method in specs:
        value = F.col(name)
        entries.append(F.struct(
            F.lit(group).alias("feature_group"), F.lit(name).alias("feature_name"),
            to_json_value(value, tag == "numeric").alias("feature_value"),
            F.lit(tag).alias("feature_data_type"), F.lit(method).alias("computation_method")))
    return (wide.select(*keep, F.inline(F.array(*entries)))
            .withColumn("source_tables", F.lit(SOURCE_TABLE)))


def aggregation_load_rows(customer_features: DataFrame) -> DataFrame:
    """The six value, preference and recency features of each customer as long rows."""
    return long_rows(customer_features, AGGREGATION_FEATURES)


def rfm_load_rows(rfm_features: DataFrame) -> DataFrame:
    """The six RFM features of each customer as long rows."""
    return long_rows(rfm_features, RFM_FEATURES)


def load_view(load: DataFrame) -> DataFrame:
    """Store rows of a load in the decoded 10-column form."""
    return decode_values(load).select(*LOAD_COLUMNS)


def prepare_load(long_rows: DataFrame, prior_rows: DataFrame, as_of: _dt.datetime,
                 user: str) -> DataFrame:
    """Store rows of a new load at ``as_of``, numbered after the loads already stored.

    feature_version = 1 + the distinct earlier valid_from values of the key.
    """
    earlier = (prior_rows.where(F.col("valid_from") < ts_ntz(as_of))
               .groupBy(*KEY).agg(F.count_distinct("valid_from").alias("_earlier")))
    numbered = long_rows.join(earlier, KEY, "left").withColumn(
        "feature_version", (F.coalesce(F.col("_earlier"), F.lit(0)) + 1).cast("int")).drop("_earlier")
    return load_rows(numbered, as_of, user)


def load_rows(rows: DataFrame, load_time: _dt.datetime, user: str) -> DataFrame:
    """Store rows with defaults filled and an ID that follows from key and load, the same on every run."""
    rows = store_defaults(rows, load_time, user)
    natural = F.concat_ws("|", *[F.col(c) for c in KEY], F.col("valid_from").cast("string"))
    digest = F.md5(natural)
    uid = F.concat_ws("-", digest.substr(1, 8), digest.substr(9, 4), digest.substr(13, 4),
                      digest.substr(17, 4), digest.substr(21, 12))
    return rows.withColumn("feature_store_id", uid)


def registry_rows(current: DataFrame, checked_at: _dt.datetime) -> DataFrame:
    """One registry row per registered feature: its definition, last load and completeness over ``current`` rows."""
    spark = current.sparkSession
    methods = {name: method for _, name, _, method in AGGREGATION_FEATURES + RFM_FEATURES}
    defined = spark.createDataFrame([(*entry, methods[entry[1]]) for entry in REGISTRY], (
        "feature_group string, feature_name string, feature_description string, feature_data_type string, "
        "feature_category string, update_frequency string, computation_logic string"))
    stored = decode_values(current).groupBy("feature_group", "feature_name").agg(
        *_value_counts(), F.max("valid_from").alias("last_updated"))
    return defined.join(stored, ["feature_group", "feature_name"], "left").select(
        F.md5(F.concat_ws("|", "feature_group", "feature_name")).alias("feature_id"), *defined.columns,
        F.array(F.lit(SOURCE_TABLE)).alias("dependencies"), "last_updated", _percentage("null_count").alias("null_percentage"),
        _percentage("unique_count").alias("uniqueness_percentage"), F.lit(REGISTRY_OWNER).alias("owner"),
        F.lit(REGISTRY_TEAM).alias("team"), ts_ntz(checked_at).alias("created_date"), ts_ntz(checked_at).alias("checked_at"))


def refresh_registry(current: DataFrame, path: str, checked_at: _dt.datetime) -> DataFrame:
    """Bring the registry at ``path`` up to date with ``current`` store rows and return it, sorted.

    Known features are updated and keep the date on which they were first registered;
    a rerun adds no rows.
    """
    return upsert_table(registry_rows(current, checked_at), path, ["feature_group", "feature_name"],
                        keep=["created_date"]).orderBy("feature_group", "feature_name")


def store_paths(root: str) -> dict[str, str]:
    """Folders of the store tables under a root."""
    return {name: os.path.join(root, name) for name in
            ["feature_store", "feature_registry", "usage_log", "quality_metrics"]}

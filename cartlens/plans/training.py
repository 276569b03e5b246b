"""Labels, training dataset, encoding, hash split, statistics and scaling.

Percentile cut points are exact and interpolated, computed with the
distributed ranking. They, and the train-set statistics used for scaling,
are fixed-size one-row summaries: each is fetched once and enters the row
expressions as a literal, so labelling and scaling are plain projections.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens import defaults
from cartlens.functions.columns import md5_bucket, ts_ntz
from cartlens.operators.ranking import exact_percentiles, grouped_exact_percentiles

KEY = "customer_id"

MATRIX_FEATURES = ["total_revenue", "total_transactions", "avg_order_value", "days_since_last_purchase",
                   "recency_score", "frequency_score", "monetary_score", "preferred_category",
                   "preferred_device", "customer_lifecycle_segment", "churn_risk"]
COMPUTED_FEATURES = ["active_months", "unique_categories_purchased", "avg_session_duration",
                     "discount_usage_rate", "customer_age", "customer_location", "customer_segment"]
TRAINING_COLUMNS = ([KEY] + MATRIX_FEATURES + COMPUTED_FEATURES
                    + ["is_high_value_customer", "customer_tier", "created_at"])

NUMERIC_FEATURES = ["total_revenue", "total_transactions", "avg_order_value", "days_since_last_purchase",
                    "recency_score", "frequency_score", "monetary_score", "active_months",
                    "unique_categories_purchased", "avg_session_duration", "discount_usage_rate",
                    "customer_age"]

# One-hot vocabularies: (source column, value, indicator column), in column order.
INDICATORS = [
    ("preferred_category", "Electronics", "cat_electronics"),
    ("preferred_category", "Fashion", "cat_fashion"),
    ("preferred_category", "Home & Kitchen", "cat_home"),
    ("preferred_category", "Books", "cat_books"),
    ("preferred_category", "Sports", "cat_sports"),
    ("preferred_device", "Mobile", "device_mobile"),
    ("preferred_device", "Desktop", "device_desktop"),
    ("preferred_device", "Tablet", "device_tablet"),
    ("churn_risk", "High Risk", "risk_high"),
    ("churn_risk", "Medium Risk", "risk_medium"),
    ("churn_risk", "Low Risk", "risk_low"),
    ("customer_segment", "Premium", "segment_premium"),
    ("customer_segment", "Regular", "segment_regular"),
]
INDICATOR_COLUMNS = [name for _, _, name in INDICATORS]
ENCODED_COLUMNS = [KEY] + NUMERIC_FEATURES + INDICATOR_COLUMNS + ["is_high_value_customer", "customer_tier"]
NORMALIZED_SOURCES = ["total_revenue", "total_transactions", "avg_order_value"]
NORMALIZED_INDICATORS = INDICATOR_COLUMNS[:11]
STATISTICS_FEATURES = ["total_revenue", "total_transactions", "recency_score"]

TIERS = [(0.9, "Platinum"), (0.75, "Gold"), (0.5, "Silver")]
BOTTOM_TIER = "Bronze"


def revenue_cut_points(features: DataFrame) -> DataFrame:
    """One row: interpolated P50, P75 and P90 of customer revenue (NULL revenue ignored)."""
    return exact_percentiles(features, "total_revenue", KEY, [0.5, 0.75, 0.9], ["p50", "p75", "p90"])


def labels(features: DataFrame, *kept: str) -> DataFrame:
    """High-value label and revenue tier of every customer in a feature table, beside the ``kept`` columns."""
    cuts = revenue_cut_points(features).first()
    p50, p75, p90 = (F.lit(cuts[c]).cast("double") for c in ["p50", "p75", "p90"])
    revenue = F.col("total_revenue")
    label = F.when(revenue >= p75, 1).otherwise(0).cast("int")
    tier = (F.when(revenue >= p90, "Platinum").when(revenue >= p75, "Gold")
            .when(revenue >= p50, "Silver").otherwise(BOTTOM_TIER))
    return features.select(KEY, *kept, label.alias("is_high_value_customer"), tier.alias("customer_tier"))


def high_value_label(features: DataFrame) -> DataFrame:
    """1 when revenue reaches the interpolated 75th percentile of all revenues, else 0."""
    return labels(features, "total_revenue").select(KEY, "total_revenue", "is_high_value_customer")


def customer_tier(features: DataFrame) -> DataFrame:
    """Platinum, Gold, Silver or Bronze by the revenue P90, P75 and P50."""
    return labels(features, "total_revenue").select(KEY, "total_revenue", "customer_tier")


def label_distribution(label_rows: DataFrame) -> DataFrame:
    """Customers and their percentage per label class."""
    counts = label_rows.groupBy("is_high_value_customer").agg(F.count(F.lit(1)).alias("customer_count"))
    total = F.sum("customer_count").over(Window.partitionBy())
    return (counts.select("is_high_value_customer", "customer_count",
                          F.round(F.col("customer_count").cast("decimal(38,6)") * 100 / total, 2)
                          .cast("double").alias("percentage"))
            .orderBy("is_high_value_customer"))


def training_dataset(matrix: DataFrame, features: DataFrame,
                     as_of: _dt.datetime = defaults.AS_OF) -> DataFrame:
    """Matrix features, seven computed features and both labels per customer in both inputs.

    Label cut points span every customer of ``features``, not only the joined ones.
    """
    joined = matrix.join(labels(features, *COMPUTED_FEATURES), KEY, "inner")
    return joined.select(KEY, *MATRIX_FEATURES, *COMPUTED_FEATURES, "is_high_value_customer",
                         "customer_tier", ts_ntz(as_of).alias("created_at"))


def one_hot_encode(dataset: DataFrame) -> DataFrame:
    """Numeric features, 13 fixed 0/1 indicators and the labels.

    An indicator is 1 only for an exact match; other values, case or blanks,
    and NULL give 0.
    """
    indicators = [F.when(F.col(src) == value, 1).otherwise(0).cast("int").alias(name)
                  for src, value, name in INDICATORS]
    return dataset.select(KEY, *NUMERIC_FEATURES, *indicators, "is_high_value_customer", "customer_tier")


def hash_split(encoded: DataFrame, modulus: int = defaults.SPLIT_MODULUS,
               train_buckets: int = defaults.TRAIN_BUCKETS) -> DataFrame:
    """Add the stable bucket of the customer and its split, 'train' or 'test'."""
    bucket = md5_bucket(KEY, modulus)
    return (encoded.withColumn("bucket", bucket)
            .withColumn("split", F.when(F.col("bucket") < train_buckets, "train").otherwise("test")))


def train_rows(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "train").select(*ENCODED_COLUMNS)


def test_rows(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "test").select(*ENCODED_COLUMNS)


def split_counts(split: DataFrame) -> DataFrame:
    """Rows of the training and testing sets; an empty side reports 0."""
    counts = split.agg(F.count_if(F.col("split") == "train").alias("train"),
                       F.count_if(F.col("split") == "test").alias("test"))
    return counts.select(F.expr("stack(2, 'Training', train, 'Testing', test) AS (dataset, record_count)"))


def split_counts_of(train: DataFrame, test: DataFrame) -> DataFrame:
    """Row counts of stored train and test tables."""
    return train.sparkSession.createDataFrame(
        [("Training", train.count()), ("Testing", test.count())], "dataset string, record_count bigint")


def _long_values(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(KEY, F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature_name"), F.col(c).cast("double").alias("value"))
        for c in columns])))


def feature_statistics(train: DataFrame, columns: list[str] = STATISTICS_FEATURES) -> DataFrame:
    """Mean, sample deviation, min, max and interpolated median of features over train rows."""
    long = _long_values(train, columns)
    stats = long.groupBy("feature_name").agg(
        F.avg("value").alias("mean_value"), F.stddev_samp("value").alias("std_dev"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"))
    medians = grouped_exact_percentiles(long, ["feature_name"], "value", KEY, [0.5], ["median_value"])
    names = train.sparkSession.createDataFrame([(c,) for c in columns], "feature_name string")
    return (names.join(stats, "feature_name", "left").join(medians, "feature_name", "left")
            .select("feature_name", "mean_value", "std_dev", "min_value", "max_value", "median_value"))


def zscore_normalize(encoded: DataFrame, train: DataFrame,
                     columns: list[str] = NORMALIZED_SOURCES) -> DataFrame:
    """Scale every row by train-set mean and sample deviation; NULL when the deviation is 0."""
    stats = train.agg(*[F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in columns],
                      *[F.stddev_samp(F.col(c).cast("double")).alias(f"sd_{c}") for c in columns]).first()
    norms = []
    for c in columns:
        mean, sd = F.lit(stats[f"mean_{c}"]).cast("double"), F.lit(stats[f"sd_{c}"]).cast("double")
        norms.append(F.when(sd > 0, (F.col(c).cast("double") - mean) / sd).alias(f"{c}_norm"))
    return encoded.select(KEY, *norms, *NORMALIZED_INDICATORS, "is_high_value_customer")


def model_features(train: DataFrame) -> DataFrame:
    """Train rows as model input: 25 numeric features and ``target``, no ID."""
    return train.select(*NUMERIC_FEATURES, *INDICATOR_COLUMNS,
                        F.col("is_high_value_customer").alias("target"))


def approx_revenue_percentiles(features: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate P50, P75 and P90 of customer revenue (Greenwald-Khanna sketch).

    ``percentile_approx`` merges fixed-size sketches, so its cost does not
    grow with a single large group; the default accuracy keeps the rank
    error near 1/accuracy of the count.
    """
    probs = [0.5, 0.75, 0.9]
    one = features.agg(F.percentile_approx(F.col("total_revenue").cast("double"), probs, accuracy).alias("q"))
    return one.select(F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("percentile"),
                                            F.col("q").alias("revenue"))))

"""Recency, frequency and monetary (RFM) segmentation.

Scores are global quintiles over all buying customers, so they are computed
with the distributed ranking of ``cartlens.operators.ranking`` rather than a
window without a partition key. The sort orders follow the established
convention of this feature set: 1 marks the most recent, most frequent and
highest-spending fifth (``higher_is_better=True`` reverses every order, so 5
becomes the best fifth). Ties are broken by customer_id.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens import defaults
from cartlens.functions import rules
from cartlens.functions.columns import date_lit, net_amount, round_half_up, ts_ntz
from cartlens.operators.cuts import ascending, bucket_scores
from cartlens.operators.ranking import ntile_scores
from cartlens.plans.features import KEY, purchases_before

RFM_BASE_COLUMNS = [KEY, "recency_days", "frequency_count", "monetary_value"]
SCORE_COLUMNS = ["recency_score", "frequency_score", "monetary_score"]
RFM_FEATURE_COLUMNS = (RFM_BASE_COLUMNS + SCORE_COLUMNS
                       + ["rfm_segment", "rfm_total_score", "customer_lifecycle_segment",
                          "churn_risk", "feature_created_at"])


def rfm_base(transactions: DataFrame, as_of: _dt.datetime = defaults.AS_OF) -> DataFrame:
    """Days since the last purchase, distinct purchases and total net amount per customer."""
    purchases = purchases_before(transactions, as_of,
                                 ["transaction_id", KEY, "transaction_date", "product_price",
                                  "quantity", "discount_percentage"])
    agg = purchases.groupBy(KEY).agg(
        F.max("transaction_date").alias("_last"),
        F.count(F.lit(1)).alias("frequency_count"),
        F.sum(net_amount()).alias("_monetary"))
    return agg.select(
        KEY,
        F.datediff(date_lit(as_of), F.to_date("_last")).alias("recency_days"),
        "frequency_count",
        F.col("_monetary").cast("double").alias("monetary_value"))


def rfm_base_from_features(features: DataFrame) -> DataFrame:
    """The RFM base read off a customer feature table, with no second pass over purchases."""
    return features.select(
        KEY,
        F.col("days_since_last_purchase").alias("recency_days"),
        F.col("total_transactions").alias("frequency_count"),
        F.col("total_revenue").alias("monetary_value"))


def score_orders(higher_is_better: bool = False) -> list[tuple[str, list[Column]]]:
    """The sort order behind each score, ending with the customer tie-break."""
    recency = F.col("recency_days").asc_nulls_last()
    frequency = F.col("frequency_count").desc_nulls_first()
    monetary = F.col("monetary_value").desc_nulls_first()
    if higher_is_better:
        recency = F.col("recency_days").desc_nulls_first()
        frequency = F.col("frequency_count").asc_nulls_last()
        monetary = F.col("monetary_value").asc_nulls_last()
    tie = F.col(KEY).asc()
    return [("recency_score", [recency, tie]),
            ("frequency_score", [frequency, tie]),
            ("monetary_score", [monetary, tie])]


def rfm_scores(base: DataFrame, buckets: int = defaults.SCORE_BUCKETS,
               higher_is_better: bool = False) -> DataFrame:
    """Add the three global quintile scores to an RFM base table."""
    scored = ntile_scores(base.select(*RFM_BASE_COLUMNS), KEY, score_orders(higher_is_better), buckets)
    return scored.select(*RFM_BASE_COLUMNS, *SCORE_COLUMNS)


def rfm_composite(scores: DataFrame) -> DataFrame:
    """Three-digit R-F-M code and the sum of the scores."""
    return scores.select(
        KEY,
        F.concat(*[F.col(c).cast("string") for c in SCORE_COLUMNS]).alias("rfm_segment"),
        (F.col("recency_score") + F.col("frequency_score") + F.col("monetary_score"))
        .cast("int").alias("rfm_total_score"))


def lifecycle_segments(scores: DataFrame) -> DataFrame:
    """Lifecycle label per customer from the fixed first-match rule list."""
    return scores.select(KEY, *SCORE_COLUMNS,
                         rules.lifecycle_segment().alias("customer_lifecycle_segment"))


def churn_risk(base: DataFrame) -> DataFrame:
    """Churn band per customer from days since the last purchase."""
    return base.select(KEY, "recency_days", rules.churn_risk().alias("churn_risk"))


def label_scores(scores: DataFrame, as_of: _dt.datetime = defaults.AS_OF) -> DataFrame:
    """The 12-column RFM feature table from base columns and scores."""
    return scores.select(
        *RFM_BASE_COLUMNS, *SCORE_COLUMNS,
        F.concat(*[F.col(c).cast("string") for c in SCORE_COLUMNS]).alias("rfm_segment"),
        (F.col("recency_score") + F.col("frequency_score") + F.col("monetary_score"))
        .cast("int").alias("rfm_total_score"),
        rules.lifecycle_segment().alias("customer_lifecycle_segment"),
        rules.churn_risk().alias("churn_risk"),
        ts_ntz(as_of).alias("feature_created_at"))


def rfm_features(transactions: DataFrame, as_of: _dt.datetime = defaults.AS_OF,
                 buckets: int = defaults.SCORE_BUCKETS, higher_is_better: bool = False) -> DataFrame:
    """RFM values, scores, code, lifecycle segment and churn band per buying customer."""
    return label_scores(rfm_scores(rfm_base(transactions, as_of), buckets, higher_is_better), as_of)


def segment_distribution(features: DataFrame) -> DataFrame:
    """Customers and mean revenue, frequency and recency per lifecycle segment, largest first."""
    return (features.groupBy("customer_lifecycle_segment")
            .agg(F.count(F.lit(1)).alias("customer_count"),
                 round_half_up(F.avg(F.col("monetary_value").cast("decimal(38,8)")), 2).alias("avg_revenue"),
                 round_half_up(F.avg(F.col("frequency_count").cast("decimal(38,0)")), 2).alias("avg_frequency"),
                 round_half_up(F.avg(F.col("recency_days").cast("decimal(38,0)")), 2).alias("avg_recency_days"))
            .orderBy(F.desc("customer_count"), F.asc("customer_lifecycle_segment")))


def churn_distribution(features: DataFrame) -> DataFrame:
    """Customers and mean revenue per churn band, ordered high, medium, low."""
    return (features.groupBy("churn_risk")
            .agg(F.count(F.lit(1)).alias("customer_count"),
                 round_half_up(F.avg(F.col("monetary_value").cast("decimal(38,8)")), 2).alias("avg_revenue"))
            .orderBy(rules.churn_order("churn_risk")))


def feature_preview(features: DataFrame, n: int = 10) -> DataFrame:
    """A handful of rows to eyeball: the first ``n`` customers by ID."""
    return features.orderBy(KEY).limit(n)


def approx_rfm_scores(base: DataFrame, buckets: int = defaults.SCORE_BUCKETS) -> DataFrame:
    """RFM scores from rank boundaries of a quantile sketch, for populations too large to sort.

    Only customers near a boundary are ranked, which settles ties and the sketch's error.
    """
    orders = {"recency_score": ascending("recency_days"),
              "frequency_score": ascending("frequency_count", descending=True, nulls_first=True),
              "monetary_score": ascending("monetary_value", descending=True, nulls_first=True)}
    return bucket_scores(base.select(*RFM_BASE_COLUMNS), KEY, orders, buckets)

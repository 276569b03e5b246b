"""Per-customer features from the purchase feed.

The feed is cut at ``as_of`` and re-delivered copies (rows sharing a
transaction_id) are removed once, with a shuffle on the evenly spread
transaction_id. All 28 purchase features then come out of ONE grouped
aggregate per customer: partial aggregation on the map side collapses even a
customer holding a third of all rows to one buffer per task before the shuffle.
Small-domain distinct counts (months, weeks, categories) use per-customer sets
that partial aggregation merges; the open-ended product names are counted by
a separate distinct on (customer, name), which spreads a hot customer over
many tasks, and joined back one row per customer on the same partitioning.

Profiles join afterwards, one row per customer on each side, so the join has
no hot key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens import defaults
from cartlens.functions.columns import (calendar_days, date_lit, month_start, net_amount,
                                        safe_ratio, ts_ntz, week_start)

KEY = "customer_id"

ACTIVITY = ["total_transactions", "active_months", "active_weeks"]
REVENUE = ["total_revenue", "avg_order_value", "max_order_value", "min_order_value", "order_value_std"]
PRODUCT = ["total_items_purchased", "avg_items_per_order", "unique_categories_purchased",
           "unique_products_purchased"]
DISCOUNT = ["avg_discount_percentage", "discounted_orders_count", "discount_usage_rate"]
ENGAGEMENT = ["avg_session_duration", "avg_page_views", "first_purchase_count"]
PREFERENCE = ["preferred_device", "preferred_payment_method", "preferred_category",
              "primary_referral_source"]
TEMPORAL = ["first_purchase_date", "last_purchase_date", "customer_lifetime_days",
            "days_since_last_purchase"]
RATE = ["avg_daily_transaction_rate"]
DEMOGRAPHIC = ["customer_age", "gender", "customer_location", "customer_segment",
               "email_verified", "phone_verified", "account_age_days"]

CUSTOMER_FEATURE_COLUMNS = ([KEY] + ACTIVITY + REVENUE + PRODUCT + DISCOUNT + ENGAGEMENT
                            + PREFERENCE + TEMPORAL + RATE + DEMOGRAPHIC + ["feature_created_at"])


PURCHASE_COLUMNS = ["transaction_id", "customer_id", "transaction_date", "product_category",
                    "product_name", "product_price", "quantity", "discount_percentage",
                    "payment_method", "device_type", "session_duration_minutes", "page_views",
                    "is_first_purchase", "referral_source"]
#: The purchase columns that make up the net amount.
VALUE_SOURCES = ["product_price", "quantity", "discount_percentage"]


def purchases_before(transactions: DataFrame, as_of: _dt.datetime = defaults.AS_OF,
                     columns: list[str] | None = None) -> DataFrame:
    """Purchases dated before ``as_of``, each transaction once.

    Rows sharing a transaction_id are re-delivered copies, equal in every
    column, so removing exact repeats of the needed columns (a hash
    aggregate, no sort) leaves one row per purchase. ``columns`` narrows the
    rows before the shuffle; it always keeps transaction_id.
    """
    cols = list(columns or PURCHASE_COLUMNS)
    if "transaction_id" not in cols:
        cols.insert(0, "transaction_id")
    return (transactions.where(F.col("transaction_date") < ts_ntz(as_of))
            .select(*cols).dropDuplicates())


def _purchase_aggregates(purchases: DataFrame, as_of: _dt.datetime) -> DataFrame:
    net = net_amount()
    d = F.col("transaction_date")
    agg = purchases.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.size(F.collect_set(month_start(d))).cast("long").alias("active_months"),
        F.size(F.collect_set(week_start(d))).cast("long").alias("active_weeks"),
        F.sum(net).alias("_rev_sum"),
        F.avg(net).alias("_rev_avg"),
        F.max(net).alias("_rev_max"),
        F.min(net).alias("_rev_min"),
        F.stddev_samp(net).alias("order_value_std"),
        F.sum("quantity").cast("long").alias("total_items_purchased"),
        F.avg("quantity").alias("avg_items_per_order"),
        F.size(F.collect_set("product_category")).cast("long").alias("unique_categories_purchased"),
        F.avg("discount_percentage").alias("_disc_avg"),
        F.count_if(F.col("discount_percentage") > 0).alias("discounted_orders_count"),
        F.avg("session_duration_minutes").alias("avg_session_duration"),
        F.avg("page_views").alias("avg_page_views"),
        F.count_if(F.col("is_first_purchase")).alias("first_purchase_count"),
        F.mode("device_type", True).alias("preferred_device"),
        F.mode("payment_method", True).alias("preferred_payment_method"),
        F.mode("product_category", True).alias("preferred_category"),
        F.mode("referral_source", True).alias("primary_referral_source"),
        F.min(d).alias("first_purchase_date"),
        F.max(d).alias("last_purchase_date"),
    )
    names = (purchases.where(F.col("product_name").isNotNull()).select(KEY, "product_name").distinct()
             .groupBy(KEY).agg(F.count(F.lit(1)).alias("_names")))
    agg = agg.join(names, KEY, "left").withColumn(
        "unique_products_purchased", F.coalesce(F.col("_names"), F.lit(0)).cast("long"))
    lifetime = calendar_days("first_purchase_date", "last_purchase_date")
    return agg.select(
        KEY,
        "total_transactions", "active_months", "active_weeks",
        F.col("_rev_sum").cast("double").alias("total_revenue"),
        F.col("_rev_avg").cast("double").alias("avg_order_value"),
        F.col("_rev_max").cast("double").alias("max_order_value"),
        F.col("_rev_min").cast("double").alias("min_order_value"),
        F.col("order_value_std").cast("double").alias("order_value_std"),
        "total_items_purchased",
        F.col("avg_items_per_order").cast("double").alias("avg_items_per_order"),
        "unique_categories_purchased", "unique_products_purchased",
        F.col("_disc_avg").cast("double").alias("avg_discount_percentage"),
        "discounted_orders_count",
        (F.col("discounted_orders_count") * F.lit(100.0) / F.col("total_transactions")).alias("discount_usage_rate"),
        F.col("avg_session_duration").cast("double").alias("avg_session_duration"),
        F.col("avg_page_views").cast("double").alias("avg_page_views"),
        "first_purchase_count",
        *PREFERENCE,
        "first_purchase_date", "last_purchase_date",
        lifetime.alias("customer_lifetime_days"),
        F.datediff(date_lit(as_of), F.to_date("last_purchase_date")).alias("days_since_last_purchase"),
        safe_ratio(F.col("total_transactions").cast("double"), lifetime).alias("avg_daily_transaction_rate"),
    )


def unique_profiles(demographics: DataFrame) -> DataFrame:
    """One profile per customer: repeated profile rows are exact copies.

    Removing exact repeats is a hash aggregate; a subset deduplication would
    plan a sort aggregate for the string columns.
    """
    return demographics.dropDuplicates()


def profile_features(demographics: DataFrame, as_of: _dt.datetime = defaults.AS_OF) -> DataFrame:
    """Profile attributes as stored, plus account age in days at ``as_of``."""
    return unique_profiles(demographics).select(
        KEY, "customer_age", "gender", "customer_location", "customer_segment",
        "email_verified", "phone_verified",
        F.datediff(date_lit(as_of), F.col("account_created_date")).alias("account_age_days"))


def customer_features(transactions: DataFrame, demographics: DataFrame,
                      as_of: _dt.datetime = defaults.AS_OF) -> DataFrame:
    """The 36-column customer feature table: one row per customer buying before ``as_of``.

    Buyers without a profile keep NULL profile columns; profiles without
    purchases give no row.
    """
    purchases = purchases_before(transactions, as_of)
    joined = _purchase_aggregates(purchases, as_of).join(
        profile_features(demographics, as_of), KEY, "left")
    return joined.select(*CUSTOMER_FEATURE_COLUMNS[:-1],
                         ts_ntz(as_of).alias("feature_created_at"))


def _group(transactions: DataFrame, as_of: _dt.datetime, cols: list[str], sources: list[str]) -> DataFrame:
    """Some feature columns, computed from the purchase columns ``sources`` alone.

    Only these are read and shuffled. The other columns are NULL, and their aggregates are dropped from the plan.
    """
    purchases = purchases_before(transactions, as_of, ["transaction_id", KEY, *sources])
    unread = {c: F.lit(None).cast(transactions.schema[c].dataType)
              for c in PURCHASE_COLUMNS if c not in purchases.columns}
    return _purchase_aggregates(purchases.withColumns(unread), as_of).select(KEY, *cols)


def activity_features(transactions: DataFrame, as_of: _dt.datetime = defaults.AS_OF) -> DataFrame:
    """Distinct purchases, calendar months and Monday-based weeks per customer."""
    return _group(transactions, as_of, ACTIVITY, ["transaction_date"])


def revenue_features(transactions: DataFrame, as_of: _dt.datetime = defaults.AS_OF) -> DataFrame:
    """Sum, mean, max, min and sample deviation of net amounts per customer."""
    return _group(transactions, as_of, REVENUE, VALUE_SOURCES)


def product_features(transactions: DataFrame, as_of: _dt.datetime = defaults.AS_OF) -> DataFrame:
    """Units, mean units, distinct categories and distinct product names per customer."""
    return _group(transactions, as_of, PRODUCT, ["quantity", "product_category", "product_name"])


def discount_features(transactions: DataFrame, as_of: _dt.datetime = defaults.AS_OF) -> DataFrame:
    """Mean discount, discounted purchases and their share in percent per customer."""
    return _group(transactions, as_of, DISCOUNT, ["discount_percentage"])


def engagement_features(transactions: DataFrame, as_of: _dt.datetime = defaults.AS_OF) -> DataFrame:
    """Mean session minutes, mean page views and first-purchase flags per customer."""
    return _group(transactions, as_of, ENGAGEMENT, ["session_duration_minutes", "page_views", "is_first_purchase"])


def preference_features(transactions: DataFrame, as_of: _dt.datetime = defaults.AS_OF) -> DataFrame:
    """Most frequent device, payment, category and referral; ties go to the smallest value."""
    return _group(transactions, as_of, PREFERENCE,
                  ["device_type", "payment_method", "product_category", "referral_source"])


def temporal_features(transactions: DataFrame, as_of: _dt.datetime = defaults.AS_OF) -> DataFrame:
    """First and last purchase, lifetime days and days since the last purchase."""
    return _group(transactions, as_of, TEMPORAL, ["transaction_date"])


def purchase_rate(transactions: DataFrame, as_of: _dt.datetime = defaults.AS_OF) -> DataFrame:
    """Purchases per lifetime day; NULL when all purchases fall on one day."""
    return _group(transactions, as_of, RATE, ["transaction_date"])


def demographic_features(transactions: DataFrame, demographics: DataFrame,
                         as_of: _dt.datetime = defaults.AS_OF) -> DataFrame:
    """Profile columns and account age of every buyer; buyers without a profile get NULLs."""
    buyers = (transactions.where(F.col("transaction_date") < ts_ntz(as_of))
              .select(KEY).distinct())
    return buyers.join(profile_features(demographics, as_of), KEY, "left")


def customer_revenue(transactions: DataFrame, as_of: _dt.datetime = defaults.AS_OF) -> DataFrame:
    """Total revenue per customer, all that the revenue labels need."""
    return _group(transactions, as_of, ["total_revenue"], VALUE_SOURCES)


def customer_totals(transactions: DataFrame, as_of: _dt.datetime = defaults.AS_OF) -> DataFrame:
    """Revenue, purchases and lifetime per customer, the inputs of the population summary."""
    return _group(transactions, as_of, ["total_revenue", "total_transactions", "customer_lifetime_days"],
                  ["transaction_date", *VALUE_SOURCES])


def training_inputs(transactions: DataFrame, demographics: DataFrame,
                    as_of: _dt.datetime = defaults.AS_OF) -> DataFrame:
    """The purchase and profile features that a training dataset adds to the stored ones, and revenue for its labels."""
    bought = _group(transactions, as_of, ["total_revenue", "active_months", "unique_categories_purchased",
                                          "avg_session_duration", "discount_usage_rate"],
                    ["transaction_date", *VALUE_SOURCES, "product_category", "session_duration_minutes"])
    profiles = profile_features(demographics, as_of).select(KEY, "customer_age", "customer_location", "customer_segment")
    return bought.join(profiles, KEY, "left")


def customer_feature_summary(features: DataFrame) -> DataFrame:
    """One row: customers, and mean revenue, purchase count and lifetime."""
    return features.agg(
        F.count_distinct(KEY).alias("total_customers"),
        F.avg("total_revenue").cast("double").alias("avg_customer_revenue"),
        F.avg("total_transactions").cast("double").alias("avg_transactions_per_customer"),
        F.avg("customer_lifetime_days").cast("double").alias("avg_customer_lifetime"))

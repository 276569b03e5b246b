"""Declared schemas of the raw, store and output tables."""

from __future__ import annotations

from pyspark.sql import types as T

TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("transaction_date", T.TimestampNTZType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_price", T.DecimalType(10, 2)),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("discount_percentage", T.DecimalType(5, 2)),
    T.StructField("payment_method", T.StringType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("session_duration_minutes", T.IntegerType()),
    T.StructField("page_views", T.IntegerType()),
    T.StructField("is_first_purchase", T.BooleanType()),
    T.StructField("referral_source", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

DEMOGRAPHICS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("customer_location", T.StringType()),
    T.StructField("account_created_date", T.DateType()),
    T.StructField("email_verified", T.BooleanType()),
    T.StructField("phone_verified", T.BooleanType()),
    T.StructField("customer_segment", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("base_price", T.DecimalType(10, 2)),
    T.StructField("cost_price", T.DecimalType(10, 2)),
    T.StructField("inventory_count", T.IntegerType()),
    T.StructField("rating", T.DecimalType(3, 2)),
    T.StructField("created_at", T.TimestampNTZType()),
])

# Append-only store as delivered: one row per customer, feature and load.
STORE_LOADS = T.StructType([
    T.StructField("feature_store_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("feature_group", T.StringType()),
    T.StructField("feature_name", T.StringType()),
    T.StructField("feature_value", T.StringType()),
    T.StructField("feature_data_type", T.StringType()),
    T.StructField("valid_from", T.TimestampNTZType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("created_by", T.StringType()),
    T.StructField("computation_method", T.StringType()),
    T.StructField("source_tables", T.StringType()),
])

# Store rows written by this library: the delivered columns plus the
# bookkeeping columns the store declares, filled at write time.
FEATURE_STORE = T.StructType([
    T.StructField("feature_store_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("feature_group", T.StringType()),
    T.StructField("feature_name", T.StringType()),
    T.StructField("feature_value", T.StringType()),
    T.StructField("feature_data_type", T.StringType()),
    T.StructField("feature_version", T.IntegerType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("valid_from", T.TimestampNTZType()),
    T.StructField("valid_to", T.TimestampNTZType()),
    T.StructField("created_by", T.StringType()),
    T.StructField("computation_method", T.StringType()),
    T.StructField("source_tables", T.StringType()),
])

FEATURE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("feature_group", T.StringType()),
    T.StructField("feature_names", T.ArrayType(T.StringType())),
    T.StructField("access_purpose", T.StringType()),
    T.StructField("model_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
])

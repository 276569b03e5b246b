"""Seeded synthetic shoppers, catalogs and purchase feeds of any size.

Every random draw is a hash of (seed, draw name, row number), so the same
seed gives the same rows for any partitioning and any number of executors,
and generation is one narrow pass over ``spark.range`` plus one equi-join to
the catalog.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens import defaults
from cartlens.functions.columns import date_lit, ts_ntz
from cartlens.operators.ranking import global_rank

# Value domains of the generated columns.
PAYMENT_METHODS = ["Credit Card", "Debit Card", "UPI", "Net Banking", "Cash on Delivery"]
DEVICE_TYPES = ["Mobile", "Desktop", "Tablet", "App"]
REFERRAL_SOURCES = ["Google Search", "Facebook", "Instagram", "Direct", "Email", "Referral"]
GENDERS = ["Male", "Female", "Other"]
LOCATIONS = ["Mumbai", "Delhi", "Bangalore", "Hyderabad", "Chennai", "Kolkata", "Pune", "Ahmedabad",
             "Jaipur", "Lucknow"]
SEGMENTS = ["Premium", "Regular", "New", "Inactive"]
PRODUCT_STEMS = ["Laptop", "Phone", "Headphones", "Watch", "Tablet"]
CATEGORIES = ["Electronics", "Fashion", "Home & Kitchen", "Books", "Sports", "Beauty", "Toys", "Grocery"]
MINUTES_PER_YEAR = 525600


def draw(seed: int, name: str, lo: int, hi: int, row: Column | None = None) -> Column:
    """A uniform integer in [lo, hi], both ends included, fixed by (seed, name, row)."""
    row = F.col("id") if row is None else row
    h = F.xxhash64(F.lit(seed), F.lit(name), row)
    return (F.lit(lo) + F.pmod(h, F.lit(hi - lo + 1))).cast("long")


def pick(values: list[str], seed: int, name: str) -> Column:
    """A uniform choice from ``values``."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), draw(seed, name, 1, len(values)).cast("int"))


def generate_customers(spark: SparkSession, n: int = 200, seed: int = 1,
                       as_of: _dt.datetime = defaults.AS_OF) -> DataFrame:
    """``n`` shopper profiles with sequential padded IDs and uniform attributes."""
    return spark.range(n).select(
        F.format_string("CUST_%06d", F.col("id")).alias("customer_id"),
        draw(seed, "age", 18, 75).cast("int").alias("customer_age"),
        pick(GENDERS, seed, "gender").alias("gender"),
        pick(LOCATIONS, seed, "location").alias("customer_location"),
        F.date_sub(date_lit(as_of), draw(seed, "account", 30, 730).cast("int")).alias("account_created_date"),
        (draw(seed, "email", 0, 1) == 1).alias("email_verified"),
        (draw(seed, "phone", 0, 1) == 1).alias("phone_verified"),
        pick(SEGMENTS, seed, "segment").alias("customer_segment"),
        ts_ntz(as_of).alias("created_at"))


def generate_products(spark: SparkSession, n: int = 50, seed: int = 2,
                      as_of: _dt.datetime = defaults.AS_OF) -> DataFrame:
    """``n`` catalog rows with name, category, price, cost, stock and rating drawn independently."""
    return spark.range(n).select(
        F.format_string("PROD_%04d", F.col("id")).alias("product_id"),
        F.concat_ws(" ", pick(PRODUCT_STEMS, seed, "stem"), draw(seed, "model", 1, 10).cast("string"))
        .alias("product_name"),
        pick(CATEGORIES, seed, "category").alias("product_category"),
        draw(seed, "price", 99, 89999).cast("decimal(10,2)").alias("base_price"),
        draw(seed, "cost", 50, 50000).cast("decimal(10,2)").alias("cost_price"),
        draw(seed, "stock", 10, 1000).cast("int").alias("inventory_count"),
        (F.lit(3) + draw(seed, "rating", 0, 200) / 100).cast("decimal(3,2)").alias("rating"),
        ts_ntz(as_of).alias("created_at"))


def generate_transactions(products: DataFrame, n: int = 1_000_000, customers: int = 100_000,
                          seed: int = 7, as_of: _dt.datetime = defaults.AS_OF,
                          single_product: bool = False) -> DataFrame:
    """``n`` purchases, each buying a catalog row drawn uniformly, within a year before ``as_of``.

    Catalog rows are numbered with the distributed ranking (no single-task
    window), and each purchase joins its drawn number; only the catalog size
    reaches the driver. With ``single_product`` every purchase buys the same
    drawn catalog row, as an uncorrelated product draw would.
    """
    spark = products.sparkSession
    catalog = global_rank(products.select("product_id", "product_name", "product_category", "base_price"),
                          [F.col("product_id").asc()], rank_col="_pick")
    size = F.lit(products.count())
    discount_draw = draw(seed, "discount", 0, 9)
    rows = spark.range(n).select(
        "id",
        (F.lit(1) + F.pmod(F.xxhash64(F.lit(seed), F.lit("product"),
                                      F.lit(0) if single_product else F.col("id")), size)).alias("_pick"),
        F.format_string("TXN_%08d", F.col("id")).alias("transaction_id"),
        F.format_string("CUST_%06d", draw(seed, "customer", 0, customers - 1)).alias("customer_id"),
        draw(seed, "minutes", 1, MINUTES_PER_YEAR).alias("_minutes"),
        draw(seed, "quantity", 1, 5).cast("int").alias("quantity"),
        F.when(discount_draw <= 6, 0).when(discount_draw == 7, 10).when(discount_draw == 8, 15)
        .otherwise(20).cast("decimal(5,2)").alias("discount_percentage"),
        pick(PAYMENT_METHODS, seed, "payment").alias("payment_method"),
        pick(DEVICE_TYPES, seed, "device").alias("device_type"),
        draw(seed, "session", 1, 90).cast("int").alias("session_duration_minutes"),
        draw(seed, "pages", 3, 50).cast("int").alias("page_views"),
        (draw(seed, "first", 0, 1) == 1).alias("is_first_purchase"),
        pick(REFERRAL_SOURCES, seed, "referral").alias("referral_source"))
    joined = rows.join(catalog, "_pick", "left")
    return joined.select(
        "transaction_id", "customer_id",
        F.timestamp_add("MINUTE", -F.col("_minutes"), ts_ntz(as_of)).alias("transaction_date"),
        "product_category", "product_name",
        F.col("base_price").cast("decimal(10,2)").alias("product_price"),
        "quantity", "discount_percentage", "payment_method", "device_type",
        "session_duration_minutes", "page_views", "is_first_purchase", "referral_source",
        ts_ntz(as_of).alias("created_at"))

"""A trusted purchase table from the raw feed: one row per purchase, categories repaired, bad rows set apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.columns import net_amount
from cartlens.operators.skew import skew_aware_join
from cartlens.plans.history import AMOUNT_COLUMNS
from cartlens.session import materialize

CLEAN_COLUMNS = ["transaction_id", "customer_id", "transaction_date", "product_name", "product_category", "net_amount",
                 "is_valid"]


def _plain(text: str) -> Column:
    """Text without surrounding blanks and regardless of case."""
    return F.lower(F.trim(F.col(text)))


def clean_purchases(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Every purchase once, with its category as the catalog spells it and a ``reason`` if it is unusable.

    Catalog categories that differ in case or surrounding blanks are one, spelled as the
    smallest of them. A missing category is taken from the product of exactly the same name,
    if all products of that name agree. ``copies`` counts a purchase's further deliveries.
    """
    columns = ["transaction_id", "customer_id", "transaction_date", "product_name", "product_category", *AMOUNT_COLUMNS]
    once = materialize(transactions.groupBy(*columns).agg((F.count("*") - 1).alias("copies")))
    spelled = products.filter("product_category is not null").withColumn("_plain", _plain("product_category")).groupBy(
        "_plain").agg(F.min("product_category").alias("_spelled"))
    named = products.filter("product_name is not null and product_category is not null").withColumn(
        "_plain", _plain("product_category")).groupBy("product_name").agg(
        F.min("_plain").alias("_plain"), F.max("_plain").alias("_last")).filter("_plain = _last").join(
        spelled, "_plain").select("product_name", F.col("_spelled").alias("_of_name"))

    # Purchases crowd on few names and categories, so their rows must not meet in one task.
    known = skew_aware_join(once.withColumn("_plain", _plain("product_category")), spelled, ["_plain"], "left")
    known = skew_aware_join(known, named, ["product_name"], "left")
    category = F.when(F.col("product_category").isNull(), F.col("_of_name")).otherwise(
        F.coalesce("_spelled", "product_category"))
    reason = (F.when(net_amount().isNull(), "amount unknown").when(F.col("quantity") < 1, "quantity below 1")
              .when(F.col("product_price") < 0, "negative price")
              .when(~F.col("discount_percentage").between(0, 100), "discount outside 0 to 100"))
    return known.select(
        "transaction_id", "customer_id", "transaction_date", "product_name", category.alias("product_category"),
        net_amount().cast("double").alias("net_amount"), reason.isNull().alias("is_valid"), reason.alias("reason"), "copies",
        (~category.eqNullSafe(F.col("product_category"))).alias("repaired"))


def cleaning_report(cleaned: DataFrame) -> DataFrame:
    """One row: purchases, removed copies, repaired categories and quarantined purchases."""
    return cleaned.agg(F.count("*").alias("purchases"), F.sum("copies").alias("copies_removed"),
                       F.count_if("repaired").alias("categories_repaired"), F.count_if(~F.col("is_valid")).alias("quarantined"))

"""Input checks: table sizes, purchase date range and declared-constraint breaches.

Storage does not enforce primary keys or required columns, so these checks
count breaches after the fact. Every count is a single-pass aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.columns import calendar_days


def entity_counts(demographics: DataFrame, products: DataFrame, transactions: DataFrame) -> DataFrame:
    """Rows of the customer, product and transaction tables, copies included; 0 when empty."""
    def count(df: DataFrame, label: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("total_count")).select(
            F.lit(label).alias("entity"), "total_count")
    return (count(demographics, "CUSTOMERS").unionByName(count(products, "PRODUCTS"))
            .unionByName(count(transactions, "TRANSACTIONS")))


def transaction_date_range(transactions: DataFrame) -> DataFrame:
    """Earliest and latest purchase time and the calendar days between them."""
    span = transactions.agg(F.min("transaction_date").alias("earliest_transaction"),
                            F.max("transaction_date").alias("latest_transaction"))
    return span.select("earliest_transaction", "latest_transaction",
                       calendar_days("earliest_transaction", "latest_transaction").alias("days_of_data"))


def _key_breaches(df: DataFrame, table: str, column: str) -> DataFrame:
    """Primary-key breaches: non-NULL rows minus distinct non-NULL values."""
    return df.agg((F.count(column) - F.count_distinct(column)).alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit("primary_key").alias("constraint_type"),
        F.lit(column).alias("column_name"), F.col("violations").cast("long"))


def _null_breaches(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Required-column breaches: rows with NULL in each column, from one aggregate."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("violations"))
               for c in columns]
    return counts.select(F.inline(F.array(*entries))).select(
        F.lit(table).alias("table_name"), F.lit("not_null").alias("constraint_type"),
        "column_name", "violations")


def constraint_violations(transactions: DataFrame, demographics: DataFrame, products: DataFrame,
                          store_rows: DataFrame) -> DataFrame:
    """One row per declared constraint with its number of breaching rows."""
    parts = [
        _key_breaches(transactions, "purchases", "transaction_id"),
        _key_breaches(demographics, "shoppers", "customer_id"),
        _key_breaches(products, "products", "product_id"),
        _key_breaches(store_rows, "store_loads", "feature_store_id"),
        _null_breaches(transactions, "purchases", ["transaction_id", "customer_id", "transaction_date"]),
        _null_breaches(demographics, "shoppers", ["customer_id"]),
        _null_breaches(products, "products", ["product_id"]),
        _null_breaches(store_rows, "store_loads", ["customer_id", "feature_group", "feature_name"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

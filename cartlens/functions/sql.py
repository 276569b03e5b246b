"""SQL-callable functions: the high-value scorer and the store lookups.

They are SQL functions (``CREATE TEMPORARY FUNCTION ... RETURN``), so Spark
inlines them into the calling query like any other expression or subquery:
no Python runs per row, and filters on their arguments still reach the scan.
The lookups read a temporary view of current store rows that the caller
names, for example one made from ``cartlens.plans.store.valid_features``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens import defaults


def register_scorer(spark: SparkSession, threshold: float = defaults.REVENUE_THRESHOLD) -> None:
    """Register ``predict_high_value_customer(r, f, m, revenue)`` returning (prediction, confidence, segment)."""
    spark.sql(f"""
CREATE OR REPLACE TEMPORARY FUNCTION predict_high_value_customer(
    r INT, f INT, m INT, revenue DOUBLE)
RETURNS STRUCT<prediction: INT, confidence: DOUBLE, segment: STRING>
RETURN named_struct(
  'prediction', CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 1 WHEN revenue > {threshold} THEN 1
                     WHEN r >= 4 AND f >= 3 THEN 1 ELSE 0 END,
  'confidence', CAST(CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 0.95 WHEN revenue > {threshold} THEN 0.85
                          WHEN r >= 4 AND f >= 3 THEN 0.75 ELSE 0.30 END AS DOUBLE),
  'segment', CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champion' WHEN revenue > {threshold} THEN 'High Value'
                  WHEN r >= 4 THEN 'Potential Loyalist' ELSE 'Regular' END)
""")


def register_lookups(spark: SparkSession, current: DataFrame, view: str = "current_features") -> None:
    """Register the store lookup table functions over ``current`` (rows of ``valid_features``).

    * ``get_customer_features(id)``: all current features of a customer.
    * ``get_features_by_group(id, grp)``: one group of a customer.
    * ``get_specific_features(id, names)``: named features; unknown or repeated names add nothing.
    """
    current.createOrReplaceTempView(view)
    spark.sql(f"""
CREATE OR REPLACE TEMPORARY FUNCTION get_customer_features(id STRING)
RETURNS TABLE(feature_group STRING, feature_name STRING, value_num DOUBLE, value_text STRING,
              feature_data_type STRING, valid_from TIMESTAMP_NTZ)
RETURN SELECT feature_group, feature_name, value_num, value_text, feature_data_type, valid_from
       FROM {view} WHERE customer_id = get_customer_features.id
""")
    spark.sql(f"""
CREATE OR REPLACE TEMPORARY FUNCTION get_features_by_group(id STRING, grp STRING)
RETURNS TABLE(feature_name STRING, value_num DOUBLE, value_text STRING, valid_from TIMESTAMP_NTZ)
RETURN SELECT feature_name, value_num, value_text, valid_from
       FROM {view} WHERE customer_id = get_features_by_group.id AND feature_group = get_features_by_group.grp
""")
    spark.sql(f"""
CREATE OR REPLACE TEMPORARY FUNCTION get_specific_features(id STRING, names ARRAY<STRING>)
RETURNS TABLE(feature_name STRING, value_num DOUBLE, value_text STRING)
RETURN SELECT feature_name, value_num, value_text
       FROM {view} WHERE customer_id = get_specific_features.id
                     AND array_contains(get_specific_features.names, feature_name)
""")

"""DuckDB SQL that states what the RFM jobs return."""

from cartlens.plans.features_sql import PURCHASES_BEFORE_CUTOFF_SQL

RFM_BASE_SQL = f"""
SELECT customer_id,
  CAST(DATE '2025-01-01' - CAST(max(transaction_date) AS DATE) AS INTEGER) AS recency_days,
  count(*) AS frequency_count,
  CAST(sum(product_price * quantity * (100 - discount_percentage)) AS DOUBLE) / 100 AS monetary_value
FROM ({PURCHASES_BEFORE_CUTOFF_SQL}) GROUP BY customer_id
"""

def rfm_scores_sql(base_sql: str) -> str:
    """Global quintile scores over an RFM base relation."""
    return f"""
SELECT customer_id, recency_days, frequency_count, monetary_value,
  CAST(ntile(5) OVER (ORDER BY recency_days ASC, customer_id) AS INTEGER) AS recency_score,
  CAST(ntile(5) OVER (ORDER BY frequency_count DESC, customer_id) AS INTEGER) AS frequency_score,
  CAST(ntile(5) OVER (ORDER BY monetary_value DESC NULLS FIRST, customer_id) AS INTEGER) AS monetary_score
FROM ({base_sql})
"""


RFM_SCORES_SQL = rfm_scores_sql(RFM_BASE_SQL)

RFM_COMPOSITE_SQL = f"""
SELECT customer_id, concat(recency_score, frequency_score, monetary_score) AS rfm_segment,
       recency_score + frequency_score + monetary_score AS rfm_total_score
FROM ({RFM_SCORES_SQL})
"""

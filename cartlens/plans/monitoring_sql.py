"""DuckDB SQL that states what the store checks and the outcome tables return."""

from cartlens.plans.history_sql import FEATURE_HISTORY_SQL

_LOADS = """
loads AS (SELECT customer_id, feature_group, feature_name, valid_from, feature_value, feature_data_type FROM store_loads
          QUALIFY row_number() OVER (PARTITION BY customer_id, feature_group, feature_name, valid_from
                                     ORDER BY feature_value IS NOT NULL DESC, created_at DESC, feature_store_id DESC) = 1)
"""

FEATURE_DRIFT_SQL = f"""
WITH {_LOADS},
times AS (SELECT feature_group, feature_name, feature_data_type, valid_from, count(*) AS customers,
                 100.0 * count(*) FILTER (feature_value IS NULL) / count(*) AS null_percentage,
                 count(feature_value) AS held FROM loads GROUP BY ALL),
pairs AS (SELECT *, lag(valid_from) OVER w AS previous_valid_from, lag(customers) OVER w AS previous_customers,
                 lag(null_percentage) OVER w AS previous_null_percentage, lag(held) OVER w AS previous_held
          FROM times WINDOW w AS (PARTITION BY feature_group, feature_name ORDER BY valid_from)),
sides AS (SELECT p.feature_group, p.feature_name, p.feature_data_type, p.valid_from, l.feature_value,
                 sum(CASE WHEN l.valid_from = p.valid_from THEN 1.0 / p.held ELSE -1.0 / p.previous_held END) AS gap
          FROM pairs p JOIN loads l ON l.feature_group = p.feature_group AND l.feature_name = p.feature_name
               AND l.valid_from IN (p.valid_from, p.previous_valid_from) AND l.feature_value IS NOT NULL
          WHERE p.previous_valid_from IS NOT NULL GROUP BY ALL),
numbers AS (SELECT feature_group, feature_name, valid_from, sum(sum(gap)) OVER (
                PARTITION BY feature_group, feature_name, valid_from ORDER BY CAST(feature_value AS DOUBLE)) AS gap
            FROM sides WHERE feature_data_type = 'numeric'
            GROUP BY feature_group, feature_name, valid_from, CAST(feature_value AS DOUBLE)),
drifts AS (SELECT feature_group, feature_name, valid_from, max(abs(gap)) AS drift FROM numbers GROUP BY ALL
           UNION ALL SELECT feature_group, feature_name, valid_from, sum(abs(gap)) / 2 FROM sides
           WHERE feature_data_type = 'categorical' GROUP BY ALL)
SELECT feature_group, feature_name, valid_from, previous_valid_from, customers, previous_customers, null_percentage,
       previous_null_percentage, drift, coalesce(drift > 0.1, false) AS is_drifted
FROM pairs LEFT JOIN drifts USING (feature_group, feature_name, valid_from) WHERE previous_valid_from IS NOT NULL
"""

SEGMENT_MIGRATION_SQL = f"""
WITH {_LOADS},
steps AS (SELECT valid_from, lag(feature_value) OVER w AS before, feature_value AS after, row_number() OVER w AS version
          FROM loads WHERE feature_name = 'customer_lifecycle_segment' WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)),
counts AS (SELECT valid_from, before ->> '$' AS from_segment, after ->> '$' AS to_segment, count(*) AS customers
           FROM steps WHERE version > 1 GROUP BY ALL)
SELECT *, 100.0 * customers / sum(customers) OVER (PARTITION BY valid_from, from_segment) AS share_percentage FROM counts
"""

AUDIT_SQL = f"""
WITH {_LOADS},
history AS ({FEATURE_HISTORY_SQL.strip()}),
expected AS (
  SELECT customer_id, as_of AS valid_from, unnest([
    {{'name': 'total_revenue', 'num': total_revenue, 'txt': NULL}}, {{'name': 'total_transactions', 'num': total_transactions, 'txt': NULL}},
    {{'name': 'avg_order_value', 'num': avg_order_value, 'txt': NULL}},
    {{'name': 'days_since_last_purchase', 'num': days_since_last_purchase, 'txt': NULL}},
    {{'name': 'preferred_category', 'num': NULL, 'txt': preferred_category}}, {{'name': 'preferred_device', 'num': NULL, 'txt': preferred_device}},
    {{'name': 'recency_score', 'num': recency_score, 'txt': NULL}}, {{'name': 'frequency_score', 'num': frequency_score, 'txt': NULL}},
    {{'name': 'monetary_score', 'num': monetary_score, 'txt': NULL}}], recursive := true)
  FROM history WHERE as_of IN (SELECT valid_from FROM store_loads)),
stored AS (SELECT customer_id, valid_from, feature_name AS name, feature_value FROM loads
           WHERE name NOT IN ('rfm_segment', 'churn_risk', 'customer_lifecycle_segment')),
both_sides AS (
  SELECT valid_from, name, s.name IS NULL AS missing, e.name IS NULL AS unexpected,
         CASE WHEN e.num IS NOT NULL THEN coalesce(abs(TRY_CAST(feature_value AS DOUBLE) - e.num) <= 0.010000001, false)
              ELSE (feature_value ->> '$') IS NOT DISTINCT FROM e.txt END AS equal
  FROM expected e FULL JOIN stored s USING (customer_id, valid_from, name))
SELECT valid_from, name AS feature_name, count(*) FILTER (NOT missing AND NOT unexpected AND equal) AS matching,
       count(*) FILTER (NOT missing AND NOT unexpected AND NOT equal) AS differing,
       count(*) FILTER (missing) AS missing, count(*) FILTER (unexpected) AS unexpected
FROM both_sides GROUP BY ALL
"""

_ONCE = """
once AS (SELECT DISTINCT transaction_id, customer_id, transaction_date, product_category,
                product_price * quantity * (1 - discount_percentage / 100) AS net FROM purchases)
"""

PURCHASE_HISTORY_SQL = f"""
WITH {_ONCE}
SELECT transaction_id, customer_id, transaction_date, CAST(net AS DOUBLE) AS net_amount, count(*) OVER w AS earlier_purchases,
       CAST(coalesce(sum(net) OVER w, 0) AS DOUBLE) AS earlier_revenue, count(*) OVER d AS purchases_30d,
       CAST(coalesce(sum(net) OVER d, 0) AS DOUBLE) AS revenue_30d,
       date_diff('day', CAST(max(transaction_date) OVER w AS DATE), CAST(transaction_date AS DATE)) AS days_since_previous,
       CAST(net AS DOUBLE) / nullif(CAST(sum(net) OVER w AS DOUBLE) / count(net) OVER w, 0) AS amount_ratio,
       CASE WHEN product_category IS NOT NULL THEN count(*) OVER c = 0 END AS is_new_category
FROM once
WINDOW w AS (PARTITION BY customer_id ORDER BY transaction_date
             RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       d AS (PARTITION BY customer_id ORDER BY transaction_date
             RANGE BETWEEN INTERVAL 720 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       c AS (PARTITION BY customer_id, product_category ORDER BY transaction_date
             RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""

TRAINING_OUTCOMES_SQL = f"""
WITH {_ONCE}, {_LOADS},
wanted AS (SELECT request_id, customer_id, requested_at FROM feature_requests WHERE access_purpose = 'training'
           AND requested_at + INTERVAL 30 DAY <= TIMESTAMP '2025-02-01'),
known AS (SELECT request_id, feature_name, feature_value FROM wanted JOIN loads USING (customer_id) WHERE valid_from <= requested_at
          QUALIFY row_number() OVER (PARTITION BY request_id, feature_group, feature_name ORDER BY valid_from DESC) = 1),
matrix AS (SELECT request_id, max(TRY_CAST(feature_value AS DOUBLE)) FILTER (feature_name = 'recency_score') AS recency_score,
                  max(feature_value ->> '$') FILTER (feature_name = 'churn_risk') AS churn_risk FROM known GROUP BY ALL)
SELECT request_id, w.customer_id, requested_at, any_value(recency_score) AS recency_score, any_value(churn_risk) AS churn_risk,
       count(transaction_id) AS next_purchases, CAST(coalesce(sum(net), 0) AS DOUBLE) AS next_revenue
FROM wanted w LEFT JOIN matrix USING (request_id)
LEFT JOIN once p ON p.customer_id = w.customer_id AND transaction_date >= requested_at
     AND transaction_date < requested_at + INTERVAL 30 DAY
GROUP BY request_id, w.customer_id, requested_at
"""

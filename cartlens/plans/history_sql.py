"""DuckDB SQL that states what the month-by-month analyses return, one cut-off at a time."""

_ONCE = """
once AS (SELECT DISTINCT transaction_id, customer_id, transaction_date, created_at, product_category, device_type,
                product_price * quantity * (1 - discount_percentage / 100) AS net FROM purchases),
cuts AS (SELECT CAST(range AS TIMESTAMP) AS as_of FROM range(TIMESTAMP '2023-02-01', TIMESTAMP '2025-01-02', INTERVAL 1 MONTH))
"""

FEATURE_HISTORY_SQL = f"""
WITH {_ONCE},
known AS (
  SELECT customer_id, as_of, CAST(sum(net) AS DOUBLE) AS total_revenue, count(*) AS total_transactions,
         CAST(avg(net) AS DOUBLE) AS avg_order_value,
         date_diff('day', CAST(max(transaction_date) AS DATE), CAST(as_of AS DATE)) AS days_since_last_purchase
  FROM cuts JOIN once ON transaction_date < as_of GROUP BY customer_id, as_of),
category AS (
  SELECT customer_id, as_of, product_category FROM cuts JOIN once ON transaction_date < as_of
  WHERE product_category IS NOT NULL GROUP BY customer_id, as_of, product_category
  QUALIFY row_number() OVER (PARTITION BY customer_id, as_of ORDER BY count(*) DESC, product_category) = 1),
device AS (
  SELECT customer_id, as_of, device_type FROM cuts JOIN once ON transaction_date < as_of
  WHERE device_type IS NOT NULL GROUP BY customer_id, as_of, device_type
  QUALIFY row_number() OVER (PARTITION BY customer_id, as_of ORDER BY count(*) DESC, device_type) = 1)
SELECT customer_id, as_of, total_revenue, total_transactions, avg_order_value, product_category AS preferred_category,
       device_type AS preferred_device, days_since_last_purchase,
       ntile(5) OVER (PARTITION BY as_of ORDER BY days_since_last_purchase, customer_id) AS recency_score,
       ntile(5) OVER (PARTITION BY as_of ORDER BY total_transactions DESC, customer_id) AS frequency_score,
       ntile(5) OVER (PARTITION BY as_of ORDER BY total_revenue DESC NULLS FIRST, customer_id) AS monetary_score
FROM known LEFT JOIN category USING (customer_id, as_of) LEFT JOIN device USING (customer_id, as_of)
"""

LATE_CORRECTIONS_SQL = f"""
WITH {_ONCE},
dated AS (SELECT *, coalesce(created_at >= as_of, false) AS late FROM cuts JOIN once ON transaction_date < as_of)
SELECT as_of, customer_id, count(*) FILTER (late) AS late_purchases,
       count(*) FILTER (NOT late) AS old_total_transactions, count(*) AS total_transactions,
       CAST(sum(net) FILTER (NOT late) AS DOUBLE) AS old_total_revenue, CAST(sum(net) AS DOUBLE) AS total_revenue,
       date_diff('day', CAST(max(transaction_date) FILTER (NOT late) AS DATE), CAST(as_of AS DATE)) AS old_days_since_last_purchase,
       date_diff('day', CAST(max(transaction_date) AS DATE), CAST(as_of AS DATE)) AS days_since_last_purchase
FROM dated GROUP BY as_of, customer_id HAVING count(*) FILTER (late) > 0
"""

CHURN_BACKTEST_SQL = f"""
WITH {_ONCE},
seen AS (
  SELECT as_of, customer_id,
         date_diff('day', CAST(max(transaction_date) FILTER (transaction_date < as_of) AS DATE), CAST(as_of AS DATE)) AS days,
         count(*) FILTER (transaction_date >= as_of AND transaction_date < as_of + INTERVAL 90 DAY) > 0 AS returned
  FROM cuts CROSS JOIN once WHERE as_of <= TIMESTAMP '2024-10-01' GROUP BY as_of, customer_id)
SELECT as_of, ['Low', 'Medium', 'High'][1 + (days > 90)::INT + (days > 180)::INT] || ' Risk' AS churn_risk,
       count(*) AS customers, count(*) FILTER (returned) AS returned_customers,
       100.0 * count(*) FILTER (returned) / count(*) AS return_percentage
FROM seen WHERE days IS NOT NULL GROUP BY ALL
"""

COHORT_RETENTION_SQL = f"""
WITH {_ONCE},
p AS (SELECT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month, net FROM once
      WHERE transaction_date < TIMESTAMP '2025-01-01'),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM p GROUP BY ALL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY ALL),
grid AS (SELECT cohort_month, cohort_size, CAST(as_of - INTERVAL 1 MONTH AS DATE) AS month FROM sizes CROSS JOIN cuts
         WHERE as_of > cohort_month),
joined AS (SELECT cohort_month, month, count(DISTINCT customer_id) AS active, CAST(sum(net) AS DOUBLE) AS net
           FROM p JOIN cohorts USING (customer_id) GROUP BY ALL)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS month_number, cohort_size,
       coalesce(active, 0) AS active_customers, 100.0 * coalesce(active, 0) / cohort_size AS retention_percentage,
       coalesce(net, 0) AS revenue,
       sum(coalesce(net, 0)) OVER (PARTITION BY cohort_month ORDER BY month) / cohort_size AS value_per_customer
FROM grid LEFT JOIN joined USING (cohort_month, month)
"""

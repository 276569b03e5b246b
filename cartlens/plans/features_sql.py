"""DuckDB SQL that states what the customer feature jobs return.

Each constant runs over the raw tables registered as views under their own
names (purchases, shoppers, ...). Tests compare the Spark jobs with them.
Money is summed exactly as decimal hundredths and turned into a double last.
"""

def purchases_before_sql(cutoff: str) -> str:
    """Purchases dated before ``cutoff``, one row per transaction_id."""
    return f"""
SELECT * FROM purchases
WHERE transaction_date < TIMESTAMP '{cutoff}'
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY created_at) = 1
"""


PURCHASES_BEFORE_CUTOFF_SQL = purchases_before_sql("2025-01-01 00:00:00")


def customer_features_sql(cutoff: str) -> str:
    """The 36-column customer feature table at ``cutoff`` (a timestamp at midnight)."""
    day = cutoff[:10]
    return f"""
WITH p AS ({purchases_before_sql(cutoff)}),
n AS (SELECT *, product_price * quantity * (100 - discount_percentage) AS net100 FROM p),
mode_device AS (
  SELECT customer_id, device_type AS v FROM n WHERE device_type IS NOT NULL
  GROUP BY customer_id, device_type
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, device_type) = 1),
mode_payment AS (
  SELECT customer_id, payment_method AS v FROM n WHERE payment_method IS NOT NULL
  GROUP BY customer_id, payment_method
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, payment_method) = 1),
mode_category AS (
  SELECT customer_id, product_category AS v FROM n WHERE product_category IS NOT NULL
  GROUP BY customer_id, product_category
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, product_category) = 1),
mode_referral AS (
  SELECT customer_id, referral_source AS v FROM n WHERE referral_source IS NOT NULL
  GROUP BY customer_id, referral_source
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, referral_source) = 1),
agg AS (
  SELECT customer_id,
    count(*) AS total_transactions,
    count(DISTINCT date_trunc('month', transaction_date)) AS active_months,
    count(DISTINCT date_trunc('week', transaction_date)) AS active_weeks,
    CAST(sum(net100) AS DOUBLE) / 100 AS total_revenue,
    CAST(sum(net100) AS DOUBLE) / 100 / count(net100) AS avg_order_value,
    CAST(max(net100) AS DOUBLE) / 100 AS max_order_value,
    CAST(min(net100) AS DOUBLE) / 100 AS min_order_value,
    stddev_samp(CAST(net100 AS DOUBLE) / 100) AS order_value_std,
    CAST(sum(quantity) AS BIGINT) AS total_items_purchased,
    avg(quantity) AS avg_items_per_order,
    count(DISTINCT product_category) AS unique_categories_purchased,
    count(DISTINCT product_name) AS unique_products_purchased,
    CAST(avg(discount_percentage) AS DOUBLE) AS avg_discount_percentage,
    count(*) FILTER (WHERE discount_percentage > 0) AS discounted_orders_count,
    100.0 * count(*) FILTER (WHERE discount_percentage > 0) / count(*) AS discount_usage_rate,
    avg(session_duration_minutes) AS avg_session_duration,
    avg(page_views) AS avg_page_views,
    count(*) FILTER (WHERE is_first_purchase) AS first_purchase_count,
    min(transaction_date) AS first_purchase_date,
    max(transaction_date) AS last_purchase_date
  FROM n GROUP BY customer_id),
prof AS (
  SELECT * FROM shoppers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY created_at) = 1)
SELECT a.customer_id, a.total_transactions, a.active_months, a.active_weeks,
  a.total_revenue, a.avg_order_value, a.max_order_value, a.min_order_value, a.order_value_std,
  a.total_items_purchased, a.avg_items_per_order, a.unique_categories_purchased,
  a.unique_products_purchased, a.avg_discount_percentage, a.discounted_orders_count,
  a.discount_usage_rate, a.avg_session_duration, a.avg_page_views, a.first_purchase_count,
  md.v AS preferred_device, mp.v AS preferred_payment_method, mc.v AS preferred_category,
  mr.v AS primary_referral_source,
  a.first_purchase_date, a.last_purchase_date,
  CAST(CAST(a.last_purchase_date AS DATE) - CAST(a.first_purchase_date AS DATE) AS INTEGER) AS customer_lifetime_days,
  CAST(DATE '{day}' - CAST(a.last_purchase_date AS DATE) AS INTEGER) AS days_since_last_purchase,
  CASE WHEN CAST(a.last_purchase_date AS DATE) > CAST(a.first_purchase_date AS DATE)
       THEN a.total_transactions / CAST(CAST(a.last_purchase_date AS DATE) - CAST(a.first_purchase_date AS DATE) AS DOUBLE)
  END AS avg_daily_transaction_rate,
  s.customer_age, s.gender, s.customer_location, s.customer_segment,
  s.email_verified, s.phone_verified,
  CAST(DATE '{day}' - s.account_created_date AS INTEGER) AS account_age_days,
  TIMESTAMP '{cutoff}' AS feature_created_at
FROM agg a
LEFT JOIN mode_device md USING (customer_id)
LEFT JOIN mode_payment mp USING (customer_id)
LEFT JOIN mode_category mc USING (customer_id)
LEFT JOIN mode_referral mr USING (customer_id)
LEFT JOIN prof s USING (customer_id)
"""


CUSTOMER_FEATURES_SQL = customer_features_sql("2025-01-01 00:00:00")


def _pick(*cols: str) -> str:
    return f"SELECT customer_id, {', '.join(cols)} FROM ({CUSTOMER_FEATURES_SQL})"


ACTIVITY_FEATURES_SQL = _pick("total_transactions", "active_months", "active_weeks")
REVENUE_FEATURES_SQL = _pick("total_revenue", "avg_order_value", "max_order_value",
                             "min_order_value", "order_value_std")
PRODUCT_FEATURES_SQL = _pick("total_items_purchased", "avg_items_per_order",
                             "unique_categories_purchased", "unique_products_purchased")
DISCOUNT_FEATURES_SQL = _pick("avg_discount_percentage", "discounted_orders_count", "discount_usage_rate")
ENGAGEMENT_FEATURES_SQL = _pick("avg_session_duration", "avg_page_views", "first_purchase_count")
PREFERENCE_FEATURES_SQL = _pick("preferred_device", "preferred_payment_method", "preferred_category",
                                "primary_referral_source")
TEMPORAL_FEATURES_SQL = _pick("first_purchase_date", "last_purchase_date", "customer_lifetime_days",
                              "days_since_last_purchase")
PURCHASE_RATE_SQL = _pick("avg_daily_transaction_rate")
DEMOGRAPHIC_FEATURES_SQL = _pick("customer_age", "gender", "customer_location", "customer_segment",
                                 "email_verified", "phone_verified", "account_age_days")

CUSTOMER_FEATURE_SUMMARY_SQL = f"""
SELECT count(DISTINCT customer_id) AS total_customers,
  avg(total_revenue) AS avg_customer_revenue,
  avg(total_transactions) AS avg_transactions_per_customer,
  avg(customer_lifetime_days) AS avg_customer_lifetime
FROM ({CUSTOMER_FEATURES_SQL})
"""

STREAMING_CUSTOMER_TOTALS_SQL = f"""
SELECT customer_id, total_transactions, total_revenue, first_purchase_date, last_purchase_date,
  days_since_last_purchase
FROM ({CUSTOMER_FEATURES_SQL})
"""

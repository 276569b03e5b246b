"""DuckDB SQL that states what the input checks and scans return."""

ENTITY_COUNTS_SQL = """
SELECT 'CUSTOMERS' AS entity, count(*) AS total_count FROM shoppers
UNION ALL SELECT 'PRODUCTS', count(*) FROM products
UNION ALL SELECT 'TRANSACTIONS', count(*) FROM purchases
"""

TRANSACTION_DATE_RANGE_SQL = """
SELECT min(transaction_date) AS earliest_transaction, max(transaction_date) AS latest_transaction,
  CAST(CAST(max(transaction_date) AS DATE) - CAST(min(transaction_date) AS DATE) AS INTEGER) AS days_of_data
FROM purchases
"""

CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'purchases' AS table_name, 'primary_key' AS constraint_type, 'transaction_id' AS column_name,
  count(transaction_id) - count(DISTINCT transaction_id) AS violations FROM purchases
UNION ALL SELECT 'shoppers', 'primary_key', 'customer_id', count(customer_id) - count(DISTINCT customer_id) FROM shoppers
UNION ALL SELECT 'products', 'primary_key', 'product_id', count(product_id) - count(DISTINCT product_id) FROM products
UNION ALL SELECT 'store_loads', 'primary_key', 'feature_store_id',
  count(feature_store_id) - count(DISTINCT feature_store_id) FROM store_loads
UNION ALL SELECT 'purchases', 'not_null', 'transaction_id', count(*) FILTER (WHERE transaction_id IS NULL) FROM purchases
UNION ALL SELECT 'purchases', 'not_null', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM purchases
UNION ALL SELECT 'purchases', 'not_null', 'transaction_date', count(*) FILTER (WHERE transaction_date IS NULL) FROM purchases
UNION ALL SELECT 'shoppers', 'not_null', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM shoppers
UNION ALL SELECT 'products', 'not_null', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM products
UNION ALL SELECT 'store_loads', 'not_null', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM store_loads
UNION ALL SELECT 'store_loads', 'not_null', 'feature_group', count(*) FILTER (WHERE feature_group IS NULL) FROM store_loads
UNION ALL SELECT 'store_loads', 'not_null', 'feature_name', count(*) FILTER (WHERE feature_name IS NULL) FROM store_loads
"""

SCAN_TRANSACTIONS_SQL = """
SELECT transaction_id, customer_id, transaction_date, product_category, product_name, product_price,
  quantity, discount_percentage, payment_method, device_type, session_duration_minutes, page_views,
  is_first_purchase, referral_source, created_at
FROM purchases
"""

SCAN_DEMOGRAPHICS_SQL = """
SELECT customer_id, customer_age, gender, customer_location, account_created_date, email_verified,
  phone_verified, customer_segment, created_at
FROM shoppers
"""

SCAN_PRODUCTS_SQL = """
SELECT product_id, product_name, product_category, base_price, cost_price, inventory_count, rating, created_at
FROM products
"""

SNAPSHOT_TABLE_SQL = SCAN_DEMOGRAPHICS_SQL

PREPARE_RAW_DATA_SQL = """
SELECT 'purchases' AS table_name, count(*) AS row_count, count(DISTINCT transaction_id) AS distinct_keys,
  min(transaction_date) AS min_time, max(transaction_date) AS max_time FROM purchases
UNION ALL SELECT 'shoppers', count(*), count(DISTINCT customer_id),
  CAST(min(account_created_date) AS TIMESTAMP), CAST(max(account_created_date) AS TIMESTAMP) FROM shoppers
UNION ALL SELECT 'products', count(*), count(DISTINCT product_id), min(created_at), max(created_at) FROM products
"""

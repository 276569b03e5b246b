"""DuckDB SQL that states what purchase cleaning, experiment readout and product relations return."""

CLEAN_PURCHASES_SQL = """
WITH spelled AS (SELECT lower(trim(product_category)) AS plain, min(product_category) AS spelled FROM products
                 WHERE product_category IS NOT NULL GROUP BY ALL),
named AS (SELECT product_name, min(spelled) AS of_name FROM products JOIN spelled ON plain = lower(trim(product_category))
          WHERE product_name IS NOT NULL GROUP BY product_name HAVING count(DISTINCT spelled) = 1),
once AS (SELECT DISTINCT transaction_id, customer_id, transaction_date, product_name, product_category, product_price, quantity,
                discount_percentage, product_price * quantity * (1 - discount_percentage / 100) AS net FROM purchases)
SELECT transaction_id, customer_id, transaction_date, product_name,
       CASE WHEN product_category IS NULL THEN of_name ELSE coalesce(spelled, product_category) END AS product_category,
       CAST(net AS DOUBLE) AS net_amount,
       coalesce(net IS NOT NULL AND quantity >= 1 AND product_price >= 0 AND discount_percentage BETWEEN 0 AND 100, false) AS is_valid
FROM once LEFT JOIN spelled ON plain = lower(trim(product_category)) LEFT JOIN named USING (product_name)
"""

AB_TEST_SQL = """
WITH arms AS (SELECT DISTINCT customer_id, CASE WHEN CAST('0x' || substr(md5('q4_offer:' || customer_id), 1, 8) AS BIGINT) % 2 = 0
                                                THEN 'control' ELSE 'treatment' END AS arm FROM shoppers),
spent AS (SELECT customer_id, CAST(sum(net) AS DOUBLE) AS net FROM (
            SELECT DISTINCT transaction_id, customer_id, product_price * quantity * (1 - discount_percentage / 100) AS net
            FROM purchases WHERE transaction_date >= TIMESTAMP '2024-10-01' AND transaction_date < TIMESTAMP '2025-01-01')
          GROUP BY ALL),
stats AS (SELECT arm, count(*) AS customers, count(s.customer_id) AS buyers, avg(coalesce(net, 0)) AS mean_revenue,
                 stddev_samp(coalesce(net, 0)) AS std_dev FROM arms LEFT JOIN spent s USING (customer_id) GROUP BY ALL)
SELECT t.arm, t.customers, t.buyers, 100.0 * t.buyers / t.customers AS conversion_percentage, t.mean_revenue, t.std_dev,
       CASE WHEN t.arm = 'treatment' THEN 100 * (t.mean_revenue / c.mean_revenue - 1) END AS lift_percentage,
       CASE WHEN t.arm = 'treatment' THEN (t.mean_revenue - c.mean_revenue)
            / sqrt(t.std_dev ** 2 / t.customers + c.std_dev ** 2 / c.customers) END AS t_statistic
FROM stats t JOIN stats c ON c.arm = 'control'
"""

RELATED_PRODUCTS_SQL = """
WITH bought AS (SELECT DISTINCT customer_id, product_name FROM purchases WHERE product_name IS NOT NULL),
buyers AS (SELECT product_name, count(*) AS n FROM bought GROUP BY ALL),
pairs AS (SELECT a.product_name, b.product_name AS related_product, count(*) AS shared_buyers
          FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_name <> b.product_name GROUP BY ALL)
SELECT product_name, CAST(row_number() OVER w AS INTEGER) AS rank, related_product, shared_buyers,
       shared_buyers / (x.n + y.n - shared_buyers) AS similarity
FROM pairs JOIN buyers x USING (product_name) JOIN buyers y ON y.product_name = related_product
WINDOW w AS (PARTITION BY product_name ORDER BY shared_buyers / (x.n + y.n - shared_buyers) DESC, related_product)
QUALIFY row_number() OVER w <= 5
"""

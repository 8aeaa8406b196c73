"""Product sales of the second system, stated in DuckDB SQL."""

_COUNTED_SQL = r"""
SELECT user_id, trim(product_name, ' ') AS product_name, upper(trim(status, ' ')) AS status, CAST(amount AS DECIMAL(38,10)) AS amount,
       CASE WHEN regexp_full_match(quantity, '-?[0-9]+(\.[0-9]+)?') THEN CAST(quantity AS DECIMAL(38,10)) END AS quantity
FROM user_orders
WHERE order_id IS NOT NULL AND user_id IS NOT NULL AND product_name IS NOT NULL AND status IS NOT NULL
  AND regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(amount AS DOUBLE) > 0
"""

PRODUCT_SALES_SQL = f"""
WITH counted AS ({_COUNTED_SQL})
SELECT product_name, CAST(count(*) AS BIGINT) AS total_orders, CAST(count(DISTINCT user_id) AS BIGINT) AS unique_customers,
       CAST(sum(quantity) AS DOUBLE) AS total_quantity, CAST(sum(amount) AS DOUBLE) AS total_revenue,
       CAST(sum(amount) AS DOUBLE) / count(*) AS avg_order_value,
       CAST(coalesce(sum(amount) FILTER (status = 'COMPLETED'), 0) AS DOUBLE) AS completed_revenue,
       CAST(coalesce(sum(amount) FILTER (status = 'CANCELLED'), 0) AS DOUBLE) AS cancelled_revenue
FROM counted GROUP BY product_name
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH bought AS (SELECT DISTINCT user_id, product_name FROM ({_COUNTED_SQL}) x),
buyers AS (SELECT product_name, count(*) AS n FROM bought GROUP BY product_name),
pairs AS (
  SELECT x.product_name AS product_a, y.product_name AS product_b, count(*) AS n
  FROM bought x JOIN bought y ON x.user_id = y.user_id AND x.product_name < y.product_name GROUP BY ALL)
SELECT product_a, product_b, CAST(a.n AS BIGINT) AS buyers_a, CAST(b.n AS BIGINT) AS buyers_b, CAST(pairs.n AS BIGINT) AS buyers_both,
       CAST(pairs.n AS DOUBLE) * (SELECT count(DISTINCT user_id) FROM bought) / (a.n * b.n) AS lift
FROM pairs JOIN buyers a ON a.product_name = product_a JOIN buyers b ON b.product_name = product_b
"""

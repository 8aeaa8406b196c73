"""Status moves of orders, stated in DuckDB SQL."""

ORDER_STATUS_TRANSITIONS_SQL = """
WITH states AS (
  SELECT DISTINCT order_id, updated_at, upper(trim(status, ' ')) AS status FROM landed_orders
  WHERE order_id IS NOT NULL AND status IS NOT NULL AND updated_at IS NOT NULL),
entered AS (
  SELECT * FROM states
  QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY updated_at, status)),
moves AS (
  SELECT order_id, status AS from_status, lead(status) OVER p AS to_status,
         date_diff('microsecond', updated_at, lead(updated_at) OVER p) / 3.6e9 AS hours
  FROM entered WINDOW p AS (PARTITION BY order_id ORDER BY updated_at, status))
SELECT from_status, to_status, CAST(count(*) AS BIGINT) AS moves, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       avg(hours) AS avg_hours, median(hours) AS median_hours, max(hours) AS max_hours
FROM moves WHERE to_status IS NOT NULL GROUP BY from_status, to_status
"""

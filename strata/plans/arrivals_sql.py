"""What landing days change, stated in DuckDB SQL: every landing day's tables are built anew
and compared with those of the day before."""

from strata.plans.silver_sql import SILVER_CUSTOMERS_SQL, TYPED_ORDERS_SQL

# Cleaned orders, once per cleaned landed row of their customer, with both landing days.
_PAIRS_SQL = f"""
customers AS ({SILVER_CUSTOMERS_SQL.replace("SELECT customer_id,", "SELECT dt AS customer_dt, customer_id,", 1)}),
typed AS ({TYPED_ORDERS_SQL}),
pairs AS (
  SELECT o.order_id, o.customer_id, o.order_day, o.amount_value AS amount, upper(trim(o.status, ' ')) AS status,
         o.created_at, o.updated_at, o.dt AS order_dt, c.customer_dt
  FROM typed o JOIN customers c ON o.customer_id = c.customer_id
  WHERE o.order_id IS NOT NULL AND o.order_date IS NOT NULL AND o.status IS NOT NULL
    AND o.amount_ok AND o.order_day IS NOT NULL AND o.amount_value > 0),
days AS (
  SELECT dt, lag(dt) OVER (ORDER BY dt) AS last_dt
  FROM (SELECT dt FROM landed_orders UNION SELECT dt FROM landed_customers) d)
"""

SILVER_ORDERS_CATCH_UP_SQL = f"""
WITH {_PAIRS_SQL},
stored AS (
  SELECT * FROM (
    SELECT d.dt, d.last_dt, p.*, row_number() OVER (PARTITION BY d.dt, order_id ORDER BY updated_at DESC NULLS LAST,
             status DESC, amount DESC, created_at DESC NULLS LAST) AS rn
    FROM days d JOIN pairs p ON order_dt <= d.dt AND customer_dt <= d.dt) x WHERE rn = 1)
SELECT n.dt, CAST(n.created_at AS DATE) AS created_date,
       CAST(count(*) FILTER (o.order_id IS NULL) AS BIGINT) AS new_orders,
       CAST(count(*) FILTER (o.order_id IS NOT NULL) AS BIGINT) AS changed_orders
FROM stored n LEFT JOIN stored o ON o.order_id = n.order_id AND o.dt = n.last_dt
WHERE o.order_id IS NULL OR n.updated_at IS DISTINCT FROM o.updated_at OR n.status <> o.status
   OR n.amount <> o.amount OR n.created_at IS DISTINCT FROM o.created_at
GROUP BY ALL
"""

DAILY_SALES_RESTATEMENTS_SQL = f"""
WITH {_PAIRS_SQL},
sales AS (
  SELECT d.dt, d.last_dt, order_day AS sales_date, CAST(count(*) AS BIGINT) AS orders,
         CAST(count(DISTINCT customer_id) AS BIGINT) AS customers, CAST(sum(CAST(amount AS DECIMAL(38,10))) AS DOUBLE) AS revenue
  FROM days d JOIN pairs p ON order_dt <= d.dt AND customer_dt <= d.dt GROUP BY ALL)
SELECT n.dt, n.sales_date, coalesce(o.orders, 0) AS orders_before, n.orders AS orders_after,
       coalesce(o.customers, 0) AS customers_before, n.customers AS customers_after,
       coalesce(o.revenue, 0) AS revenue_before, n.revenue AS revenue_after
FROM sales n LEFT JOIN sales o ON o.sales_date = n.sales_date AND o.dt = n.last_dt
WHERE n.orders <> coalesce(o.orders, 0)
"""

SILVER_ORDERS_FULL_REFRESH_SQL = f"""
WITH {_PAIRS_SQL},
flagged AS (
  SELECT *, coalesce(order_dt <= CAST(created_at AS DATE), false) AS in_time,
         coalesce(order_dt <= CAST(created_at AS DATE) AND customer_dt <= CAST(created_at AS DATE), false) AS taken,
         row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, status DESC, amount DESC) AS rn
  FROM pairs)
SELECT order_id,
       CASE WHEN count(created_at) = 0 THEN 'no_created_at' WHEN NOT bool_or(in_time) THEN 'landed_late' ELSE 'customer_late' END AS reason,
       max(status) FILTER (rn = 1) AS status, max(amount) FILTER (rn = 1) AS amount
FROM flagged GROUP BY order_id HAVING NOT bool_or(taken)
"""

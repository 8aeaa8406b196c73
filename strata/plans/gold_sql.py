"""Daily sales, their weekday profile and customers without orders, stated in DuckDB SQL.

Money is summed as DECIMAL(38,10) and cast to DOUBLE at the end, like the Spark jobs.
"""

from strata.plans.silver_sql import LOADED_AT_SQL, SILVER_CUSTOMERS_SQL, SILVER_ORDERS_FULL_BUILD_SQL

GOLD_DAILY_SALES_SQL = f"""
WITH silver_orders AS ({SILVER_ORDERS_FULL_BUILD_SQL}),
daily AS (
  SELECT order_date_only AS sales_date,
         CAST(count(*) AS BIGINT) AS total_orders,
         CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
         sum(CAST(amount AS DECIMAL(38,10))) AS revenue,
         min(amount) AS min_order_value,
         max(amount) AS max_order_value,
         CAST(count(CASE WHEN status = 'PENDING' THEN 1 END) AS BIGINT) AS pending_orders,
         CAST(count(CASE WHEN status = 'PROCESSING' THEN 1 END) AS BIGINT) AS processing_orders,
         CAST(count(CASE WHEN status = 'SHIPPED' THEN 1 END) AS BIGINT) AS shipped_orders,
         CAST(count(CASE WHEN status = 'DELIVERED' THEN 1 END) AS BIGINT) AS delivered_orders,
         CAST(count(CASE WHEN status = 'CANCELLED' THEN 1 END) AS BIGINT) AS cancelled_orders,
         sum(CASE WHEN status = 'DELIVERED' THEN CAST(amount AS DECIMAL(38,10)) ELSE 0 END) AS delivered,
         sum(CASE WHEN status = 'CANCELLED' THEN CAST(amount AS DECIMAL(38,10)) ELSE 0 END) AS cancelled
  FROM silver_orders GROUP BY order_date_only)
SELECT sales_date, total_orders, unique_customers,
       CAST(revenue AS DOUBLE) AS total_revenue,
       CAST(revenue AS DOUBLE) / total_orders AS avg_order_value,
       min_order_value, max_order_value,
       pending_orders, processing_orders, shipped_orders, delivered_orders, cancelled_orders,
       CAST(delivered AS DOUBLE) AS delivered_revenue,
       CAST(cancelled AS DOUBLE) AS cancelled_revenue,
       CAST(sum(revenue) OVER (ORDER BY sales_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DOUBLE)
         / count(*) OVER (ORDER BY sales_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS revenue_7day_ma,
       CAST(sum(revenue) OVER (ORDER BY sales_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS DOUBLE)
         / count(*) OVER (ORDER BY sales_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS revenue_30day_ma,
       dayname(sales_date) AS day_of_week,
       CAST(extract(dow FROM sales_date) AS BIGINT) AS day_of_week_num,
       {LOADED_AT_SQL} AS loaded_at
FROM daily
ORDER BY sales_date DESC
"""

NEVER_ORDERED_CUSTOMERS_SQL = f"""
WITH silver_customers AS ({SILVER_CUSTOMERS_SQL}),
silver_orders AS ({SILVER_ORDERS_FULL_BUILD_SQL})
SELECT customer_id, email, full_name, created_at FROM silver_customers c
WHERE NOT EXISTS (SELECT 1 FROM silver_orders o WHERE o.customer_id = c.customer_id)
"""

WEEKDAY_SALES_PROFILE_SQL = f"""
WITH d AS ({GOLD_DAILY_SALES_SQL})
SELECT day_of_week, day_of_week_num, CAST(count(*) AS BIGINT) AS sales_dates,
       CAST(sum(total_orders) AS BIGINT) AS total_orders,
       CAST(sum(CAST(total_revenue AS DECIMAL(38,10))) AS DOUBLE) AS total_revenue,
       CAST(sum(CAST(total_revenue AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS avg_daily_revenue
FROM d GROUP BY day_of_week, day_of_week_num
"""

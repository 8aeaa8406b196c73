"""The incremental silver order results stated in DuckDB SQL."""

from strata.plans.silver_sql import LOADED_AT_SQL, SILVER_CUSTOMERS_SQL, TYPED_ORDERS_SQL

_CLEANED_WITH_DT_SQL = f"""
WITH silver_customers AS ({SILVER_CUSTOMERS_SQL}),
typed AS ({TYPED_ORDERS_SQL})
SELECT o.order_id, o.customer_id, o.order_date, o.order_day AS order_date_only, o.amount_value AS amount,
       upper(trim(o.status, ' ')) AS status, o.created_at, o.updated_at, {LOADED_AT_SQL} AS loaded_at, o.dt
FROM typed o JOIN silver_customers c ON o.customer_id = c.customer_id
WHERE o.order_id IS NOT NULL AND o.customer_id IS NOT NULL AND o.order_date IS NOT NULL
  AND o.amount IS NOT NULL AND o.status IS NOT NULL AND o.amount_ok AND o.order_day IS NOT NULL
  AND o.amount_value > 0
"""

_COLS = "order_id, customer_id, order_date, order_date_only, amount, status, created_at, updated_at, loaded_at"
_PICK = "updated_at DESC NULLS LAST, status DESC NULLS LAST, amount DESC NULLS LAST"

SILVER_ORDERS_DAILY_UPSERT_SQL = f"""
WITH s AS ({_CLEANED_WITH_DT_SQL}),
b AS (
  SELECT {_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {_PICK}) AS rn
    FROM s WHERE CAST(created_at AS DATE) = DATE '2024-11-15') x WHERE rn = 1)
SELECT {_COLS} FROM s
WHERE CAST(created_at AS DATE) < DATE '2024-11-15' AND order_id NOT IN (SELECT order_id FROM b)
UNION ALL
SELECT {_COLS} FROM b
"""

SILVER_ORDERS_BACKFILL_SQL = f"""
WITH s AS ({_CLEANED_WITH_DT_SQL})
SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY CAST(created_at AS DATE) DESC, {_PICK}) AS rn
  FROM s WHERE CAST(created_at AS DATE) BETWEEN DATE '2024-09-02' AND DATE '2024-12-30') x
WHERE rn = 1
"""

STALE_SILVER_ORDERS_SQL = f"""
WITH s AS ({_CLEANED_WITH_DT_SQL}),
daily AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY CAST(created_at AS DATE) DESC, {_PICK}) AS rn
    FROM s WHERE dt <= CAST(created_at AS DATE)) x WHERE rn = 1),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {_PICK}) AS rn FROM s) x WHERE rn = 1)
SELECT d.order_id, d.status AS daily_status, l.status AS latest_status, d.amount AS daily_amount,
       l.amount AS latest_amount, d.updated_at AS daily_updated_at, l.updated_at AS latest_updated_at
FROM daily d JOIN latest l ON d.order_id = l.order_id
WHERE d.status IS DISTINCT FROM l.status OR d.amount IS DISTINCT FROM l.amount
   OR d.updated_at IS DISTINCT FROM l.updated_at
"""

"""The data-quality reports stated in DuckDB SQL over the landed and extract tables."""

from strata.plans.silver_sql import DECIMAL_TEXT_SQL, ORDER_DAY_SQL, SILVER_CUSTOMERS_SQL, TYPED_ORDERS_SQL

STATUS_LIST_SQL = "('PENDING', 'PROCESSING', 'SHIPPED', 'DELIVERED', 'CANCELLED')"
ISO_TS_SQL = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}"
    "([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\\.[0-9]+)?(Z|[+-][0-9]{{2}}:?[0-9]{{2}})?)?') "
    "THEN TRY_CAST(regexp_replace({c}, '(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$', '') AS TIMESTAMP) END"
)


def _profile(table: str, columns: list[tuple[str, bool]]) -> str:
    parts = []
    for name, is_text in columns:
        blank = f"count(*) FILTER (WHERE {name} IS NOT NULL AND length(trim({name}, ' ')) = 0)" if is_text else "0"
        parts.append(
            f"SELECT '{table}' AS table_name, '{name}' AS column_name, CAST(count(*) AS BIGINT) AS row_count, "
            f"CAST(count(*) FILTER (WHERE {name} IS NULL) AS BIGINT) AS null_rows, CAST({blank} AS BIGINT) AS blank_rows "
            f"FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


NULL_KEY_REPORT_SQL = _profile(
    "landed_customers",
    [("customer_id", True), ("email", True), ("first_name", True), ("last_name", True),
     ("created_at", False), ("updated_at", False), ("dt", False)],
) + "\nUNION ALL\n" + _profile(
    "landed_orders",
    [("order_id", True), ("customer_id", True), ("order_date", True), ("quantity", True), ("amount", True),
     ("status", True), ("created_at", False), ("updated_at", False), ("dt", False)],
)

DUPLICATE_SOURCE_KEYS_SQL = """
SELECT order_id, CAST(count(*) AS BIGINT) AS row_count FROM landed_orders
WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
"""

UNKNOWN_ORDER_STATUSES_SQL = f"""
SELECT status, CAST(count(*) AS BIGINT) AS row_count, upper(trim(status, ' ')) AS normalized,
       upper(trim(status, ' ')) NOT IN {STATUS_LIST_SQL} AS still_unknown
FROM landed_orders WHERE status IS NOT NULL AND status NOT IN {STATUS_LIST_SQL}
GROUP BY status
"""

ORPHAN_ORDERS_SQL = f"""
WITH silver_customers AS ({SILVER_CUSTOMERS_SQL})
SELECT order_id, customer_id, order_date, amount, status, created_at, updated_at FROM landed_orders o
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.customer_id = o.customer_id)
"""

INVALID_EMAILS_SQL = """
SELECT customer_id, email, dt, CASE WHEN email IS NULL THEN 'missing' ELSE 'pattern' END AS reason
FROM landed_customers WHERE email IS NULL OR NOT (email LIKE '%@%.%')
"""

UNPARSEABLE_ORDER_VALUES_SQL = f"""
SELECT 'amount' AS column_name, amount AS value, CAST(count(*) AS BIGINT) AS row_count FROM landed_orders
WHERE amount IS NOT NULL AND NOT {DECIMAL_TEXT_SQL.format(c='amount')} GROUP BY amount
UNION ALL
SELECT 'order_date', order_date, CAST(count(*) AS BIGINT) FROM landed_orders
WHERE order_date IS NOT NULL AND ({ORDER_DAY_SQL.format(c='order_date')}) IS NULL GROUP BY order_date
"""


def _ts_failures(table: str) -> str:
    parts = []
    for c in ("created_at", "updated_at"):
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS row_count, "
            f"CAST(count(*) FILTER (WHERE {c} IS NULL OR {c} = '') AS BIGINT) AS missing, "
            f"CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND {c} <> '' AND ({ISO_TS_SQL.format(c=c)}) IS NULL) AS BIGINT) "
            f"AS unparseable FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


EXTRACT_TIMESTAMP_FAILURES_SQL = "\nUNION ALL\n".join(
    _ts_failures(t) for t in ("order_extract", "customer_extract", "user_accounts", "user_orders")
)

LATE_LANDINGS_SQL = """
SELECT table_name, dt, created_date, CAST(count(*) AS BIGINT) AS row_count FROM (
  SELECT 'landed_orders' AS table_name, dt, CAST(created_at AS DATE) AS created_date FROM landed_orders
  UNION ALL
  SELECT 'landed_customers', dt, CAST(created_at AS DATE) FROM landed_customers) t
WHERE created_date IS NOT NULL AND created_date < dt
GROUP BY table_name, dt, created_date
"""

DUPLICATE_LANDING_ROWS_SQL = """
WITH o AS (SELECT dt, count(*) AS n FROM landed_orders GROUP BY ALL),
c AS (SELECT dt, count(*) AS n FROM landed_customers GROUP BY ALL)
SELECT table_name, dt, row_count, extra_copies FROM (
  SELECT 'landed_orders' AS table_name, dt, CAST(sum(n) AS BIGINT) AS row_count,
         CAST(sum(n) - count(*) AS BIGINT) AS extra_copies
  FROM (SELECT dt, count(*) AS n FROM landed_orders
        GROUP BY order_id, customer_id, order_date, quantity, amount, status, created_at, updated_at, dt) g
  GROUP BY dt
  UNION ALL
  SELECT 'landed_customers', dt, CAST(sum(n) AS BIGINT), CAST(sum(n) - count(*) AS BIGINT)
  FROM (SELECT dt, count(*) AS n FROM landed_customers
        GROUP BY customer_id, email, first_name, last_name, created_at, updated_at, dt) g
  GROUP BY dt) r
WHERE extra_copies > 0
"""

LANDING_PARTITION_INVENTORY_SQL = """
SELECT 'landed_orders' AS table_name, dt, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT order_id) AS BIGINT) AS distinct_keys,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM landed_orders GROUP BY dt
UNION ALL
SELECT 'landed_customers', dt, CAST(count(*) AS BIGINT), CAST(count(DISTINCT customer_id) AS BIGINT),
       min(created_at), max(created_at)
FROM landed_customers GROUP BY dt
"""

LATEST_ORDER_VERSION_SQL = """
SELECT order_id, customer_id, order_date, quantity, amount, status, created_at, updated_at, dt FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, dt DESC NULLS LAST,
         status DESC NULLS LAST, amount DESC NULLS LAST, order_date DESC NULLS LAST,
         customer_id DESC NULLS LAST, quantity DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
  FROM landed_orders WHERE order_id IS NOT NULL) t
WHERE rn = 1
"""

LATEST_CUSTOMER_VERSION_SQL = """
SELECT customer_id, email, first_name, last_name, created_at, updated_at, dt FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, dt DESC NULLS LAST,
         email DESC NULLS LAST, last_name DESC NULLS LAST, first_name DESC NULLS LAST,
         created_at DESC NULLS LAST) AS rn
  FROM landed_customers WHERE customer_id IS NOT NULL) t
WHERE rn = 1
"""

LANDED_PARTITION_TOTALS_SQL = f"""
SELECT dt, CAST(count(*) AS BIGINT) AS order_count,
       CAST(sum(CASE WHEN {DECIMAL_TEXT_SQL.format(c='amount')} THEN CAST(amount AS DECIMAL(38,10)) END) AS DOUBLE)
         AS total_revenue
FROM landed_orders GROUP BY dt ORDER BY dt
"""

ENRICH_DAY_ORDERS_WITH_USERS_SQL = """
SELECT o.order_id, o.product_name, o.amount, u.name AS customer_name, u.email
FROM user_orders o JOIN user_accounts u ON o.user_id = u.id
WHERE regexp_extract(o.created_at, '^\\s*(\\S*)', 1) = '2024-11-15'
"""

CUSTOMER_EMAIL_CONFLICTS_SQL = f"""
WITH s AS ({SILVER_CUSTOMERS_SQL}),
pairs AS (SELECT email, customer_id, count(*) AS n FROM s WHERE email IS NOT NULL GROUP BY email, customer_id)
SELECT email, customer_id, CAST(n AS BIGINT) AS row_count,
       CAST(count(*) OVER (PARTITION BY email) AS BIGINT) AS customer_ids
FROM pairs QUALIFY count(*) OVER (PARTITION BY email) > 1
"""

REJECTED_ORDERS_PER_DAY_SQL = f"""
WITH silver_customers AS ({SILVER_CUSTOMERS_SQL}),
typed AS (SELECT t.*, EXISTS (SELECT 1 FROM silver_customers c WHERE c.customer_id = t.customer_id) AS known
          FROM ({TYPED_ORDERS_SQL}) t),
r AS (
  SELECT dt, CASE WHEN order_id IS NULL OR customer_id IS NULL OR order_date IS NULL OR amount IS NULL
                       OR status IS NULL THEN 'missing_field'
                  WHEN NOT amount_ok THEN 'bad_amount'
                  WHEN order_day IS NULL THEN 'bad_order_date'
                  WHEN NOT (amount_value > 0) THEN 'not_positive'
                  WHEN NOT known THEN 'unknown_customer' END AS reason
  FROM typed)
SELECT dt, reason, CAST(count(*) AS BIGINT) AS row_count FROM r WHERE reason IS NOT NULL GROUP BY dt, reason
"""

LATE_ORDER_EDITS_SQL = """
WITH o AS (SELECT order_id, created_at, dt FROM landed_orders WHERE order_id IS NOT NULL),
f AS (SELECT order_id, min(dt) AS first_dt FROM o GROUP BY order_id)
SELECT o.dt, CAST(count(*) AS BIGINT) AS edit_rows, CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders_edited
FROM o JOIN f ON o.order_id = f.order_id
WHERE o.dt > f.first_dt AND o.dt > CAST(o.created_at AS DATE)
GROUP BY o.dt
"""

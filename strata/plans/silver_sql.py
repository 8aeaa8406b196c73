"""The bronze and silver results stated in DuckDB SQL over the landed tables.

Tests run these against the same input as the Spark jobs and compare the results.
"""

LOADED_AT_SQL = "TIMESTAMP '2024-12-31 00:00:00'"

# Decimal text and a valid yyyy-MM-dd date optionally followed by a valid time.
DECIMAL_TEXT_SQL = r"regexp_full_match({c}, '-?[0-9]+(\.[0-9]+)?')"
ORDER_DAY_SQL = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}"
    "([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') "
    "THEN CAST(try_strptime(substr({c}, 1, 10), '%Y-%m-%d') AS DATE) END"
)

BRONZE_CUSTOMERS_SQL = """
SELECT customer_id, email, first_name, last_name, created_at, updated_at FROM landed_customers
"""

BRONZE_ORDERS_SQL = """
SELECT order_id, customer_id, order_date, amount, status, created_at, updated_at FROM landed_orders
"""

SILVER_CUSTOMERS_SQL = f"""
SELECT customer_id,
       lower(trim(email, ' ')) AS email,
       trim(first_name, ' ') AS first_name,
       trim(last_name, ' ') AS last_name,
       first_name || ' ' || last_name AS full_name,
       created_at,
       updated_at,
       {LOADED_AT_SQL} AS loaded_at
FROM landed_customers
WHERE customer_id IS NOT NULL AND email IS NOT NULL AND first_name IS NOT NULL
  AND last_name IS NOT NULL AND email LIKE '%@%.%'
"""

TYPED_ORDERS_SQL = f"""
SELECT order_id, customer_id, order_date, amount, status, created_at, updated_at, dt,
       {ORDER_DAY_SQL.format(c='order_date')} AS order_day,
       {DECIMAL_TEXT_SQL.format(c='amount')} AS amount_ok,
       CASE WHEN {DECIMAL_TEXT_SQL.format(c='amount')} THEN TRY_CAST(amount AS DOUBLE) END AS amount_value
FROM landed_orders
"""

SILVER_ORDERS_FULL_BUILD_SQL = f"""
WITH silver_customers AS ({SILVER_CUSTOMERS_SQL}),
typed AS ({TYPED_ORDERS_SQL})
SELECT o.order_id, o.customer_id, o.order_date, o.order_day AS order_date_only, o.amount_value AS amount,
       upper(trim(o.status, ' ')) AS status, o.created_at, o.updated_at, {LOADED_AT_SQL} AS loaded_at
FROM typed o JOIN silver_customers c ON o.customer_id = c.customer_id
WHERE o.order_id IS NOT NULL AND o.customer_id IS NOT NULL AND o.order_date IS NOT NULL
  AND o.amount IS NOT NULL AND o.status IS NOT NULL AND o.amount_ok AND o.order_day IS NOT NULL
  AND o.amount_value > 0
"""

REJECTED_CUSTOMERS_BY_REASON_SQL = """
SELECT * FROM (
  SELECT customer_id, email, first_name, last_name, created_at, updated_at,
         CASE WHEN customer_id IS NULL OR email IS NULL OR first_name IS NULL OR last_name IS NULL
                THEN 'missing_field'
              WHEN NOT (email LIKE '%@%.%') THEN 'bad_email' END AS reason
  FROM landed_customers) r
WHERE reason IS NOT NULL
"""

REJECTED_ORDERS_BY_REASON_SQL = f"""
WITH silver_customers AS ({SILVER_CUSTOMERS_SQL}),
typed AS ({TYPED_ORDERS_SQL}),
flagged AS (
  SELECT t.*, EXISTS (SELECT 1 FROM silver_customers c WHERE c.customer_id = t.customer_id) AS known
  FROM typed t)
SELECT * FROM (
  SELECT order_id, customer_id, order_date, amount, status, created_at, updated_at,
         CASE WHEN order_id IS NULL OR customer_id IS NULL OR order_date IS NULL OR amount IS NULL
                   OR status IS NULL THEN 'missing_field'
              WHEN NOT amount_ok THEN 'bad_amount'
              WHEN order_day IS NULL THEN 'bad_order_date'
              WHEN NOT (amount_value > 0) THEN 'not_positive'
              WHEN NOT known THEN 'unknown_customer' END AS reason
  FROM flagged) r
WHERE reason IS NOT NULL
"""

"""Linked accounts and orders with their buyers, stated in DuckDB SQL."""

from strata.plans.orders_history_sql import _CLEANED_WITH_DT_SQL

LINK_CUSTOMER_ACCOUNTS_SQL = r"""
WITH RECURSIVE
named AS (
  SELECT 'landed_customers' AS table_name, customer_id AS account_id, lower(trim(email, ' ')) AS address FROM landed_customers
  UNION SELECT 'user_accounts', id, lower(trim(email, ' ')) FROM user_accounts),
accounts AS (SELECT DISTINCT table_name, account_id, table_name || ':' || account_id AS a FROM named WHERE account_id IS NOT NULL),
held AS (
  SELECT DISTINCT table_name || ':' || account_id AS a, address FROM named
  WHERE account_id IS NOT NULL AND strpos(address, '@') > 1 AND strpos(substr(address, strpos(address, '@')), '.') > 0),
links AS (SELECT DISTINCT x.a AS a, y.a AS b FROM held x JOIN held y USING (address)),
reached AS (
  SELECT a, a AS b FROM accounts
  UNION SELECT reached.a, links.b FROM reached JOIN links ON reached.b = links.a)
SELECT table_name, account_id, min(b) AS person_id, CAST(count(*) AS BIGINT) AS person_accounts
FROM accounts JOIN reached USING (a) GROUP BY table_name, account_id
"""

# customer_history: the versions of every customer, as a view.
ORDERS_WITH_CUSTOMER_SQL = f"""
WITH s AS ({_CLEANED_WITH_DT_SQL}),
newest AS (
  SELECT order_id, customer_id, created_at FROM s
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, status DESC, amount DESC,
                             created_at DESC NULLS LAST, customer_id DESC) = 1)
SELECT o.order_id, o.customer_id, o.created_at, t.email, t.first_name, t.last_name,
       n.email AS current_email, n.first_name AS current_first_name, n.last_name AS current_last_name
FROM newest o
LEFT JOIN customer_history t ON t.customer_id = o.customer_id AND t.valid_from <= o.created_at
      AND (t.valid_to IS NULL OR t.valid_to > o.created_at)
LEFT JOIN customer_history n ON n.customer_id = o.customer_id AND n.valid_to IS NULL
"""

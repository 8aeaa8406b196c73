"""Declared schemas and accepted values of every layer.

Timestamps are ``TimestampNTZType``: source times carry no zone, so dates derived
from them must not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S, TS, D, L, DBL, B = StringType(), TimestampNTZType(), DateType(), LongType(), DoubleType(), BooleanType()


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Accepted order statuses, in their documented order.
STATUSES = ["PENDING", "PROCESSING", "SHIPPED", "DELIVERED", "CANCELLED"]
# Customer value segments.
SEGMENTS = ["Never Ordered", "One-Time Customer", "Repeat Customer", "VIP Customer"]
# Customer recency labels.
RECENCY = ["Active", "At Risk", "Churned", "Never Ordered"]

CUSTOMER_COLUMNS = ["customer_id", "email", "first_name", "last_name", "created_at", "updated_at"]
ORDER_COLUMNS = [
    "order_id", "customer_id", "order_date", "quantity", "amount", "status", "created_at", "updated_at",
]

LANDED_CUSTOMERS = _struct(
    ("customer_id", S), ("email", S), ("first_name", S), ("last_name", S),
    ("created_at", TS), ("updated_at", TS), ("dt", D),
)
LANDED_ORDERS = _struct(
    ("order_id", S), ("customer_id", S), ("order_date", S), ("quantity", S), ("amount", S),
    ("status", S), ("created_at", TS), ("updated_at", TS), ("dt", D),
)
LANDED_USERS = _struct(
    ("id", S), ("name", S), ("email", S), ("status", S), ("created_at", TS), ("updated_at", TS), ("dt", D),
)
LANDED_USER_ORDERS = _struct(
    ("order_id", S), ("user_id", S), ("product_name", S), ("quantity", S), ("amount", S), ("status", S),
    ("created_at", TS), ("updated_at", TS), ("dt", D),
)

# Extracts as a CSV export or database query delivers them: every column is text.
CUSTOMER_EXTRACT = _struct(*[(c, S) for c in CUSTOMER_COLUMNS])
ORDER_EXTRACT = _struct(*[(c, S) for c in ORDER_COLUMNS])
USER_EXTRACT = _struct(*[(c, S) for c in ["id", "name", "email", "status", "created_at", "updated_at"]])
USER_ORDER_EXTRACT = _struct(*[(c, S) for c in [
    "order_id", "user_id", "product_name", "quantity", "amount", "status", "created_at", "updated_at",
]])

BRONZE_CUSTOMERS = _struct(*[(f.name, f.dataType) for f in LANDED_CUSTOMERS.fields if f.name != "dt"])
BRONZE_ORDERS = _struct(
    *[(f.name, f.dataType) for f in LANDED_ORDERS.fields if f.name not in ("dt", "quantity")]
)

SILVER_CUSTOMERS = _struct(
    ("customer_id", S), ("email", S), ("first_name", S), ("last_name", S), ("full_name", S),
    ("created_at", TS), ("updated_at", TS), ("loaded_at", TS),
)
SILVER_ORDERS = _struct(
    ("order_id", S), ("customer_id", S), ("order_date", S), ("order_date_only", D), ("amount", DBL),
    ("status", S), ("created_at", TS), ("updated_at", TS), ("loaded_at", TS),
)
# Daily totals that a stream keeps; ``batch`` is the micro-batch that last changed them.
STREAMED_TOTALS = _struct(
    ("sales_date", D), ("total_orders", L), ("total_revenue", DBL), ("delivered_orders", L), ("cancelled_orders", L),
    ("batch", L),
)
CUSTOMER_HISTORY = _struct(
    *[(f.name, f.dataType) for f in SILVER_CUSTOMERS.fields],
    ("scd_id", S), ("scd_updated_at", TS), ("valid_from", TS), ("valid_to", TS),
)
CHECK_RESULT = _struct(
    ("table_name", S), ("column_name", S), ("check_name", S), ("failures", L), ("passed", B),
)

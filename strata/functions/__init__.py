"""Column expressions used by the layers. All are built-in Spark expressions, so
they stay inside whole-stage code generation."""
from strata.functions.parsing import (
    exact_sum,
    first_token,
    is_decimal_text,
    is_iso_timestamp_text,
    money,
    money_sum,
    order_date_value,
    parse_iso_timestamp,
)
from strata.functions.text import full_name, has_email_shape, is_blank, normalize_email, normalize_status, trim_spaces

__all__ = [
     "exact_sum", "first_token", "full_name",
    "has_email_shape", "is_blank", "is_decimal_text", "is_iso_timestamp_text", "money",
    "money_sum", "normalize_email",
    "normalize_status", "order_date_value", "parse_iso_timestamp", "trim_spaces",
]

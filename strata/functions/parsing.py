"""Strict readers for the text values that sources deliver.

Spark's own casts are lenient (they trim, accept ``2024-1-5`` and drop offsets), so
each reader first checks the text's shape with a regular expression and only then
converts it. A value that fails becomes NULL instead of failing the run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Decimal text: optional minus, digits, optional fraction.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
# A calendar date, optionally followed by a space or T and a 24-hour time with seconds.
ORDER_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
# ISO date, or ISO date-time with space or T, seconds, optional fraction and optional UTC offset.
ISO_TIMESTAMP_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?\z"
)
# Trailing UTC offset of an ISO date-time; dropped so the wall time is kept.
ISO_OFFSET = r"(Z|[+-][0-9]{2}:?[0-9]{2})\z"

# Exact money arithmetic: sums run in this decimal type and become double at the end.
MONEY = DecimalType(38, 10)


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_decimal_text(col) -> Column:
    """True for decimal text, false for other text, NULL for NULL."""
    return _c(col).rlike(DECIMAL_TEXT)


def money(col) -> Column:
    """A number as the exact decimal type used for sums.

    A double converts through its shortest decimal representation, so a value read
    from ``19.99`` sums as exactly 19.99. A value beyond the type's 28 integer digits
    becomes NULL instead of failing the run.
    """
    return _c(col).try_cast(MONEY)


def exact_sum(col) -> Column:
    """Exact sum of amounts as a decimal; NULL if one of them or the sum does not fit the type."""
    amount, exact = _c(col), money(col)
    fits = F.count(F.when(exact.isNotNull() & (exact.cast("double") == amount.cast("double")), F.lit(1))) == F.count(amount)
    return F.when(fits, F.try_sum(exact))


def money_sum(col) -> Column:
    """Sum of amounts as a double: of the exact sum if there is one, else added as doubles."""
    return F.coalesce(exact_sum(col).cast("double"), F.sum(_c(col).cast("double")))


def order_date_value(col) -> Column:
    """The date of a ``yyyy-MM-dd`` text alone or followed by a valid time, else NULL.

    The shape check rejects everything Spark's lenient cast would accept, and the
    strict ``try_to_date`` rejects impossible dates such as ``2024-02-30``.
    """
    c = _c(col)
    return F.when(c.rlike(ORDER_DATE_TEXT), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def is_iso_timestamp_text(col) -> Column:
    """True when the whole text is an ISO date or date-time that ``parse_iso_timestamp`` reads."""
    return parse_iso_timestamp(col).isNotNull()


def parse_iso_timestamp(col, utc: bool = False) -> Column:
    """Read an ISO date (midnight) or date-time; drop a trailing offset, keep the wall time.

    With ``utc``, a value that carries an offset is moved to UTC instead (``10:00+07:00``
    becomes ``03:00``). Any other text, including padded text and impossible dates,
    becomes NULL.
    """
    c = _c(col)
    wall = F.regexp_replace(c, ISO_OFFSET, "")
    parsed = F.when(c.rlike(ISO_TIMESTAMP_TEXT), wall.try_cast("timestamp_ntz"))
    if not utc:
        return parsed
    sign = F.when(F.regexp_extract(c, r"([+-])[0-9]{2}:?[0-9]{2}$", 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.regexp_extract(c, r"[+-]([0-9]{2}):?[0-9]{2}$", 1)
    minutes = F.regexp_extract(c, r"[+-][0-9]{2}:?([0-9]{2})$", 1)
    offset = F.when(hours != "", sign * (hours.cast("int") * 60 + minutes.cast("int"))).otherwise(F.lit(0))
    return F.timestamp_add("MINUTE", -offset, parsed)


def first_token(col) -> Column:
    """The first white-space-separated token of a text; empty for blank text, NULL for NULL."""
    return F.regexp_extract(_c(col), r"^(?U)\s*(\S*)", 1)

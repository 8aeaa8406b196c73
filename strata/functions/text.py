"""Text normalization used by the silver layer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_spaces(col) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and U+00A0 stay."""
    return F.trim(_c(col))


def normalize_email(col) -> Column:
    """Trim spaces, then lower-case with Unicode rules."""
    return F.lower(trim_spaces(col))


def normalize_status(col) -> Column:
    """Trim spaces, then upper-case."""
    return F.upper(trim_spaces(col))


def full_name(first, last) -> Column:
    """The untrimmed first and last names joined by one space; NULL if either is NULL.

    ``concat`` (not ``concat_ws``) keeps NULL propagation, and reading the raw columns
    keeps their padding, as the cleaned customer table documents.
    """
    return F.concat(_c(first), F.lit(" "), _c(last))


def has_email_shape(col) -> Column:
    """The basic email test: an ``@`` followed somewhere later by a dot.

    This is deliberately loose (``@.`` and ``a@@b.c`` pass, ``a.b@host`` fails).
    NULL yields NULL, which a filter treats as false.
    """
    return _c(col).like("%@%.%")


def is_blank(col) -> Column:
    """Non-NULL text that is empty or consists only of U+0020 spaces."""
    return _c(col).isNotNull() & (F.length(F.trim(_c(col))) == 0)

"""Run settings shared by the jobs.

The defaults describe the reporting period configured for the landed sample data
(2024-09-02 to 2024-12-30). Every job accepts its own values, so a production run
passes the real execution date and load time instead.
"""

from __future__ import annotations

import datetime as _dt

# First and last business day of the configured reporting span.
SPAN_START = _dt.date(2024, 9, 2)
SPAN_END = _dt.date(2024, 12, 30)

# Load time stamped on silver, gold and history rows.
LOADED_AT = _dt.datetime(2024, 12, 31, 0, 0, 0)

# Day that recency labels are measured from.
AS_OF = _dt.date(2024, 12, 30)

# Execution date of a single daily run.
EXECUTION_DATE = _dt.date(2024, 11, 15)

# A landing day that was loaded twice; used by the reload and single-day read jobs.
RELOADED_DAY = _dt.date(2024, 12, 12)

# Moment used to view the customer history as of a point in time.
HISTORY_MOMENT = _dt.datetime(2024, 11, 1, 0, 0, 0)

# Last day whose landed rows a forecast may use.
FORECAST_DAY = _dt.date(2024, 11, 30)


def as_date(value) -> _dt.date:
    """Accept a ``date``, ``datetime`` or ``YYYY-MM-DD`` text and return a ``date``."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.datetime.strptime(str(value), "%Y-%m-%d").date()


def as_datetime(value) -> _dt.datetime:
    """Accept a ``datetime``, ``date`` or ISO text and return a naive ``datetime``."""
    if isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    return _dt.datetime.fromisoformat(str(value))


def date_range(start, end) -> list[_dt.date]:
    """All dates from ``start`` to ``end`` inclusive, ascending."""
    first, last = as_date(start), as_date(end)
    return [first + _dt.timedelta(days=i) for i in range((last - first).days + 1)]


def timestamp_ntz_literal(value):
    """A ``TIMESTAMP_NTZ`` literal with exactly this wall time.

    Built from text, because a Python ``datetime`` literal passes through the session
    and process time zones on its way to a zone-less timestamp.
    """
    from pyspark.sql import functions as F

    return F.lit(as_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")

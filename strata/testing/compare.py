"""Multiset comparison of two result tables with a tolerance for floating point.

Both sides are converted to rows of plain Python values. Rows are matched after
sorting on their non-float values (and on floats rounded to a few digits), and floats
are compared with a relative tolerance, so results that differ only in row order or in
the last bits of a double are equal.
"""

from __future__ import annotations

import datetime as _dt
import math
from decimal import Decimal


def _plain(v):
    if v is None:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, _dt.date):
        return v.isoformat()
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, str(v)))
    return out


def rows_of_pandas(pdf, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    return [tuple(_plain(v) for v in rec) for rec in pdf.itertuples(index=False, name=None)]


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_plain(v) for v in r) for r in df.collect()]


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def diff_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between two multisets of rows; empty when they are equal."""
    problems = []
    if len(left) != len(right):
        problems.append(f"row count {len(left)} != {len(right)}")
    a, b = sorted(left, key=_key), sorted(right, key=_key)
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q, rel) for p, q in zip(x, y)):
            problems.append(f"{x} != {y}")
            if len(problems) >= limit:
                break
    return problems


def rows_of_tuples(records) -> list[tuple]:
    """Rows fetched from a DB-API cursor (``fetchall``)."""
    return [tuple(_plain(v) for v in rec) for rec in records]

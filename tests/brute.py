"""Plain-Python statements of the stateful jobs, applied one step at a time.

They follow the documented rules literally (one batch after another, one row at a
time), so the distributed one-pass versions can be compared with them on small inputs.
"""

from __future__ import annotations

import datetime as _dt
import hashlib

COMPARED = ["email", "first_name", "last_name", "full_name", "created_at", "updated_at"]


def _lowest_none(v):
    return (0, "") if v is None else (1, v)


def choose(rows, order):
    """The row with the greatest values of ``order`` (NULL lowest), ties by the rest."""
    def key(r):
        return tuple(_lowest_none(r[c]) for c in order) + tuple(_lowest_none(r[c]) for c in sorted(r) if c not in order)
    return max(rows, key=key)


def scd_id(customer_id, updated_at: _dt.datetime) -> str:
    text = f"{customer_id}|{updated_at.strftime('%Y-%m-%d %H:%M:%S.%f')}"
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def snapshot_step(history: list[dict], batch: list[dict]) -> list[dict]:
    """One snapshot step. ``batch`` rows are silver customer dicts."""
    rows = [r for r in batch if r["updated_at"] is not None]
    by_key: dict = {}
    for r in rows:
        by_key.setdefault(r["customer_id"], []).append(r)
    chosen = {k: choose(v, ["updated_at", "email", "first_name", "last_name"]) for k, v in by_key.items()}
    out = [dict(h) for h in history]
    open_rows = {h["customer_id"]: h for h in out if h["valid_to"] is None}
    for k, b in chosen.items():
        cur = open_rows.get(k)
        if cur is not None:
            differs = any(cur[c] != b[c] for c in COMPARED)
            if not differs or b["updated_at"] < cur["valid_from"]:
                continue
            cur["valid_to"] = b["updated_at"]
        new = dict(b)
        new.update(
            scd_id=scd_id(k, b["updated_at"]), scd_updated_at=b["updated_at"],
            valid_from=b["updated_at"], valid_to=None,
        )
        out.append(new)
        open_rows[k] = new
    return out


def upsert_step(table: list[dict], batch: list[dict], key: str, order: list[str]) -> list[dict]:
    by_key: dict = {}
    for r in batch:
        by_key.setdefault(r[key], []).append(r)
    chosen = {k: choose(v, order) for k, v in by_key.items()}
    return [r for r in table if r[key] not in chosen] + list(chosen.values())

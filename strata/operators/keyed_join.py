"""Joins of many rows to one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_unique_keys(rows: DataFrame, keys: DataFrame, column: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` to ``keys``, which holds each value of ``column`` once.

    Adaptive execution splits a hot key only if both sides of the join come straight from
    an exchange. Keys come from an aggregation, whose partitioning the join would reuse.
    Matching the key's hash as well makes the join exchange both sides anew. It also keeps
    a later aggregation by ``column`` out of the join's stage, so that its rows are
    combined before they are shuffled.
    """
    if rows.schema[column].dataType != keys.schema[column].dataType:
        return rows.join(keys, column, how)
    hashed = F.xxhash64(column)
    return rows.withColumn("_key_hash", hashed).join(
        keys.withColumn("_key_hash", hashed), [column, "_key_hash"], how).drop("_key_hash")

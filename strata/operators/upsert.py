"""Keyed upserts: replace rows whose key is in a batch, insert the rest, delete nothing.

A batch may hold several rows per key; one is chosen by an ordering (newest first).
Applying several dated batches in order equals one upsert of, per key, the chosen row
of the latest date, which :func:`upsert_dated` does in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.dedup import latest_per_key


class DuplicateKeys(Exception):
    """Raised when a batch that must hold one row per key does not."""


def require_unique_keys(batch: DataFrame, key: str) -> None:
    """Raise :class:`DuplicateKeys` when the batch has a NULL or repeated key.

    The test is an aggregation that stops at the first offending key, so only a
    handful of rows reach the driver.
    """
    bad = (
        batch.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        .where(F.col(key).isNull() | (F.col("n") > 1)).limit(5).collect()
    )
    if bad:
        raise DuplicateKeys(f"batch keys repeated or NULL: {[tuple(r) for r in bad]}")


def upsert(
    target: DataFrame | None, batch: DataFrame, key: str, order: list[str], on_duplicate: str = "latest"
) -> DataFrame:
    """Every target row whose key is not in the batch, plus one chosen batch row per key.

    With ``on_duplicate="latest"`` repeated batch keys keep the row chosen by ``order``
    and NULL keys are ignored; ``"raise"`` rejects such a batch instead. The key side of
    the anti join is one row per batch key, so the join never multiplies target rows.
    """
    if on_duplicate == "raise":
        require_unique_keys(batch, key)
    elif on_duplicate != "latest":
        raise ValueError(f"unknown on_duplicate {on_duplicate!r}")
    chosen = latest_per_key(batch, [key], order)
    if target is None:
        return chosen
    kept = target.join(chosen.select(key), key, "left_anti")
    return kept.unionByName(chosen.select(*target.columns))


def upsert_dated(target: DataFrame | None, batches: DataFrame, key: str, day: str, order: list[str]) -> DataFrame:
    """Apply dated batches in ascending ``day`` order in one pass; ``day`` is dropped."""
    chosen = latest_per_key(batches, [key], [day, *order]).drop(day)
    if target is None:
        return chosen
    kept = target.join(chosen.select(key), key, "left_anti")
    return kept.unionByName(chosen.select(*target.columns))


def touched_partitions(target: DataFrame, batch: DataFrame, key: str, partition: str) -> DataFrame:
    """Partition values that an upsert changes: those holding an old copy of a batch key,
    and those receiving batch rows."""
    keys = batch.select(key).where(F.col(key).isNotNull()).distinct()
    old = target.join(keys, key, "left_semi").select(partition)
    return old.unionByName(batch.select(partition)).distinct()


def is_one_of(column: str, values) -> Column:
    """Whether a column holds one of the values, of which NULL may be one."""
    found = F.col(column).isin([value for value in values if value is not None])
    return found | F.col(column).isNull() if None in values else found


def upsert_partitions(
    spark,
    table_root: str,
    schema,
    batch: DataFrame,
    key: str,
    order: list[str],
    partition: str,
    staging_root: str,
) -> None:
    """Upsert a batch into a partitioned Parquet table, rewriting only touched partitions.

    Touched partitions are those holding an old copy of a batch key and those receiving
    batch rows; their new content is written completely and then swapped in by dynamic
    partition overwrite, and a partition left without rows is emptied. A partition gets
    few files, however many tasks hold rows of it.
    Stored key ranges (:class:`strata.operators.key_ranges.KeyRanges`) tell which other
    partitions could hold a batch key; their keys are read, and all others stay unopened.
    The table has one writer at a time; the swap is per partition, not one atomic step.
    """
    from strata.operators import sinks
    from strata.operators.key_ranges import KeyRanges
    from strata.sources import landing

    columns = schema.fieldNames()
    chosen = latest_per_key(batch.select(*columns), [key], order)
    chosen.write.mode("errorifexists").parquet(f"{staging_root}/batch")
    chosen = spark.read.schema(schema).parquet(f"{staging_root}/batch")
    existing = landing.scan(spark, table_root, schema) if sinks.path_exists(spark, table_root) else None
    if existing is None:
        chosen.hint("rebalance", partition).write.partitionBy(partition).parquet(table_root)
        return
    ranges = KeyRanges(spark, table_root, key, partition)
    held, new = ranges.stored() or ranges.of(existing), ranges.of(chosen)
    near = existing.where(is_one_of(partition, ranges.overlapping(held, new)))
    # One value per partition (a day), so a short list on the driver.
    touched = [r[0] for r in touched_partitions(near, chosen, key, partition).collect()]
    # Before the table changes, so that a stop leaves ranges that are too wide, never too narrow.
    ranges.store(ranges.widened(held, new), schema)
    inside = is_one_of(partition, touched)
    kept = existing.where(inside).join(chosen.select(key), key, "left_anti")
    # Partitions with batch rows keep rows; of the others, those that lose all theirs are emptied.
    losing = [value for value in touched if value not in new]
    left = kept.where(is_one_of(partition, losing)).select(partition).distinct().collect() if losing else []
    # The old files are read to the end before any partition is swapped.
    sinks.replace_partitions(kept.select(*columns).unionByName(chosen), table_root, partition)
    for value in set(losing) - {r[0] for r in left}:
        sinks.empty_partition(spark, schema, table_root, partition, value)

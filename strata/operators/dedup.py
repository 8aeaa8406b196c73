"""Latest-version reduction: one row per key, chosen by an ordering of columns.

The choice is a ``max`` over a struct whose leading fields are the ordering columns
(NULL sorts lowest) followed by every other column, so it is deterministic, exact
repeats collapse into one row, and the aggregation combines rows on the map side: a
key that holds a third of all rows is reduced within each task before the shuffle
instead of being gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], drop_null_keys: bool = True) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values, NULL lowest.

    Ties on every ordering column are broken by the remaining columns in their
    original order, so the result never depends on how rows are partitioned.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in rest])
    source = df
    if drop_null_keys:
        for k in keys:
            source = source.where(F.col(k).isNotNull())
    best = source.groupBy(*keys).agg(F.max(packed).alias("_best"))
    picked = [F.col(f"_best._o{i}").alias(c) for i, c in enumerate(order)] + [F.col(f"_best.{c}") for c in rest]
    return best.select(*keys, *picked).select(*df.columns)

"""The least and greatest key of each partition of a table.

Keys that are given out in order, like order numbers, lie in few partitions. A batch then
needs to look for old copies of its rows only where the ranges overlap. Ranges are kept in
a hidden folder of the table, which readers of the table ignore.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strata.operators.sinks import materialize_table, read_table_version

# A key as its length and text: numbers of any length compare as numbers do.
Key = tuple[int, str]
Ranges = dict[object, tuple[Key, Key]]


class KeyRanges:
    def __init__(self, spark: SparkSession, table_root: str, key: str, partition: str):
        self.spark, self.key, self.partition = spark, key, partition
        self.root = f"{table_root.rstrip('/')}/_key_ranges"

    def of(self, rows: DataFrame) -> Ranges:
        """The ranges of rows; one per partition reaches the driver. NULL keys do not count."""
        text = F.col(self.key).cast("string")
        ends = rows.where(text.isNotNull()).groupBy(self.partition).agg(
            F.min(F.struct(F.length(text), text)).alias("least"), F.max(F.struct(F.length(text), text)).alias("greatest"))
        return {value: (tuple(least), tuple(greatest)) for value, least, greatest in ends.collect()}

    def overlapping(self, held: Ranges, new: Ranges) -> list:
        """Partitions that can hold a key of the new rows. Each partition of the new rows
        counts by its own range, so that one stray key does not widen the others."""
        return [value for value, (least, greatest) in held.items()
                if any(least <= high and low <= greatest for low, high in new.values())]

    def widened(self, held: Ranges, new: Ranges) -> Ranges:
        """The ranges once the new rows are in the table."""
        out = dict(held)
        for value, (least, greatest) in new.items():
            old = held.get(value, (least, greatest))
            out[value] = (min(least, old[0]), max(greatest, old[1]))
        return out

    def stored(self) -> Ranges | None:
        rows = read_table_version(self.spark, self.root)
        if rows is None:
            return None
        return {value: ((len(least), least), (len(greatest), greatest)) for value, least, greatest in rows.collect()}

    def store(self, ranges: Ranges, schema: StructType) -> None:
        columns = [StructField("partition", schema[self.partition].dataType), StructField("least", StringType()),
                   StructField("greatest", StringType())]
        rows = [(value, least[1], greatest[1]) for value, (least, greatest) in ranges.items()]
        materialize_table(self.spark.createDataFrame(rows, StructType(columns)).coalesce(1), self.root)

"""Views and stored tables under layer names such as ``silver.silver_orders``.

Names live in the session's catalog, so every session that uses it finds them. A stored
table's name points to a folder with a complete version of its rows. A rebuild writes the
next version first and then moves the name, which readers see as one step; the rows of the
version before stay for readers that have begun. A session that has read a table before
sees the new version after ``REFRESH TABLE``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from strata.operators import sinks
from strata.operators.upsert import upsert_partitions


class LayerTables:
    """Tables stored under ``root``, in one folder per layer and table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _folder(self, name: str) -> str:
        layer, table = name.split(".")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{self.root}/{layer}'")
        return f"{self.root}/{layer}/{table}"

    def exists(self, name: str) -> bool:
        """Whether this root holds the table; the catalog may know the name from another."""
        return sinks.latest_version(self.spark, self._folder(name)) is not None

    def publish_view(self, name: str, source: str, columns: list[str]) -> DataFrame:
        """Publish columns of a catalog table as a view, which stores nothing."""
        self._folder(name)
        listed = ", ".join(f"`{c}`" for c in columns)
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {listed} FROM {source}")
        return self.spark.table(name)

    def replace(self, name: str, rows: DataFrame, partition: str | None = None) -> DataFrame:
        """Store ``rows`` as the whole table. ``partition`` names a date column that only
        divides the files and does not show in the table; :meth:`upsert` needs it."""
        folder = self._folder(name)
        current = sinks.latest_version(self.spark, folder)
        version = 1 if current is None else current[0] + 1
        # Rows of a day go to few tasks, which keeps the number of files low.
        spread = rows.hint("rebalance", partition) if partition else rows
        path = sinks.write_table_version(spread, folder, version, [partition] if partition else None)
        columns = StructType([f for f in rows.schema.fields if f.name != partition])
        if self.spark.catalog.tableExists(name) and self.spark.table(name).schema.simpleString() == columns.simpleString():
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        else:
            ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.fields)
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self.spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet OPTIONS (recursiveFileLookup 'true') LOCATION '{path}'")
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def upsert(self, name: str, batch: DataFrame, key: str, order: list[str], partition: str) -> DataFrame:
        """Replace the table's rows whose key is in ``batch`` and insert the others, rewriting
        only the partitions that hold them."""
        folder = self._folder(name)
        _, path = sinks.latest_version(self.spark, folder)
        schema = StructType([*self.spark.table(name).schema.fields, StructField(partition, DateType())])
        staging = f"{self.root}/_staging/{name}-{sinks.uuid.uuid4().hex}"
        upsert_partitions(self.spark, path, schema, batch, key, order, partition, staging)
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

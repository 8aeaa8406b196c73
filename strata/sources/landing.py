"""Landing folders: Parquet partitioned by landing day (``dt=YYYY-MM-DD``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata import config


def scan(spark: SparkSession, root: str, schema: StructType, day=None, column: str = "dt", fmt: str = "parquet") -> DataFrame:
    """All partitions, or only ``day``'s, with the partition column typed by ``schema``.

    A predicate on the partition column prunes partitions at planning time, so a
    one-day read lists and opens only that day's files. A folder that no load has
    created yet reads as an empty table.
    """
    from strata.operators.sinks import path_exists

    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "json":
        reader = reader.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    df = reader.load(root)
    if day is not None:
        df = df.where(F.col(column) == F.lit(config.as_date(day)))
    return df.select(*schema.fieldNames())


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def register_table(
    spark: SparkSession, name: str, root: str, schema: StructType, column: str | None = "dt"
) -> DataFrame:
    """Create or replace a typed table over a landing folder and discover its partitions.

    Values are read as declared and never re-typed. Run it after each load: the
    catalog only shows partitions it has discovered. With ``column=None`` the files have no
    partition level and hold every column themselves.
    """
    data_cols = StructType([f for f in schema.fields if f.name != column])
    part = [f for f in schema.fields if f.name == column]
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    ddl = _ddl(StructType(data_cols.fields + part))
    partitioned = f"PARTITIONED BY (`{column}`)" if column else ""
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet {partitioned} LOCATION '{root}'")
    if column:
        spark.catalog.recoverPartitions(name)
    return spark.table(name).select(*schema.fieldNames())

"""Sinks: views, full table rebuilds and landing-partition writes.

Plain Parquet has no transactions, so every table rewrite goes through a staging copy:
the new content is written completely first, then published. A reader therefore never
sees a half-written table, but publishing assumes one writer per table.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from strata import config


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a query as a temporary view and return the view; nothing is stored."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem that serves ``path`` (local, HDFS, object stores)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def rename_path(spark: SparkSession, source: str, target: str) -> bool:
    fs, s = hadoop_fs(spark, source)
    _, t = hadoop_fs(spark, target)
    parent = t.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(s, t))


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Bytes the files under ``path`` occupy, 0 when the folder does not exist."""
    fs, p = hadoop_fs(spark, path)
    if not fs.exists(p):
        return 0
    return int(fs.getContentSummary(p).getLength())


def versioned_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:06d}"


def write_table_version(df: DataFrame, root: str, version: int, partition_by: list[str] | None = None) -> str:
    """Write a complete new version of a table next to the old ones and return its path.

    The version folder is written under a staging name and renamed when complete, so a
    version folder either holds a whole table or does not exist.
    """
    spark = df.sparkSession
    target = versioned_path(root, version)
    staging = f"{root.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging)
    if not rename_path(spark, staging, target):
        raise RuntimeError(f"could not publish {staging} as {target}")
    return target


def latest_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """The newest complete version folder of a versioned table, or None."""
    fs, p = hadoop_fs(spark, root)
    if not fs.exists(p):
        return None
    best = None
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            v = int(name[2:])
            if best is None or v > best:
                best = v
    return None if best is None else (best, versioned_path(root, best))


def materialize_table(df: DataFrame, root: str, partition_by: list[str] | None = None) -> DataFrame:
    """Rebuild a table in full and return it as stored.

    The new content becomes the next version folder under ``root``; it is written under a
    staging name and published by a rename, so readers of the latest version never see a
    half-written table. Earlier versions are kept for readers that still use them.
    """
    spark = df.sparkSession
    current = latest_version(spark, root)
    version = 1 if current is None else current[0] + 1
    return spark.read.parquet(write_table_version(df, root, version, partition_by))


def read_table_version(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    found = latest_version(spark, root)
    if found is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(found[1])


# JSON Lines keeps microseconds only with an explicit timestamp layout.
JSON_TIMESTAMP_NTZ = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _options(writer, fmt: str):
    return writer.option("timestampNTZFormat", JSON_TIMESTAMP_NTZ) if fmt == "json" else writer


def _partition_folder(root: str, column: str, value) -> str:
    return f"{root.rstrip('/')}/{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


def append_partition(df: DataFrame, root: str, day: _dt.date, column: str = "dt", fmt: str = "parquet") -> None:
    """Append a slice's files under ``<root>/<column>=<day>``.

    Every write adds new files, so running the same day twice duplicates it; use
    :func:`replace_partition` for rerunnable loads. The ``rebalance`` hint spreads a
    large day over several tasks and files instead of sending it to one.
    """
    body = df.drop(column).hint("rebalance")
    _options(body.write.mode("append").format(fmt), fmt).save(_partition_folder(root, column, config.as_date(day)))


def append_flat(df: DataFrame, root: str, fmt: str = "parquet") -> None:
    """Append files straight into ``root`` with no partition level."""
    _options(df.hint("rebalance").write.mode("append").format(fmt), fmt).save(root)


def replace_partitions(df: DataFrame, root: str, column: str = "dt", fmt: str = "parquet") -> None:
    """Replace exactly the partitions that ``df`` has rows for; leave all others alone.

    This is Spark's dynamic partition overwrite: each touched partition's old files are
    swapped for the new ones when the job commits, and a partition without new rows is
    untouched, so an empty slice leaves the old partition in place and a rerun gives the
    same result. The rows may come from the folder itself. The ``rebalance`` hint gathers a
    partition's rows in few files and still spreads a large partition over several tasks.
    """
    (
        df.hint("rebalance", column).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column).format(fmt).option("timestampNTZFormat", JSON_TIMESTAMP_NTZ).save(root)
    )


def empty_partition(spark: SparkSession, schema, root: str, column: str, value) -> None:
    """Overwrite one partition with a zero-row file, leaving it without rows."""
    body = [f for f in schema.fields if f.name != column]
    from pyspark.sql.types import StructType

    spark.createDataFrame([], StructType(body)).write.mode("overwrite").parquet(_partition_folder(root, column, value))

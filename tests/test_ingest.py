"""Daily ingestion: CSV round trips, selection, typing, dispositions, JDBC and registration."""

import datetime as dt
import pathlib
import uuid

import pytest
from pyspark.sql import functions as F

from strata import schemas
from strata.operators.sinks import path_exists
from strata.sources import  landing

D = dt.date(2024, 12, 1)
# Made-up export rows: quotes, commas, a line break, padded and malformed timestamps.
ROWS = [
    ("1", "a@x.y", "Ann", 'Lee "the", second\nline', "2024-12-01 09:00:00", "2024-12-01 09:00:00"),
    ("2", "b@x.y", "Bo", "Ng", "2024-12-01", "2024-12-02T10:00:00.123456"),
    ("3", "", "Cy", "Oh", "2024-12-01T09:00:00", "2024-12-01 09:00:00"),
    ("4", None, "Di", "Fa", " 2024-12-01 08:00:00", "2024-12-01 08:30:00+07:00"),
    ("5", "e@x.y", "Ed", "Go", "2024-12-01 10:00:00", "2024-11-31 08:00:00"),
    ("6", "f@x.y", "Fi", "Ha", "2024-12-02 10:00:00", "2024-12-02 10:00:00"),
    ("7", "g@x.y", "Gu", "Io", None, None),
]


def write_export(spark, rows, path, columns=schemas.CUSTOMER_COLUMNS):
    (spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)).coalesce(1).write
     .option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return path


@pytest.fixture()
def export(spark, scratch):
    return write_export(spark, ROWS, f"{scratch}/export")


def test_register_discovers_partitions(spark, scratch):
    t = dt.datetime(2024, 12, 1)
    root = f"{scratch}/landing"
    one = spark.createDataFrame([("1", "a@x.y", "A", "B", t, t, D)], schemas.LANDED_CUSTOMERS)
    one.write.partitionBy("dt").parquet(root)
    assert landing.register_table(spark, "t_customers", root, schemas.LANDED_CUSTOMERS).count() == 1
    one.withColumn("dt", F.lit(dt.date(2024, 12, 2))).write.mode("append").partitionBy("dt").parquet(root)
    table = landing.register_table(spark, "t_customers", root, schemas.LANDED_CUSTOMERS)
    assert table.count() == 2 and dict(table.dtypes)["created_at"] == "timestamp_ntz"

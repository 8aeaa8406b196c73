"""Readers for the tables of a data root.

A data root is a folder holding one Parquet dataset per table (``<root>/<name>.parquet``):
the landed customer and order tables, the four source extracts, and so on. Every reader
applies a declared schema so that files cannot drift apart, and selects columns by name
so that Spark prunes the rest at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strata import schemas

DECLARED: dict[str, StructType] = {
    "landed_customers": schemas.LANDED_CUSTOMERS,
    "landed_orders": schemas.LANDED_ORDERS,
    "customer_extract": schemas.CUSTOMER_EXTRACT,
    "order_extract": schemas.ORDER_EXTRACT,
    "user_accounts": schemas.USER_EXTRACT,
    "user_orders": schemas.USER_ORDER_EXTRACT,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a data root with its declared schema."""
    schema = DECLARED.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(table_path(root, name))
    return df if schema is None else df.select(*schema.fieldNames())


def landed_customers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_customers")


def landed_orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_orders")


def customer_extract(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "customer_extract")


def order_extract(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_extract")


def user_accounts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_accounts")


def user_orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_orders")

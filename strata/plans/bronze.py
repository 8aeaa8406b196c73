"""Bronze layer: the landed rows as they arrived, published as views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata import schemas
from strata.operators.sinks import publish_view
from strata.sources import tables


def bronze_customers(landed: DataFrame) -> DataFrame:
    """Every landed customer row, repeats and later versions included, without ``dt``."""
    return landed.select(*schemas.BRONZE_CUSTOMERS.fieldNames())


def bronze_orders(landed: DataFrame) -> DataFrame:
    """Every landed order row, without ``quantity`` and ``dt``."""
    return landed.select(*schemas.BRONZE_ORDERS.fieldNames())


def bronze_customers_job(spark: SparkSession, root: str, view_name: str = "bronze_customers") -> DataFrame:
    """Publish the raw customer layer as a view; the view stores nothing."""
    return publish_view(bronze_customers(tables.landed_customers(spark, root)), view_name)


def bronze_orders_job(spark: SparkSession, root: str, view_name: str = "bronze_orders") -> DataFrame:
    """Publish the raw order layer as a view; the view stores nothing."""
    return publish_view(bronze_orders(tables.landed_orders(spark, root)), view_name)

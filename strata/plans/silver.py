"""Silver layer: cleaned customers and orders.

Nothing is deduplicated here: a customer id appears once per kept landed row, and an
order appears once per matching silver customer row. Rows are only ever filtered and
normalized; rows that the cleaning drops are reported, with a reason, by
:func:`rejected_orders` and :func:`rejected_customers`.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import config, schemas
from strata.functions import (
    full_name,
    has_email_shape,
    is_decimal_text,
    normalize_email,
    normalize_status,
    order_date_value,
    trim_spaces,
)
from strata.operators.keyed_join import join_unique_keys
from strata.plans.bronze import bronze_customers, bronze_orders
from strata.sources import tables

CUSTOMER_REQUIRED = ["customer_id", "email", "first_name", "last_name"]
ORDER_REQUIRED = ["order_id", "customer_id", "order_date", "amount", "status"]


def _all_present(columns: list[str]) -> Column:
    """Conjunction of ``IS NOT NULL``; empty text passes. (``dropna`` would also drop NaN.)"""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def stamp(loaded_at) -> Column:
    return config.timestamp_ntz_literal(loaded_at)


def customer_rejection_reason() -> Column:
    """First cleaning rule a customer row breaks, or NULL when it is kept."""
    return (
        F.when(~_all_present(CUSTOMER_REQUIRED), F.lit("missing_field"))
        .when(~has_email_shape("email"), F.lit("bad_email"))
    )


def silver_customers(bronze: DataFrame, loaded_at=config.LOADED_AT, extra: list[str] | None = None) -> DataFrame:
    """Required fields present, a plausible email, normalized text and a full name.

    One ``select`` computes every output from the raw columns, so ``full_name`` keeps the
    padding that the trimmed name columns lose. ``extra`` names further input columns to
    carry through (for example the landing day ``dt``).
    """
    kept = bronze.where(_all_present(CUSTOMER_REQUIRED) & has_email_shape("email"))
    return kept.select(
        "customer_id",
        normalize_email("email").alias("email"),
        trim_spaces("first_name").alias("first_name"),
        trim_spaces("last_name").alias("last_name"),
        full_name("first_name", "last_name").alias("full_name"),
        "created_at",
        "updated_at",
        stamp(loaded_at).alias("loaded_at"),
        *(extra or []),
    )


def rejected_customers(bronze: DataFrame) -> DataFrame:
    """Bronze customer rows that the cleaning drops, with the first rule each breaks."""
    return (
        bronze.withColumn("reason", customer_rejection_reason())
        .where(F.col("reason").isNotNull())
        .select(*schemas.BRONZE_CUSTOMERS.fieldNames(), "reason")
    )


def typed_orders(bronze: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Bronze orders with their values read: ``order_day`` (date or NULL), ``amount_ok``,
    ``amount_value`` (double or NULL) and the normalized status. Malformed text becomes
    NULL rather than failing the run."""
    amount_ok = is_decimal_text("amount")
    return bronze.select(
        *schemas.BRONZE_ORDERS.fieldNames(),
        *(extra or []),
        order_date_value("order_date").alias("order_day"),
        amount_ok.alias("amount_ok"),
        F.when(amount_ok, F.col("amount").cast("double")).alias("amount_value"),
    )


def order_rejection_reason(known_customer: Column) -> Column:
    """First cleaning rule an order row breaks, or NULL when it is kept.

    ``known_customer`` is true when the customer id matches a silver customer.
    """
    return (
        F.when(~_all_present(ORDER_REQUIRED), F.lit("missing_field"))
        .when(~F.col("amount_ok"), F.lit("bad_amount"))
        .when(F.col("order_day").isNull(), F.lit("bad_order_date"))
        .when(~(F.col("amount_value") > 0), F.lit("not_positive"))
        .when(~known_customer, F.lit("unknown_customer"))
    )


def valid_orders(typed: DataFrame) -> DataFrame:
    """Typed orders that pass every rule except the customer match."""
    return typed.where(
        _all_present(ORDER_REQUIRED)
        & F.col("amount_ok")
        & F.col("order_day").isNotNull()
        & (F.col("amount_value") > 0)
    )


def customer_multiplicity(customers: DataFrame) -> DataFrame:
    """One row per customer id with the number of silver rows it has.

    Joining orders to this (unique) key side instead of the raw customer rows keeps the
    join many-to-one, so a hot customer id can only be skewed on the order side, which
    :func:`join_unique_keys` lets adaptive execution split.
    """
    return customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_copies"))


def match_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner join on the exact customer id, one output row per matching customer row."""
    joined = join_unique_keys(orders, customer_multiplicity(customers), "customer_id")
    copies = F.explode(F.sequence(F.lit(1), F.col("_copies")))
    return joined.withColumn("_copy", copies).drop("_copy", "_copies")


def silver_order_columns(loaded_at) -> list[Column]:
    return [
        F.col("order_id"),
        F.col("customer_id"),
        F.col("order_date"),
        F.col("order_day").alias("order_date_only"),
        F.col("amount_value").alias("amount"),
        normalize_status("status").alias("status"),
        F.col("created_at"),
        F.col("updated_at"),
        stamp(loaded_at).alias("loaded_at"),
    ]


def silver_orders(
    bronze: DataFrame, customers: DataFrame, loaded_at=config.LOADED_AT, extra: list[str] | None = None
) -> DataFrame:
    """Cleaned orders: valid fields, positive amounts, known customers, typed values.

    ``extra`` names further bronze columns to carry through (for example ``dt``).
    Unknown statuses such as ``COMPLETED`` stay; the data checks report them.
    """
    cleaned = match_customers(valid_orders(typed_orders(bronze, extra)), customers.select("customer_id"))
    return cleaned.select(*silver_order_columns(loaded_at), *[F.col(c) for c in (extra or [])])


def rejected_orders(bronze: DataFrame, customers: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Bronze order rows that yield no silver row, with the first rule each breaks.

    ``extra`` names further columns to carry through (for example ``dt``).

    Every bronze row is either in silver at least once or listed here, never both.
    """
    keys = customers.select("customer_id").distinct().withColumn("_known", F.lit(True))
    typed = join_unique_keys(typed_orders(bronze, extra), keys, "customer_id", "left")
    return (
        typed.withColumn("reason", order_rejection_reason(F.coalesce(F.col("_known"), F.lit(False))))
        .where(F.col("reason").isNotNull())
        .select(*schemas.BRONZE_ORDERS.fieldNames(), "reason", *(extra or []))
    )


def silver_orders_for_day(
    bronze: DataFrame, customers: DataFrame, day: _dt.date, loaded_at=config.LOADED_AT
) -> DataFrame:
    """The incremental batch: silver orders created on ``day``."""
    return silver_orders(bronze, customers, loaded_at).where(
        F.col("created_at").cast("date") == F.lit(config.as_date(day))
    )


# Jobs over a data root.

def silver_customers_job(spark: SparkSession, root: str, loaded_at=config.LOADED_AT) -> DataFrame:
    """Build the cleaned customer table from every landed customer row."""
    return silver_customers(bronze_customers(tables.landed_customers(spark, root)), loaded_at)


def silver_orders_full_build_job(spark: SparkSession, root: str, loaded_at=config.LOADED_AT) -> DataFrame:
    """Build the cleaned order table from all landed orders and the cleaned customers."""
    customers = silver_customers_job(spark, root, loaded_at)
    return silver_orders(bronze_orders(tables.landed_orders(spark, root)), customers, loaded_at)


def rejected_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """Every landed order row that the cleaning drops, with its first broken rule."""
    customers = silver_customers_job(spark, root)
    return rejected_orders(bronze_orders(tables.landed_orders(spark, root)), customers)


def rejected_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """Every landed customer row that the cleaning drops, with its first broken rule."""
    return rejected_customers(bronze_customers(tables.landed_customers(spark, root)))


def write_silver_tables(
    bronze_c: DataFrame,
    bronze_o: DataFrame,
    customers_root: str,
    orders_root: str,
    quarantine_root: str,
    loaded_at=config.LOADED_AT,
) -> tuple[DataFrame, DataFrame]:
    """Rebuild both silver tables in full and quarantine the order rows the cleaning drops.

    Malformed amounts and order dates never fail the run: such rows are written to the
    quarantine with the first rule they break. Returns the stored customer and order
    tables; the order table is built from the stored customer table.
    """
    from strata.operators.sinks import materialize_table

    customers = materialize_table(silver_customers(bronze_c, loaded_at), customers_root)
    orders = materialize_table(silver_orders(bronze_o, customers, loaded_at), orders_root)
    materialize_table(rejected_orders(bronze_o, customers), quarantine_root)
    return customers, orders

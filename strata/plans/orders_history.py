"""Incremental maintenance of the silver order table.

The daily run selects orders by their *creation* date and upserts them by order id. The
backfill applies that step for every date of a span; because one upsert per date in
order equals one upsert of each order's row from its latest date, the whole span is a
single pass, and the resumable form records each applied date. :func:`stale_orders`
shows what this design misses: later edits to orders created on earlier days.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import config, schemas
from strata.operators.dedup import latest_per_key
from strata.operators.progress import run_dated_steps
from strata.operators.upsert import upsert, upsert_dated
from strata.plans.bronze import bronze_orders
from strata.plans.silver import silver_customers_job, silver_orders
from strata.sources import tables

KEY = "order_id"
# Choosing one row per order within a batch: newest updated_at, then greatest status and amount.
BATCH_ORDER = ["updated_at", "status", "amount"]
COLUMNS = schemas.SILVER_ORDERS.fieldNames()


def created_day(col: str = "created_at") -> F.Column:
    return F.col(col).cast("date")


def day_batch(spark: SparkSession, root: str, day, loaded_at=config.LOADED_AT) -> DataFrame:
    """Cleaned orders created on ``day``.

    They may have landed on any day. The files' own statistics of ``created_at`` leave out
    those that cannot hold such rows.
    """
    d = config.as_date(day)
    start, end = (config.timestamp_ntz_literal(d + timedelta(days=n)) for n in (0, 1))
    landed = tables.landed_orders(spark, root).where((F.col("created_at") >= start) & (F.col("created_at") < end))
    return silver_orders(bronze_orders(landed), silver_customers_job(spark, root, loaded_at), loaded_at)


def daily_upsert(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Replace target orders that the batch holds, insert the others, delete nothing."""
    return upsert(target, batch, KEY, BATCH_ORDER)


def backfill(cleaned: DataFrame, start, end) -> DataFrame:
    """The table after daily upserts of every creation date from ``start`` to ``end``."""
    day = created_day()
    rows = cleaned.where(day.between(F.lit(config.as_date(start)), F.lit(config.as_date(end))))
    return upsert_dated(None, rows.withColumn("_day", day), KEY, "_day", BATCH_ORDER)


def backfill_resumable(
    spark: SparkSession,
    cleaned: DataFrame,
    state_root: str,
    start=config.SPAN_START,
    end=config.SPAN_END,
    days_per_step: int | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Backfill with a progress log: each step upserts its dates into the stored table and
    commits; a restart continues after the last committed date."""
    def step(table, chunk):
        rows = cleaned.where(created_day().isin(chunk)).withColumn("_day", created_day())
        return upsert_dated(table, rows, KEY, "_day", BATCH_ORDER)

    dates = config.date_range(start, end)
    return run_dated_steps(spark, state_root, dates, step, schemas.SILVER_ORDERS, days_per_step, stop_after)


def stale_orders(cleaned_with_dt: DataFrame) -> DataFrame:
    """Orders whose row from daily runs differs from their latest cleaned row.

    The daily row is what the run for the creation day saw: rows created that day that
    had landed by then. Orders first landed after their creation day have none.
    """
    day = created_day()
    seen = cleaned_with_dt.where(F.col("dt") <= day).withColumn("_day", day)
    daily = latest_per_key(seen, [KEY], ["_day", *BATCH_ORDER]).select(
        KEY, F.col("status").alias("daily_status"), F.col("amount").alias("daily_amount"),
        F.col("updated_at").alias("daily_updated_at"),
    )
    latest = latest_per_key(cleaned_with_dt.drop("dt"), [KEY], BATCH_ORDER).select(
        KEY, F.col("status").alias("latest_status"), F.col("amount").alias("latest_amount"),
        F.col("updated_at").alias("latest_updated_at"),
    )
    same = (
        F.col("daily_status").eqNullSafe(F.col("latest_status"))
        & F.col("daily_amount").eqNullSafe(F.col("latest_amount"))
        & F.col("daily_updated_at").eqNullSafe(F.col("latest_updated_at"))
    )
    return daily.join(latest, KEY, "inner").where(~same).select(
        KEY, "daily_status", "latest_status", "daily_amount", "latest_amount", "daily_updated_at", "latest_updated_at"
    )


# Jobs over a data root.

def _full_build(spark: SparkSession, root: str, loaded_at, extra=None) -> DataFrame:
    customers = silver_customers_job(spark, root, loaded_at)
    landed = tables.landed_orders(spark, root)
    source = landed.select(*schemas.BRONZE_ORDERS.fieldNames(), *(extra or [])) if extra else bronze_orders(landed)
    return silver_orders(source, customers, loaded_at, extra)


def silver_orders_daily_upsert_job(
    spark: SparkSession, root: str, day=config.EXECUTION_DATE, loaded_at=config.LOADED_AT
) -> DataFrame:
    """The silver order table as of the day before ``day``, with ``day``'s batch upserted."""
    d = config.as_date(day)
    full = _full_build(spark, root, loaded_at)
    target = full.where(created_day() < F.lit(d))
    return daily_upsert(target, day_batch(spark, root, d, loaded_at))


def silver_orders_backfill_job(
    spark: SparkSession, root: str, start=config.SPAN_START, end=config.SPAN_END, loaded_at=config.LOADED_AT
) -> DataFrame:
    """The silver order table rebuilt by daily upserts over the whole span."""
    return backfill(_full_build(spark, root, loaded_at), start, end)


def stale_silver_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return stale_orders(_full_build(spark, root, config.LOADED_AT, extra=["dt"]))



"""How orders move from status to status, from all their landed versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import normalize_status
from strata.sources import tables

MICROS_PER_HOUR = 3_600_000_000


def status_moves(versions: DataFrame) -> DataFrame:
    """``order_id, from_status, to_status, micros``: each move of an order to another status
    and the time since it had entered the one before.

    Versions with the same status in a row are one stay, entered with the first. Versions
    without an order id, status or update time do not count; repeats change nothing.
    """
    states = versions.select("order_id", "updated_at", normalize_status("status").alias("status")).dropna().distinct()
    path = Window.partitionBy("order_id").orderBy("updated_at", "status")
    entered = states.withColumn("_last", F.lag("status").over(path)).where("_last IS NULL OR _last <> status")
    return entered.select(
        "order_id", F.lag("status").over(path).alias("from_status"), F.col("status").alias("to_status"),
        F.timestamp_diff("MICROSECOND", F.lag("updated_at").over(path), F.col("updated_at")).alias("micros"),
    ).where("from_status IS NOT NULL")


def status_transitions(versions: DataFrame) -> DataFrame:
    """Per pair of statuses: moves, orders that made them, and mean, median and longest hours.

    The median is exact. Moves are first counted by duration, so that what a pair's window
    sorts are its distinct durations, not its moves.
    """
    pair = ["from_status", "to_status"]
    moves = status_moves(versions)
    lasting = moves.groupBy(*pair, "micros").agg(F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy(*pair)
    ranked = lasting.select(
        "*", F.sum("n").over(everything.orderBy("micros")).alias("upto"), F.sum("n").over(everything).alias("moves"))
    # The middle place, or both middle places, counted from 1.
    low, high = F.floor((F.col("moves") + 1) / 2), F.floor(F.col("moves") / 2) + 1
    first = F.col("upto") - F.col("n") + 1
    spent = F.sum(F.col("micros").cast("decimal(28,0)") * F.col("n").cast("decimal(10,0)")).cast("double")
    times = ranked.groupBy(*pair).agg(
        F.max("moves").alias("moves"),
        (spent / F.max("moves") / MICROS_PER_HOUR).alias("avg_hours"),
        ((F.min(F.when(low.between(first, F.col("upto")), F.col("micros")))
          + F.min(F.when(high.between(first, F.col("upto")), F.col("micros")))) / 2 / MICROS_PER_HOUR).alias("median_hours"),
        (F.max("micros") / MICROS_PER_HOUR).alias("max_hours"))
    orders = moves.groupBy(*pair).agg(F.count_distinct("order_id").alias("orders"))
    return times.join(orders, pair).select(*pair, "moves", "orders", "avg_hours", "median_hours", "max_hours")


def order_status_transitions_job(spark: SparkSession, root: str) -> DataFrame:
    return status_transitions(tables.landed_orders(spark, root))

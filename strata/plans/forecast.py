"""The chance that a customer orders again soon, learned from past orders."""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import config
from strata.operators.keyed_join import join_unique_keys
from strata.plans.silver import silver_customers, silver_orders
from strata.sources import tables

FEATURES = ["orders", "recent_orders", "idle_days", "known_days"]


def landed_through(landed_orders: DataFrame, landed_customers: DataFrame, day: _dt.date) -> tuple[DataFrame, DataFrame]:
    """Cleaned orders and customers as the rows that had landed by ``day`` give them."""
    customers = silver_customers(landed_customers.where(F.col("dt") <= F.lit(day)))
    return silver_orders(landed_orders.where(F.col("dt") <= F.lit(day)), customers), customers


def customer_habits(orders: DataFrame, customers: DataFrame, day: _dt.date, days: int) -> DataFrame:
    """One row per customer with how much and how lately they had ordered by ``day``.

    Repeated rows and versions of an order count once. Ages stop at twice ``days``, so that
    they mean the same however long the recorded history is.
    """
    longest = F.lit(2 * days)

    def age(col: str) -> F.Column:
        return F.greatest(F.least(F.coalesce(F.datediff(F.lit(day), F.col(col)), longest), longest), F.lit(0)).cast("double")

    single = orders.groupBy("customer_id", "order_id").agg(F.max("order_date_only").alias("ordered"))
    ordered = single.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("ordered") > F.lit(day - _dt.timedelta(days=days))).alias("recent"),
        F.max("ordered").alias("last"))
    known = customers.groupBy("customer_id").agg(F.min("created_at").alias("first"))
    return join_unique_keys(known, ordered, "customer_id", "left").select(
        "customer_id", F.log1p(F.coalesce("n", F.lit(0))).alias("orders"), F.log1p(F.coalesce("recent", F.lit(0))).alias("recent_orders"),
        age("last").alias("idle_days"), age("first").alias("known_days"))


def logistic_chance(weights: list[float], intercept: float) -> Column:
    """The chance that a fitted logistic model gives, from its weights of ``FEATURES``.

    A plain expression: tasks get these numbers, not the model with its training summary.
    """
    margin = reduce(add, (F.lit(float(w)) * F.col(c) for w, c in zip(weights, FEATURES, strict=True)))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-(margin + F.lit(float(intercept)))))


def order_chances(landed_orders: DataFrame, landed_customers: DataFrame, day: _dt.date, days: int = 30) -> DataFrame:
    """``customer_id, order_chance``: the chance of an order in the ``days`` after ``day``.

    A logistic model learns from the ``days`` up to ``day``: from what had landed before
    them, it explains who ordered in them. Rows that landed after ``day`` are never read.
    Without any customer from before those days, every chance is 0.5.
    """
    before = day - _dt.timedelta(days=days)
    orders, customers = landed_through(landed_orders, landed_customers, day)
    lately = orders.where((F.col("order_date_only") > F.lit(before)) & (F.col("order_date_only") <= F.lit(day)))
    came_back = lately.select("customer_id").groupBy("customer_id").agg(F.lit(1.0).alias("ordered"))
    past = customer_habits(*landed_through(landed_orders, landed_customers, before), before, days)
    lessons = join_unique_keys(past, came_back, "customer_id", "left").fillna(0.0, ["ordered"])
    now = customer_habits(orders, customers, day, days)
    if past.isEmpty():
        return now.select("customer_id", F.lit(0.5).alias("order_chance"))
    gathered = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(labelCol="ordered", regParam=1e-4, maxIter=50).fit(gathered.transform(lessons))
    return now.select("customer_id", logistic_chance(list(model.coefficients), model.intercept).alias("order_chance"))


def customer_order_forecast_job(spark: SparkSession, root: str, day=config.FORECAST_DAY) -> DataFrame:
    """The chance of an order in the 30 days after ``day`` for every cleaned customer."""
    return order_chances(tables.landed_orders(spark, root), tables.landed_customers(spark, root), config.as_date(day))

"""Order chances against what customers did, learned from the past alone."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.plans import forecast, silver
from strata.sources import tables

DAY = dt.date(2024, 11, 30)


def ranked_right(scores, ordered):
    """Share of pairs of one who ordered and one who did not in which the first has the higher score."""
    yes, no = scores[ordered], np.sort(scores[~ordered])
    return (np.searchsorted(no, yes, "left") + np.searchsorted(no, yes, "right")).mean() / 2 / len(no)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_chances_foretell_orders(spark, data_root, size):
    root = os.path.join(data_root, size)
    later = silver.silver_orders_full_build_job(spark, root).where(F.col("order_date_only").between(dt.date(2024, 12, 1), dt.date(2024, 12, 30)))
    orders, _ = forecast.landed_through(tables.landed_orders(spark, root), tables.landed_customers(spark, root), DAY)
    counts = orders.groupBy("customer_id").agg(F.count_distinct("order_id").alias("n"))
    found = forecast.customer_order_forecast_job(spark, root).join(
        later.select("customer_id").distinct().withColumn("came", F.lit(True)), "customer_id", "left").join(counts, "customer_id", "left")
    rows = found.select("order_chance", F.coalesce("came", F.lit(False)).alias("came"), F.coalesce("n", F.lit(0)).alias("n")).toPandas()
    came, chance = rows["came"].to_numpy(), rows["order_chance"].to_numpy()
    assert ranked_right(chance, came) >= ranked_right(rows["n"].to_numpy(), came) - 0.02
    assert abs(chance.mean() - came.mean()) < 0.15 and 0 <= chance.min() <= chance.max() <= 1


def test_later_rows_change_nothing_and_few_rows_suffice(spark, small_root):
    orders, customers = tables.landed_orders(spark, small_root), tables.landed_customers(spark, small_root)
    early = F.col("dt") <= F.lit(DAY)
    one, two = ({r.customer_id: r.order_chance for r in forecast.order_chances(o, c, DAY).collect()}
                for o, c in ((orders, customers), (orders.where(early), customers.where(early))))
    assert one.keys() == two.keys() and all(abs(one[k] - two[k]) < 1e-6 for k in one)
    assert {r.order_chance for r in forecast.order_chances(orders.limit(0), customers, DAY).collect()} == {0.0}
    first = dt.date(2024, 9, 10)
    assert {r.order_chance for r in forecast.order_chances(orders, customers, first).collect()} == {0.5}
    assert forecast.order_chances(orders, customers.limit(0), DAY).collect() == []


def test_tasks_get_numbers_instead_of_the_model(spark, small_root):
    found = forecast.customer_order_forecast_job(spark, small_root)
    assert "UDF" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_chance_of_a_model_that_saw_one_outcome(spark):
    row = spark.range(1).select(*[F.lit(float(i)).alias(c) for i, c in enumerate(forecast.FEATURES)])
    chances = [forecast.logistic_chance([0.0] * 4, b) for b in (float("-inf"), 0.0, float("inf"))]
    assert list(row.select(*chances).first()) == [0.0, 0.5, 1.0]
    assert abs(row.select(forecast.logistic_chance([1.0, 2.0, -1.0, 0.5], -0.5)).first()[0] - 1 / (1 + np.exp(-1.0))) < 1e-12

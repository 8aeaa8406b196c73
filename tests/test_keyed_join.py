"""Joins to unique keys: results with odd keys, and the split of a hot key."""

import pytest
from pyspark.sql import functions as F

from strata.operators.keyed_join import join_unique_keys
from strata.plans.silver import match_customers


@pytest.fixture()
def sorted_merges(spark):
    """Joins as on tables too large to broadcast, with low bounds for a hot partition."""
    values = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def test_null_unknown_and_repeated_keys(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), (None, 2), ("x", 3)], "k string, v int")
    keys = spark.createDataFrame([("a", True), (None, True)], "k string, known boolean")
    assert join_unique_keys(rows, keys, "k").columns == ["k", "v", "known"]
    assert sorted(r["v"] for r in join_unique_keys(rows, keys, "k").collect()) == [1, 1]
    assert sorted(r["v"] for r in join_unique_keys(rows, keys, "k", "left_anti").collect()) == [2, 3]
    assert join_unique_keys(rows, keys, "k", "left").where("known IS NULL").count() == 2


def test_keys_of_another_type_match_as_in_a_plain_join(spark):
    rows = spark.createDataFrame([(1,), (2,)], "k int")
    keys = spark.createDataFrame([("1",)], "k string")
    assert join_unique_keys(rows, keys, "k").count() == 1


def test_hot_customer_is_split(spark, sorted_merges):
    orders = spark.range(0, 60_000, 1, 8).select(
        F.when(F.col("id") % 3 == 0, "guest").otherwise(F.col("id").cast("string")).alias("customer_id"),
        F.sha2(F.col("id").cast("string"), 256).alias("note"))
    customers = spark.range(0, 60_000, 1, 4).select(F.col("id").cast("string").alias("customer_id")).union(
        spark.createDataFrame([("guest",)], "customer_id string"))
    matched = match_customers(orders, customers)
    assert len(matched.collect()) == 60_000
    assert "skew=true" in matched._jdf.queryExecution().executedPlan().toString()
    totals = matched.groupBy("customer_id").agg(F.max("note").alias("last"))
    assert len(totals.collect()) == 40_001
    assert "skew=true" in totals._jdf.queryExecution().executedPlan().toString()

"""Keyed upserts and backfills equal applying daily batches one by one."""

import datetime as dt
import random

import pytest
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

import brute
from strata import schemas
from strata.operators.upsert import upsert, upsert_dated, upsert_partitions
from strata.plans import orders_history
from strata.sources import landing
from strata.testing.compare import diff_rows, rows_of_spark, rows_of_tuples

COLS = schemas.SILVER_ORDERS.fieldNames()
ORDER = ["updated_at", "status", "amount"]


def made_up_orders(seed):
    """Made-up silver order rows over a few creation days, with repeated keys and ties."""
    rng = random.Random(seed)
    rows = []
    for i in range(40):
        day = dt.date(2024, 11, 1) + dt.timedelta(days=rng.randint(0, 4))
        created = dt.datetime(day.year, day.month, day.day, rng.randint(0, 23))
        upd = None if rng.random() < 0.1 else created + dt.timedelta(hours=rng.randint(0, 3))
        rows.append((f"o{rng.randint(1, 12)}", "c1", "2024-11-01", day, float(rng.randint(1, 3)),
                     rng.choice(["PENDING", "SHIPPED", None]), created, upd, dt.datetime(2024, 12, 31)))
    return rows


@pytest.mark.parametrize("seed", range(5))
def test_backfill_equals_daily_upserts(spark, seed):
    rows = made_up_orders(seed)
    df = spark.createDataFrame(rows, schemas.SILVER_ORDERS)
    got = orders_history.backfill(df, dt.date(2024, 11, 1), dt.date(2024, 11, 5))
    table = []
    for d in range(5):
        day = dt.date(2024, 11, 1) + dt.timedelta(days=d)
        batch = [dict(zip(COLS, r)) for r in rows if r[6].date() == day]
        table = brute.upsert_step(table, batch, "order_id", ORDER)
    assert diff_rows(rows_of_spark(got), rows_of_tuples([tuple(r[c] for c in COLS) for r in table])) == []


def test_upsert_rerun_changes_nothing(spark, small_root):
    once = orders_history.silver_orders_daily_upsert_job(spark, small_root)
    batch = orders_history.day_batch(spark, small_root, dt.date(2024, 11, 15))
    twice = orders_history.daily_upsert(once, batch)
    assert diff_rows(rows_of_spark(twice), rows_of_spark(once)) == []


def test_upsert_keeps_target_repeats_and_ignores_null_keys(spark):
    t = dt.datetime(2024, 11, 1)
    target = spark.createDataFrame(
        [("a", "c", "x", None, 1.0, "P", t, t, t), ("a", "c", "x", None, 1.0, "P", t, t, t),
         ("b", "c", "x", None, 1.0, "P", t, t, t)], schemas.SILVER_ORDERS)
    batch = spark.createDataFrame([("b", "c", "x", None, 2.0, "S", t, t, t), (None, "c", "x", None, 9.0, "S", t, t, t)],
                                  schemas.SILVER_ORDERS)
    got = sorted((r.order_id, r.amount) for r in upsert(target, batch, "order_id", ORDER).collect())
    assert got == [("a", 1.0), ("a", 1.0), ("b", 2.0)]
    dated = upsert_dated(None, batch.withColumn("_d", batch.created_at.cast("date")), "order_id", "_d", ORDER)
    assert [r.order_id for r in dated.collect()] == ["b"]


def test_resumable_backfill(spark, small_root, scratch):
    cleaned = orders_history._full_build(spark, small_root, dt.datetime(2024, 12, 31))
    state = f"{scratch}/orders"
    orders_history.backfill_resumable(spark, cleaned, state, days_per_step=30, stop_after=1)
    resumed = orders_history.backfill_resumable(spark, cleaned, state, days_per_step=30)
    assert diff_rows(rows_of_spark(resumed), rows_of_spark(orders_history.silver_orders_backfill_job(spark, small_root))) == []


def test_upsert_can_reject_repeated_keys(spark):
    from strata.operators.upsert import DuplicateKeys

    t = dt.datetime(2024, 11, 1)
    batch = spark.createDataFrame([("b", "c", "x", None, 2.0, "S", t, t, t), ("b", "c", "x", None, 3.0, "S", t, t, t)],
                                  schemas.SILVER_ORDERS)
    with pytest.raises(DuplicateKeys):
        upsert(None, batch, "order_id", ORDER, on_duplicate="raise")
    assert upsert(None, batch.limit(1), "order_id", ORDER, on_duplicate="raise").count() == 1


def test_partition_without_a_date_keeps_its_other_rows(spark, scratch):
    schema = StructType([StructField("id", StringType()), StructField("n", IntegerType()), StructField("day", DateType())])
    day = dt.date(2024, 11, 1)
    steps = ([("a", 1, None), ("b", 1, day)], [("c", 1, None)], [("a", 2, None), ("b", 2, None)])
    for number, rows in enumerate(steps):
        upsert_partitions(spark, f"{scratch}/table", schema, spark.createDataFrame(rows, schema), "id", ["n"], "day", f"{scratch}/{number}")
    found = landing.scan(spark, f"{scratch}/table", schema).collect()
    assert sorted(map(tuple, found)) == [("a", 2, None), ("b", 2, None), ("c", 1, None)]


def test_a_partition_gets_one_file_from_many_tasks(spark, scratch):
    schema = StructType([StructField("id", StringType()), StructField("n", IntegerType()), StructField("day", DateType())])
    days = [dt.date(2024, 11, 1) + dt.timedelta(days=d) for d in range(4)]
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        for n, keys in enumerate((range(400), range(0, 500, 2))):
            batch = spark.createDataFrame([(str(k), n, days[k // 2 % 4]) for k in keys], schema)
            upsert_partitions(spark, f"{scratch}/table", schema, batch, "id", ["n"], "day", f"{scratch}/{n}")
            table = landing.scan(spark, f"{scratch}/table", schema)
            assert len(table.inputFiles()) == len(days)
    finally:
        spark.conf.set(coalesce, before)
    assert sorted((int(r.id), r.n) for r in table.collect()) == [
        (k, 1 - k % 2) for k in range(500) if k < 400 or k % 2 == 0]

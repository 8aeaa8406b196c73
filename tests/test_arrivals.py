"""Landing days applied one after another equal all at once; reloads and repairs touch only
the days they must."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from strata import schemas
from strata.functions import exact_sum, money_sum
from strata.operators.dedup import latest_per_key
from strata.plans import arrivals, gold, silver
from strata.plans.order_status import status_transitions
from strata.sources import landing, tables
from strata.streaming.table import RunTable
from strata.testing.compare import diff_rows, rows_of_spark

T = dt.datetime(2024, 12, 1, 9)
DAY = dt.date(2024, 12, 1)


def test_catch_up_resumes_and_keeps_each_days_table(spark, small_root, scratch):
    orders, customers = tables.landed_orders(spark, small_root), tables.landed_customers(spark, small_root)
    log = arrivals.OrderLog(spark, scratch)
    log.catch_up(orders, customers, days_per_step=50, stop_after=1)
    assert len(log.progress.applied_dates()) == 50
    log = arrivals.OrderLog(spark, scratch)
    log.catch_up(orders, customers, days_per_step=50)
    got = arrivals.change_counts(log.changes())
    assert diff_rows(rows_of_spark(got), rows_of_spark(arrivals.silver_orders_catch_up_job(spark, small_root))) == []
    for day in (dt.date(2024, 10, 15), None):
        early = F.lit(True) if day is None else F.col("dt") <= F.lit(day)
        cleaned = silver.silver_orders(orders.where(early), silver.silver_customers(customers.where(early)))
        want = latest_per_key(cleaned, ["order_id"], arrivals.NEWEST)
        assert diff_rows(rows_of_spark(log.table(day)), rows_of_spark(want)) == []
    records = len(log.progress.records())
    log.catch_up(orders, customers)
    assert len(log.progress.records()) == records


def landed(*rows):
    """Made-up landed orders: id, amount and landing day in December."""
    return [(key, "c", "2024-12-01", "1", amount, None, T, T, dt.date(2024, 12, day)) for key, amount, day in rows]


def test_tasks_do_not_sort_all_they_read(spark, small_root):
    orders = arrivals.arriving_orders(tables.landed_orders(spark, small_root), tables.landed_customers(spark, small_root))
    changes = arrivals.order_changes(orders.withColumn("dt", F.greatest("landed", "customer_landed")))
    plan = changes._jdf.queryExecution().executedPlan().toString()
    shuffled = plan.split("Exchange hashpartitioning(order_id", 2)
    assert len(shuffled) == 3 and "max(struct" in shuffled[1] and "max(struct" not in shuffled[2]


def files(folder):
    return {day: sorted(os.listdir(f"{folder}/{day}")) for day in os.listdir(folder) if day.startswith("dt=")}


def test_runs_are_merged_as_they_grow(spark, scratch):
    table = RunTable(spark, scratch, schemas.STREAMED_TOTALS, "sales_date", ["batch"])
    for batch in range(9):
        rows = [(DAY + dt.timedelta(days=day), batch, 1.0, 0, 0, batch) for day in (0, batch)]
        table.commit(spark.createDataFrame(rows, schemas.STREAMED_TOTALS), batch)
        table.commit(spark.createDataFrame(rows[:1], schemas.STREAMED_TOTALS), batch)
        assert len(table.last_commit()["runs"]) <= 4
    found = sorted((r.sales_date.day, r.total_orders) for r in table.read().collect())
    assert found == [(1, 8), *((day + 1, day) for day in range(1, 9))]


def test_status_paths(spark):
    hours = [("a", 0, "pending"), ("a", 0, "pending "), ("a", 1, "PENDING"), ("a", 4, "SHIPPED"), ("a", 4, "DELIVERED"),
             ("b", 0, "Pending"), ("b", 3, "delivered"), ("c", 0, "PENDING"), ("c", 9, "DELIVERED"), ("c", None, "SHIPPED"), (None, 1, "X")]
    rows = [(key, status, None if h is None else T + dt.timedelta(hours=h)) for key, h, status in hours]
    got = status_transitions(spark.createDataFrame(rows, "order_id string, status string, updated_at timestamp_ntz"))
    assert sorted(map(tuple, got.collect())) == [
        ("DELIVERED", "SHIPPED", 1, 1, 0.0, 0.0, 0.0), ("PENDING", "DELIVERED", 3, 3, 16 / 3, 4.0, 9.0)]


def test_sums_are_exact_and_never_overflow(spark):
    cents = spark.createDataFrame([(0.1,)] * 30 + [(1e15,)], "amount double")
    assert cents.agg(money_sum("amount")).first()[0] == 1000000000000003.0
    huge = spark.createDataFrame([(9e27,)] * 200 + [(None,)], "amount double")
    assert huge.agg(money_sum("amount")).first()[0] == pytest.approx(1.8e30)
    assert huge.agg(exact_sum("amount")).first()[0] is None


def test_moving_averages_add_cents_exactly(spark):
    orders = [("1", "c", "d", DAY + dt.timedelta(days=day), amount, "PENDING", T, T, T)
              for day in range(30) for amount in ([0.1, 0.2] if day else [2e9 + 0.7])]
    got = gold.daily_sales(spark.createDataFrame(orders, schemas.SILVER_ORDERS)).first()
    assert got.revenue_30day_ma == 2000000009.4 / 30
    assert got.revenue_7day_ma == 2.1 / 7
    orders.append(("2", "c", "d", DAY + dt.timedelta(days=29), 1e40, "PENDING", T, T, T))
    assert gold.daily_sales(spark.createDataFrame(orders, schemas.SILVER_ORDERS)).first().revenue_7day_ma == pytest.approx(1e40 / 7)

"""Physical plans: filters and columns reach the scan, one-day reads prune partitions,
and no job evaluates Python."""

import datetime as dt

import pytest

from strata import schemas
from strata.plans import gold, orders_history, quality, silver
from strata.sources import landing


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_scan_pushes_filters_and_prunes_columns(spark, small_root):
    plan = plan_of(silver.silver_orders_full_build_job(spark, small_root))
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(customer_id)" in plan
    assert "quantity" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_daily_batch_skips_files_by_creation_time(spark, small_root):
    plan = plan_of(orders_history.day_batch(spark, small_root, dt.date(2024, 11, 15)))
    assert "GreaterThanOrEqual(created_at,2024-11-15T00:00" in plan and "LessThan(created_at,2024" in plan


def test_one_day_scan_prunes_partitions(spark, small_root, scratch):
    from strata.sources import tables

    tables.landed_orders(spark, small_root).write.partitionBy("dt").parquet(scratch)
    df = landing.scan(spark, scratch, schemas.LANDED_ORDERS, day=dt.date(2024, 12, 12))
    plan = plan_of(df)
    filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "isnotnull(dt" in filters and "= 2024-12-12" in filters


@pytest.mark.parametrize(
    "job",
    [silver.silver_orders_full_build_job, gold.gold_customer_metrics_job, gold.gold_daily_sales_job,
      orders_history.stale_silver_orders_job,
     quality.latest_order_version_job, quality.duplicate_landing_rows_job],
)
def test_no_python_in_plans(spark, small_root, job):
    plan = plan_of(job(spark, small_root))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_latest_version_combines_before_the_shuffle(spark, small_root):
    plan = plan_of(quality.latest_order_version_job(spark, small_root))
    assert "partial_max" in plan

"""Each job over the smallest data root equals its DuckDB statement."""

import duckdb
import pytest

from strata.plans import arrivals, arrivals_sql, bronze, gold, gold_sql, layers, order_status, order_status_sql
from strata.plans import orders_history, orders_history_sql, quality, quality_sql, silver, silver_sql
from strata.testing.compare import diff_rows, rows_of_spark, rows_of_tuples

TABLES = ["landed_customers", "landed_orders", "customer_extract", "order_extract", "user_accounts", "user_orders"]

CASES = {
    "bronze_customers": (bronze.bronze_customers_job, silver_sql.BRONZE_CUSTOMERS_SQL),
    "bronze_orders": (bronze.bronze_orders_job, silver_sql.BRONZE_ORDERS_SQL),
    "silver_customers": (silver.silver_customers_job, silver_sql.SILVER_CUSTOMERS_SQL),
    "silver_orders_full_build": (silver.silver_orders_full_build_job, silver_sql.SILVER_ORDERS_FULL_BUILD_SQL),
    "rejected_orders": (silver.rejected_orders_job, silver_sql.REJECTED_ORDERS_BY_REASON_SQL),
    "rejected_customers": (silver.rejected_customers_job, silver_sql.REJECTED_CUSTOMERS_BY_REASON_SQL),
    "gold_daily_sales": (gold.gold_daily_sales_job, gold_sql.GOLD_DAILY_SALES_SQL),
    "never_ordered": (gold.never_ordered_customers_job, gold_sql.NEVER_ORDERED_CUSTOMERS_SQL),
    "weekday_profile": (gold.weekday_sales_profile_job, gold_sql.WEEKDAY_SALES_PROFILE_SQL),
    "null_key_report": (quality.null_key_report_job, quality_sql.NULL_KEY_REPORT_SQL),
    "duplicate_source_keys": (quality.duplicate_source_keys_job, quality_sql.DUPLICATE_SOURCE_KEYS_SQL),
    "unknown_order_statuses": (quality.unknown_order_statuses_job, quality_sql.UNKNOWN_ORDER_STATUSES_SQL),
    "orphan_orders": (quality.orphan_orders_job, quality_sql.ORPHAN_ORDERS_SQL),
    "invalid_emails": (quality.invalid_emails_job, quality_sql.INVALID_EMAILS_SQL),
    "unparseable_values": (quality.unparseable_order_values_job, quality_sql.UNPARSEABLE_ORDER_VALUES_SQL),
    "timestamp_failures": (quality.extract_timestamp_failures_job, quality_sql.EXTRACT_TIMESTAMP_FAILURES_SQL),
    "late_landings": (quality.late_landings_job, quality_sql.LATE_LANDINGS_SQL),
    "duplicate_landing_rows": (quality.duplicate_landing_rows_job, quality_sql.DUPLICATE_LANDING_ROWS_SQL),
    "partition_inventory": (quality.landing_partition_inventory_job, quality_sql.LANDING_PARTITION_INVENTORY_SQL),
    "latest_order_version": (quality.latest_order_version_job, quality_sql.LATEST_ORDER_VERSION_SQL),
    "latest_customer_version": (quality.latest_customer_version_job, quality_sql.LATEST_CUSTOMER_VERSION_SQL),
    "partition_totals": (quality.landed_partition_totals_job, quality_sql.LANDED_PARTITION_TOTALS_SQL),
    "enrich_day_orders": (quality.enrich_day_orders_with_users_job, quality_sql.ENRICH_DAY_ORDERS_WITH_USERS_SQL),
    "daily_upsert": (orders_history.silver_orders_daily_upsert_job, orders_history_sql.SILVER_ORDERS_DAILY_UPSERT_SQL),
    "backfill": (orders_history.silver_orders_backfill_job, orders_history_sql.SILVER_ORDERS_BACKFILL_SQL),
    "stale_orders": (orders_history.stale_silver_orders_job, orders_history_sql.STALE_SILVER_ORDERS_SQL),
    "email_conflicts": (quality.customer_email_conflicts_job, quality_sql.CUSTOMER_EMAIL_CONFLICTS_SQL),
    "rejected_per_day": (quality.rejected_orders_per_day_job, quality_sql.REJECTED_ORDERS_PER_DAY_SQL),
    "order_status_transitions": (order_status.order_status_transitions_job, order_status_sql.ORDER_STATUS_TRANSITIONS_SQL),
    "missed_by_daily_runs": (layers.silver_orders_full_refresh_job, arrivals_sql.SILVER_ORDERS_FULL_REFRESH_SQL),
    "orders_catch_up": (arrivals.silver_orders_catch_up_job, arrivals_sql.SILVER_ORDERS_CATCH_UP_SQL),
    "sales_restatements": (arrivals.daily_sales_restatements_job, arrivals_sql.DAILY_SALES_RESTATEMENTS_SQL),
    "late_order_edits": (quality.late_order_edits_job, quality_sql.LATE_ORDER_EDITS_SQL),
}


@pytest.fixture(scope="module")
def duck(small_root):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_root}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_statement(spark, small_root, duck, name):
    job, sql = CASES[name]
    df = job(spark, small_root)
    cur = duck.execute(sql)
    assert [d[0] for d in cur.description] == df.columns
    assert diff_rows(rows_of_spark(df), rows_of_tuples(cur.fetchall())) == []


def test_daily_sales_newest_first(spark, small_root):
    dates = [r[0] for r in gold.gold_daily_sales_job(spark, small_root).select("sales_date").collect()]
    assert dates == sorted(dates, reverse=True)


def test_approx_unique_customers_within_five_percent(spark, small_root, data_root):
    import os

    from pyspark.sql import functions as F

    for root in (small_root, os.path.join(data_root, "sf0.01")):
        orders = silver.silver_orders_full_build_job(spark, root)
        exact = orders.groupBy(F.col("order_date_only").alias("sales_date")).agg(F.count_distinct("customer_id").alias("u"))
        joined = gold.daily_unique_customers_approx(orders).join(exact, "sales_date")
        worst = joined.select(F.max(F.abs(F.col("approx_unique_customers") - F.col("u")) / F.col("u"))).first()[0]
        assert worst <= 0.05

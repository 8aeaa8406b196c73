"""Gold layer: customer value and recency, daily sales, and reports built on them.

Money is summed exactly (as a decimal) and turned into a double only at the end, so
totals and means do not depend on the order in which Spark adds partial sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata import config
from strata.functions import customer_segment, customer_status, day_name, day_number, exact_sum, money_sum
from strata.plans.silver import silver_customers_job, silver_orders_full_build_job, stamp


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def customer_order_rollup(orders: DataFrame) -> DataFrame:
    """Per customer id: counts by status, value, mean and first and last order.

    Aggregating before any join keeps the join with customers many-to-one, and the
    partial aggregation combines a hot customer's orders on the map side.
    """
    agg = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        _count_if(F.col("status") == "DELIVERED").alias("delivered_orders"),
        _count_if(F.col("status") == "CANCELLED").alias("cancelled_orders"),
        money_sum(F.col("amount")).alias("_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.max("order_date_only").alias("last_order_date_only"),
    )
    value = F.col("_value").cast("double")
    return agg.select(
        "customer_id",
        "total_orders",
        "delivered_orders",
        "cancelled_orders",
        value.alias("lifetime_value"),
        (value / F.col("total_orders")).alias("avg_order_value"),
        "first_order_date",
        "last_order_date",
        "last_order_date_only",
    )


def customer_metrics(
    customers: DataFrame, orders: DataFrame, as_of=config.AS_OF, loaded_at=config.LOADED_AT
) -> DataFrame:
    """One row per silver customer row with its order metrics, segment and status.

    Customers without orders get zero counts and values and NULL order dates.
    """
    rollup = customer_order_rollup(orders)
    joined = customers.select(
        "customer_id", "email", "full_name", F.col("created_at").alias("customer_since")
    ).join(rollup, "customer_id", "left")
    zero = F.lit(0)
    return joined.select(
        "customer_id",
        "email",
        "full_name",
        "customer_since",
        F.coalesce("total_orders", zero.cast("long")).alias("total_orders"),
        F.coalesce("delivered_orders", zero.cast("long")).alias("delivered_orders"),
        F.coalesce("cancelled_orders", zero.cast("long")).alias("cancelled_orders"),
        F.coalesce("lifetime_value", zero.cast("double")).alias("lifetime_value"),
        F.coalesce("avg_order_value", zero.cast("double")).alias("avg_order_value"),
        "first_order_date",
        "last_order_date",
        "last_order_date_only",
        customer_segment("total_orders").alias("customer_segment"),
        customer_status("last_order_date_only", config.as_date(as_of)).alias("customer_status"),
        stamp(loaded_at).alias("loaded_at"),
    )


def moving_average(exact: str, value: str, order: str, rows: int) -> Column:
    """Mean of a sum over this row and up to ``rows - 1`` preceding rows.

    ``exact`` is the sum as a decimal, NULL where it does not fit one, and ``value`` as a
    double. Decimals are added exactly; doubles serve where one of them is missing.

    The frame counts rows, not days, so it reaches across gaps, and early rows use
    shorter frames. It is applied after the daily aggregate, so the single window
    partition holds one row per date.
    """
    frame = Window.orderBy(order).rowsBetween(-(rows - 1), Window.currentRow)
    count = F.count(F.lit(1)).over(frame)
    total = F.when(F.count(exact).over(frame) == count, F.try_sum(exact).over(frame).cast("double"))
    return F.coalesce(total, F.sum(value).over(frame)) / count


def daily_sales(orders: DataFrame, loaded_at=config.LOADED_AT) -> DataFrame:
    """Per order date: volume, customers, revenue, status split, moving averages and weekday."""
    status = F.col("status")
    amount = F.col("amount")
    daily = orders.groupBy(F.col("order_date_only").alias("sales_date")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        exact_sum(amount).alias("_exact"),
        money_sum(amount).alias("_revenue"),
        F.min(amount).alias("min_order_value"),
        F.max(amount).alias("max_order_value"),
        _count_if(status == "PENDING").alias("pending_orders"),
        _count_if(status == "PROCESSING").alias("processing_orders"),
        _count_if(status == "SHIPPED").alias("shipped_orders"),
        _count_if(status == "DELIVERED").alias("delivered_orders"),
        _count_if(status == "CANCELLED").alias("cancelled_orders"),
        money_sum(F.when(status == "DELIVERED", amount).otherwise(F.lit(0))).alias("_delivered"),
        money_sum(F.when(status == "CANCELLED", amount).otherwise(F.lit(0))).alias("_cancelled"),
    )
    revenue = F.col("_revenue").cast("double")
    return daily.select(
        "sales_date",
        "total_orders",
        "unique_customers",
        revenue.alias("total_revenue"),
        (revenue / F.col("total_orders")).alias("avg_order_value"),
        "min_order_value",
        "max_order_value",
        "pending_orders",
        "processing_orders",
        "shipped_orders",
        "delivered_orders",
        "cancelled_orders",
        F.col("_delivered").cast("double").alias("delivered_revenue"),
        F.col("_cancelled").cast("double").alias("cancelled_revenue"),
        moving_average("_exact", "_revenue", "sales_date", 7).alias("revenue_7day_ma"),
        moving_average("_exact", "_revenue", "sales_date", 30).alias("revenue_30day_ma"),
        day_name("sales_date").alias("day_of_week"),
        day_number("sales_date").alias("day_of_week_num"),
        stamp(loaded_at).alias("loaded_at"),
    ).orderBy(F.col("sales_date").desc())


def segment_summary(metrics: DataFrame) -> DataFrame:
    """Per value segment: customers, their orders, total and mean lifetime value."""
    agg = metrics.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_orders").cast("long").alias("total_orders"),
        money_sum(F.col("lifetime_value")).alias("_value"),
    )
    value = F.col("_value").cast("double")
    return agg.select(
        "customer_segment", "customers", "total_orders",
        value.alias("total_lifetime_value"), (value / F.col("customers")).alias("avg_lifetime_value"),
    )


def status_summary(metrics: DataFrame) -> DataFrame:
    """Per recency status: customers, the revenue they carry and their delivered orders."""
    return metrics.groupBy("customer_status").agg(
        F.count(F.lit(1)).alias("customers"),
        money_sum(F.col("lifetime_value")).cast("double").alias("total_lifetime_value"),
        F.sum("delivered_orders").cast("long").alias("delivered_orders"),
    )


def segment_by_status(metrics: DataFrame) -> DataFrame:
    """Customers per (segment, status) pair that occurs."""
    return metrics.groupBy("customer_segment", "customer_status").agg(F.count(F.lit(1)).alias("customers"))


def weekday_profile(daily: DataFrame) -> DataFrame:
    """Per weekday: dates, orders and revenue, and the mean revenue per date."""
    agg = daily.groupBy("day_of_week", "day_of_week_num").agg(
        F.count(F.lit(1)).alias("sales_dates"),
        F.sum("total_orders").cast("long").alias("total_orders"),
        money_sum(F.col("total_revenue")).alias("_revenue"),
    )
    revenue = F.col("_revenue").cast("double")
    return agg.select(
        "day_of_week", "day_of_week_num", "sales_dates", "total_orders",
        revenue.alias("total_revenue"), (revenue / F.col("sales_dates")).alias("avg_daily_revenue"),
    )


def never_ordered(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Silver customer rows whose id occurs in no silver order.

    The order side is reduced to distinct ids first; the partial aggregation collapses a
    hot customer's orders inside each task, so the anti join never shuffles them.
    """
    ordered = orders.select("customer_id").distinct()
    return customers.join(ordered, "customer_id", "left_anti").select(
        "customer_id", "email", "full_name", "created_at"
    )


def daily_unique_customers_approx(orders: DataFrame, relative_error: float = 0.005) -> DataFrame:
    """Per order date: exact order count and a HyperLogLog++ estimate of distinct customers.

    The sketch is a fixed-size aggregation buffer (2^16 registers at the default error,
    about 50 KB per date), so it merges map-side and never shuffles the customer ids
    themselves. For small counts the estimate is linear counting, whose only error is a
    hash collision between two ids; the large register array keeps that rare, so every
    date stays within a few percent of the exact count.
    """
    return orders.groupBy(F.col("order_date_only").alias("sales_date")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.approx_count_distinct("customer_id", relative_error).alias("approx_unique_customers"),
    )


# Jobs over a data root.

def _silver(spark: SparkSession, root: str, loaded_at) -> tuple[DataFrame, DataFrame]:
    customers = silver_customers_job(spark, root, loaded_at)
    return customers, silver_orders_full_build_job(spark, root, loaded_at)


def gold_customer_metrics_job(
    spark: SparkSession, root: str, as_of=config.AS_OF, loaded_at=config.LOADED_AT
) -> DataFrame:
    customers, orders = _silver(spark, root, loaded_at)
    return customer_metrics(customers, orders, as_of, loaded_at)


def gold_daily_sales_job(spark: SparkSession, root: str, loaded_at=config.LOADED_AT) -> DataFrame:
    return daily_sales(silver_orders_full_build_job(spark, root, loaded_at), loaded_at)


def customer_order_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_order_rollup(silver_orders_full_build_job(spark, root))


def never_ordered_customers_job(spark: SparkSession, root: str) -> DataFrame:
    customers, orders = _silver(spark, root, config.LOADED_AT)
    return never_ordered(customers, orders)


def customer_segment_summary_job(spark: SparkSession, root: str, as_of=config.AS_OF) -> DataFrame:
    return segment_summary(gold_customer_metrics_job(spark, root, as_of))


def customer_status_summary_job(spark: SparkSession, root: str, as_of=config.AS_OF) -> DataFrame:
    return status_summary(gold_customer_metrics_job(spark, root, as_of))


def segment_by_status_counts_job(spark: SparkSession, root: str, as_of=config.AS_OF) -> DataFrame:
    return segment_by_status(gold_customer_metrics_job(spark, root, as_of))


def weekday_sales_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return weekday_profile(gold_daily_sales_job(spark, root))


def daily_unique_customers_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_unique_customers_approx(silver_orders_full_build_job(spark, root))

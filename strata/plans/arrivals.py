"""What each landing day adds to the silver orders and changes in the daily sales.

A cleaned order needs a known customer, so it arrives on its own landing day or, if later,
on its customer's. From these days both the order table and the daily sales follow for
every landing day at once, without building them anew for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata import config, schemas
from strata.functions import exact_sum
from strata.operators.dedup import latest_per_key
from strata.operators.keyed_join import join_unique_keys
from strata.operators.progress import ProgressLog
from strata.plans.silver import silver_customers, silver_order_columns, typed_orders, valid_orders
from strata.session import work_folder
from strata.sources import tables

# Which row of an order counts: the greatest of these, NULL lowest.
NEWEST = ["updated_at", "status", "amount", "created_at"]
CHANGES = schemas.StructType([
    *schemas.SILVER_ORDERS.fields, schemas.StructField("dt", schemas.D), schemas.StructField("is_new", schemas.B)])


def arriving_orders(landed_orders: DataFrame, landed_customers: DataFrame, loaded_at=config.LOADED_AT) -> DataFrame:
    """Cleaned orders with ``landed``, their own landing day, and ``customer_landed``, the
    first day on which a cleaned row of their customer had landed. Each landed row of a
    known customer appears once, however often the customer landed."""
    customers = silver_customers(landed_customers, loaded_at, ["dt"])
    first = customers.groupBy("customer_id").agg(F.min("dt").alias("customer_landed"))
    orders = join_unique_keys(valid_orders(typed_orders(landed_orders, ["dt"])), first, "customer_id")
    return orders.select(*silver_order_columns(loaded_at), F.col("dt").alias("landed"), "customer_landed")


def order_changes(arrived: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """The rows that landing days put into the silver order table, which holds one per order.

    ``arrived`` are cleaned orders with the day ``dt`` of their arrival. A day puts an order in
    if it is new or if its newest row differs from the one before. ``current`` is the table
    before the first of the days. ``is_new`` tells new orders from changed ones.
    """
    columns = schemas.SILVER_ORDERS.fieldNames()
    # Hardly any order arrives twice in a day, so combining rows before they are shuffled saves
    # nothing, and it would sort all rows that a task reads at once.
    by_day = latest_per_key(arrived.select(*columns, "dt").repartition("order_id", "dt"), ["order_id", "dt"], NEWEST)
    if current is not None:
        known = current.join(by_day.select("order_id").distinct(), "order_id", "left_semi")
        by_day = by_day.unionByName(known.select(*columns, F.lit(None).cast("date").alias("dt")))
    newest = F.struct(*NEWEST)
    earlier = Window.partitionBy("order_id").orderBy(F.asc_nulls_first("dt")).rowsBetween(Window.unboundedPreceding, -1)
    before = by_day.withColumn("_before", F.max(newest).over(earlier))
    return before.where(F.col("dt").isNotNull() & (F.col("_before").isNull() | (newest > F.col("_before")))).select(
        *columns, "dt", F.col("_before").isNull().alias("is_new"))


class OrderLog:
    """The silver order table as what each landing day put in.

    A day adds files with its own new and changed orders and rewrites none. A record names the
    days applied, so a restart goes on after them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.progress = spark, ProgressLog(spark, root)

    def changes(self) -> DataFrame | None:
        paths = [record["data"] for record in self.progress.records()]
        return self.spark.read.schema(CHANGES).parquet(*paths) if paths else None

    def table(self, day=None) -> DataFrame | None:
        """The order table now, or as it was after a landing day."""
        changes = self.changes()
        if changes is None:
            return None
        if day is not None:
            changes = changes.where(F.col("dt") <= F.lit(config.as_date(day)))
        return latest_per_key(changes, ["order_id"], ["dt"]).select(*schemas.SILVER_ORDERS.fieldNames())

    def catch_up(self, landed_orders: DataFrame, landed_customers: DataFrame, loaded_at=config.LOADED_AT,
                 days_per_step: int | None = None, stop_after: int | None = None) -> None:
        """Apply the landing days that are not recorded yet, in order; a step takes all of them
        or ``days_per_step``. ``stop_after`` ends the run after so many steps."""
        done = max(self.progress.applied_dates(), default=None)
        landed = landed_orders.select("dt").union(landed_customers.select("dt")).distinct()
        pending = sorted(r[0] for r in landed.collect() if done is None or r[0] > done)
        orders = arriving_orders(landed_orders, landed_customers, loaded_at).withColumn("dt", F.greatest("landed", "customer_landed"))
        size = days_per_step or max(len(pending), 1)
        for step, start in enumerate(range(0, len(pending), size)):
            if step == stop_after:
                break
            days = pending[start:start + size]
            arrived = orders.where(F.col("dt").between(F.lit(days[0]), F.lit(days[-1])))
            path = self.progress.new_data_path()
            order_changes(arrived, self.table()).write.mode("errorifexists").parquet(path)
            self.progress.commit(days, path)


def change_counts(changes: DataFrame) -> DataFrame:
    """Per landing day and creation date: how many orders were new, and how many changed."""
    return changes.groupBy("dt", F.col("created_at").cast("date").alias("created_date")).agg(
        F.count_if("is_new").alias("new_orders"), F.count_if(~F.col("is_new")).alias("changed_orders"))


def sales_restatements(landed_orders: DataFrame, landed_customers: DataFrame) -> DataFrame:
    """How each landing day changes the orders, customers and revenue of each sales date.

    Cleaned orders count once per cleaned row of their customer, so a customer who lands
    again makes old orders count once more. Totals per landing day are added up over the
    days before; a window holds one row per landing day.
    """
    customers = silver_customers(landed_customers, extra=["dt"]).groupBy("customer_id", "dt").count()
    # One row per customer; its days are at most as many as there are landing days.
    days = customers.groupBy("customer_id").agg(F.collect_list(F.struct("dt", "count")).alias("_days"))
    orders = join_unique_keys(valid_orders(typed_orders(landed_orders, ["dt"])), days, "customer_id")
    counted = orders.select("customer_id", "order_day", "amount_value", "dt", F.explode("_days").alias("_day")).select(
        "customer_id", F.col("order_day").alias("sales_date"), "amount_value",
        F.greatest("dt", "_day.dt").alias("dt"), F.explode(F.sequence(F.lit(1), F.col("_day.count"))))
    totals = counted.groupBy("sales_date", "dt").agg(
        F.count(F.lit(1)).alias("_orders"), exact_sum("amount_value").alias("_exact"), F.sum("amount_value").alias("_revenue"))
    first = counted.groupBy("sales_date", "customer_id").agg(F.min("dt").alias("dt"))
    buyers = first.groupBy("sales_date", "dt").agg(F.count(F.lit(1)).alias("_customers"))
    joined = totals.join(buyers, ["sales_date", "dt"], "left").fillna(0, ["_customers"])
    by_day = Window.partitionBy("sales_date").orderBy("dt")

    def revenue(frame):
        exact = F.when(F.count("_exact").over(frame) == F.count(F.lit(1)).over(frame), F.try_sum("_exact").over(frame).cast("double"))
        return F.coalesce(exact, F.sum("_revenue").over(frame), F.lit(0.0))

    def total(column, frame):
        return F.coalesce(F.sum(column).over(frame), F.lit(0)).cast("long")

    before, after = by_day.rowsBetween(Window.unboundedPreceding, -1), by_day.rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        "dt", "sales_date",
        total("_orders", before).alias("orders_before"), total("_orders", after).alias("orders_after"),
        total("_customers", before).alias("customers_before"), total("_customers", after).alias("customers_after"),
        revenue(before).alias("revenue_before"), revenue(after).alias("revenue_after"))


def missed_by_daily_runs(landed_orders: DataFrame, landed_customers: DataFrame) -> DataFrame:
    """Orders that daily runs never took, with the reason and their newest status and amount.

    The run of a day takes the orders created on it that have landed by then, if their
    customer has too. ``reason`` is ``no_created_at``, ``landed_late`` or ``customer_late``.
    """
    created = F.col("created_at").cast("date")
    in_time = F.col("landed") <= created
    orders = arriving_orders(landed_orders, landed_customers).groupBy("order_id").agg(
        F.coalesce(F.bool_or(in_time & (F.col("customer_landed") <= created)), F.lit(False)).alias("_taken"),
        F.coalesce(F.bool_or(in_time), F.lit(False)).alias("_in_time"),
        F.count("created_at").alias("_created"),
        F.max(F.struct("updated_at", "status", "amount")).alias("_newest"))
    reason = F.when(F.col("_created") == 0, "no_created_at").when(~F.col("_in_time"), "landed_late").otherwise("customer_late")
    return orders.where(~F.col("_taken")).select("order_id", reason.alias("reason"), "_newest.status", "_newest.amount")


# Jobs over a data root.

def silver_orders_catch_up_job(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Apply all landing days to a stored order table and report what each changed."""
    log = OrderLog(spark, state_root or work_folder(spark, "order-log"))
    log.catch_up(tables.landed_orders(spark, root), tables.landed_customers(spark, root))
    return change_counts(log.changes())


def daily_sales_restatements_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_restatements(tables.landed_orders(spark, root), tables.landed_customers(spark, root))

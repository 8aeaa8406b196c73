"""Data-quality reports over the landed tables and the source extracts.

These explain what the cleaning drops and why, find reloads and late landings, and
profile missing values. All are aggregations with map-side combining, so a hot key or
landing day never gathers its rows in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from strata import config, schemas
from strata.functions import first_token, has_email_shape, is_blank, is_decimal_text, normalize_status
from strata.functions import money_sum, order_date_value, parse_iso_timestamp
from strata.operators.dedup import latest_per_key
from strata.operators.keyed_join import join_unique_keys
from strata.plans.bronze import bronze_orders
from strata.plans.silver import silver_customers_job
from strata.sources import tables


def _unpivot_rows(structs: list) -> F.Column:
    return F.inline(F.array(*structs))


def missing_value_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: all rows, NULL rows, and rows of empty or space-only text."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        aggs.append(F.count(F.when(c.isNull(), F.lit(1))).alias(f"_n{i}"))
        blank = F.count(F.when(is_blank(c), F.lit(1))) if isinstance(f.dataType, StringType) else F.lit(0)
        aggs.append(blank.alias(f"_b{i}"))
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(table_name).alias("table_name"), F.lit(f.name).alias("column_name"),
            F.col("_rows").cast("long").alias("row_count"), F.col(f"_n{i}").cast("long").alias("null_rows"),
            F.col(f"_b{i}").cast("long").alias("blank_rows"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return wide.select(_unpivot_rows(rows))


def null_key_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Missing values of every column of both landed tables."""
    return missing_value_profile(tables.landed_customers(spark, root), "landed_customers").unionByName(
        missing_value_profile(tables.landed_orders(spark, root), "landed_orders")
    )


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Each non-NULL key text on two or more rows, with its number of rows."""
    return (
        df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def duplicate_source_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_keys(tables.landed_orders(spark, root).select("order_id"), "order_id")


def unknown_statuses(orders: DataFrame) -> DataFrame:
    """Status texts outside the accepted values, with counts, before and after normalization."""
    status = F.col("status")
    counted = (
        orders.where(status.isNotNull() & ~status.isin(schemas.STATUSES))
        .groupBy("status").agg(F.count(F.lit(1)).alias("row_count"))
    )
    normalized = normalize_status("status")
    return counted.select(
        "status", "row_count", normalized.alias("normalized"), (~normalized.isin(schemas.STATUSES)).alias("still_unknown")
    )


def unknown_order_statuses_job(spark: SparkSession, root: str) -> DataFrame:
    return unknown_statuses(tables.landed_orders(spark, root).select("status"))


def orphans(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose non-NULL customer id equals no cleaned customer's id exactly."""
    keys = customers.select("customer_id").distinct()
    keyed = orders.where(F.col("customer_id").isNotNull())
    return join_unique_keys(keyed, keys, "customer_id", "left_anti").select(*orders.columns)


def orphan_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return orphans(bronze_orders(tables.landed_orders(spark, root)), silver_customers_job(spark, root))


def invalid_emails(customers: DataFrame) -> DataFrame:
    """Landed customer rows whose raw email is missing or fails the basic email test."""
    email = F.col("email")
    reason = F.when(email.isNull(), F.lit("missing")).when(~has_email_shape(email), F.lit("pattern"))
    return customers.select("customer_id", "email", "dt", reason.alias("reason")).where(F.col("reason").isNotNull())


def invalid_emails_job(spark: SparkSession, root: str) -> DataFrame:
    return invalid_emails(tables.landed_customers(spark, root))


def unparseable_values(orders: DataFrame) -> DataFrame:
    """Distinct amount and order date texts that cannot be read, with their row counts."""
    amount, day = F.col("amount"), F.col("order_date")
    items = F.array(
        F.when(amount.isNotNull() & ~is_decimal_text(amount), F.struct(F.lit("amount").alias("column_name"), amount.alias("value"))),
        F.when(day.isNotNull() & order_date_value(day).isNull(), F.struct(F.lit("order_date").alias("column_name"), day.alias("value"))),
    )
    bad = orders.select(F.explode(F.filter(items, lambda e: e.isNotNull())).alias("_e")).select("_e.*")
    return bad.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))


def unparseable_order_values_job(spark: SparkSession, root: str) -> DataFrame:
    return unparseable_values(tables.landed_orders(spark, root).select("amount", "order_date"))


def timestamp_failures(df: DataFrame, table_name: str, columns=("created_at", "updated_at")) -> DataFrame:
    """Per timestamp column: rows, missing (NULL or empty) values and unparseable values."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        col = F.col(c)
        missing = col.isNull() | (col == "")
        aggs.append(F.count(F.when(missing, F.lit(1))).alias(f"_m{i}"))
        aggs.append(F.count(F.when(~missing & parse_iso_timestamp(col).isNull(), F.lit(1))).alias(f"_u{i}"))
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
            F.col("_rows").cast("long").alias("row_count"), F.col(f"_m{i}").cast("long").alias("missing"),
            F.col(f"_u{i}").cast("long").alias("unparseable"),
        )
        for i, c in enumerate(columns)
    ]
    return wide.select(_unpivot_rows(rows))


def extract_timestamp_failures_job(spark: SparkSession, root: str) -> DataFrame:
    parts = [
        timestamp_failures(tables.read_table(spark, root, name).select("created_at", "updated_at"), name)
        for name in ("order_extract", "customer_extract", "user_accounts", "user_orders")
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _landed_pair(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Both landed tables stacked with a ``table_name`` column, selected columns only."""
    orders = tables.landed_orders(spark, root).select(F.lit("landed_orders").alias("table_name"), *columns)
    customers = tables.landed_customers(spark, root).select(F.lit("landed_customers").alias("table_name"), *columns)
    return orders.unionByName(customers)


def late_landings_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows that landed on a later day than they were created, per landing and creation day."""
    rows = _landed_pair(spark, root, ["dt", "created_at"]).select(
        "table_name", "dt", F.col("created_at").cast("date").alias("created_date")
    )
    return (
        rows.where(F.col("created_date").isNotNull() & (F.col("created_date") < F.col("dt")))
        .groupBy("table_name", "dt", "created_date").agg(F.count(F.lit(1)).alias("row_count"))
    )


def repeated_rows(df: DataFrame, table_name: str, day: str = "dt") -> DataFrame:
    """Landing days with exact repeated rows (NULL equals NULL): rows and extra copies.

    Grouping on every column compares whole rows with NULLs equal; the first
    aggregation collapses copies map-side, so a reloaded day is never gathered whole.
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_day = copies.groupBy(day).agg(
        F.sum("_copies").cast("long").alias("row_count"), F.count(F.lit(1)).alias("_distinct")
    )
    return per_day.select(
        F.lit(table_name).alias("table_name"), day, "row_count",
        (F.col("row_count") - F.col("_distinct")).alias("extra_copies"),
    ).where(F.col("extra_copies") > 0)


def duplicate_landing_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return repeated_rows(tables.landed_orders(spark, root), "landed_orders").unionByName(
        repeated_rows(tables.landed_customers(spark, root), "landed_customers")
    )


def partition_inventory(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Per landing day: rows, distinct non-NULL keys and the creation-time range."""
    return df.groupBy("dt").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(key).alias("distinct_keys"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
    ).select(F.lit(table_name).alias("table_name"), "dt", "row_count", "distinct_keys", "first_created_at", "last_created_at")


def landing_partition_inventory_job(spark: SparkSession, root: str) -> DataFrame:
    orders = tables.landed_orders(spark, root).select("dt", "order_id", "created_at")
    customers = tables.landed_customers(spark, root).select("dt", "customer_id", "created_at")
    return partition_inventory(orders, "landed_orders", "order_id").unionByName(
        partition_inventory(customers, "landed_customers", "customer_id")
    )


def latest_order_version_job(spark: SparkSession, root: str) -> DataFrame:
    """The latest landed version of each order: newest ``updated_at``, then ``dt``, then
    the greatest status, amount and order date text."""
    return latest_per_key(
        tables.landed_orders(spark, root), ["order_id"], ["updated_at", "dt", "status", "amount", "order_date"]
    )


def latest_customer_version_job(spark: SparkSession, root: str) -> DataFrame:
    """The latest landed version of each customer: newest ``updated_at``, then ``dt``,
    then the greatest email, last name and first name text."""
    return latest_per_key(
        tables.landed_customers(spark, root), ["customer_id"], ["updated_at", "dt", "email", "last_name", "first_name"]
    )


def partition_totals(orders: DataFrame) -> DataFrame:
    """Order count and exact revenue per landing day, ascending.

    Only decimal text counts toward revenue (zero and negative values included); the
    total is NULL for a day where no amount qualifies.
    """
    amount = F.col("amount")
    return (
        orders.groupBy("dt").agg(
            F.count(F.lit(1)).alias("order_count"),
            money_sum(F.when(is_decimal_text(amount), amount)).alias("total_revenue"),
        ).orderBy("dt")
    )


def landed_partition_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return partition_totals(tables.landed_orders(spark, root).select("dt", "amount"))


def enrich_day_orders(orders: DataFrame, users: DataFrame, day: _dt.date) -> DataFrame:
    """One landing day's orders of the second system with the ordering user's name and email.

    The day is selected the way the daily loader selects it: the first white-space
    separated token of ``created_at`` equals the date. The inner join keeps one row per
    matching pair, so a user listed twice doubles that order.
    """
    day_orders = orders.where(first_token("created_at") == F.lit(config.as_date(day).isoformat()))
    people = users.select(F.col("id").alias("user_id"), F.col("name").alias("customer_name"), "email")
    return day_orders.join(people, "user_id", "inner").select("order_id", "product_name", "amount", "customer_name", "email")


def enrich_day_orders_with_users_job(spark: SparkSession, root: str, day=config.EXECUTION_DATE) -> DataFrame:
    return enrich_day_orders(tables.user_orders(spark, root), tables.user_accounts(spark, root), day)


def email_conflicts(customers: DataFrame) -> DataFrame:
    """Cleaned email addresses held by more than one customer id: one row per address and id
    with its rows, and the number of ids of the address.

    A placeholder address may be shared by any number of customers; its ids are never
    gathered in one row.
    """
    pairs = customers.where(F.col("email").isNotNull()).groupBy("email", "customer_id").agg(F.count(F.lit(1)).alias("row_count"))
    shared = pairs.groupBy("email").agg(F.count(F.lit(1)).alias("customer_ids")).where(F.col("customer_ids") > 1)
    return join_unique_keys(pairs, shared, "email").select("email", "customer_id", "row_count", "customer_ids")


def customer_email_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned email addresses shared by more than one customer id."""
    return email_conflicts(silver_customers_job(spark, root))


def rejections_per_day(rejected_with_dt: DataFrame) -> DataFrame:
    """Rejected rows per landing day and reason."""
    return rejected_with_dt.groupBy("dt", "reason").agg(F.count(F.lit(1)).alias("row_count"))


def rejected_orders_per_day_job(spark: SparkSession, root: str) -> DataFrame:
    """Landed order rows the cleaning drops, counted per landing day and first broken rule,
    to follow source quality over time."""
    from strata.plans.silver import order_rejection_reason, typed_orders

    landed = tables.landed_orders(spark, root)
    keys = silver_customers_job(spark, root).select("customer_id").distinct().withColumn("_known", F.lit(True))
    orders = typed_orders(landed.select(*schemas.BRONZE_ORDERS.fieldNames(), "dt"), ["dt"])
    typed = join_unique_keys(orders, keys, "customer_id", "left")
    reason = order_rejection_reason(F.coalesce(F.col("_known"), F.lit(False)))
    return rejections_per_day(typed.select("dt", reason.alias("reason")).where(F.col("reason").isNotNull()))


def late_edits(orders: DataFrame) -> DataFrame:
    """Per landing day, the order rows that change an order already landed on an earlier
    day and that land after the order's creation day, which a daily run selecting on the
    creation day never sees; with the number of distinct orders they touch."""
    keyed = orders.where(F.col("order_id").isNotNull())
    first = keyed.groupBy("order_id").agg(F.min("dt").alias("_first_dt"))
    late = keyed.join(first, "order_id").where(
        (F.col("dt") > F.col("_first_dt")) & (F.col("dt") > F.col("created_at").cast("date"))
    )
    return late.groupBy("dt").agg(
        F.count(F.lit(1)).alias("edit_rows"), F.count_distinct("order_id").alias("orders_edited")
    )


def late_order_edits_job(spark: SparkSession, root: str) -> DataFrame:
    """Order edits that land after the creation day's daily run, per landing day."""
    return late_edits(tables.landed_orders(spark, root).select("order_id", "created_at", "dt"))

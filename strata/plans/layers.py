"""The bronze, silver and gold layers as named views and tables, refreshed all or one by one.

Each model reads the ones before it by name, so a layer can be refreshed alone: it then
works on the stored tables of the other layers as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import config, schemas
from strata.operators.layers import LayerTables
from strata.plans import arrivals, gold, history, orders_history, silver
from strata.session import work_folder
from strata.sources import landing, tables
from strata.sources.tables import table_path

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
LAYERS = (BRONZE, SILVER, GOLD)
NAMES = [
    "bronze.customers", "bronze.orders", "silver.silver_customers", "silver.silver_orders",
    "gold.gold_customer_metrics", "gold.gold_daily_sales",
]
DESCRIPTION = ("layer string, table_name string, kind string, position bigint, column_name string, data_type string, "
               "row_count bigint, filled_rows bigint")


def register_landing(store: LayerTables, customers: str, orders: str, column: str | None = "dt") -> None:
    """Name the landed files, which the bronze views read."""
    store.spark.sql(f"CREATE DATABASE IF NOT EXISTS landing LOCATION '{store.root}/landing'")
    landing.register_table(store.spark, "landing.customers", customers, schemas.LANDED_CUSTOMERS, column)
    landing.register_table(store.spark, "landing.orders", orders, schemas.LANDED_ORDERS, column)


def by_created_date(orders: DataFrame) -> DataFrame:
    return orders.withColumn("created_date", F.col("created_at").cast("date"))


def refresh(store: LayerTables, layers=LAYERS, day=None, loaded_at=config.LOADED_AT, as_of=config.AS_OF) -> None:
    """Refresh the chosen layers, in the order in which they build on each other.

    Silver orders are built in full unless ``day`` is given and they are stored already:
    then only the orders created on that day are put in. All other tables are rebuilt.
    """
    unknown = set(layers) - set(LAYERS)
    if unknown:
        raise ValueError(f"unknown layers: {sorted(unknown)}")
    spark = store.spark
    if BRONZE in layers:
        store.publish_view("bronze.customers", "landing.customers", schemas.BRONZE_CUSTOMERS.fieldNames())
        store.publish_view("bronze.orders", "landing.orders", schemas.BRONZE_ORDERS.fieldNames())
    if SILVER in layers:
        customers = store.replace("silver.silver_customers", silver.silver_customers(spark.table("bronze.customers"), loaded_at))
        orders = spark.table("bronze.orders")
        if day is None or not store.exists("silver.silver_orders"):
            store.replace("silver.silver_orders", by_created_date(silver.silver_orders(orders, customers, loaded_at)), "created_date")
        else:
            batch = silver.silver_orders_for_day(orders, customers, config.as_date(day), loaded_at)
            store.upsert("silver.silver_orders", by_created_date(batch), orders_history.KEY, orders_history.BATCH_ORDER, "created_date")
    if GOLD in layers:
        customers, orders = spark.table("silver.silver_customers"), spark.table("silver.silver_orders")
        store.replace("gold.gold_customer_metrics", gold.customer_metrics(customers, orders, as_of, loaded_at))
        store.replace("gold.gold_daily_sales", gold.daily_sales(orders, loaded_at))


def describe(spark: SparkSession, names=NAMES) -> DataFrame:
    """One row per column of the named views and tables, as a new session finds them: its
    place and type, and how many rows there are and have a value in it."""
    session, rows = spark.newSession(), []
    for name in names:
        table, (layer, short) = session.table(name), name.split(".")
        kind = "view" if session.catalog.getTable(name).tableType == "VIEW" else "table"
        total, *filled = table.agg(F.count(F.lit(1)), *(F.count(F.col(c)) for c in table.columns)).first()
        for position, (field, count) in enumerate(zip(table.schema.fields, filled, strict=True), 1):
            rows.append((layer, short, kind, position, field.name, field.dataType.simpleString(), total, count))
    return spark.createDataFrame(rows, DESCRIPTION)


def row_counts(spark: SparkSession, names=NAMES) -> dict[str, int]:
    """Rows of each named view and table, as a new session finds them."""
    session = spark.newSession()
    return {name: session.table(name).count() for name in names}


# Jobs over a data root. Tables are stored under ``store_root``, by default a new folder.

def _store(spark: SparkSession, root: str, store_root: str | None) -> LayerTables:
    store = LayerTables(spark, store_root or work_folder(spark, "layers"))
    register_landing(store, table_path(root, "landed_customers"), table_path(root, "landed_orders"), column=None)
    return store


def publish_layer_tables_job(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Build and publish all layers and describe what another session finds."""
    refresh(_store(spark, root, store_root))
    return describe(spark)


def bronze_customers_job(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Publish the raw customer rows as a view in the bronze layer."""
    return _store(spark, root, store_root).publish_view(
        "bronze.customers", "landing.customers", schemas.BRONZE_CUSTOMERS.fieldNames())


def bronze_orders_job(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Publish the raw order rows as a view in the bronze layer."""
    return _store(spark, root, store_root).publish_view(
        "bronze.orders", "landing.orders", schemas.BRONZE_ORDERS.fieldNames())


def silver_customers_job(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Rebuild the stored table of cleaned customers in full and return it."""
    return _store(spark, root, store_root).replace("silver.silver_customers", silver.silver_customers_job(spark, root))


def silver_orders_job(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Rebuild the stored table of cleaned orders in full and return it. Rows with an amount
    or order date that cannot be read, and all others that are left out, go to the table
    ``silver.rejected_orders`` with the reason."""
    store = _store(spark, root, store_root)
    store.replace("silver.rejected_orders", silver.rejected_orders_job(spark, root))
    return store.replace("silver.silver_orders", by_created_date(silver.silver_orders_full_build_job(spark, root)), "created_date")


def gold_customer_metrics_job(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Rebuild the stored table of customer metrics in full and return it."""
    return _store(spark, root, store_root).replace("gold.gold_customer_metrics", gold.gold_customer_metrics_job(spark, root))


def gold_daily_sales_job(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Rebuild the stored table of daily sales in full and return it, newest date first."""
    stored = _store(spark, root, store_root).replace("gold.gold_daily_sales", gold.gold_daily_sales_job(spark, root))
    return stored.orderBy(F.desc("sales_date"))


def silver_orders_full_refresh_job(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Replace the stored order table with a full build and list the orders that daily runs
    had missed."""
    store = _store(spark, root, store_root)
    store.replace("silver.silver_orders", by_created_date(silver.silver_orders_full_build_job(spark, root)), "created_date")
    return arrivals.missed_by_daily_runs(spark.table("landing.orders"), spark.table("landing.customers"))


def silver_orders_daily_upsert_job(
    spark: SparkSession, root: str, store_root: str | None = None, day=config.EXECUTION_DATE
) -> DataFrame:
    """Put one day's orders into the stored table of all orders created before it."""
    store, created = _store(spark, root, store_root), F.col("created_at").cast("date")
    earlier = silver.silver_orders_full_build_job(spark, root).where(created < F.lit(config.as_date(day)))
    store.replace("silver.silver_orders", by_created_date(earlier), "created_date")
    batch = by_created_date(orders_history.day_batch(spark, root, day))
    return store.upsert("silver.silver_orders", batch, orders_history.KEY, orders_history.BATCH_ORDER, "created_date")


def silver_orders_backfill_job(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Apply the daily upsert of every day of the span to a stored table and record the days."""
    cleaned = silver.silver_orders_full_build_job(spark, root)
    return orders_history.backfill_resumable(spark, cleaned, state_root or work_folder(spark, "orders-backfill"))


def customer_history_daily_job(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Store the customer history after one day's snapshot and return it."""
    return _store(spark, root, store_root).replace("snapshots.customer_history", history.customer_history_daily_job(spark, root))


def customer_history_replay_job(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Apply every landing day to a stored customer history and record the days."""
    return history.replay_resumable(spark, tables.landed_customers(spark, root), state_root or work_folder(spark, "history"))

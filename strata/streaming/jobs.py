"""The streaming jobs.

Each takes the folders it reads and writes as arguments and runs with
``trigger(availableNow=True)`` by default: it processes everything that has arrived and
stops, which suits a scheduler; pass ``trigger={"processingTime": "1 minute"}`` to keep
it running. Checkpoints hold the progress of every query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import config, schemas
from strata.functions import money_sum
from strata.plans import history
from strata.plans.ingest import landing_day_column, type_extract
from strata.plans.silver import silver_orders
from strata.sources.csv import text_schema
from strata.operators.history_store import HistoryStore
from strata.streaming.table import RunTable

ORDER_CHOICE = ["updated_at", "status", "amount"]


def _start(writer, trigger):
    trigger = trigger or {"availableNow": True}
    return writer.trigger(**trigger).start()


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def land_export_files(
    spark: SparkSession,
    watch_folder: str,
    landing_root: str,
    quarantine_root: str,
    checkpoint_root: str,
    columns: list[str] = schemas.ORDER_COLUMNS,
    files_per_batch: int = 1,
    trigger: dict | None = None,
    wait: bool = True,
):
    """Land every row of CSV export files as they arrive in ``watch_folder``.

    Rows are typed as in the daily load and partitioned by the date their own
    timestamps give; rows without any usable timestamp go to the quarantine instead.
    Two file sinks, each with its own checkpoint, record which files they have
    committed, so a restart neither loses nor repeats a file.
    """
    raw = (
        spark.readStream.schema(text_schema(columns)).option("header", True).option("escape", '"')
        .option("multiLine", True).option("maxFilesPerTrigger", files_per_batch).csv(watch_folder)
    )
    typed = type_extract(raw.fillna("", subset=[c for c in columns if c not in ("created_at", "updated_at")]))
    rows = typed.drop("_bad_timestamps").select("*", landing_day_column(None))
    landed = _start(
        rows.where(F.col("dt").isNotNull()).writeStream.format("parquet").partitionBy("dt")
        .option("checkpointLocation", f"{checkpoint_root}/landed").option("path", landing_root),
        trigger,
    )
    held = _start(
        rows.where(F.col("dt").isNull()).drop("dt").writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_root}/quarantine").option("path", quarantine_root),
        trigger,
    )
    if wait:
        _await(landed)
        _await(held)
    return landed, held


def upsert_orders_stream(
    spark: SparkSession,
    landed_stream: DataFrame,
    customers: DataFrame,
    table_root: str,
    checkpoint: str,
    loaded_at=config.LOADED_AT,
    trigger: dict | None = None,
) -> DataFrame:
    """Keep the silver order table current from landed orders read as a stream.

    Each micro-batch is cleaned and matched like the full build and merged by order id,
    keeping per order the row with the newest ``updated_at`` (then greatest status and
    amount), so the result does not depend on arrival order or batch size, and a late,
    older row never replaces a newer one. A batch writes in proportion to its own rows.
    """
    table = RunTable(spark, table_root, schemas.SILVER_ORDERS, "order_id", ORDER_CHOICE)
    fixed = customers.select("customer_id")

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.commit(silver_orders(batch.select(*schemas.BRONZE_ORDERS.fieldNames()), fixed, loaded_at), batch_id)

    _await(_start(landed_stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint), trigger))
    return table.read()


def daily_totals_stream(
    spark: SparkSession,
    landed_stream: DataFrame,
    customers: DataFrame,
    table_root: str,
    checkpoint: str,
    loaded_at=config.LOADED_AT,
    trigger: dict | None = None,
) -> DataFrame:
    """Running daily sales totals from landed orders read as a stream.

    A stateful aggregation keyed by order date keeps the totals in the checkpoint, with
    no watermark, so a row arriving days late still updates its own date. Each batch
    emits only the dates it changed, whose newest totals count.
    """
    table = RunTable(spark, table_root, schemas.STREAMED_TOTALS, "sales_date", ["batch"])
    # Every micro-batch joins all customers anew; a broadcast would send them through the driver each time.
    known = customers.select("customer_id").hint("merge")
    cleaned = silver_orders(landed_stream.select(*schemas.BRONZE_ORDERS.fieldNames()), known, loaded_at)
    status = F.col("status")
    totals = cleaned.groupBy(F.col("order_date_only").alias("sales_date")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        money_sum(F.col("amount")).alias("_revenue"),
        F.count(F.when(status == "DELIVERED", F.lit(1))).alias("delivered_orders"),
        F.count(F.when(status == "CANCELLED", F.lit(1))).alias("cancelled_orders"),
    ).select(
        "sales_date", "total_orders", F.col("_revenue").alias("total_revenue"),
        "delivered_orders", "cancelled_orders",
    )

    def apply(updated: DataFrame, batch_id: int) -> None:
        table.commit(updated.withColumn("batch", F.lit(batch_id).cast("long")), batch_id)

    writer = totals.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint)
    _await(_start(writer, trigger))
    return table.read().drop("batch")


def customer_history_stream(
    spark: SparkSession,
    landed_stream: DataFrame,
    table_root: str,
    checkpoint: str,
    loaded_at=config.LOADED_AT,
    trigger: dict | None = None,
) -> DataFrame:
    """Maintain the customer change history from landed customers read as a stream.

    Each micro-batch (one landing day when files arrive a day at a time) is cleaned and
    applied to the stored open versions of its customers with the snapshot step of the
    replay, ordered by landing day. A batch writes in proportion to its own rows, and one
    delivered again after a restart is recognized by its id and skipped.
    """
    store = HistoryStore(spark, table_root, schemas.CUSTOMER_HISTORY)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.last_batch():
            return
        cleaned = history.cleaned_with_landing_day(batch.select(*schemas.LANDED_CUSTOMERS.fieldNames()), loaded_at)
        store.apply(history.dated_batches(cleaned, "dt"), history.apply_days, [], batch_id)

    _await(_start(landed_stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint), trigger))
    return store.read()

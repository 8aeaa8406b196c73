"""Streaming jobs: restarts neither lose nor repeat input, and results do not depend on
how rows are split into micro-batches."""

import datetime as dt

from pyspark.sql import functions as F

from strata import schemas
from strata.operators.dedup import latest_per_key
from strata.operators.sinks import rename_path
from strata.plans import silver
from strata.streaming import jobs
from strata.streaming.table import RunTable
from strata.testing.compare import diff_rows, rows_of_spark

T = dt.datetime(2024, 12, 1, 9)


def test_export_files_land_once_across_restarts(spark, scratch):
    columns = schemas.ORDER_COLUMNS
    # Made-up export rows; the last has no usable timestamp and goes to the quarantine.
    rows = [
        ("1", "c", "2024-12-01", "1", "5.00", "PENDING", "2024-12-01 09:00:00", "2024-12-01 09:00:00"),
        ("1", "c", "2024-12-01", "1", "5.00", "PENDING", "2024-12-01 09:00:00", "2024-12-01 09:00:00"),
        ("2", "c", "2024-12-02", "1", "6.00", "PENDING", "bad", "2024-12-03 10:00:00"),
        ("3", "c", "2024-12-02", "1", "7.00", "PENDING", "", None),
    ]
    watch, landed, held, ckpt = (f"{scratch}/{n}" for n in ("watch", "landed", "held", "ckpt"))
    for i, part in enumerate([rows[:2], rows[2:]]):
        src = f"{scratch}/export-{i}"
        (spark.createDataFrame(part, ", ".join(f"{c} string" for c in columns)).coalesce(1).write
         .option("header", True).option("escape", '"').csv(src))
        csv_file = [f for f in spark.sparkContext._jvm.java.io.File(src).list() if f.endswith(".csv")][0]
        rename_path(spark, f"{src}/{csv_file}", f"{watch}/export-{i}.csv")
        for _ in range(2):
            jobs.land_export_files(spark, watch, landed, held, ckpt)
    got = sorted((r.order_id, str(r.dt)) for r in spark.read.schema(schemas.LANDED_ORDERS).parquet(landed).collect())
    assert got == [("1", "2024-12-01"), ("1", "2024-12-01"), ("2", "2024-12-03")]
    assert [r.order_id for r in spark.read.parquet(held).collect()] == ["3"]


def _landed_orders(spark):
    rows = []
    for i in range(30):
        upd = T + dt.timedelta(hours=i % 7)
        rows.append((f"o{i % 9}", "c1", "2024-12-01 09:00:00", "1", f"{i % 5 + 1}.00",
                     ["PENDING", "SHIPPED", "DELIVERED"][i % 3], T, upd, dt.date(2024, 12, 1) + dt.timedelta(days=i % 6)))
    return spark.createDataFrame(rows, schemas.LANDED_ORDERS)


def test_order_upsert_stream_is_order_independent(spark, scratch):
    landed = _landed_orders(spark)
    source = f"{scratch}/source"
    landed.repartition(6).write.partitionBy("dt").parquet(source)
    customers = spark.createDataFrame([("c1", "a@x.y", "A", "B", "A B", T, T, T)], schemas.SILVER_CUSTOMERS)
    stream = spark.readStream.schema(schemas.LANDED_ORDERS).option("maxFilesPerTrigger", 2).parquet(source)
    got = jobs.upsert_orders_stream(spark, stream, customers, f"{scratch}/table", f"{scratch}/ckpt")
    full = silver.silver_orders(landed.select(*schemas.BRONZE_ORDERS.fieldNames()), customers)
    want = latest_per_key(full, ["order_id"], ["updated_at", "status", "amount"])
    assert diff_rows(rows_of_spark(got), rows_of_spark(want)) == []
    # A restart with nothing new keeps the table.
    again = jobs.upsert_orders_stream(spark, spark.readStream.schema(schemas.LANDED_ORDERS).parquet(source),
                                      customers, f"{scratch}/table", f"{scratch}/ckpt")
    assert diff_rows(rows_of_spark(again), rows_of_spark(want)) == []


def test_daily_totals_stream_counts_late_rows(spark, scratch):
    landed = _landed_orders(spark)
    source = f"{scratch}/source"
    landed.repartition(6).write.partitionBy("dt").parquet(source)
    customers = spark.createDataFrame([("c1", "a@x.y", "A", "B", "A B", T, T, T)], schemas.SILVER_CUSTOMERS)
    stream = spark.readStream.schema(schemas.LANDED_ORDERS).option("maxFilesPerTrigger", 1).parquet(source)
    got = jobs.daily_totals_stream(spark, stream, customers, f"{scratch}/totals", f"{scratch}/ckpt").collect()
    assert len(got) == 1 and got[0].total_orders == 30
    assert got[0].total_revenue == sum(i % 5 + 1 for i in range(30))
    assert F is not None


def test_batches_are_rewritten_rarely(spark, scratch):
    table = RunTable(spark, scratch, schemas.STREAMED_TOTALS, "sales_date", ["batch"])
    written = []
    write = table._write
    table._write = lambda rows: written.append(rows.count()) or write(rows)
    for batch in range(8):
        table.commit(spark.createDataFrame([(T.date() + dt.timedelta(days=batch), batch, 1.0, 0, 0, batch)], schemas.STREAMED_TOTALS), batch)
    assert sum(written) <= 8 + 16
    assert sorted(r.total_orders for r in table.read().collect()) == list(range(8))


def test_daily_totals_stream_keeps_customers_off_the_driver(spark, scratch, monkeypatch, capsys):
    _landed_orders(spark).coalesce(1).write.partitionBy("dt").parquet(f"{scratch}/source")
    customers = spark.createDataFrame([("c1", "a@x.y", "A", "B", "A B", T, T, T)], schemas.SILVER_CUSTOMERS)
    queries, wait = [], jobs._await
    monkeypatch.setattr(jobs, "_await", lambda query: queries.append(query) or wait(query))
    stream = spark.readStream.schema(schemas.LANDED_ORDERS).parquet(f"{scratch}/source")
    jobs.daily_totals_stream(spark, stream, customers, f"{scratch}/totals", f"{scratch}/ckpt")
    queries[0].explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan

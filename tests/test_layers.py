"""Layers under their names: found by other sessions, refreshed alone, rewritten in part."""

import datetime as dt
import os

import pytest

from strata import schemas
from strata.operators.layers import LayerTables
from strata.operators.sinks import latest_version
from strata.plans import gold, layers, silver
from strata.sources import tables
from strata.testing.compare import diff_rows, rows_of_spark

D = dt.date(2024, 12, 30)


def test_another_session_finds_all_six(spark, small_root, scratch):
    first = layers.publish_layer_tables_job(spark, small_root, scratch)
    assert first.count() == 64
    kinds = {(r.layer, r.table_name): r.kind for r in first.collect()}
    assert [kinds[tuple(n.split("."))] for n in layers.NAMES] == ["view", "view", "table", "table", "table", "table"]
    again = layers.publish_layer_tables_job(spark, small_root, scratch)
    assert diff_rows(rows_of_spark(again), rows_of_spark(first)) == []
    other = spark.newSession()
    for name, job in [("silver.silver_orders", silver.silver_orders_full_build_job), ("gold.gold_daily_sales", gold.gold_daily_sales_job)]:
        want = job(spark, small_root)
        assert other.table(name).columns == want.columns
        assert diff_rows(rows_of_spark(other.table(name)), rows_of_spark(want)) == []


def test_silver_alone(spark, small_root, scratch):
    store = LayerTables(spark, f"{scratch}/store")
    landed = {n: tables.read_table(spark, small_root, n) for n in ("landed_customers", "landed_orders")}
    folders = [f"{scratch}/{name}" for name in landed]
    for early in (True, False):
        for rows, folder in zip(landed.values(), folders, strict=True):
            rows.where((rows.dt < D) == early).write.mode("append").partitionBy("dt").parquet(folder)
        layers.register_landing(store, *folders)
        if early:
            layers.refresh(store)
            before = layers.row_counts(spark)
            stored = rows_of_spark(spark.table("silver.silver_orders"))
    layers.refresh(store, ["silver"], day=D)
    after = layers.row_counts(spark)
    assert after["gold.gold_daily_sales"] == before["gold.gold_daily_sales"]
    assert after["gold.gold_customer_metrics"] == before["gold.gold_customer_metrics"] == before["silver.silver_customers"]
    assert after["silver.silver_customers"] == silver.silver_customers_job(spark, small_root).count()
    full = silver.silver_orders_full_build_job(spark, small_root)
    batch = {r.order_id for r in full.where(full.created_at.cast("date") == D).collect()}
    # Rows are tuples of the columns in order; the key comes first.
    kept = [r for r in stored if r[0] not in batch]
    now = rows_of_spark(spark.table("silver.silver_orders"))
    assert diff_rows([r for r in now if r[0] not in batch], kept) == []
    assert sorted(r[0] for r in now if r[0] in batch) == sorted(batch)
    layers.refresh(store, ["silver"], day=D)
    assert layers.row_counts(spark) == after
    with pytest.raises(ValueError):
        layers.refresh(store, ["copper"])


def test_an_upsert_opens_only_partitions_near_its_keys(spark, scratch):
    """Files of other days are overwritten with text that is no Parquet, made up for the test."""
    store = LayerTables(spark, scratch)

    def orders(*rows):
        made = [(key, "c", "2024-11-01", None, amount, "PENDING", dt.datetime(2024, 11, day), None, None) for key, amount, day in rows]
        return layers.by_created_date(spark.createDataFrame(made, schemas.SILVER_ORDERS))

    def upsert(*rows):
        store.upsert("silver.silver_orders", orders(*rows), "order_id", ["amount"], "created_date")

    store.replace("silver.silver_orders", orders(("98", 1.0, 1), ("99", 1.0, 1), ("100", 1.0, 2), ("101", 1.0, 3), ("102", 1.0, 3)), "created_date")
    upsert(("102", 2.0, 3))
    _, path = latest_version(spark, f"{scratch}/silver/silver_orders")
    folder = f"{path.removeprefix('file:')}/created_date=2024-11-01"
    held = {name: open(f"{folder}/{name}", "rb").read() for name in os.listdir(folder)}
    for name in held:
        with open(f"{folder}/{name}", "wb") as file:
            file.write(b"no table")
    upsert(("100", 3.0, 3), ("103", 3.0, 4))
    for name, data in held.items():
        with open(f"{folder}/{name}", "wb") as file:
            file.write(data)
    spark.catalog.refreshTable("silver.silver_orders")
    found = sorted((r.order_id, r.amount, r.created_at.day) for r in spark.table("silver.silver_orders").collect())
    assert found == [("100", 3.0, 3), ("101", 1.0, 3), ("102", 2.0, 3), ("103", 3.0, 4), ("98", 1.0, 1), ("99", 1.0, 1)]

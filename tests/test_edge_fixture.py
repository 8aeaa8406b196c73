"""A small hand-checked customer and order fixture through silver and gold."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata import schemas
from strata.plans import gold, silver

T = dt.datetime(2024, 12, 1)
LOADED = dt.datetime(2024, 12, 4)
AS_OF = dt.date(2025, 1, 1)


@pytest.fixture(scope="module")
def layers(spark):
    customers = spark.createDataFrame(
        [
            ("c1", " Ann@Example.COM ", " Ann ", "Lee", T, T),
            ("c2", "bo@example.com", "Bo", "Ng", T, T),
            ("c3", "a.b@host", "Al", "Bu", T, T),
            ("c4", "@.", "", "", T, T),
            ("c5", None, "Di", "Fa", T, T),
            ("c6", "ed@example.com", None, "Go", T, T),
            ("c7", "BO@example.com", "Cy", "Oh", T, T),
        ],
        schemas.BRONZE_CUSTOMERS,
    )
    orders = spark.createDataFrame(
        [
            ("o1", "c1", "2024-12-01 09:00:00", "10.00", " delivered ", T, T),
            ("o2", "c1", "2024-12-01 18:30:00", "30.00", "CANCELLED", T, T),
            ("o3", "c2", "2024-12-20", "5.50", "completed", T, T),
            ("o4", "c3", "2024-12-02", "7.00", "PENDING", T, T),
            ("o5", "c9", "2024-12-02", "7.00", "PENDING", T, T),
            ("o6", "c1", "2024-12-02", "0", "PENDING", T, T),
            ("o7", "c1", None, "7.00", "PENDING", T, T),
            ("o8", "c1", "2024-12-02", "N/A", "PENDING", T, T),
        ],
        schemas.BRONZE_ORDERS,
    )
    sc = silver.silver_customers(customers, LOADED)
    so = silver.silver_orders(orders, sc, LOADED)
    return customers, orders, sc, so


def test_silver_customers(layers):
    _, _, sc, _ = layers
    rows = {r.customer_id: r for r in sc.collect()}
    assert sorted(rows) == ["c1", "c2", "c4", "c7"]
    assert rows["c1"].email == "ann@example.com" and rows["c1"].full_name == " Ann  Lee"
    assert rows["c1"].first_name == "Ann" and rows["c1"].loaded_at == LOADED


def test_silver_orders_and_rejections(layers):
    _, orders, sc, so = layers
    rows = {r.order_id: r for r in so.collect()}
    assert sorted(rows) == ["o1", "o2", "o3"]
    assert rows["o1"].status == "DELIVERED" and rows["o3"].status == "COMPLETED"
    assert rows["o3"].order_date_only == dt.date(2024, 12, 20)
    reasons = {r.order_id: r.reason for r in silver.rejected_orders(orders, sc).collect()}
    assert reasons == {"o4": "unknown_customer", "o5": "unknown_customer", "o6": "not_positive",
                       "o7": "missing_field", "o8": "bad_amount"}


def test_customer_metrics(layers):
    _, _, sc, so = layers
    m = {r.customer_id: r for r in gold.customer_metrics(sc, so, AS_OF, LOADED).collect()}
    assert (m["c1"].total_orders, m["c1"].lifetime_value, m["c1"].avg_order_value) == (2, 40.0, 20.0)
    assert (m["c1"].customer_segment, m["c1"].customer_status) == ("Repeat Customer", "At Risk")
    assert (m["c2"].customer_segment, m["c2"].customer_status) == ("One-Time Customer", "Active")
    for c in ("c4", "c7"):
        assert (m[c].total_orders, m[c].lifetime_value, m[c].last_order_date) == (0, 0.0, None)
        assert m[c].customer_segment == m[c].customer_status == "Never Ordered"


def test_daily_sales(layers):
    _, _, _, so = layers
    d = {r.sales_date: r for r in gold.daily_sales(so, LOADED).collect()}
    first, second = d[dt.date(2024, 12, 1)], d[dt.date(2024, 12, 20)]
    assert (first.day_of_week, first.day_of_week_num, first.total_orders, first.unique_customers) == ("Sunday", 0, 2, 1)
    assert first.total_revenue == 40.0 and first.revenue_7day_ma == 40.0 and first.revenue_30day_ma == 40.0
    assert (second.day_of_week, second.day_of_week_num, second.total_revenue) == ("Friday", 5, 5.5)
    assert second.revenue_7day_ma == 22.75 and second.revenue_30day_ma == 22.75
    assert (second.pending_orders, second.delivered_orders, second.cancelled_orders) == (0, 0, 0)


def test_moving_average_frames(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i * 2) for i in range(31)]
    rows = [(f"o{i}", "c", "x", d, float(i + 1), "PENDING", T, T, LOADED) for i, d in enumerate(days)]
    so = spark.createDataFrame(rows, schemas.SILVER_ORDERS)
    got = {r.sales_date: r for r in gold.daily_sales(so, LOADED).collect()}
    last = got[days[-1]]
    assert last.revenue_7day_ma == pytest.approx(sum(range(25, 32)) / 7)
    assert last.revenue_30day_ma == pytest.approx(sum(range(2, 32)) / 30)
    assert got[days[7]].revenue_7day_ma == pytest.approx(sum(range(2, 9)) / 7)
    assert F is not None


def test_written_silver_tables_and_quarantine(spark, layers, scratch):
    customers, orders, sc, so = layers
    stored_c, stored_o = silver.write_silver_tables(
        customers, orders, f"{scratch}/c", f"{scratch}/o", f"{scratch}/q", LOADED)
    assert stored_c.count() == sc.count() and stored_o.count() == so.count()
    from strata.operators.sinks import read_table_version

    quarantined = read_table_version(spark, f"{scratch}/q")
    assert sorted(r.order_id for r in quarantined.collect()) == ["o4", "o5", "o6", "o7", "o8"]

"""Customer values on hand-made orders, amounts beyond the decimal type among them."""

import datetime as dt

from pyspark.sql import functions as F

from strata.functions.parsing import is_decimal_text, order_date_value, parse_iso_timestamp
from strata.plans import gold

DAY = dt.datetime(2024, 12, 1, 10)


def test_no_amount_is_left_out(spark):
    rows = [("a", 1e30, "DELIVERED"), ("a", 2.5, "CANCELLED"), ("b", 0.12345678901, "PENDING"), ("c", 0.1, "DELIVERED"), ("c", 0.2, "DELIVERED")]
    orders = spark.createDataFrame([(*r, DAY, DAY.date()) for r in rows],
                                   "customer_id string, amount double, status string, order_date timestamp_ntz, order_date_only date")
    found = {r.customer_id: r for r in gold.customer_order_rollup(orders).collect()}
    assert found["a"].lifetime_value == 1e30 + 2.5 and found["b"].lifetime_value == 0.12345678901
    assert found["c"].lifetime_value == 0.3 and found["c"].avg_order_value == 0.15
    assert (found["a"].total_orders, found["a"].delivered_orders, found["a"].cancelled_orders) == (2, 1, 1)


def test_a_trailing_line_break_makes_values_unreadable(spark):
    row = spark.createDataFrame([("12.5\n", "2024-12-01\n")], "amount string, day string").select(
        is_decimal_text("amount"), order_date_value("day"), parse_iso_timestamp(F.col("day"))).first()
    assert tuple(row) == (False, None, None)

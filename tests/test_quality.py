"""Quality reports on hand-made rows with blanks, NULLs and repeats."""

import datetime as dt

from strata import schemas
from strata.plans import quality

D1, D2 = dt.date(2024, 12, 1), dt.date(2024, 12, 2)
T = dt.datetime(2024, 12, 1, 9)


def test_missing_value_profile_counts_only_spaces_as_blank(spark):
    df = spark.createDataFrame([("a",), ("",), ("   ",), ("\t",), (" ",), (None,)], "v string")
    row = quality.missing_value_profile(df, "t").first()
    assert (row.row_count, row.null_rows, row.blank_rows) == (6, 1, 2)


def test_repeated_rows_treat_null_as_equal(spark):
    rows = [("1", None, "a", "b", T, None, D1), ("1", None, "a", "b", T, None, D1), ("2", "x", "a", "b", T, T, D1),
            ("3", "x", "a", "b", T, T, D2)]
    df = spark.createDataFrame(rows, schemas.LANDED_CUSTOMERS)
    got = [tuple(r) for r in quality.repeated_rows(df, "landed_customers").collect()]
    assert got == [("landed_customers", D1, 3, 1)]


def test_unknown_statuses_before_and_after_normalization(spark):
    df = spark.createDataFrame([(" delivered ",), ("completed",), ("",), ("PENDING",), (None,)], "status string")
    got = {r.status: (r.row_count, r.normalized, r.still_unknown) for r in quality.unknown_statuses(df).collect()}
    assert got == {" delivered ": (1, "DELIVERED", False), "completed": (1, "COMPLETED", True), "": (1, "", True)}


def test_late_edits_need_an_earlier_landing(spark):
    rows = [("1", T, D1), ("1", T, D2), ("2", T, D2), (None, T, D2)]
    df = spark.createDataFrame(rows, "order_id string, created_at timestamp_ntz, dt date")
    assert [tuple(r) for r in quality.late_edits(df).collect()] == [(D2, 1, 1)]

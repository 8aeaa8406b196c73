"""Column functions on hand-picked edge values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions import (
    first_token,
    full_name,
    has_email_shape,
    is_blank,
    is_decimal_text,
    normalize_email,
    normalize_status,
    order_date_value,
    parse_iso_timestamp,
    trim_spaces,
)


def one(spark, value, expr, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize(
    "text,ok",
    [("12.50", True), ("0", True), ("-5.00", True), ("5000.01", True), ("12,50", False), ("$19.99", False),
     ("1.2.3", False), ("N/A", False), ("", False), (" 1", False), ("1.", False), ("+1", False)],
)
def test_decimal_text(spark, text, ok):
    assert one(spark, text, is_decimal_text) is ok


@pytest.mark.parametrize(
    "text,day",
    [("2024-12-01 09:00:00", dt.date(2024, 12, 1)), ("2024-12-01", dt.date(2024, 12, 1)),
     ("2024-12-01T23:59:59", dt.date(2024, 12, 1)), ("2024-13-45", None), ("2024-02-30", None),
     ("12/01/2024", None), ("yesterday", None), ("", None), ("2024-12-01 24:00:00", None),
     (" 2024-12-01", None), ("2024-1-5", None), ("2024-12-01 09:00", None)],
)
def test_order_date(spark, text, day):
    assert one(spark, text, order_date_value) == day


@pytest.mark.parametrize(
    "text,ts",
    [("2024-11-15", dt.datetime(2024, 11, 15)),
     ("2024-11-15 10:00:00", dt.datetime(2024, 11, 15, 10)),
     ("2024-11-15T10:00:00.123456", dt.datetime(2024, 11, 15, 10, 0, 0, 123456)),
     ("2024-11-15 10:00:00+07:00", dt.datetime(2024, 11, 15, 10)),
     ("2024-11-31 08:00:00", None), ("n/a", None), ("31/12/2024 10:00", None), (" 2024-11-15", None),
     ("2024-11-15 10:00", None), ("", None)],
)
def test_iso_timestamp(spark, text, ts):
    assert one(spark, text, parse_iso_timestamp) == ts


@pytest.mark.parametrize(
    "text,token", [("2024-11-15 10:00:00", "2024-11-15"), ("  2024-11-15", "2024-11-15"),
                   ("2024-11-15T10:00:00", "2024-11-15T10:00:00"), ("", ""), ("\t2024-11-15\tx", "2024-11-15")],
)
def test_first_token(spark, text, token):
    assert one(spark, text, first_token) == token


@pytest.mark.parametrize(
    "email,ok", [("a@b.c", True), ("@.", True), ("a@@b.c", True), ("a.b@host", False), ("", False),
                 ("user.example.com", False), ("line\nbreak@x.y", True)],
)
def test_email_shape(spark, email, ok):
    assert one(spark, email, has_email_shape) is ok


def test_text_rules(spark):
    assert one(spark, "  USER@Example.COM ", normalize_email) == "user@example.com"
    assert one(spark, "\tA  ", trim_spaces) == "\tA "
    assert one(spark, " delivered ", normalize_status) == "DELIVERED"
    assert one(spark, "   ", is_blank) is True and one(spark, "\t", is_blank) is False
    row = spark.createDataFrame([(" Ann ", "Lee"), (None, "x")], "f string, l string").select(
        full_name("f", "l").alias("n")).collect()
    assert [r.n for r in row] == [" Ann  Lee", None]


def test_iso_timestamp_to_utc(spark):
    df = spark.createDataFrame([("2024-11-15 10:00:00+07:00",), ("2024-11-15T01:30:00-02:30",), ("2024-11-15",),
                                ("2024-11-15 10:00:00Z",)], "v string")
    got = [r.t for r in df.select(parse_iso_timestamp("v", utc=True).alias("t")).collect()]
    assert got == [dt.datetime(2024, 11, 15, 3), dt.datetime(2024, 11, 15, 4), dt.datetime(2024, 11, 15),
                   dt.datetime(2024, 11, 15, 10)]

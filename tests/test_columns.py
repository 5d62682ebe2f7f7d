"""Scalar expressions: numeric coercion, credits, calendar and number text."""

import datetime as dt

from pyspark.sql import functions as F

from nftlens.functions.columns import coerce_numeric, credits_half_even, full_address, short_address, utc_date


def test_coerce_numeric(spark):
    vals = ["12", " 7 ", "1e3", "abc", "", "0x10", "1d", "NaN", "inf", "-2.5", ".5", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(coerce_numeric("v")).collect()]
    assert got == [12.0, 7.0, 1000.0, None, None, None, None, None, None, -2.5, 0.5, None]


def test_credits_round_half_to_even(spark):
    df = spark.createDataFrame([(v,) for v in [499, 500, 1500, 2500, 2501, None]], "v long")
    assert [r[0] for r in df.select(credits_half_even("v")).collect()] == [0, 0, 2, 2, 3, 0]


def test_utc_date_ignores_session_zone(spark):
    t = dt.datetime(2024, 1, 31, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(t,)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
    try:
        assert df.select(utc_date("t")).first()[0] == dt.date(2024, 1, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_short_addresses_keep_every_text(spark):
    """Made-up addresses, and texts that only look like one or like its bytes."""
    address = "0x" + "0123456789abcdef" * 2 + "01234567"
    vals = [address, address.upper(), address + "\n", address[2:], "twenty characters   ", "", "é", "0x", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string").select("v", short_address("v").alias("s"))
    rows = df.select("v", "s", full_address("s").alias("back")).collect()
    assert [r.back for r in rows] == [r.v for r in rows] == vals
    assert len({r.s and bytes(r.s) for r in rows}) == len(vals)
    assert len(rows[0].s) == 20

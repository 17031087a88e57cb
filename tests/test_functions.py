"""Column functions on made-up edge values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelstat.functions import (
    period_label,
    profit_pct,
    register_functions,
    release_date_typed,
    release_year,
    utc_day,
    utc_year,
    word_count,
)


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_release_date_reads_first_ten_characters_only(spark):
    values = ["2001-05-12", "2001-05-12T00:00:00.000+02:00", None, "", "TBA", "2004", "5/3/2004", "2001-02-30", "2001-5-12"]
    got = one_col(spark, values, release_date_typed)
    assert got == [dt.date(2001, 5, 12), dt.date(2001, 5, 12), None, None, None, None, None, None, None]


def test_release_year_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "Pacific/Kiritimati", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            assert one_col(spark, ["2000-01-01T00:00:00.000+02:00"], release_year) == [2000]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_word_count_counts_spaces_plus_one(spark):
    values = ["one two three", 'say "hi",  twice', " lead", "trail ", "tab\there", "line\nbreak", "", None, "ünïcödé wörds"]
    assert one_col(spark, values, lambda c: word_count(c, 0)) == [3, 4, 2, 2, 1, 1, 0, 0, 2]
    assert one_col(spark, values, lambda c: word_count(c, 1)) == [3, 4, 2, 2, 1, 1, 1, 1, 2]


def test_period_label_bounds(spark):
    years = [1999, 2000, 2004, 2005, 2014, 2015, 2019, 2020, None]
    got = one_col(spark, years, period_label, "int")
    assert got == [None, "2000-2004", "2000-2004", "2005-2009", "2010-2014", "2015-2019", "2015-2019", None, None]


def test_period_label_is_callable_from_sql(spark):
    register_functions(spark)
    got = spark.sql("SELECT period_label(2003), period_label(2019), period_label(1990)").first()
    assert tuple(got) == ("2000-2004", "2015-2019", None)


def test_profit_pct(spark):
    df = spark.createDataFrame([(300, 100), (0, 100), (50, 200), (5, 0), (None, 1), (3000000000, 1000000)], "r long, c long")
    got = [r[0] for r in df.select(profit_pct("r", "c")).collect()]
    assert got == [200.0, -100.0, -75.0, None, None, 299900.0]


@pytest.mark.parametrize("tz", ["UTC", "Asia/Tokyo", "America/New_York"])
def test_utc_day_and_year_are_utc(spark, tz):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        secs = [0, 86399, 86400, 946684799, 946684800, -1, None]
        assert one_col(spark, secs, utc_day, "long") == [
            dt.date(1970, 1, 1),
            dt.date(1970, 1, 1),
            dt.date(1970, 1, 2),
            dt.date(1999, 12, 31),
            dt.date(2000, 1, 1),
            dt.date(1969, 12, 31),
            None,
        ]
        assert one_col(spark, [946684799, 946684800], utc_year, "long") == [1999, 2000]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)

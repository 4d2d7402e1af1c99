import datetime as dt

import pytest
from pyspark.sql import functions as F

from forecastflow.functions.timestamps import datetime_text_valid, parse_utc, shift_years, utc_wall_time

CASES = [
    ("2014-01-01 00:30:00 +02:00", dt.datetime(2013, 12, 31, 22, 30)),
    ("2014-03-01 10:00:00", dt.datetime(2014, 3, 1, 10, 0)),
    ("2014-10-26 01:30:00Z", dt.datetime(2014, 10, 26, 1, 30)),
    ("2013-04-05T07:12:00+02:00", dt.datetime(2013, 4, 5, 5, 12)),
    ("2013-04-05T05:12:00Z", dt.datetime(2013, 4, 5, 5, 12)),
    ("2016-02-29 23:59:59 -05:30", dt.datetime(2016, 3, 1, 5, 29, 59)),
    ("2014-03-30T02:30:00", dt.datetime(2014, 3, 30, 2, 30)),
    ("2014-01-01 00:30:00.25 +02:00", dt.datetime(2013, 12, 31, 22, 30, 0, 250000)),
]
MALFORMED = ["junk", "2014-02-30 10:00:00", "2014-01-01 25:00:00", "", "31.02.2013", "N/A",
             "2013-13-01", "2014-01-01 10:61:00", "2014-01-01 10:00:00 +02:60"]


@pytest.mark.parametrize("zone", ["UTC", "Europe/Oslo", "America/New_York"])
def test_utc_wall_time_ignores_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _ in CASES] + [(None,)], "t string")
        got = {r.t: r.u for r in df.select("t", utc_wall_time(F.col("t")).alias("u")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got[None] is None
    for text, expected in CASES:
        assert got[text] == expected, text


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_malformed_text_is_invalid_and_fails_strict_parse(spark, ansi):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(t,) for t in MALFORMED], "t string")
        rows = df.select(datetime_text_valid(F.col("t")).alias("v"), parse_utc(F.col("t")).alias("u")).collect()
        assert all(r.v is False and r.u is None for r in rows)
        for text in MALFORMED:
            one = spark.createDataFrame([(text,)], "t string")
            with pytest.raises(Exception, match="malformed"):
                one.select(utc_wall_time(F.col("t"))).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_valid_flag_is_null_for_null(spark):
    df = spark.createDataFrame([(None,), ("2014-01-01 00:00:00",)], "t string")
    assert [r.v for r in df.select(datetime_text_valid(F.col("t")).alias("v")).collect()] == [None, True]


def test_shift_years_maps_leap_day(spark):
    df = spark.createDataFrame([(dt.date(2016, 2, 29),), (dt.date(2015, 1, 1),)], "d date")
    got = [r.s for r in df.select(shift_years(F.col("d"), -1).alias("s")).collect()]
    assert got == [dt.date(2015, 2, 28), dt.date(2014, 1, 1)]

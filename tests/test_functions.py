"""Exact rules of the column functions: rounding, times, codes, callsigns, calendar parts."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from flightmart.functions import (
    clean_callsign, date_key, epoch_seconds_to_ntz, estimate_co2, is_weekend, iso_week, iso_weekday,
    knots_to_kmh, metres_to_km, month_name, normalize_iata, normalize_icao24, round_half_away, wall_clock,
    weekday_name,
)


def one(spark, col, value, schema):
    return spark.createDataFrame([(value,)], f"x {schema}").select(col.alias("y")).first()["y"]


def test_two_decimal_rounding_matches_float_half_even(spark):
    rows = spark.createDataFrame([(v,) for v in (125.0, 545.0, 1015.0, 9999.0, 5.0, 15.0)], "v double")
    got = [r[0] for r in rows.select(metres_to_km("v")).collect()]
    assert got == [0.12, 0.55, 1.01, 10.0, 0.0, 0.02]
    assert one(spark, knots_to_kmh(F.col("x")), 10.0, "double") == 18.52
    assert one(spark, knots_to_kmh(F.col("x")), None, "double") is None


def test_all_visibilities_round_like_numpy(spark):
    import numpy as np
    values = np.arange(0, 10000, dtype=float)
    want = np.round(values / 1000.0, 2)
    got = [r[0] for r in spark.createDataFrame([(float(v),) for v in values], "v double")
           .select(metres_to_km("v")).orderBy("v").collect()]
    assert np.array_equal(np.array(got), want)


def test_delays_round_half_away_from_zero(spark):
    rows = spark.createDataFrame([(12.5,), (-12.5,), (12.4,), (None,)], "v double")
    assert [r[0] for r in rows.select(round_half_away("v")).collect()] == [13, -13, 12, None]


def test_iso_text_keeps_wall_clock_and_drops_offset(spark):
    for text in ("2026-04-28T15:20:00+01:00", "2026-04-28T15:20:00+00:00", "2026-04-28T15:20:00Z"):
        assert one(spark, wall_clock(F.col("x")), text, "string") == dt.datetime(2026, 4, 28, 15, 20)
    assert one(spark, wall_clock(F.col("x")), "not a time", "string") is None


def test_epoch_seconds_are_utc_wall_clock(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert one(spark, epoch_seconds_to_ntz(F.col("x")), "1767473872", "string") == dt.datetime(2026, 1, 3, 20, 57, 52)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert one(spark, epoch_seconds_to_ntz(F.col("x")), "abc", "string") is None


def test_codes_case_fold_without_trimming(spark):
    assert one(spark, normalize_iata(F.col("x")), "gva ", "string") == "GVA "
    assert one(spark, normalize_iata(F.col("x")), "", "string") == ""
    assert one(spark, normalize_iata(F.col("x"), empty_as_null=True), "", "string") is None
    assert one(spark, normalize_icao24(F.col("x")), "4B1A2C", "string") == "4b1a2c"
    assert one(spark, normalize_iata(F.col("x")), "zürich", "string") == "ZÜRICH"


def test_callsign_strip_rules(spark):
    cases = [("XY123   ", "XY123"), ("OK3172  ", "OK3172"), ("        ", ""), ("", None), (None, None),
             (" AB1\t", "AB1")]
    rows = spark.createDataFrame(cases, "raw string, want string")
    for raw, got, want in rows.select("raw", clean_callsign("raw"), "want").collect():
        assert got == want, raw


def test_calendar_parts(spark):
    t = spark.createDataFrame([(dt.datetime(2025, 12, 29, 14, 35),), (dt.datetime(2027, 1, 3, 8, 0),)],
                              "t timestamp_ntz")
    rows = t.select(date_key("t"), iso_week("t"), iso_weekday("t"), weekday_name("t"), month_name("t"),
                    is_weekend("t")).collect()
    assert tuple(rows[0]) == (20251229, 1, 1, "Monday", "December", False)
    assert tuple(rows[1]) == (20270103, 53, 7, "Sunday", "January", True)


def test_co2_estimate_is_sixty_kg(spark):
    assert spark.range(1).select(estimate_co2()).first()[0] == Decimal("60.00")
    assert spark.range(1).select(estimate_co2(1000)).first()[0] == Decimal("150.00")


def test_time_parts_do_not_depend_on_the_session_time_zone(spark):
    from flightmart.functions import epoch_micros, hour_start, instant_to_ntz, utc_instant, week_start
    rows = spark.createDataFrame([(dt.datetime(2024, 3, 10, 10, 30, 15),), (dt.datetime(1969, 12, 31, 23, 59, 59),),
                                  (dt.datetime(2024, 3, 31, 2, 30),), (None,)], "t timestamp_ntz")
    cols = [epoch_micros("t").alias("us"), hour_start("t").alias("hour"), week_start("t").alias("week"),
            instant_to_ntz(utc_instant("t")).alias("back")]
    want = [(1710066615000000, dt.datetime(2024, 3, 10, 10), dt.date(2024, 3, 4), dt.datetime(2024, 3, 10, 10, 30, 15)),
            (-1000000, dt.datetime(1969, 12, 31, 23), dt.date(1969, 12, 29), dt.datetime(1969, 12, 31, 23, 59, 59)),
            (1711852200000000, dt.datetime(2024, 3, 31, 2), dt.date(2024, 3, 25), dt.datetime(2024, 3, 31, 2, 30)),
            (None, None, None, None)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        # A half-hour offset zone and a zone whose clocks skip 02:00-03:00 on 2024-03-31.
        for tz in ("UTC", "Asia/Kolkata", "Europe/Zurich"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            assert [tuple(r) for r in rows.select(*cols).collect()] == want, tz
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)

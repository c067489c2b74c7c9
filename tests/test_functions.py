"""Column functions: time parsing and parts, packed variables, CSV lines, names and WKT."""

import datetime as dt

from pyspark.sql import functions as F

from flashframe.functions import csvlines
from flashframe.functions.geometry import point_wkt
from flashframe.functions.names import granule_of_series_file, key_file_name, key_folder, series_of_file
from flashframe.functions.packed import offset_to_time, unpack, unsigned_raw
from flashframe.functions.timecols import (
    granule_start,
    hour_prefix,
    parse_utc_time,
    utc_date,
    utc_hour,
    utc_hour_start,
    utc_literal,
)

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def micros(d: dt.datetime) -> int:
    return (d.replace(tzinfo=dt.timezone.utc) - EPOCH) // dt.timedelta(microseconds=1)


def test_parse_utc_time_ignores_session_zone(spark):
    rows = [
        ("2024-06-09 21:00:00.123456",),
        ("2024-06-09 21:00:00.12",),
        ("2024-06-09 21:00:01",),
        ("2024-02-30 00:00:00",),
        ("2024-06-09 24:00:00",),
        ("2024-06-09T21:00:00",),
        ("2024-06-09 21:00:00.1234567",),
        ("",),
    ]
    df = spark.createDataFrame(rows, "t string").select(F.unix_micros(parse_utc_time("t")).alias("us"))
    got = [r.us for r in df.collect()]
    base = micros(dt.datetime(2024, 6, 9, 21))
    assert got == [base + 123456, base + 120000, base + 1_000_000, None, None, None, None, None]


def test_time_parts_are_utc(spark):
    ts = utc_literal(dt.datetime(2024, 6, 9, 23, 30, tzinfo=dt.timezone.utc))
    r = spark.range(1).select(
        utc_hour(ts).alias("h"), utc_date(ts).alias("d"), F.unix_micros(utc_hour_start(ts)).alias("hs")
    ).first()
    assert r.h == 23 and r.d == dt.date(2024, 6, 9)
    assert r.hs == micros(dt.datetime(2024, 6, 9, 23))


def test_hour_prefix_leap_year_and_padding(spark):
    times = [dt.datetime(2024, 12, 31, 3), dt.datetime(2025, 1, 1, 13), dt.datetime(2024, 2, 1, 0)]
    df = spark.range(1).select(*[hour_prefix(utc_literal(t), "P").alias(f"p{i}") for i, t in enumerate(times)])
    r = df.first()
    assert (r.p0, r.p1, r.p2) == ("P/2024/366/03/", "P/2025/001/13/", "P/2024/032/00/")


def test_granule_start_from_name(spark):
    name = "OR_LMX-L2-FLSH_P000_s20241612159574_e20241612200000_c20241612200100.lon.csv"
    r = spark.range(1).select(F.unix_micros(granule_start(F.lit(name))).alias("us")).first()
    assert r.us == micros(dt.datetime(2024, 6, 9, 21, 59, 57, 400000))


def test_unpack_fill_unsigned_and_scale(spark):
    df = spark.createDataFrame([(-1,), (-2,), (5,), (32767,)], "raw short").select(
        unsigned_raw(F.col("raw"), F.lit(-1).cast("short"), F.lit(True)).alias("u"),
        unpack(F.col("raw"), F.lit(-1).cast("short"), F.lit(True), F.lit(2.0), F.lit(1.0)).alias("v"),
        unsigned_raw(F.col("raw"), F.lit(-1).cast("short"), F.lit(False)).alias("s"),
    )
    rows = df.collect()
    assert [r.u for r in rows] == [None, 65534, 5, 32767]
    assert [r.v for r in rows] == [None, 65534 * 2.0 + 1.0, 11.0, 32767 * 2.0 + 1.0]
    assert [r.s for r in rows] == [None, -2, 5, 32767]


def test_offset_to_time_units_and_negative_offsets(spark):
    rows = [
        (-0.5, "seconds since 2024-06-09 21:00:00.000"),
        (1.5, "  Milliseconds since 2024-06-09 21:00:00  "),
        (0.0000005, "seconds since 2024-06-09 21:00:00"),
        (-0.0000005, "seconds since 2024-06-09 21:00:00"),
        (1.0, "fortnights since 2024-06-09 21:00:00"),
        (1.0, "seconds from 2024-06-09 21:00:00"),
        (2.0, "hours since 2024-06-09 21:00:00.5"),
    ]
    df = spark.createDataFrame(rows, "o double, u string").select(F.unix_micros(offset_to_time(F.col("o"), F.col("u"))).alias("us"))
    base = micros(dt.datetime(2024, 6, 9, 21))
    got = [r.us for r in df.collect()]
    assert got == [base - 500000, base + 1500, base + 1, base - 1, None, None, base + 500000 + 2 * 3_600_000_000]


def test_content_lines_rules(spark):
    rows = [("h\r\na,b\r\n\r\nc",), ("h\n",), ("",), ("h\na\r",), ("h\r\n",)]
    got = [r.l for r in spark.createDataFrame(rows, "c string").select(csvlines.content_lines("c").alias("l")).collect()]
    assert got == [["h", "a,b", "", "c"], ["h"], [], ["h", "a\r"], ["h"]]


def test_valid_data_lines(spark):
    lines = {
        "2024-06-09 21:00:00.123456,1.5e-15": True,
        "2024-06-09 21:00:00,-98.5": True,
        ",1.0": True,
        "2024-06-09 21:00:00,": True,
        ",": True,
        "2024-06-09 21:00:00,1,2": False,
        "2024-06-09 21:00:00,NaN": False,
        "2024-06-09 21:00:00,abc": False,
        "2024-13-09 21:00:00,1": False,
        "2024-06-09 21:00,1": False,
        "2024-06-09 21:00:00.1234567,1": False,
        "2024-06-09 21:00:00 ,1": False,
        "ts_date,energy": False,
    }
    df = spark.createDataFrame([(k,) for k in lines], "l string").select("l", csvlines.is_valid_data_line("l").alias("ok"))
    assert {r.l: r.ok for r in df.collect()} == lines


def test_names(spark):
    key = "LMX-L2-FLSH/2024/161/21/OR_x_s2024161210000_e1_c2.nc"
    r = spark.range(1).select(
        key_folder(F.lit(key)).alias("folder"),
        key_file_name(F.lit(key)).alias("file"),
        series_of_file(F.lit("g.lat.csv")).alias("s1"),
        series_of_file(F.lit("g.LAT.csv")).alias("s2"),
        granule_of_series_file(F.lit("g.ene.csv")).alias("g"),
    ).first()
    assert r.folder == "LMX-L2-FLSH/2024/161/21/"
    assert r.file == "OR_x_s2024161210000_e1_c2.nc"
    assert (r.s1, r.s2, r.g) == ("lat", None, "g")


def test_point_wkt_shortest_plain_decimal(spark):
    rows = [(1.0, -2.0), (-98.27442169189453, 32.714969635009766), (0.00001, -0.0)]
    got = [r.w for r in spark.createDataFrame(rows, "x double, y double").select(point_wkt("x", "y").alias("w")).collect()]
    assert got == ["POINT (1.0 -2.0)", "POINT (-98.27442169189453 32.714969635009766)", "POINT (0.00001 -0.0)"]


def test_prefix_of_a_given_hour_and_of_the_previous_hour(spark):
    from flashframe.functions.timecols import previous_utc_hour
    from flashframe.plans import cleaning

    one = cleaning.hourly_prefixes(spark, "", hour=dt.datetime(2024, 12, 31, 3, 42, tzinfo=dt.timezone.utc)).first()
    assert one.prefix == "LMX-L2-FLSH/2024/366/03/"
    prev = previous_utc_hour()
    got = cleaning.previous_hour_prefix(spark).first().prefix
    assert got == f"LMX-L2-FLSH/{prev.year:04d}/{prev.timetuple().tm_yday:03d}/{prev.hour:02d}/"

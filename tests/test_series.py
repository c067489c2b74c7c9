"""Series operators on hand-built frames: dedup order, time joins, flash keys, hour filter."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flashframe.operators import series as S

T0 = dt.datetime(2024, 6, 9, 21, 0, 0, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2024, 6, 9, 21, 0, 1, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2024, 6, 9, 22, 0, 1, tzinfo=dt.timezone.utc)
SCHEMA_LON = "ts_date timestamp, lon double, source_file string, flash_idx long"
SCHEMA_LAT = "ts_date timestamp, lat double, source_file string, flash_idx long"


@pytest.fixture
def shared_time(spark):
    lon = spark.createDataFrame(
        [(T0, -90.0, "g2.lon.csv", 0), (T0, -91.0, "g1.lon.csv", 5), (T1, -92.0, "g1.lon.csv", 6), (None, -93.0, "g1.lon.csv", 7)],
        SCHEMA_LON,
    )
    lat = spark.createDataFrame(
        [(T0, 30.0, "g2.lat.csv", 0), (T0, 31.0, "g1.lat.csv", 5), (T2, 33.0, "g1.lat.csv", 8), (None, 34.0, "g1.lat.csv", 7)],
        SCHEMA_LAT,
    )
    return lon, lat


def test_time_join_pairs_every_row(shared_time):
    lon, lat = shared_time
    rows = S.join_on_time(lon, lat).collect()
    assert len(rows) == 4  # two flashes share T0; the null time joins nothing


def test_left_join_keeps_unmatched_longitudes(shared_time):
    lon, lat = shared_time
    rows = S.join_on_time(lon, lat, "left").collect()
    assert len(rows) == 6
    assert sorted((r.lon, r.lat) for r in rows if r.lat is None) == [(-93.0, None), (-92.0, None)]


def test_dedup_keeps_first_flash_and_null_is_one_time(shared_time):
    lon, _ = shared_time
    rows = S.dedup_first(lon).collect()
    assert len(rows) == 3
    firsts = sorted((r.source_file, r.flash_idx) for r in rows)
    assert firsts == [("g1.lon.csv", 5), ("g1.lon.csv", 6), ("g1.lon.csv", 7)]


def test_clean_points_take_lon_and_lat_from_the_same_flash(shared_time):
    lon, lat = shared_time
    pts = S.clean_points(lon, lat).collect()
    by_lon = {r.lon: r.lat for r in pts}
    assert by_lon[-91.0] == 31.0  # g1 flash 5 on both sides
    assert by_lon[-92.0] is None and by_lon[-93.0] is None
    usable = S.model_points(lon, lat).collect()
    assert [(r.lon, r.lat) for r in usable] == [(-91.0, 31.0)]


def test_flash_key_join_never_invents_pairs(shared_time):
    lon, lat = shared_time
    both = S.combine_by_flash({"lon": lon, "lat": lat}).where(F.col("has_lon") & F.col("has_lat")).collect()
    assert sorted((r.granule, r.flash_idx, r.lon, r.lat) for r in both) == [
        ("g1", 5, -91.0, 31.0),
        ("g1", 7, -93.0, 34.0),
        ("g2", 0, -90.0, 30.0),
    ]


def test_repeated_loads_collapse_by_flash(spark):
    lon = spark.createDataFrame([(T0, -90.0, "g.lon.csv", 0)] * 3, SCHEMA_LON)
    rows = S.combine_by_flash({"lon": lon}).collect()
    assert len(rows) == 1 and rows[0].lon == -90.0


def test_filter_hour_uses_flash_time(shared_time):
    lon, _ = shared_time
    assert S.filter_hour(lon, 21).count() == 3
    assert S.filter_hour(lon, 22).count() == 0
    with pytest.raises(ValueError):
        S.filter_hour(lon, 24)

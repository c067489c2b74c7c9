"""Staged CSV files: arrivals, line parsing, checks and alignment on hand-built content."""

import datetime as dt

import pytest
from flashframe.sources import staged as ST

from helpers import data_dir, diff, duck_rows

T = dt.datetime(2024, 6, 9, 22, tzinfo=dt.timezone.utc)


def staged(spark):
    rows = [
        ("g.ene.csv", T, "ts_date,energy\r\n2024-06-09 21:00:00.5,1e-15\r\n2024-06-09 21:00:01,\r\n\r\n"),
        ("g.lat.csv", T, "ts_date,lat\n2024-06-09 21:00:00.5,10.0\n2024-06-09 21:00:01,11.0\n"),
        ("g.lon.csv", T, "ts_date,lon\n2024-06-09 21:00:00.5,-90.0\nbad line\n2024-06-09 21:00:01,-91"),
        ("g.lon.csv", T - dt.timedelta(hours=1), "ts_date,lon\n2024-06-09 21:00:00.5,-80.0\n"),
        ("h.ene.csv", T, "ts_date,energy\r\n"),
        ("notes.txt", T, "hello"),
    ]
    return spark.createDataFrame(rows, "file_name string, staged_at timestamp, content string")


def test_series_rows_latest_arrival_and_bad_lines(spark):
    lon = ST.series_rows(staged(spark), "lon").collect()
    assert sorted(r.value for r in lon) == [-91.0, -90.0]
    first = ST.series_rows(staged(spark), "lon", arrivals="first").collect()
    assert [r.value for r in first] == [-80.0]
    ene = ST.series_rows(staged(spark), "ene").collect()
    assert sorted((r.value is None, r.value) for r in ene)[0] == (False, 1e-15)
    assert len(ene) == 2


def test_file_checks(spark):
    got = {r.file_name: r for r in ST.file_checks(staged(spark)).collect()}
    lon = got["g.lon.csv"]
    assert (lon.arrivals, lon.data_rows, lon.bad_rows, lon.truncated, lon.quarantined) == (2, 2, 1, True, True)
    ene = got["g.ene.csv"]
    assert (ene.header_ok, ene.data_rows, ene.blank_rows, ene.crlf, ene.quarantined) == (True, 2, 1, True, False)
    assert got["h.ene.csv"].data_rows == 0 and got["notes.txt"].series is None and got["notes.txt"].quarantined


def test_alignment(spark):
    got = {r.granule: r for r in ST.alignment(staged(spark)).collect()}
    assert (got["g"].ene_rows, got["g"].lat_rows, got["g"].lon_rows, got["g"].aligned) == (2, 2, 2, True)
    assert got["h"].aligned is False and got["h"].lat_rows is None


def test_route(spark):
    got = {r.file_name: r.route for r in ST.route(staged(spark)).collect()}
    assert got == {"g.ene.csv": "stream", "g.lat.csv": "batch", "g.lon.csv": "batch", "h.ene.csv": "stream", "notes.txt": "ignored"}

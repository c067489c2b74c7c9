"""Sinks and the energy stream: round trips, partition replacement, appends, exactly-once."""

import datetime as dt
import os

import pytest

from pyspark.sql import functions as F
from flashframe.sinks import files as SK
from flashframe.streaming import report as REP

T = dt.datetime(2024, 6, 9, 20, 59, 59, 999999, tzinfo=dt.timezone.utc)


def test_append_table_creates_then_appends(spark, scratch_dir):
    path = os.path.join(scratch_dir, "cluster_analysis")
    df = spark.createDataFrame([(1.0, 2.0, 0)], "lon double, lat double, cluster int")
    assert SK.append_table(df, path) == "create"
    assert SK.append_table(df, path) == "append"
    assert spark.read.parquet(path).count() == 2


def _land(folder, name, content, ts):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as fh:
        fh.write(content)
    os.utime(path, (ts, ts))


def test_quarantine_moves_failing_files_aside(spark, scratch_dir):
    from flashframe.plans.staging import quarantine_landing

    landing = os.path.join(scratch_dir, "q_landing")
    aside = os.path.join(scratch_dir, "q_aside")
    _land(landing, "good.lat.csv", "ts_date,lat\n2024-06-09 21:00:00,1.0\n", 1_700_000_000)
    # made up for the test: a cut-off file and a file with a malformed line
    _land(landing, "cut.lat.csv", "ts_date,lat\n2024-06-09 21:00:00,1.", 1_700_000_000)
    _land(landing, "bad.lon.csv", "ts_date,lon\nnot a line\n", 1_700_000_000)
    report = {r.file_name: r.quarantined for r in quarantine_landing(spark, landing, aside).collect()}
    assert report == {"good.lat.csv": False, "cut.lat.csv": True, "bad.lon.csv": True}
    assert sorted(os.listdir(landing)) == ["good.lat.csv"]
    assert sorted(os.listdir(aside)) == ["bad.lon.csv", "cut.lat.csv"]


def _hours_by_health(spark, listing, payloads):
    from flashframe.sources import granules as G

    counts = G.hour_counts(listing, payloads).where("fetched > 0").collect()
    good = max((r for r in counts if r.bad == 0), key=lambda r: r.flashes)
    bad = next(r for r in counts if r.bad == 1)
    return good.prefix, bad.prefix


def _hour_of(prefix):
    import datetime as dt

    _, year, doy, hour, _ = prefix.split("/")
    return dt.datetime(int(year), 1, 1, int(hour), tzinfo=dt.timezone.utc) + dt.timedelta(days=int(doy) - 1)


def test_hourly_ingest_rerun_changes_nothing(spark, scratch_dir):
    from helpers import data_dir

    from flashframe.plans import pipelines
    from flashframe.sources.tables import read_table

    d = data_dir("sf0.001")
    listing, payloads = read_table(spark, d, "granule_objects"), read_table(spark, d, "granule_payloads")
    good, bad = _hours_by_health(spark, listing, payloads)
    ws = os.path.join(scratch_dir, "ingest")
    first = sorted(pipelines.etl_hour(spark, listing, payloads, ws, _hour_of(good)).collect())
    energy_1 = spark.read.parquet(f"{ws}/energy").count()
    staged_1 = sorted(os.listdir(f"{ws}/staging"))
    second = sorted(pipelines.etl_hour(spark, listing, payloads, ws, _hour_of(good)).collect())
    assert first == second and len(first) > 0
    assert spark.read.parquet(f"{ws}/energy").count() == energy_1 > 0
    assert sorted(os.listdir(f"{ws}/staging")) == staged_1
    assert all(n.endswith((".ene.csv", ".lat.csv", ".lon.csv")) for n in staged_1)

    fresh = os.path.join(scratch_dir, "ingest_bad")
    with pytest.raises(pipelines.BadGranuleError):
        pipelines.etl_hour(spark, listing, payloads, fresh, _hour_of(bad))
    assert not os.path.exists(fresh)


def test_minute_report_survives_restarts_and_late_files(spark, scratch_dir):
    """Files with made-up energies land late, twice and with damaged lines, and batches are repeated after a stop."""
    root = f"{scratch_dir}/report"
    landing, state = f"{root}/landing", f"{root}/state"
    os.makedirs(landing)
    assert REP.minute_report(spark, state).count() == 0

    def minutes():
        return {r.minute_start.astimezone(dt.timezone.utc).strftime("%H:%M"): tuple(r[1:]) for r in REP.minute_report(spark, state).collect()}

    _land(landing, "a.ene.csv", "ts_date,energy\r\n2024-06-08 03:00:01.5,1e-14\r\n2024-06-08 03:01:00,\r\n,3e-14\r\n", 1000)
    REP.catch_up(spark, landing, state, "minute_energy")
    assert minutes() == {"03:00": (1, 1e-14, 1e-14), "03:01": (1, None, None)}
    _land(landing, "a.ene.csv", "ts_date,energy\n2024-06-08 03:00:01.5,1e-14\n", 2000)
    _land(landing, "b.ene.csv", "ts_date,energy\n2024-06-08 03:00:59.999999,4e-14\n2024-06-08 03:0", 2001)
    REP.load_energy_table(spark, landing, state, "minute_energy", available_now=True).awaitTermination()  # stops before the report
    _land(landing, "c.ene.csv", "ts_date,energy\n2024-06-01 00:00:00,2e-14\n", 500)
    REP.catch_up(spark, landing, state, "minute_energy")
    expected = {"03:00": (2, 5e-14, 4e-14), "03:01": (1, None, None), "00:00": (1, 2e-14, 2e-14)}
    assert minutes() == expected and spark.table("minute_energy").count() == 5
    for name in ("energy_checkpoint", "minutes_checkpoint"):
        commits = f"{state}/{name}/commits"
        last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
        for file in (last, f".{last}.crc"):  # as if the run had stopped before it noted the batch
            os.replace(f"{commits}/{file}", f"{root}/{name}{file}")
    REP.catch_up(spark, landing, state, "minute_energy")
    assert minutes() == expected and spark.table("minute_energy").count() == 5


def test_a_new_series_output_replaces_the_earlier_one(spark, scratch_dir):
    folder = f"{scratch_dir}/replaced"
    for names in (["a.csv", "b.csv"], ["b.csv"]):
        rows = spark.createDataFrame([(n, 1, None, float(len(names))) for n in names], "file_name string, order int, ts_date timestamp, value double")
        SK.write_csv_files(rows, rows.select("file_name", F.lit("ts_date,lat").alias("header")), folder, replace=True)
    assert [tuple(r) for r in SK.read_csv_files(spark, folder).collect()] == [("b.csv", "ts_date,lat\n,1.0\n")]

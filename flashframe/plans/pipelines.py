"""Pipelines: hourly ingest, backfill over a date range, and the clustering job.

Ingest keeps its state in one workspace folder:

- ``staging/<granule>.<series>.csv`` headed series CSV files (the energy stream watches this
  folder); a file is only ever rewritten with the same content;
- ``staged_granules/`` ledger of granules already staged, so a rerun stages nothing twice;
- ``geo/`` the geospatial table, partitioned by the granule's hour (``hour_key``), whose
  partitions are replaced whole by the hours a run loads;
- ``energy/`` and ``energy_checkpoint/`` the energy table and its stream checkpoint; each run
  drains every newly staged file in one micro-batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flashframe.functions.names import granule_of_nc, is_netcdf
from flashframe.functions.timecols import DEFAULT_PRODUCT, granule_start, previous_utc_hour, utc_hour_start, utc_literal
from flashframe.plans import loads as L
from flashframe.sinks import files as SK
from flashframe.sources import granules as G
from flashframe.sources.tables import read_table
from flashframe.streaming import energy as EN

STAGED_GLOB = "*.ene.csv"


class BadGranuleError(RuntimeError):
    """A granule of the hour is unreadable or has arrays of unequal length."""


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _granules(listing: DataFrame, payloads: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """Payload rows of the ``.nc`` objects listed under the prefixes, with their granule hour."""
    objs = G.manifest(listing, prefixes).where(is_netcdf("file_name")).select(F.col("file_name").alias("source_file"))
    return payloads.join(objs.distinct(), "source_file", "left_semi").withColumn(
        "granule_hour", utc_hour_start(granule_start("source_file"))
    )


def _load(spark: SparkSession, granules: DataFrame, workspace: str) -> None:
    """Stages new granules, replaces their hours' geo partitions, drains the energy stream."""
    ledger_path = f"{workspace}/staged_granules"
    staged_before = (
        spark.read.parquet(ledger_path) if _exists(spark, ledger_path) else spark.createDataFrame([], "granule string")
    )
    flashes = G.flatten(granules)
    fresh = granules.select(granule_of_nc("source_file").alias("granule")).join(staged_before, "granule", "left_anti")
    fresh_names = fresh.select(
        F.explode(F.array(*[F.concat("granule", F.lit(f".{s}.csv")) for s in ("ene", "lat", "lon")])).alias("file_name")
    )
    rows = G.series_files(flashes).select("file_name", F.col("flash_idx").alias("order"), "ts_date", "value")
    rows = rows.join(fresh_names, "file_name", "left_semi")
    # Staged files have fixed names: a rerun after a failure rewrites the same paths, which the
    # stream has already seen, so no granule is streamed twice.
    SK.write_csv_files(rows, L.headers_for(fresh_names), f"{workspace}/staging")
    fresh.write.mode("append").parquet(ledger_path)

    lon = flashes.select("source_file", "ts_date", "lon")
    lat = flashes.select("source_file", "ts_date", "lat")
    geo = L.geo_by_granule_hour(lon, lat)
    L.write_geo_partitions(geo, f"{workspace}/geo")

    stream = EN.parse_energy(
        spark.readStream.option("maxFileAge", EN.REMEMBER_FILES)
        .option("pathGlobFilter", STAGED_GLOB)
        .text(f"{workspace}/staging", wholetext=True)
        .select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("content"))
    )
    query = EN.to_table(
        stream, f"{workspace}/energy", f"{workspace}/energy_checkpoint", landing=f"{workspace}/staging", available_now=True
    )
    query.awaitTermination()  # an available-now query ends by itself


def etl_hour(
    spark: SparkSession,
    listing: DataFrame,
    payloads: DataFrame,
    workspace: str,
    hour: dt.datetime | None = None,
    product: str = DEFAULT_PRODUCT,
) -> DataFrame:
    """Ingests one hour (default: the previous UTC hour) and returns its geospatial partition.

    Raises :class:`BadGranuleError`, writing nothing, if a granule of the hour is unreadable or
    inconsistent. Rerunning an hour rewrites its partition with the same rows and stages and
    streams nothing again.
    """
    hour = hour or previous_utc_hour()
    prefix = G.prefixes_for_hours([hour], product)
    granules = _granules(listing, payloads, prefix).persist()
    bad = granules.where(~G.arrays_ok()).select("source_file").limit(5).collect()
    if bad:
        granules.unpersist()
        raise BadGranuleError(f"{prefix[0]}: unreadable or inconsistent granules {[r[0] for r in bad]}")
    _load(spark, granules, workspace)
    granules.unpersist()
    key = L.granule_hour_key(utc_literal(hour))
    geo = spark.read.parquet(f"{workspace}/geo") if _exists(spark, f"{workspace}/geo") else None
    if geo is None:
        return spark.createDataFrame([], "timestamp timestamp, lon double, lat double, granule_hour timestamp")
    return geo.where(F.col("hour_key") == key).select("timestamp", "lon", "lat", "granule_hour")


def backfill(
    spark: SparkSession,
    listing: DataFrame,
    payloads: DataFrame,
    workspace: str,
    start: dt.date,
    end: dt.date,
    hours: Sequence[int],
    product: str = DEFAULT_PRODUCT,
) -> DataFrame:
    """Ingests every (date, hour) of the grid in one scan; returns a status row per hour.

    ``status`` is ``failed`` when a fetched granule of the hour is unreadable or inconsistent
    (nothing of that hour is written), ``empty`` when the hour lists no ``.nc`` object, else
    ``ok``. Failed hours do not stop the others.
    """
    grid = G.hour_grid(spark, start, end, hours, product)
    counts = G.hour_counts(listing, payloads)
    zero = F.lit(0).cast("long")
    status = grid.join(counts, "prefix", "left").select(
        "hour_start",
        "prefix",
        F.coalesce("objects", zero).alias("objects"),
        F.coalesce("fetched", zero).alias("fetched"),
        F.coalesce("flashes", zero).alias("flashes"),
        F.when(F.coalesce("bad", F.lit(0)) > 0, "failed")
        .when(F.coalesce("objects", zero) == 0, "empty")
        .otherwise("ok")
        .alias("status"),
    ).persist()
    ok_prefixes = [r["prefix"] for r in status.where(F.col("status") == "ok").select("prefix").collect()]
    if ok_prefixes:
        _load(spark, _granules(listing, payloads, ok_prefixes), workspace)
    return status


def etl_storm_hour(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """The hourly ingest for the storm hour of the stored data set (2024-06-09 21:00 UTC)."""
    from flashframe.scratch import scratch_path

    workspace = workspace or scratch_path(spark, "ingest")
    return etl_hour(
        spark,
        read_table(spark, tables_dir, "granule_objects"),
        read_table(spark, tables_dir, "granule_payloads"),
        workspace,
        L.STORM_HOUR,
    )


def backfill_span(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """The backfill over every hour of the stored data set's span (2024-06-08 to 2024-06-10)."""
    from flashframe.plans.granules import SPAN_END, SPAN_START
    from flashframe.scratch import scratch_path

    workspace = workspace or scratch_path(spark, "backfill")
    return backfill(
        spark,
        read_table(spark, tables_dir, "granule_objects"),
        read_table(spark, tables_dir, "granule_payloads"),
        workspace,
        SPAN_START,
        SPAN_END,
        list(range(24)),
    )



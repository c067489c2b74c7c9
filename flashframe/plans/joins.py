"""Joins of the stored series: by time (as loaded) and by flash key, and what the difference costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flashframe.functions.timecols import granule_start, utc_hour_start
from flashframe.operators import series as S
from flashframe.sources.tables import read_table

PREVIEW_ROWS = 20


def _lon_lat(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "flash_lon"), read_table(spark, tables_dir, "flash_lat")


def coordinates_joined_on_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lon row with every lat row of equal non-null time: ``timestamp, lon, lat``."""
    lon, lat = _lon_lat(spark, tables_dir)
    return S.join_on_time(lon, lat).select(F.col("ts_date").alias("timestamp"), "lon", "lat")


COORDINATES_JOINED_ON_TIME_SQL = """
SELECT lon.ts_date AS timestamp, lon.lon, lat.lat
FROM flash_lon lon JOIN flash_lat lat ON lon.ts_date = lat.ts_date
"""


def longitudes_left_joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lon row with its lat rows of equal time, or once with a null lat."""
    lon, lat = _lon_lat(spark, tables_dir)
    return S.join_on_time(lon, lat, "left").select("ts_date", "lon", "lat")


LONGITUDES_LEFT_JOINED_SQL = """
SELECT lon.ts_date, lon.lon, lat.lat
FROM flash_lon lon LEFT JOIN flash_lat lat ON lon.ts_date = lat.ts_date
"""


def earliest_joined_coordinates(spark: SparkSession, tables_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` time-joined rows by timestamp, lon, lat (nulls last).

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps its n best rows, so the
    join output is never sorted as a whole.
    """
    joined = coordinates_joined_on_time(spark, tables_dir)
    return joined.orderBy(
        F.asc_nulls_last("timestamp"), F.asc_nulls_last("lon"), F.asc_nulls_last("lat")
    ).limit(n)


EARLIEST_JOINED_COORDINATES_SQL = f"""
SELECT * FROM ({COORDINATES_JOINED_ON_TIME_SQL}) j
ORDER BY timestamp ASC NULLS LAST, lon ASC NULLS LAST, lat ASC NULLS LAST LIMIT {PREVIEW_ROWS}
"""


def flashes_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per flash (granule, flash_idx) in any series, with lon, lat and energy."""
    lon, lat = _lon_lat(spark, tables_dir)
    ene = read_table(spark, tables_dir, "flash_energy")
    c = S.combine_by_flash({"lon": lon, "lat": lat, "energy": ene})
    return c.select(
        F.col("granule").alias("source_file"),
        "flash_idx",
        F.coalesce("ts_lon", "ts_lat", "ts_energy").alias("ts_date"),
        "lon",
        "lat",
        "energy",
    )


_SUFFIX = r"'\.(ene|lat|lon)\.csv$'"
FLASHES_BY_KEY_SQL = f"""
WITH u AS (
  SELECT regexp_replace(source_file, {_SUFFIX}, '') AS g, flash_idx, 'lon' AS s, ts_date, lon AS v FROM flash_lon
  UNION ALL
  SELECT regexp_replace(source_file, {_SUFFIX}, ''), flash_idx, 'lat', ts_date, lat FROM flash_lat
  UNION ALL
  SELECT regexp_replace(source_file, {_SUFFIX}, ''), flash_idx, 'ene', ts_date, energy FROM flash_energy
)
SELECT g AS source_file, flash_idx,
       coalesce(max(ts_date) FILTER (WHERE s = 'lon'), max(ts_date) FILTER (WHERE s = 'lat'),
                max(ts_date) FILTER (WHERE s = 'ene')) AS ts_date,
       max(v) FILTER (WHERE s = 'lon') AS lon,
       max(v) FILTER (WHERE s = 'lat') AS lat,
       max(v) FILTER (WHERE s = 'ene') AS energy
FROM u GROUP BY g, flash_idx
"""


def coordinates_joined_by_flash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lon and lat of each flash present in both series; shared times never pair two flashes."""
    lon, lat = _lon_lat(spark, tables_dir)
    c = S.combine_by_flash({"lon": lon, "lat": lat})
    return c.where(F.col("has_lon") & F.col("has_lat")).select(
        F.col("granule").alias("source_file"), "flash_idx", F.col("ts_lon").alias("timestamp"), "lon", "lat"
    )


COORDINATES_JOINED_BY_FLASH_SQL = f"""
WITH lo AS (SELECT DISTINCT regexp_replace(source_file, {_SUFFIX}, '') AS g, flash_idx, ts_date, lon FROM flash_lon),
     la AS (SELECT DISTINCT regexp_replace(source_file, {_SUFFIX}, '') AS g, flash_idx, lat FROM flash_lat)
SELECT lo.g AS source_file, lo.flash_idx, lo.ts_date AS timestamp, lo.lon, la.lat
FROM lo JOIN la ON lo.g = la.g AND lo.flash_idx = la.flash_idx
"""


def join_inflation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour: lon rows, time-join rows, pairs of different flashes, flash-key matches.

    Pair counts come from counts per time and per (time, flash), never from the pairs
    themselves, and are summed in each task before they are shuffled, so a time that most
    flashes share is still counted by many tasks.
    """
    lon, lat = _lon_lat(spark, tables_dir)
    both = (
        S.flash_key(lon).where(F.col("ts_date").isNotNull()).select("ts_date", "granule", "flash_idx", F.lit(1).alias("is_lon"))
        .unionByName(
            S.flash_key(lat).where(F.col("ts_date").isNotNull()).select("ts_date", "granule", "flash_idx", F.lit(0).alias("is_lon"))
        )
    )
    per_flash = both.groupBy("ts_date", "granule", "flash_idx").agg(
        F.sum("is_lon").alias("n_lon"), F.sum(1 - F.col("is_lon")).alias("n_lat")
    )
    per_time = per_flash.groupBy("ts_date").agg(
        F.sum("n_lon").alias("n_lon"),
        F.sum("n_lat").alias("n_lat"),
        F.sum(F.col("n_lon") * F.col("n_lat")).alias("same"),
    )
    per_hour = (
        per_time.where(F.col("n_lon") > 0)
        .groupBy(utc_hour_start("ts_date").alias("hour_start"))
        .agg(
            F.sum("n_lon").cast("long").alias("lon_rows"),
            F.sum(F.col("n_lon") * F.col("n_lat")).cast("long").alias("time_join_rows"),
            F.sum(F.col("n_lon") * F.col("n_lat") - F.col("same")).cast("long").alias("mismatched_pairs"),
        )
    )
    lon_keys = S.flash_key(lon).where(F.col("ts_date").isNotNull()).groupBy("granule", "flash_idx").agg(
        F.min("ts_date").alias("ts_date")
    )
    lat_keys = S.flash_key(lat).select("granule", "flash_idx")
    key_rows = (
        lon_keys.join(lat_keys, ["granule", "flash_idx"], "left_semi")
        .groupBy(utc_hour_start("ts_date").alias("hour_start"))
        .agg(F.count(F.lit(1)).cast("long").alias("key_join_rows"))
    )
    return per_hour.join(key_rows, "hour_start", "left").select(
        "hour_start",
        "lon_rows",
        "time_join_rows",
        "mismatched_pairs",
        F.coalesce("key_join_rows", F.lit(0).cast("long")).alias("key_join_rows"),
    )


JOIN_INFLATION_SQL = f"""
WITH lo AS (SELECT ts_date, regexp_replace(source_file, {_SUFFIX}, '') AS g, flash_idx FROM flash_lon WHERE ts_date IS NOT NULL),
     la AS (SELECT ts_date, regexp_replace(source_file, {_SUFFIX}, '') AS g, flash_idx FROM flash_lat WHERE ts_date IS NOT NULL),
     h AS (SELECT date_trunc('hour', timezone('UTC', ts_date)) AS hr, count(*) AS lon_rows FROM lo GROUP BY 1),
     p AS (SELECT date_trunc('hour', timezone('UTC', lo.ts_date)) AS hr, count(*) AS time_join_rows,
                  count(*) FILTER (WHERE lo.g <> la.g OR lo.flash_idx <> la.flash_idx) AS mismatched_pairs
           FROM lo JOIN la ON lo.ts_date = la.ts_date GROUP BY 1),
     lk AS (SELECT g, flash_idx, min(ts_date) AS ts_date FROM lo GROUP BY 1, 2),
     k AS (SELECT date_trunc('hour', timezone('UTC', ts_date)) AS hr, count(*) AS key_join_rows
           FROM lk WHERE EXISTS (SELECT 1 FROM flash_lat x
                                 WHERE regexp_replace(x.source_file, {_SUFFIX}, '') = lk.g AND x.flash_idx = lk.flash_idx)
           GROUP BY 1)
SELECT timezone('UTC', h.hr) AS hour_start, h.lon_rows, coalesce(p.time_join_rows, 0) AS time_join_rows,
       coalesce(p.mismatched_pairs, 0) AS mismatched_pairs, coalesce(k.key_join_rows, 0) AS key_join_rows
FROM h LEFT JOIN p ON h.hr = p.hr LEFT JOIN k ON h.hr = k.hr
"""


def late_flashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per granule: flashes, null times, flashes before the granule start and before its hour.

    Rows are partitioned once by file; deduplication by flash and the per-granule counts both
    run on that partitioning, so the job shuffles once.
    """
    lon = read_table(spark, tables_dir, "flash_lon")
    flashes = (
        lon.repartition("source_file")
        .groupBy("source_file", "flash_idx")
        .agg(F.min("ts_date").alias("ts_date"))
    )
    start = granule_start("source_file")
    per = flashes.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("flashes"),
        F.count(F.when(F.col("ts_date").isNull(), 1)).alias("null_times"),
        F.count(F.when(F.col("ts_date") < start, 1)).alias("before_start"),
        F.count(F.when(F.col("ts_date") < utc_hour_start(start), 1)).alias("earlier_hour"),
    )
    return per.select(
        F.regexp_replace("source_file", r"\.lon\.csv$", "").alias("source_file"),
        granule_start("source_file").alias("granule_start"),
        *[F.col(c).cast("long").alias(c) for c in ("flashes", "null_times", "before_start", "earlier_hour")],
    )


LATE_FLASHES_SQL = r"""
WITH f AS (SELECT source_file, flash_idx, min(ts_date) AS ts_date FROM flash_lon GROUP BY 1, 2),
     s AS (SELECT *, regexp_extract(source_file, '_s(\d{4})(\d{3})(\d{2})(\d{2})(\d{2})(\d)', ['y','d','h','m','s','t']) AS p FROM f),
     g AS (SELECT *, timezone('UTC', make_timestamp(CAST(p.y AS BIGINT), 1, 1, 0, 0, 0)
                     + to_days(CAST(p.d AS INT) - 1) + to_hours(CAST(p.h AS INT)) + to_minutes(CAST(p.m AS INT))
                     + to_microseconds(CAST(p.s AS BIGINT) * 1000000 + CAST(p.t AS BIGINT) * 100000)) AS gs FROM s)
SELECT regexp_replace(source_file, '\.lon\.csv$', '') AS source_file, gs AS granule_start,
       count(*) AS flashes, count(*) FILTER (WHERE ts_date IS NULL) AS null_times,
       count(*) FILTER (WHERE ts_date < gs) AS before_start,
       count(*) FILTER (WHERE ts_date < timezone('UTC', date_trunc('hour', timezone('UTC', gs)))) AS earlier_hour
FROM g GROUP BY source_file, gs
"""

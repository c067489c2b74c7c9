"""Cleaning and per-row jobs over the stored coordinate and energy series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flashframe.functions.geometry import WGS84_SRID, point_wkt
from flashframe.functions.timecols import (
    DEFAULT_PRODUCT,
    day_label,
    hour_prefix,
    previous_utc_hour,
    utc_date,
    utc_hour,
    utc_hour_start,
    utc_literal,
)
from flashframe.operators import series as S
from flashframe.sources.tables import read_table

# Hour of day used by the hour filter when none is given: the hour of the data set's storm.
STORM_HOUR_OF_DAY = 21


def _lon_lat(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "flash_lon"), read_table(spark, tables_dir, "flash_lat")


def cleaned_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One point per distinct longitude time: first lon and first lat per time, left-joined."""
    lon, lat = _lon_lat(spark, tables_dir)
    return S.clean_points(lon, lat)


CLEANED_POINTS_SQL = """
WITH lon1 AS (SELECT ts_date, lon FROM flash_lon
              QUALIFY row_number() OVER (PARTITION BY ts_date ORDER BY source_file, flash_idx) = 1),
     lat1 AS (SELECT ts_date, lat FROM flash_lat
              QUALIFY row_number() OVER (PARTITION BY ts_date ORDER BY source_file, flash_idx) = 1)
SELECT lon1.ts_date, lon1.lon, lat1.lat FROM lon1 LEFT JOIN lat1 ON lon1.ts_date = lat1.ts_date
"""

# The usable points every clustering job starts from.
MODEL_POINTS_SQL = f"""
SELECT * FROM ({CLEANED_POINTS_SQL}) p
WHERE ts_date IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lon) AND NOT isnan(lat)
"""


def first_latitude_per_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One latitude row per time (null is one time): the first by granule and flash position."""
    return S.dedup_first(read_table(spark, tables_dir, "flash_lat").select("ts_date", "lat", "source_file", "flash_idx"))


FIRST_LATITUDE_PER_TIME_SQL = """
SELECT ts_date, lat, source_file, flash_idx FROM flash_lat
QUALIFY row_number() OVER (PARTITION BY ts_date ORDER BY source_file, flash_idx) = 1
"""


def latitude_without_provenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deduplicated latitude series with file name and flash position dropped."""
    return first_latitude_per_time(spark, tables_dir).drop("source_file", "flash_idx")


LATITUDE_WITHOUT_PROVENANCE_SQL = """
SELECT ts_date, lat FROM flash_lat
QUALIFY row_number() OVER (PARTITION BY ts_date ORDER BY source_file, flash_idx) = 1
"""


def model_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``lon, lat`` of every cleaned point with usable coordinates (model input)."""
    lon, lat = _lon_lat(spark, tables_dir)
    return S.usable(S.clean_points(lon, lat), time=None).select("lon", "lat")


MODEL_FEATURES_SQL = f"""
SELECT lon, lat FROM ({CLEANED_POINTS_SQL}) p
WHERE lon IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lon) AND NOT isnan(lat)
"""


def longitudes_in_hour(spark: SparkSession, tables_dir: str, hour: int = STORM_HOUR_OF_DAY) -> DataFrame:
    """Longitude rows whose flash time falls in UTC hour ``hour`` of any day."""
    return S.filter_hour(read_table(spark, tables_dir, "flash_lon"), hour)


LONGITUDES_IN_HOUR_SQL = f"""
SELECT ts_date, lon, source_file, flash_idx FROM flash_lon
WHERE hour(timezone('UTC', ts_date)) = {STORM_HOUR_OF_DAY}
"""


def energy_with_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The energy series as ``timestamp, energy`` (``ts_date`` renamed)."""
    return read_table(spark, tables_dir, "flash_energy").select(
        F.col("ts_date").alias("timestamp"), "energy"
    )


ENERGY_WITH_TIMESTAMP_SQL = "SELECT ts_date AS timestamp, energy FROM flash_energy"


def flash_time_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC hour, ``MM-dd-yy`` label and date of every longitude row with a time."""
    lon = read_table(spark, tables_dir, "flash_lon").where(F.col("ts_date").isNotNull())
    return lon.select(
        "ts_date",
        utc_hour("ts_date").alias("hour"),
        day_label(utc_date("ts_date")).alias("day_label"),
        utc_date("ts_date").alias("day"),
    )


FLASH_TIME_PARTS_SQL = """
SELECT ts_date, hour(timezone('UTC', ts_date)) AS hour,
       strftime(timezone('UTC', ts_date), '%m-%d-%y') AS day_label,
       CAST(timezone('UTC', ts_date) AS DATE) AS day
FROM flash_lon WHERE ts_date IS NOT NULL
"""


def point_geometries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point geometry (x = lon, y = lat, EPSG:4326, WKT) of every usable cleaned point."""
    lon, lat = _lon_lat(spark, tables_dir)
    pts = S.model_points(lon, lat)
    return pts.select(
        "ts_date",
        F.col("lon").alias("x"),
        F.col("lat").alias("y"),
        F.lit(WGS84_SRID).alias("srid"),
        point_wkt("lon", "lat").alias("wkt"),
    )


def hourly_prefixes(
    spark: SparkSession, tables_dir: str, product: str = DEFAULT_PRODUCT, hour: dt.datetime | None = None
) -> DataFrame:
    """Object prefix of each distinct UTC hour of the longitude times.

    With ``hour`` given, that single hour instead; :func:`previous_hour_prefix` gives the
    default hour of the hourly job.
    """
    if hour is not None:
        one = spark.range(1).select(utc_hour_start(utc_literal(hour)).alias("hour_start"))
        return one.select("hour_start", hour_prefix("hour_start", product).alias("prefix"))
    lon = read_table(spark, tables_dir, "flash_lon").where(F.col("ts_date").isNotNull())
    hours = lon.select(utc_hour_start("ts_date").alias("hour_start")).distinct()
    return hours.select("hour_start", hour_prefix("hour_start", product).alias("prefix"))


def previous_hour_prefix(spark: SparkSession, product: str = DEFAULT_PRODUCT) -> DataFrame:
    """The prefix of the hour before the current UTC hour."""
    return hourly_prefixes(spark, "", product, hour=previous_utc_hour())


HOURLY_PREFIXES_SQL = f"""
SELECT DISTINCT timezone('UTC', date_trunc('hour', timezone('UTC', ts_date))) AS hour_start,
       '{DEFAULT_PRODUCT}/' || strftime(timezone('UTC', ts_date), '%Y/%j/%H/') AS prefix
FROM flash_lon WHERE ts_date IS NOT NULL
"""


def coordinate_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both stored coordinate series in full, tagged ``lat`` or ``lon``."""
    lon, lat = _lon_lat(spark, tables_dir)
    return lat.select(
        F.lit("lat").alias("series"), "ts_date", F.col("lat").alias("value"), "source_file", "flash_idx"
    ).unionByName(
        lon.select(F.lit("lon").alias("series"), "ts_date", F.col("lon").alias("value"), "source_file", "flash_idx")
    )


COORDINATE_SERIES_SQL = """
SELECT 'lat' AS series, ts_date, lat AS value, source_file, flash_idx FROM flash_lat
UNION ALL
SELECT 'lon' AS series, ts_date, lon AS value, source_file, flash_idx FROM flash_lon
"""


POINT_GEOMETRIES_SQL = f"""
SELECT ts_date, lon AS x, lat AS y, 4326 AS srid,
       'POINT (' || CAST(lon AS VARCHAR) || ' ' || CAST(lat AS VARCHAR) || ')' AS wkt
FROM ({MODEL_POINTS_SQL}) m
"""

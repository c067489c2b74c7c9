"""Profiles of the stored series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flashframe.operators import profiling as P
from flashframe.operators import series as S
from flashframe.sources.tables import SERIES_VALUE, read_table

SLICE_K = 7


def series_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, std, extremes and quartiles of values and times of the three series."""
    tables = {name: (read_table(spark, tables_dir, name), SERIES_VALUE[name]) for name in ("flash_lat", "flash_lon", "flash_energy")}
    return P.describe_series(tables)


def coordinate_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, rows, non-missing rows and cells per column of the coordinate tables."""
    return P.column_profile({n: read_table(spark, tables_dir, n) for n in ("flash_lat", "flash_lon")})


COORDINATE_COLUMN_PROFILE_SQL = """
WITH t AS (
  SELECT 'flash_lat' AS table_name, count(*) AS rows, count(ts_date) AS c_ts, count(lat) FILTER (WHERE NOT isnan(lat)) AS c_v,
         count(source_file) AS c_sf, count(flash_idx) AS c_fi, 'lat' AS v FROM flash_lat
  UNION ALL
  SELECT 'flash_lon', count(*), count(ts_date), count(lon) FILTER (WHERE NOT isnan(lon)), count(source_file), count(flash_idx), 'lon'
  FROM flash_lon)
SELECT table_name, 'ts_date' AS column_name, 'timestamp' AS data_type, rows, c_ts AS non_missing, rows * 4 AS cells FROM t
UNION ALL SELECT table_name, v, 'double', rows, c_v, rows * 4 FROM t
UNION ALL SELECT table_name, 'source_file', 'string', rows, c_sf, rows * 4 FROM t
UNION ALL SELECT table_name, 'flash_idx', 'bigint', rows, c_fi, rows * 4 FROM t
"""


def latitude_time_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per latitude time, most frequent first."""
    return P.timestamp_counts(read_table(spark, tables_dir, "flash_lat"))


LATITUDE_TIME_COUNTS_SQL = """
SELECT ts_date, count(*) AS count FROM flash_lat WHERE ts_date IS NOT NULL
GROUP BY ts_date ORDER BY count DESC, ts_date
"""


def longitude_time_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest longitude time."""
    return P.time_extent(read_table(spark, tables_dir, "flash_lon"))


LONGITUDE_TIME_EXTENT_SQL = "SELECT min(ts_date) AS earliest, max(ts_date) AS latest FROM flash_lon"


def flash_days_and_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct UTC days and hours of the longitude times."""
    return P.distinct_days_hours(read_table(spark, tables_dir, "flash_lon"))


FLASH_DAYS_AND_HOURS_SQL = """
SELECT list_sort(list_distinct(list(CAST(timezone('UTC', ts_date) AS DATE)))) AS days,
       list_sort(list_distinct(list(CAST(hour(timezone('UTC', ts_date)) AS INTEGER)))) AS hours
FROM flash_lon WHERE ts_date IS NOT NULL
"""


def point_slice_sizes(spark: SparkSession, tables_dir: str, k: int = SLICE_K) -> DataFrame:
    """Cleaned points per (day, hour) slice and the capped cluster count."""
    pts = S.model_points(read_table(spark, tables_dir, "flash_lon"), read_table(spark, tables_dir, "flash_lat"))
    return P.slice_sizes(pts, k)


def _slice_sizes_sql(k: int = SLICE_K) -> str:
    from flashframe.plans.cleaning import MODEL_POINTS_SQL

    return f"""
SELECT CAST(timezone('UTC', ts_date) AS DATE) AS day, CAST(hour(timezone('UTC', ts_date)) AS INTEGER) AS hour,
       count(*) AS points, CAST(least({k}, count(*)) AS INTEGER) AS k_used
FROM ({MODEL_POINTS_SQL}) m GROUP BY 1, 2
"""


POINT_SLICE_SIZES_SQL = _slice_sizes_sql()


def _describe_sql() -> str:
    values, times = [], []
    for table, col in (("flash_lat", "lat"), ("flash_lon", "lon"), ("flash_energy", "energy")):
        values.append(f"SELECT '{table}' AS t, '{col}' AS c, {col} AS v FROM {table} WHERE {col} IS NOT NULL AND NOT isnan({col})")
        times.append(f"SELECT '{table}' AS t, epoch_us(ts_date) AS v FROM {table} WHERE ts_date IS NOT NULL")
    v, t = " UNION ALL ".join(values), " UNION ALL ".join(times)

    def ts(expr: str) -> str:
        return f"timezone('UTC', make_timestamp(CAST(floor({expr}) AS BIGINT)))"

    num = [("count", "CAST(count(*) AS DOUBLE)"), ("mean", "avg(v)"), ("std", "stddev_samp(v)"), ("min", "min(v)"),
           ("25%", "quantile_cont(v, 0.25)"), ("50%", "quantile_cont(v, 0.5)"), ("75%", "quantile_cont(v, 0.75)"), ("max", "max(v)")]
    parts = [f"SELECT t AS table_name, c AS column_name, '{name}' AS statistic, {e} AS num_value, CAST(NULL AS TIMESTAMPTZ) AS time_value FROM v GROUP BY t, c" for name, e in num]
    parts.append("SELECT t, 'ts_date', 'count', CAST(count(*) AS DOUBLE), CAST(NULL AS TIMESTAMPTZ) FROM tt GROUP BY t")
    for name, e in (("mean", "sum(v) // count(*)"), ("min", "min(v)"), ("25%", "quantile_cont(v, 0.25)"), ("50%", "quantile_cont(v, 0.5)"),
                    ("75%", "quantile_cont(v, 0.75)"), ("max", "max(v)")):
        parts.append(f"SELECT t, 'ts_date', '{name}', CAST(NULL AS DOUBLE), {ts(e)} FROM tt GROUP BY t")
    return f"WITH v AS ({v}), tt AS ({t})\n" + "\nUNION ALL ".join(parts)


SERIES_SUMMARY_SQL = _describe_sql()

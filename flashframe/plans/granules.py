"""Jobs over the granule listing and the fetched granule payloads."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flashframe.functions.names import (
    granule_of_nc,
    is_netcdf,
    key_file_name,
    key_folder,
    series_file_name,
)
from flashframe.functions.packed import unit_micros, units_epoch, unpack, unsigned_raw
from flashframe.functions.timecols import DEFAULT_PRODUCT
from flashframe.sources import granules as G
from flashframe.sources.tables import read_table

# Days covered by the stored data set (2024-06-08 00:00 to 2024-06-11 00:00, UTC).
SPAN_START = dt.date(2024, 6, 8)
SPAN_END = dt.date(2024, 6, 10)
EXPECTED_GRANULES_PER_HOUR = 180


def granule_file_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folder, file name, granule and series file names of every ``.nc`` object."""
    objs = read_table(spark, tables_dir, "granule_objects").where(is_netcdf("object_key"))
    g = granule_of_nc(key_file_name("object_key"))
    return objs.select(
        "object_key",
        key_folder("object_key").alias("folder"),
        key_file_name("object_key").alias("file_name"),
        g.alias("granule"),
        series_file_name(g, "ene").alias("ene_name"),
        series_file_name(g, "lat").alias("lat_name"),
        series_file_name(g, "lon").alias("lon_name"),
    )


GRANULE_FILE_NAMES_SQL = r"""
SELECT object_key, regexp_extract(object_key, '^(.*/)?', 1) AS folder,
       regexp_extract(object_key, '([^/]*)$', 1) AS file_name,
       regexp_replace(regexp_extract(object_key, '([^/]*)$', 1), '\.nc$', '') AS granule,
       regexp_replace(regexp_extract(object_key, '([^/]*)$', 1), '\.nc$', '') || '.ene.csv' AS ene_name,
       regexp_replace(regexp_extract(object_key, '([^/]*)$', 1), '\.nc$', '') || '.lat.csv' AS lat_name,
       regexp_replace(regexp_extract(object_key, '([^/]*)$', 1), '\.nc$', '') || '.lon.csv' AS lon_name
FROM granule_objects WHERE object_key LIKE '%.nc'
"""


def granule_listing(spark: SparkSession, tables_dir: str, prefixes: Sequence[str] | None = None) -> DataFrame:
    """Every object under the hourly prefixes (default: each listed hour) with its size."""
    return G.manifest(read_table(spark, tables_dir, "granule_objects"), prefixes)


GRANULE_LISTING_SQL = rf"""
SELECT object_key AS path, regexp_extract(object_key, '([^/]*)$', 1) AS file_name, size_bytes AS length
FROM granule_objects
WHERE regexp_matches(object_key, '^{DEFAULT_PRODUCT}/\d{{4}}/\d{{3}}/([01]\d|2[0-3])/')
"""


def fetched_granules(spark: SparkSession, tables_dir: str, prefixes: Sequence[str] | None = None) -> DataFrame:
    """``.nc`` objects under the prefixes that were fetched, with size and a non-empty flag."""
    return G.scan(
        read_table(spark, tables_dir, "granule_objects"),
        read_table(spark, tables_dir, "granule_payloads"),
        prefixes,
    )


FETCHED_GRANULES_SQL = f"""
SELECT path, file_name, length, length > 0 AS nonempty FROM ({GRANULE_LISTING_SQL}) m
WHERE file_name LIKE '%.nc' AND file_name IN (SELECT source_file FROM granule_payloads)
"""


def decoded_granules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded arrays of every fetched granule, with its time units and an ``ok`` flag."""
    return G.decode(read_table(spark, tables_dir, "granule_payloads"))


def flash_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flash time of every element of the packed time arrays."""
    p = read_table(spark, tables_dir, "granule_payloads").where(F.col("time_raw").isNotNull())
    # Units are parsed once per granule, before the arrays are exploded.
    p = p.select(
        "*",
        F.unix_micros(units_epoch(F.col("time_units"))).alias("_epoch_us"),
        unit_micros(F.col("time_units")).cast("double").alias("_unit_us"),
    )
    e = G.element_rows(p, "time_raw")
    off = unpack(F.col("raw"), F.col("fill_value"), F.col("packed_unsigned"), F.col("time_scale"), F.col("time_add_offset"))
    ts = F.timestamp_micros(F.col("_epoch_us") + F.round(off * F.col("_unit_us"), 0).cast("long"))
    return e.select("source_file", "flash_idx", ts.alias("ts_date"))


def flash_energies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw, unsigned and unpacked energy of every element of the packed energy arrays."""
    p = read_table(spark, tables_dir, "granule_payloads").where(F.col("energy_raw").isNotNull())
    e = G.element_rows(p, "energy_raw")
    fill, uns = F.col("fill_value"), F.col("packed_unsigned")
    return e.select(
        "source_file",
        "flash_idx",
        F.col("raw").cast("smallint").alias("raw"),
        unsigned_raw(F.col("raw"), fill, uns).alias("unsigned_raw"),
        unpack(F.col("raw"), fill, uns, F.col("energy_scale"), F.col("energy_add_offset")).alias("energy"),
    )


FLASH_ENERGIES_SQL = """
WITH e AS (SELECT source_file, generate_subscripts(energy_raw, 1) - 1 AS flash_idx, unnest(energy_raw) AS raw,
                  fill_value, packed_unsigned, energy_scale, energy_add_offset FROM granule_payloads
           WHERE energy_raw IS NOT NULL),
     u AS (SELECT *, CASE WHEN raw = fill_value THEN NULL WHEN raw < 0 AND packed_unsigned THEN raw + 65536
                          ELSE CAST(raw AS INTEGER) END AS unsigned_raw FROM e)
SELECT source_file, flash_idx, raw, unsigned_raw, unsigned_raw * energy_scale + energy_add_offset AS energy FROM u
"""


def flashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per flash of every consistent granule, all variables decoded."""
    return G.flatten(read_table(spark, tables_dir, "granule_payloads"))


def flash_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded flashes as one long table of energy, latitude and longitude series."""
    return G.split_series(flashes(spark, tables_dir))


def granule_decode_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status, flash count and fill counts of every fetched granule."""
    return G.status(read_table(spark, tables_dir, "granule_payloads"))


GRANULE_DECODE_STATUS_SQL = """
SELECT source_file,
  CASE WHEN time_raw IS NULL OR lat IS NULL OR lon IS NULL OR energy_raw IS NULL THEN 'unreadable'
       WHEN len(lat) <> len(time_raw) OR len(lon) <> len(time_raw) OR len(energy_raw) <> len(time_raw) THEN 'inconsistent'
       WHEN len(time_raw) = 0 THEN 'empty' ELSE 'ok' END AS status,
  CASE WHEN time_raw IS NULL OR lat IS NULL OR lon IS NULL OR energy_raw IS NULL THEN NULL
       WHEN len(lat) <> len(time_raw) OR len(lon) <> len(time_raw) OR len(energy_raw) <> len(time_raw) THEN NULL
       ELSE len(time_raw) END AS flashes,
  CASE WHEN time_raw IS NULL OR lat IS NULL OR lon IS NULL OR energy_raw IS NULL THEN NULL
       ELSE len(list_filter(time_raw, lambda x: x = fill_value)) END AS time_fill,
  CASE WHEN time_raw IS NULL OR lat IS NULL OR lon IS NULL OR energy_raw IS NULL THEN NULL
       ELSE len(list_filter(energy_raw, lambda x: x = fill_value)) END AS energy_fill,
  CASE WHEN time_raw IS NULL OR lat IS NULL OR lon IS NULL OR energy_raw IS NULL THEN NULL
       ELSE len(list_filter(lat, lambda x: x IS NULL)) END AS masked_lat,
  CASE WHEN time_raw IS NULL OR lat IS NULL OR lon IS NULL OR energy_raw IS NULL THEN NULL
       ELSE len(list_filter(lon, lambda x: x IS NULL)) END AS masked_lon
FROM granule_payloads
"""


def hourly_completeness(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date = SPAN_START,
    end: dt.date = SPAN_END,
    hours: Sequence[int] | None = None,
    expected: int = EXPECTED_GRANULES_PER_HOUR,
) -> DataFrame:
    """Each hour's ``.nc`` objects, start stamps and zero-byte objects against the expected count."""
    grid = G.hour_grid(spark, start, end, hours)
    return G.completeness(read_table(spark, tables_dir, "granule_objects"), grid, expected)


HOURLY_COMPLETENESS_SQL = rf"""
WITH grid AS (SELECT h, '{DEFAULT_PRODUCT}/' || strftime(h, '%Y/%j/%H/') AS prefix
              FROM range(TIMESTAMP '{SPAN_START} 00:00:00', TIMESTAMP '{SPAN_END} 23:00:00' + INTERVAL 1 HOUR, INTERVAL 1 HOUR) t(h)),
     o AS (SELECT regexp_extract(object_key, '^([^/]*/[^/]*/[^/]*/[^/]*/)', 1) AS prefix, count(*) AS objects,
                  count(DISTINCT regexp_extract(object_key, '_s(\d{{4}})(\d{{3}})(\d{{2}})(\d{{2}})(\d{{2}})(\d)', 0)) AS starts,
                  count(*) FILTER (WHERE size_bytes = 0) AS zero_byte
           FROM granule_objects WHERE object_key LIKE '%.nc' GROUP BY 1)
SELECT timezone('UTC', grid.h) AS hour_start, grid.prefix, coalesce(objects, 0) AS objects, coalesce(starts, 0) AS starts,
       coalesce(zero_byte, 0) AS zero_byte, coalesce(starts, 0) >= {EXPECTED_GRANULES_PER_HOUR} AS complete
FROM grid LEFT JOIN o ON grid.prefix = o.prefix
"""


def granules_to_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched granules not yet staged and not in any stored series."""
    stored = None
    for name in ("flash_lat", "flash_lon", "flash_energy"):
        part = read_table(spark, tables_dir, name).select("source_file")
        stored = part if stored is None else stored.unionByName(part)
    return G.new_granules(
        read_table(spark, tables_dir, "granule_payloads"),
        read_table(spark, tables_dir, "staged_files").select("file_name"),
        stored,
    )


GRANULES_TO_STAGE_SQL = r"""
WITH known AS (
  SELECT regexp_replace(file_name, '\.(ene|lat|lon)\.csv$', '') AS g FROM staged_files
  UNION SELECT regexp_replace(source_file, '\.(ene|lat|lon)\.csv$', '') FROM flash_lat
  UNION SELECT regexp_replace(source_file, '\.(ene|lat|lon)\.csv$', '') FROM flash_lon
  UNION SELECT regexp_replace(source_file, '\.(ene|lat|lon)\.csv$', '') FROM flash_energy)
SELECT source_file FROM granule_payloads WHERE regexp_replace(source_file, '\.nc$', '') NOT IN (SELECT g FROM known)
"""


def _decoded_sql(where: str = "TRUE") -> str:
    """DuckDB SQL for one row per flash of every consistent granule, fully decoded."""
    return rf"""
WITH g AS (
  SELECT *, regexp_extract(time_units, '^\s*([a-zA-Z]+)\s+since\s+(\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}})(\.\d+)?\s*$',
                           ['u', 'clock', 'frac']) AS m
  FROM granule_payloads
  WHERE time_raw IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND energy_raw IS NOT NULL
    AND len(lat) = len(time_raw) AND len(lon) = len(time_raw) AND len(energy_raw) = len(time_raw) AND ({where})),
e AS (
  SELECT source_file, fill_value, packed_unsigned, time_scale, time_add_offset, energy_scale, energy_add_offset,
         try_cast(m.clock || coalesce(substr(m.frac, 1, 7), '') AS TIMESTAMP) AS epoch,
         CASE lower(m.u) WHEN 'microseconds' THEN 1 WHEN 'milliseconds' THEN 1000 WHEN 'seconds' THEN 1000000
              WHEN 'minutes' THEN 60000000 WHEN 'hours' THEN 3600000000 WHEN 'days' THEN 86400000000 END AS unit_us,
         generate_subscripts(time_raw, 1) - 1 AS flash_idx,
         unnest(time_raw) AS t_raw, unnest(lat) AS lat, unnest(lon) AS lon, unnest(energy_raw) AS e_raw
  FROM g),
u AS (
  SELECT *, CASE WHEN t_raw = fill_value THEN NULL WHEN t_raw < 0 AND packed_unsigned THEN t_raw + 65536 ELSE t_raw END AS tr,
            CASE WHEN e_raw = fill_value THEN NULL WHEN e_raw < 0 AND packed_unsigned THEN e_raw + 65536 ELSE e_raw END AS er
  FROM e)
SELECT source_file, flash_idx,
       timezone('UTC', epoch + to_microseconds(CAST(round((tr * time_scale + time_add_offset) * unit_us) AS BIGINT))) AS ts_date,
       CAST(lon AS DOUBLE) AS lon, CAST(lat AS DOUBLE) AS lat, er * energy_scale + energy_add_offset AS energy
FROM u
"""


FLASHES_SQL = _decoded_sql()

FLASH_SERIES_SQL = f"""
WITH f AS ({FLASHES_SQL})
SELECT 'ene' AS series, source_file, flash_idx, ts_date, energy AS value FROM f
UNION ALL SELECT 'lat', source_file, flash_idx, ts_date, lat FROM f
UNION ALL SELECT 'lon', source_file, flash_idx, ts_date, lon FROM f
"""

FLASH_TIMES_SQL = rf"""
WITH g AS (
  SELECT *, regexp_extract(time_units, '^\s*([a-zA-Z]+)\s+since\s+(\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}})(\.\d+)?\s*$',
                           ['u', 'clock', 'frac']) AS m
  FROM granule_payloads WHERE time_raw IS NOT NULL),
e AS (
  SELECT source_file, fill_value, packed_unsigned, time_scale, time_add_offset,
         try_cast(m.clock || coalesce(substr(m.frac, 1, 7), '') AS TIMESTAMP) AS epoch,
         CASE lower(m.u) WHEN 'microseconds' THEN 1 WHEN 'milliseconds' THEN 1000 WHEN 'seconds' THEN 1000000
              WHEN 'minutes' THEN 60000000 WHEN 'hours' THEN 3600000000 WHEN 'days' THEN 86400000000 END AS unit_us,
         generate_subscripts(time_raw, 1) - 1 AS flash_idx, unnest(time_raw) AS t_raw
  FROM g),
u AS (SELECT *, CASE WHEN t_raw = fill_value THEN NULL WHEN t_raw < 0 AND packed_unsigned THEN t_raw + 65536 ELSE t_raw END AS tr FROM e)
SELECT source_file, flash_idx,
       timezone('UTC', epoch + to_microseconds(CAST(round((tr * time_scale + time_add_offset) * unit_us) AS BIGINT))) AS ts_date
FROM u
"""

CONVERTED_SERIES_SQL = rf"""
SELECT regexp_replace(source_file, '\.nc$', '') || '.' || series || '.csv' AS file_name, flash_idx, ts_date, value
FROM ({FLASH_SERIES_SQL}) s
"""

STORM_PREFIX = "LMX-L2-FLSH/2024/161/21/"

ETL_STORM_HOUR_SQL = rf"""
WITH f AS ({_decoded_sql(f"source_file IN (SELECT regexp_extract(object_key, '([^/]*)$', 1) FROM granule_objects WHERE object_key LIKE '{STORM_PREFIX}%.nc')")})
SELECT a.ts_date AS timestamp, a.lon, b.lat, TIMESTAMPTZ '2024-06-09 21:00:00+00' AS granule_hour
FROM f a JOIN f b ON a.ts_date = b.ts_date
"""

BACKFILL_SPAN_SQL = rf"""
WITH grid AS (SELECT h, '{DEFAULT_PRODUCT}/' || strftime(h, '%Y/%j/%H/') AS prefix
              FROM range(TIMESTAMP '{SPAN_START} 00:00:00', TIMESTAMP '{SPAN_END} 23:00:00' + INTERVAL 1 HOUR, INTERVAL 1 HOUR) t(h)),
     o AS (SELECT regexp_extract(object_key, '^([^/]*/[^/]*/[^/]*/[^/]*/)', 1) AS prefix,
                  regexp_extract(object_key, '([^/]*)$', 1) AS file_name FROM granule_objects WHERE object_key LIKE '%.nc'),
     p AS (SELECT source_file,
                  time_raw IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND energy_raw IS NOT NULL
                  AND len(lat) = len(time_raw) AND len(lon) = len(time_raw) AND len(energy_raw) = len(time_raw) AS ok,
                  len(time_raw) AS n FROM granule_payloads),
     c AS (SELECT o.prefix, count(*) AS objects, count(p.source_file) AS fetched,
                  coalesce(sum(CASE WHEN p.ok THEN p.n END), 0) AS flashes,
                  coalesce(bool_or(p.source_file IS NOT NULL AND NOT p.ok), FALSE) AS bad
           FROM o LEFT JOIN p ON p.source_file = o.file_name GROUP BY o.prefix)
SELECT timezone('UTC', grid.h) AS hour_start, grid.prefix, coalesce(objects, 0) AS objects, coalesce(fetched, 0) AS fetched,
       coalesce(flashes, 0) AS flashes,
       CASE WHEN coalesce(bad, FALSE) THEN 'failed' WHEN coalesce(objects, 0) = 0 THEN 'empty' ELSE 'ok' END AS status
FROM grid LEFT JOIN c ON grid.prefix = c.prefix
"""

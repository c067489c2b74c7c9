"""Tracing every granule on its way from the object listing to the stored series."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flashframe.functions.names import key_file_name
from flashframe.sources.tables import read_table

_GRANULE_FILE, _SERIES_FILE = r"(?s)^(.*)\.nc$", r"(?s)^(.*)\.(?:ene|lat|lon)\.csv$"

#: Per place: its table, the column with file names and their form. The last three are the stored series.
PLACES = {
    "listed": ("granule_objects", "object_key", _GRANULE_FILE),
    "fetched": ("granule_payloads", "source_file", _GRANULE_FILE),
    "staged": ("staged_files", "file_name", _SERIES_FILE),
    "lat": ("flash_lat", "source_file", _SERIES_FILE),
    "lon": ("flash_lon", "source_file", _SERIES_FILE),
    "ene": ("flash_energy", "source_file", _SERIES_FILE),
}
SERIES = ("lat", "lon", "ene")


def granule_trace(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per granule that any of ``tables`` (by the names of :data:`PLACES`) holds.

    Returns ``granule``, whether it is ``listed, fetched, staged`` and ``loaded``, and of the stored series its ``flashes``, the
    ``partial_flashes`` that a series lacks and the ``repeated_rows`` beyond the first per series and flash. Files with
    other endings are left out.

    All tables meet as one union of marks, dealt by granule once; a granule holds the flashes of 20 seconds.
    """
    marks = []
    for place, (_, column, form) in PLACES.items():
        name = key_file_name(column) if place == "listed" else F.col(column)
        flash = F.col("flash_idx") if place in SERIES else F.lit(None)
        named = tables[place].where(name.rlike(form))
        marks.append(named.select(F.regexp_extract(name, form, 1).alias("granule"), flash.cast("long").alias("flash_idx"), F.lit(place).alias("place")))
    rows = reduce(DataFrame.union, marks).repartition("granule")
    of = lambda place: F.count(F.when(F.col("place") == place, 1)).alias(place)
    flashes = rows.groupBy("granule", "flash_idx").agg(*[of(p) for p in PLACES])

    any_ = lambda condition: F.coalesce(F.bool_or(condition), F.lit(False))
    count = lambda condition: F.count(F.when(condition, 1))
    stored = reduce(Column.__or__, [F.col(s) > 0 for s in SERIES])
    missing = reduce(Column.__or__, [F.col(s) == 0 for s in SERIES])
    repeated = sum((F.greatest(F.col(s) - 1, F.lit(0)) for s in SERIES), F.lit(0))
    return flashes.groupBy("granule").agg(
        *[any_(F.col(p) > 0).alias(p) for p in ("listed", "fetched", "staged")],
        any_(stored).alias("loaded"),
        count(stored).alias("flashes"),
        count(stored & missing).alias("partial_flashes"),
        F.sum(repeated).cast("long").alias("repeated_rows"),
    )


def ingest_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trace of all granules through the stored tables."""
    return granule_trace({place: read_table(spark, tables_dir, table) for place, (table, *_) in PLACES.items()})


INGEST_TRACE_SQL = r"""
WITH listed AS (SELECT DISTINCT regexp_extract(object_key, '([^/]*)\.nc$', 1) AS granule FROM granule_objects WHERE object_key LIKE '%.nc'),
fetched AS (SELECT DISTINCT left(source_file, -3) AS granule FROM granule_payloads WHERE source_file LIKE '%.nc'),
staged AS (SELECT DISTINCT left(file_name, -8) AS granule FROM staged_files WHERE regexp_matches(file_name, '\.(ene|lat|lon)\.csv$')),
series AS (
  SELECT left(source_file, -8) AS granule, flash_idx, table_name, count(*) AS n FROM (
    SELECT source_file, flash_idx, 'lat' AS table_name FROM flash_lat UNION ALL
    SELECT source_file, flash_idx, 'lon' FROM flash_lon UNION ALL SELECT source_file, flash_idx, 'ene' FROM flash_energy)
  WHERE regexp_matches(source_file, '\.(ene|lat|lon)\.csv$') GROUP BY ALL),
loaded AS (
  SELECT granule, count(*) AS flashes, count(*) FILTER (tables < 3) AS partial_flashes, sum(more) AS repeated_rows
  FROM (SELECT granule, flash_idx, count(*) AS tables, sum(n - 1) AS more FROM series GROUP BY ALL) GROUP BY ALL),
granules AS (SELECT granule FROM listed UNION SELECT granule FROM fetched UNION SELECT granule FROM staged UNION SELECT granule FROM loaded)
SELECT granule, granule IN (FROM listed) AS listed, granule IN (FROM fetched) AS fetched, granule IN (FROM staged) AS staged,
       flashes IS NOT NULL AS loaded, coalesce(flashes, 0) AS flashes, coalesce(partial_flashes, 0) AS partial_flashes,
       coalesce(repeated_rows, 0)::BIGINT AS repeated_rows
FROM granules LEFT JOIN loaded USING (granule)
"""

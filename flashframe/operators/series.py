"""Coordinate and energy series: deduplication, cleaning and joins.

Series tables are ``(ts_date, <value>, source_file, flash_idx)``. ``ts_date`` is the time of a
flash's first event and is not unique: distinct flashes share times. ``(granule, flash_idx)``
identifies a flash, where the granule is ``source_file`` without its series suffix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flashframe.functions.names import granule_of_series_file
from flashframe.functions.timecols import utc_hour


def dedup_first(series: DataFrame, key: str = "ts_date", order: Sequence[str] = ("source_file", "flash_idx")) -> DataFrame:
    """One row per ``key`` value (null is one value): the row with the smallest ``order``.

    A single hash aggregate with ``min_by``: rows are combined map-side before the shuffle, so a
    time shared by many rows never gathers them into one task.
    """
    others = [c for c in series.columns if c != key]
    picked = series.groupBy(key).agg(F.min_by(F.struct(*others), F.struct(*order)).alias("_first"))
    return picked.select(key, *[F.col(f"_first.{c}").alias(c) for c in others])


def clean_points(lon: DataFrame, lat: DataFrame) -> DataFrame:
    """One point per distinct ``ts_date`` of the longitude series: ``ts_date, lon, lat``.

    Each series keeps its first row per time; longitudes are left-joined to latitudes on equal
    non-null time, so ``lat`` is null when no latitude matches. Latitudes without a longitude
    are dropped and NaN is kept. Both sides are already hash-partitioned by ``ts_date`` after
    the dedup, so the join adds no shuffle of its own.
    """
    lon1 = dedup_first(lon.select("ts_date", "lon", "source_file", "flash_idx")).select("ts_date", "lon")
    lat1 = dedup_first(lat.select("ts_date", "lat", "source_file", "flash_idx")).select("ts_date", "lat")
    return lon1.join(lat1, "ts_date", "left").select("ts_date", "lon", "lat")


def usable(points: DataFrame, x: str = "lon", y: str = "lat", time: str | None = "ts_date") -> DataFrame:
    """Points fit for a model: non-null time and non-null, non-NaN coordinates."""
    cond = F.col(x).isNotNull() & F.col(y).isNotNull() & ~F.isnan(x) & ~F.isnan(y)
    if time is not None:
        cond = cond & F.col(time).isNotNull()
    return points.where(cond)


def model_points(lon: DataFrame, lat: DataFrame) -> DataFrame:
    """Cleaned, usable points: ``ts_date, lon, lat``, unique on ``ts_date``."""
    return usable(clean_points(lon, lat))


def join_on_time(lon: DataFrame, lat: DataFrame, how: str = "inner") -> DataFrame:
    """Longitude rows joined to latitude rows of equal non-null time, repeats multiplying.

    This is the time join of the stored coordinates: a time held by n longitude and m latitude
    rows gives n*m rows, which can pair one flash's longitude with another's latitude.
    Adaptive execution splits a skewed time across tasks.
    """
    return lon.select("ts_date", "lon").join(lat.select("ts_date", "lat"), "ts_date", how)


def flash_key(series: DataFrame) -> DataFrame:
    """Adds ``granule`` (source_file without the series suffix)."""
    return series.withColumn("granule", granule_of_series_file("source_file"))


def combine_by_flash(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per ``(granule, flash_idx)`` present in any table, values side by side.

    ``tables`` maps a value column (``lon``, ``lat``, ``energy``) to its series. The tables are
    unioned and grouped once, so combining three series costs one shuffle, not three joins;
    repeated loads of a flash collapse. ``has_<value>`` tells whether the flash is in a table.
    """
    names = list(tables)
    parts = []
    for name, df in tables.items():
        parts.append(
            flash_key(df).select(
                "granule",
                "flash_idx",
                F.lit(name).alias("series"),
                "ts_date",
                F.col(name).cast("double").alias("value"),
            )
        )
    unioned = parts[0]
    for p in parts[1:]:
        unioned = unioned.unionByName(p)
    aggs = []
    for name in names:
        in_table = F.col("series") == name
        aggs.append(F.max(F.when(in_table, F.col("value"))).alias(name))
        aggs.append(F.max(F.when(in_table, F.col("ts_date"))).alias(f"ts_{name}"))
        aggs.append(F.max(F.when(in_table, F.lit(True))).alias(f"has_{name}"))
    return unioned.groupBy("granule", "flash_idx").agg(*aggs)


def located_flashes(lon: DataFrame, lat: DataFrame, energy: DataFrame | None = None) -> DataFrame:
    """Flashes with a time and a place: ``granule, flash_idx, ts_date, lon, lat`` and, if given, ``energy``.

    A flash needs a row in both coordinate series; its time is that of ``lon``. Repeated loads count once, and
    different flashes at one time stay apart. Null and non-finite coordinates and null times are left out; a missing
    energy is null.
    """
    tables = {"lon": lon, "lat": lat} | ({} if energy is None else {"energy": energy})
    finite = [F.abs(c) < float("inf") for c in ("lon", "lat")]  # NaN counts as larger
    flashes = combine_by_flash(tables).where(finite[0] & finite[1] & F.col("ts_lon").isNotNull())
    return flashes.select("granule", "flash_idx", F.col("ts_lon").alias("ts_date"), *tables)


def filter_hour(series: DataFrame, hour: int, time: str = "ts_date") -> DataFrame:
    """Rows whose time falls in UTC hour ``hour`` of any day; null times never match."""
    if not 0 <= int(hour) <= 23:
        raise ValueError(f"hour must be in 0..23, got {hour}")
    return series.where(utc_hour(time) == int(hour))

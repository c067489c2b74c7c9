"""Object keys, granule names and series file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SERIES = ("ene", "lat", "lon")
SERIES_COLUMN = {"ene": "energy", "lat": "lat", "lon": "lon"}
SERIES_SUFFIX_PATTERN = r"\.(ene|lat|lon)\.csv$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_folder(key) -> Column:
    """Key up to and including the last ``/`` (empty when there is none)."""
    k = _col(key)
    return F.regexp_extract(k, r"^(.*/)?", 1)


def key_file_name(key) -> Column:
    """Text after the last ``/``."""
    return F.regexp_extract(_col(key), r"([^/]*)$", 1)


def is_netcdf(name) -> Column:
    """True for names ending exactly in ``.nc`` (not ``.nc.md5`` or ``.nc.part-*``)."""
    return _col(name).endswith(".nc")


def granule_of_nc(name) -> Column:
    """Granule name: a ``.nc`` file name without its final ``.nc``."""
    return F.regexp_replace(_col(name), r"\.nc$", "")


def series_of_file(name) -> Column:
    """``ene``, ``lat`` or ``lon`` from a series file suffix; null for other names."""
    s = F.regexp_extract(_col(name), SERIES_SUFFIX_PATTERN, 1)
    return F.when(s != "", s)


def granule_of_series_file(name) -> Column:
    """Granule name of a series file: the name without ``.ene.csv``, ``.lat.csv`` or ``.lon.csv``."""
    return F.regexp_replace(_col(name), SERIES_SUFFIX_PATTERN, "")


def series_file_name(granule, series: str) -> Column:
    """``<granule>.<series>.csv``."""
    return F.concat(_col(granule), F.lit(f".{series}.csv"))

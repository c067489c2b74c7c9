"""UTC calendar parts and hourly object prefixes, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

DEFAULT_PRODUCT = "LMX-L2-FLSH"

# A clock time with an optional fraction of up to six digits: yyyy-MM-dd HH:mm:ss[.ffffff]
TIME_TEXT_PATTERN = r"^(\d{4}-\d{2}-\d{2}) (\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_to(micros: Column, unit: int) -> Column:
    return micros - F.pmod(micros, F.lit(unit))


def utc_hour(ts) -> Column:
    """Hour of day 0-23 of an instant, in UTC."""
    m = F.unix_micros(_col(ts))
    return (F.pmod(m, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("long").cast("int")


def utc_date(ts) -> Column:
    """Calendar date of an instant, in UTC."""
    m = F.unix_micros(_col(ts))
    return F.date_from_unix_date((_floor_to(m, MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts) -> Column:
    """The instant truncated to its UTC hour."""
    return F.timestamp_micros(_floor_to(F.unix_micros(_col(ts)), MICROS_PER_HOUR))


def day_label(day) -> Column:
    """``MM-dd-yy`` label of a date column."""
    return F.date_format(_col(day), "MM-dd-yy")


def hour_prefix(hour_start, product: str | Column = DEFAULT_PRODUCT) -> Column:
    """``<product>/yyyy/DDD/HH/`` for the UTC hour holding ``hour_start``."""
    d = utc_date(hour_start)
    prod = F.lit(product) if isinstance(product, str) else product
    return F.concat(
        prod,
        F.lit("/"),
        F.lpad(F.year(d).cast("string"), 4, "0"),
        F.lit("/"),
        F.lpad(F.dayofyear(d).cast("string"), 3, "0"),
        F.lit("/"),
        F.lpad(utc_hour(hour_start).cast("string"), 2, "0"),
        F.lit("/"),
    )


def previous_utc_hour(now: dt.datetime | None = None) -> dt.datetime:
    """Start of the hour before the current UTC hour (the default hour of the hourly jobs)."""
    now = now or dt.datetime.now(dt.timezone.utc)
    now = now.astimezone(dt.timezone.utc)
    return now.replace(minute=0, second=0, microsecond=0) - dt.timedelta(hours=1)


def utc_literal(value: dt.datetime | dt.date | str) -> Column:
    """A timestamp literal for a UTC wall-clock time, built without the session zone."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (value - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros).cast("long"))


def parse_utc_time(text) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.f{1,6}]`` as a UTC instant; null unless the text is valid.

    One regular expression checks the shape; the fields are then fixed-width substrings, so
    no session zone, lenient cast or further pattern matching is involved.
    """
    t = _col(text)
    day = F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd")
    hh = F.substring(t, 12, 2).cast("long")
    mi = F.substring(t, 15, 2).cast("long")
    ss = F.substring(t, 18, 2).cast("long")
    frac = F.substring(t, 21, 6)
    frac_us = F.when(F.length(t) <= 19, F.lit(0).cast("long")).otherwise(F.rpad(frac, 6, "0").cast("long"))
    ok = t.rlike(TIME_TEXT_PATTERN) & day.isNotNull() & (hh < 24) & (mi < 60) & (ss < 60)
    micros = (
        F.unix_date(day).cast("long") * MICROS_PER_DAY
        + hh * MICROS_PER_HOUR
        + mi * MICROS_PER_MINUTE
        + ss * MICROS_PER_SECOND
        + frac_us
    )
    return F.when(ok, F.timestamp_micros(micros))


# Granule start stamp in an object name: _s<yyyy><DDD><HH><mm><ss><tenths>
START_STAMP_PATTERN = r"_s(\d{4})(\d{3})(\d{2})(\d{2})(\d{2})(\d)"


def granule_start(name) -> Column:
    """Start instant from the ``_s`` stamp of a granule or series file name (null if absent)."""
    n = _col(name)

    def part(i):
        return F.regexp_extract(n, START_STAMP_PATTERN, i).cast("long")

    jan1 = F.make_date(part(1).cast("int"), F.lit(1), F.lit(1))
    day = F.date_add(jan1, (part(2) - 1).cast("int"))
    micros = (
        F.unix_date(day).cast("long") * MICROS_PER_DAY
        + part(3) * MICROS_PER_HOUR
        + part(4) * MICROS_PER_MINUTE
        + part(5) * MICROS_PER_SECOND
        + part(6) * 100_000
    )
    return F.when(n.rlike(START_STAMP_PATTERN), F.timestamp_micros(micros))

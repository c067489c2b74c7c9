"""Packed netCDF-style variables: fill mask, unsigned shorts, scale and offset, time units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flashframe.functions.timecols import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE

# Microseconds per time unit accepted in '<unit> since <epoch>' texts.
UNIT_MICROS = {
    "microseconds": 1,
    "milliseconds": 1_000,
    "seconds": 1_000_000,
    "minutes": MICROS_PER_MINUTE,
    "hours": MICROS_PER_HOUR,
    "days": MICROS_PER_DAY,
}

UNITS_PATTERN = r"(?i)^\s*([a-z]+)\s+since\s+(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(\.\d+)?\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unsigned_raw(raw, fill_value, packed_unsigned) -> Column:
    """Raw short as an int: null when equal to the fill value, +65536 when negative and unsigned."""
    r = _col(raw).cast("int")
    return (
        F.when(_col(raw) == _col(fill_value), F.lit(None).cast("int"))
        .when((r < 0) & _col(packed_unsigned), r + F.lit(65536))
        .otherwise(r)
    )


def unpack(raw, fill_value, packed_unsigned, scale, add_offset) -> Column:
    """``unsigned_raw * scale + add_offset`` in double precision; null for fill values."""
    return unsigned_raw(raw, fill_value, packed_unsigned).cast("double") * _col(scale) + _col(add_offset)


def unit_micros(units) -> Column:
    """Microseconds per unit named in a ``<unit> since <epoch>`` text; null when unknown."""
    unit = F.lower(F.regexp_extract(_col(units), UNITS_PATTERN, 1))
    expr = F.lit(None).cast("long")
    for name, micros in UNIT_MICROS.items():
        expr = F.when(unit == name, F.lit(micros).cast("long")).otherwise(expr)
    return expr


def units_epoch(units) -> Column:
    """Epoch of a ``<unit> since <yyyy-MM-dd HH:mm:ss[.fraction]>`` text as a UTC instant."""
    from flashframe.functions.timecols import parse_utc_time

    u = _col(units)
    clock = F.regexp_extract(u, UNITS_PATTERN, 2)
    frac = F.regexp_extract(u, UNITS_PATTERN, 3)
    # Keep at most six fractional digits: the epoch is resolved to the microsecond.
    text = F.concat(clock, F.when(frac == "", F.lit("")).otherwise(F.substring(frac, 1, 7)))
    return F.when(u.rlike(UNITS_PATTERN), parse_utc_time(text))


def offset_to_time(offset, units) -> Column:
    """Epoch of ``units`` plus ``offset`` units, rounded half away from zero to the microsecond."""
    epoch = units_epoch(units)
    step = unit_micros(units)
    delta = F.round(_col(offset) * step.cast("double"), 0).cast("long")
    return F.when(
        epoch.isNotNull() & step.isNotNull(),
        F.timestamp_micros(F.unix_micros(epoch) + delta),
    )

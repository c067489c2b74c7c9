"""Shared test helpers: DuckDB reference runs and order-insensitive comparison of results."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "granule_objects",
    "granule_payloads",
    "staged_files",
    "flash_lat",
    "flash_lon",
    "flash_energy",
)


def data_dir(scale: str) -> str:
    """Folder of one table set, e.g. ``sf0.01``, under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _epoch_micros(v: dt.datetime) -> int:
    if v.tzinfo is None:
        v = v.replace(tzinfo=dt.timezone.utc) if os.environ.get("TZ", "UTC") == "UTC" else v.astimezone()
    return round(v.timestamp() * 1_000_000)


def norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        return ("ts", _epoch_micros(v))
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 9) -> Counter:
    return Counter(tuple(norm(x, digits) for x in r) for r in rows)


def diff(spark_rows, duck, digits: int = 9) -> str:
    a, b = normalise(spark_rows, digits), normalise(duck, digits)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return f"rows {sum(a.values())} vs {sum(b.values())}; spark only {only_a}; sql only {only_b}"

"""Granules: hourly object listings, fetched payloads and their decoding into flashes.

A listing has one row per object (``object_key, size_bytes``); :func:`list_objects` builds it
from a real store by listing the hourly prefixes in parallel tasks, reading no payload bytes.
Payloads have one row per fetched granule with its packed variables as arrays (``time_raw``,
``lat``, ``lon``, ``energy_raw``) and their fill value, unsigned flag, scales, offsets and
time units.
Decoding is done with higher-order array functions in the JVM.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flashframe.functions.names import granule_of_nc, is_netcdf, key_file_name
from flashframe.functions.packed import unpack
from flashframe.functions.timecols import DEFAULT_PRODUCT, hour_prefix, utc_literal

PREFIX_PATTERN = r"^([^/]*/[^/]*/[^/]*/[^/]*/)"


def key_prefix(key) -> F.Column:
    """The ``<product>/yyyy/DDD/HH/`` part of an object key (empty if the key is shallower)."""
    k = F.col(key) if isinstance(key, str) else key
    return F.regexp_extract(k, PREFIX_PATTERN, 1)


def hour_grid(
    spark: SparkSession,
    start: dt.date,
    end: dt.date,
    hours: Sequence[int] | None = None,
    product: str = DEFAULT_PRODUCT,
) -> DataFrame:
    """One row per (date, hour) from ``start`` to ``end`` inclusive: ``hour_start, prefix``.

    ``hours`` is a list of integers (13 is hour 13). Built from one generated row, no join.
    """
    hours = list(range(24)) if hours is None else [int(h) for h in hours]
    bad = [h for h in hours if not 0 <= h <= 23]
    if bad:
        raise ValueError(f"hours must be in 0..23, got {bad}")
    if end < start:
        raise ValueError("end date is before start date")
    days = (end - start).days
    grid = (
        spark.range(1)
        .select(F.explode(F.sequence(F.lit(0), F.lit(days))).alias("d"))
        .select("d", F.explode(F.array_distinct(F.array(*[F.lit(h) for h in hours]))).alias("h"))
        .select(
            F.timestamp_micros(
                F.unix_micros(utc_literal(start)) + F.col("d").cast("long") * 86_400_000_000 + F.col("h").cast("long") * 3_600_000_000
            ).alias("hour_start")
        )
    )
    return grid.select("hour_start", hour_prefix("hour_start", product).alias("prefix"))


def prefixes_for_hours(hour_starts: Iterable[dt.datetime], product: str = DEFAULT_PRODUCT) -> list[str]:
    """``<product>/yyyy/DDD/HH/`` for UTC hour starts, computed on the driver."""
    out = []
    for h in hour_starts:
        h = h.astimezone(dt.timezone.utc) if h.tzinfo else h
        out.append(f"{product}/{h.year:04d}/{h.timetuple().tm_yday:03d}/{h.hour:02d}/")
    return out


def list_objects(spark: SparkSession, root: str, prefixes: Sequence[str]) -> DataFrame:
    """Listing of real objects under ``root/<prefix>``: ``object_key, size_bytes, last_modified``.

    The prefixes are spread over tasks, and each task lists its prefixes through ``pyarrow.fs``
    (local, HDFS or S3 paths), reading no object content. Zero-byte objects are listed too (a
    Spark file scan would skip them), and a prefix that does not exist lists nothing. The
    object key is the prefix plus the file name.
    """
    from flashframe.sinks.files import arrow_uri

    uri = arrow_uri(root.rstrip("/"))
    wanted = list(dict.fromkeys(prefixes))
    if not wanted:
        return spark.createDataFrame([], "object_key string, size_bytes long, last_modified timestamp")
    parts = max(1, min(len(wanted), spark.sparkContext.defaultParallelism))
    prefix_df = spark.createDataFrame([(q,) for q in wanted], "prefix string").repartition(parts)

    def list_prefixes(batches):
        import pyarrow as pa
        import pyarrow.fs as pafs

        fs, base = pafs.FileSystem.from_uri(uri)
        for batch in batches:
            keys, sizes, times = [], [], []
            for q in batch.column("prefix").to_pylist():
                selector = pafs.FileSelector(f"{base}/{q.rstrip('/')}", allow_not_found=True, recursive=False)
                for info in fs.get_file_info(selector):
                    if info.type == pafs.FileType.File:
                        keys.append(q + info.base_name)
                        sizes.append(info.size)
                        times.append(info.mtime)
            yield pa.RecordBatch.from_pydict(
                {"object_key": keys, "size_bytes": sizes, "last_modified": times},
                schema=pa.schema(
                    [("object_key", pa.string()), ("size_bytes", pa.int64()), ("last_modified", pa.timestamp("us", tz="UTC"))]
                ),
            )

    return prefix_df.mapInArrow(list_prefixes, "object_key string, size_bytes long, last_modified timestamp")


def manifest(listing: DataFrame, prefixes: Sequence[str] | None = None, product: str = DEFAULT_PRODUCT) -> DataFrame:
    """Objects under any of ``prefixes`` (any suffix), or of every listed hour of ``product``: ``path, file_name, length``.

    Keys are matched to prefixes with an equi-join on the key's four-level prefix, so the
    listing is never compared with every prefix. Repeated prefixes count once.
    """
    keyed = listing.select("object_key", "size_bytes", key_prefix("object_key").alias("prefix"))
    if prefixes is None:
        found = keyed.where(F.col("prefix").rlike(rf"^{re.escape(product)}/\d{{4}}/\d{{3}}/([01]\d|2[0-3])/$"))
    else:
        wanted = listing.sparkSession.createDataFrame([(p,) for p in dict.fromkeys(prefixes)], "prefix string")
        # The prefix list is a driver-side argument, so its size is known: broadcast it.
        found = keyed.join(F.broadcast(wanted), "prefix", "left_semi")
    return found.select(
        F.col("object_key").alias("path"),
        key_file_name("object_key").alias("file_name"),
        F.col("size_bytes").cast("long").alias("length"),
    )


def scan(listing: DataFrame, payloads: DataFrame, prefixes: Sequence[str] | None = None) -> DataFrame:
    """``.nc`` objects under the prefixes (or of every listed hour) that were fetched: ``path, file_name, length, nonempty``.

    An object with no fetched payload counts as missing and is skipped; zero-byte objects are
    kept and flagged.
    """
    objs = manifest(listing, prefixes).where(is_netcdf("file_name"))
    fetched = payloads.select(F.col("source_file").alias("file_name")).distinct()
    return objs.join(fetched, "file_name", "left_semi").select(
        "path", "file_name", "length", (F.col("length") > 0).alias("nonempty")
    )


def _unpack_array(raw: str, scale: str, offset: str) -> F.Column:
    return F.transform(
        F.col(raw), lambda r: unpack(r, F.col("fill_value"), F.col("packed_unsigned"), F.col(scale), F.col(offset))
    )


def arrays_ok() -> F.Column:
    """All four stored arrays are non-null and of equal length."""
    n = F.size("time_raw")
    return F.coalesce(
        F.col("time_raw").isNotNull()
        & F.col("lat").isNotNull()
        & F.col("lon").isNotNull()
        & F.col("energy_raw").isNotNull()
        & (F.size("lat") == n)
        & (F.size("lon") == n)
        & (F.size("energy_raw") == n),
        F.lit(False),
    )


def decode(payloads: DataFrame) -> DataFrame:
    """One row of decoded arrays per granule, with the time units and an ``ok`` flag.

    ``flash_energy`` and ``flash_time_offset_of_first_event`` apply fill mask, unsigned flag,
    scale and offset; ``flash_lat`` and ``flash_lon`` are widened to double. Null arrays stay null.
    """
    return payloads.select(
        "source_file",
        "time_units",
        F.transform("lat", lambda x: x.cast("double")).alias("flash_lat"),
        F.transform("lon", lambda x: x.cast("double")).alias("flash_lon"),
        _unpack_array("energy_raw", "energy_scale", "energy_add_offset").alias("flash_energy"),
        _unpack_array("time_raw", "time_scale", "time_add_offset").alias("flash_time_offset_of_first_event"),
        arrays_ok().alias("ok"),
    )


def element_rows(payloads: DataFrame, array: str) -> DataFrame:
    """One row per element of a non-null array: the payload's columns plus ``flash_idx, raw``."""
    return payloads.select("*", F.posexplode(array).alias("flash_idx", "raw")).withColumn(
        "flash_idx", F.col("flash_idx").cast("long")
    )


def flatten(payloads: DataFrame) -> DataFrame:
    """One row per flash of every consistent granule.

    ``source_file, flash_idx, ts_date, lon, lat, energy``; inconsistent or unreadable granules
    give no rows. Parallel arrays are zipped by position in the JVM.
    """
    from flashframe.functions.packed import units_epoch, unit_micros

    good = payloads.where(arrays_ok()).select(
        "*",
        F.unix_micros(units_epoch(F.col("time_units"))).alias("_epoch_us"),
        unit_micros(F.col("time_units")).cast("double").alias("_unit_us"),
    )
    z = good.select(
        "source_file",
        "_epoch_us",
        "_unit_us",
        "time_scale",
        "time_add_offset",
        "energy_scale",
        "energy_add_offset",
        "fill_value",
        "packed_unsigned",
        F.posexplode(F.arrays_zip("time_raw", "lat", "lon", "energy_raw")).alias("flash_idx", "z"),
    )
    fill, uns = F.col("fill_value"), F.col("packed_unsigned")
    offset = unpack(F.col("z.time_raw"), fill, uns, F.col("time_scale"), F.col("time_add_offset"))
    # The time units are parsed once per granule above, not once per flash.
    ts = F.timestamp_micros(F.col("_epoch_us") + F.round(offset * F.col("_unit_us"), 0).cast("long"))
    return z.select(
        "source_file",
        F.col("flash_idx").cast("long").alias("flash_idx"),
        ts.alias("ts_date"),
        F.col("z.lon").cast("double").alias("lon"),
        F.col("z.lat").cast("double").alias("lat"),
        unpack(F.col("z.energy_raw"), fill, uns, F.col("energy_scale"), F.col("energy_add_offset")).alias("energy"),
    )


def split_series(flashes: DataFrame) -> DataFrame:
    """Three rows per flash, ``series`` ene/lat/lon: ``series, source_file, flash_idx, ts_date, value``."""
    return (
        flashes.select(
            "source_file", "flash_idx", "ts_date", F.col("energy").alias("ene"), "lat", "lon"
        )
        .unpivot(["source_file", "flash_idx", "ts_date"], ["ene", "lat", "lon"], "series", "value")
        .select("series", "source_file", "flash_idx", "ts_date", "value")
    )


def series_files(flashes: DataFrame) -> DataFrame:
    """Series rows keyed by their CSV file: ``file_name, flash_idx, ts_date, value``."""
    long_rows = split_series(flashes)
    return long_rows.select(
        F.concat(granule_of_nc("source_file"), F.lit("."), F.col("series"), F.lit(".csv")).alias("file_name"),
        "flash_idx",
        "ts_date",
        "value",
    )


def status(payloads: DataFrame) -> DataFrame:
    """Per granule: ``status`` (ok, empty, inconsistent, unreadable) with flash and fill counts."""
    unreadable = (
        F.col("time_raw").isNull() | F.col("lat").isNull() | F.col("lon").isNull() | F.col("energy_raw").isNull()
    )
    n = F.size("time_raw")
    same = (F.size("lat") == n) & (F.size("lon") == n) & (F.size("energy_raw") == n)
    st = F.when(unreadable, "unreadable").when(~same, "inconsistent").when(n == 0, "empty").otherwise("ok")

    def count_where(arr, pred):
        return F.when(~unreadable, F.size(F.filter(arr, pred)).cast("long"))

    fill = F.col("fill_value")
    return payloads.select(
        "source_file",
        st.alias("status"),
        F.when(~unreadable & same, n.cast("long")).alias("flashes"),
        count_where("time_raw", lambda x: x == fill).alias("time_fill"),
        count_where("energy_raw", lambda x: x == fill).alias("energy_fill"),
        count_where("lat", lambda x: x.isNull()).alias("masked_lat"),
        count_where("lon", lambda x: x.isNull()).alias("masked_lon"),
    )


def hour_counts(listing: DataFrame, payloads: DataFrame | None = None) -> DataFrame:
    """Per hourly prefix: ``.nc`` objects, distinct start stamps, zero-byte objects.

    With ``payloads``, also the fetched granules, their flashes and whether any is unreadable
    or inconsistent (``bad``).
    """
    from flashframe.functions.timecols import START_STAMP_PATTERN

    nc = listing.where(is_netcdf("object_key")).select(
        key_prefix("object_key").alias("prefix"),
        key_file_name("object_key").alias("file_name"),
        "size_bytes",
    )
    if payloads is not None:
        p = payloads.select(
            F.col("source_file").alias("file_name"),
            F.when(arrays_ok(), F.size("time_raw")).alias("_n"),
            (~arrays_ok()).alias("_bad"),
        )
        nc = nc.join(p, "file_name", "left")
    aggs = [
        F.count(F.lit(1)).alias("objects"),
        F.count_distinct(F.regexp_extract("file_name", START_STAMP_PATTERN, 0)).alias("starts"),
        F.count(F.when(F.col("size_bytes") == 0, 1)).alias("zero_byte"),
    ]
    if payloads is not None:
        aggs += [
            F.count(F.col("_bad")).alias("fetched"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("flashes"),
            F.coalesce(F.max(F.col("_bad").cast("int")), F.lit(0)).alias("bad"),
        ]
    return nc.groupBy("prefix").agg(*aggs)


def completeness(listing: DataFrame, grid: DataFrame, expected: int = 180) -> DataFrame:
    """Each grid hour's ``.nc`` count and distinct start stamps against ``expected``; empty hours are 0."""
    counts = hour_counts(listing).select("prefix", "objects", "starts", "zero_byte")
    joined = grid.join(counts, "prefix", "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "hour_start",
        "prefix",
        F.coalesce("objects", zero).alias("objects"),
        F.coalesce("starts", zero).alias("starts"),
        F.coalesce("zero_byte", zero).alias("zero_byte"),
        (F.coalesce("starts", zero) >= expected).alias("complete"),
    )


def new_granules(payloads: DataFrame, staged_names: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Fetched granules whose name matches no staged file and no stored series file.

    ``staged_names`` and ``stored_files`` each have one column of series file names.
    """
    from flashframe.functions.names import granule_of_series_file

    known = staged_names.toDF("f").unionByName(stored_files.toDF("f")).select(
        granule_of_series_file("f").alias("granule")
    )
    return (
        payloads.select("source_file", granule_of_nc("source_file").alias("granule"))
        .join(known.distinct(), "granule", "left_anti")
        .select("source_file")
    )


__all__ = [
    "completeness",
    "decode",
    "element_rows",
    "flatten",
    "hour_counts",
    "hour_grid",
    "list_objects",
    "manifest",
    "new_granules",
    "prefixes_for_hours",
    "scan",
    "series_files",
    "split_series",
    "status",
]

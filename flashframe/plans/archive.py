"""Loading archived granule files, as they come from the satellite's archive, into one flash table.

Every load writes its flashes and one line per file under a number of its own and never touches earlier loads.
A file's rows are those of the last load that had it, so loading it again replaces them. The lines
are written last, as one file: a load that stops before has no effect, and its number is used again.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flashframe.scratch import scratch_path
from flashframe.sinks.files import overwrite_parquet, path_exists
from flashframe.sources.netcdf import UnreadableFile, Variable, read_variables
from flashframe.sources.tables import read_table

FLASH_DIMENSION = "number_of_flashes"
TIME = "flash_time_offset_of_first_event"
#: Columns of the flash table with the variables they come from.
FLASH_VARIABLES = {"ts_date": TIME, "lon": "flash_lon", "lat": "flash_lat", "energy": "flash_energy"}

FLASHES = "source_file string, flash_idx long, ts_date timestamp, lon double, lat double, energy double, load int"
FILES = "source_file string, flashes long, reason string, load int"

_EPOCH = re.compile(r"^seconds since (\d{4}-\d\d-\d\d)[ T](\d\d:\d\d:\d\d)(\.\d{1,6})?\d*(?: *(?:Z|UTC))?$")


def _instants(variable: Variable) -> np.ma.MaskedArray:
    """Microseconds since 1970 of time offsets in ``seconds since <UTC time>``."""
    found = _EPOCH.match(str(variable.attributes.get("units", "")).strip())
    if not found:
        raise UnreadableFile("has no usable time units")
    day, time, fraction = found.groups()
    epoch = dt.datetime.fromisoformat(f"{day}T{time}+00:00")
    start = int(epoch.timestamp()) * 1_000_000 + round(float(fraction or 0) * 1_000_000)
    seconds = variable.unpacked()
    micros = np.rint(np.where(np.isfinite(seconds.data), seconds.data, 0) * 1e6).astype(np.int64)
    return np.ma.array(start + micros, mask=seconds.mask | ~np.isfinite(seconds.data))


def flash_columns(content: bytes) -> dict[str, np.ma.MaskedArray]:
    """The flashes of one file, by column. Raises :class:`UnreadableFile` with the reason if it can't be used."""
    variables = read_variables(content)
    for name in FLASH_VARIABLES.values():
        if name not in variables:
            raise UnreadableFile(f"lacks {name}")
        if variables[name].dimensions != (FLASH_DIMENSION,) or variables[name].values.dtype.kind == "S":
            raise UnreadableFile(f"has no number per flash in {name}")
    return {c: _instants(variables[n]) if n == TIME else variables[n].unpacked() for c, n in FLASH_VARIABLES.items()}


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def array(values: np.ma.MaskedArray) -> pa.Array:
        return pa.array(values.data, mask=np.ma.getmaskarray(values))

    for batch in batches:
        for name, content in zip(batch["file_name"], batch["content"]):
            try:
                columns, reason = {c: array(v) for c, v in flash_columns(content.as_py() or b"").items()}, None
            except UnreadableFile as error:
                columns, reason = {c: None for c in FLASH_VARIABLES}, str(error)
            row = [pa.array([name.as_py()]), pa.array([reason], pa.string())]
            for column, values in columns.items():
                kind = pa.list_(pa.int64() if column == "ts_date" else pa.float64())
                row.append(pa.array([values], kind))
            yield pa.RecordBatch.from_arrays(row, names=["source_file", "reason", *columns])


def read_granule_files(files: DataFrame) -> DataFrame:
    """One row per file of ``files`` (``file_name, content``): ``source_file``, the ``reason`` why it can't be used or null, and
    arrays of its flashes' ``ts_date`` (microseconds since 1970), ``lon, lat`` and ``energy``, null for a rejected file."""
    schema = "source_file string, reason string, ts_date array<bigint>, lon array<double>, lat array<double>, energy array<double>"
    return files.select("file_name", "content").mapInArrow(_parsed, schema)


def load_granule_files(files: DataFrame, table: str) -> int:
    """Loads ``files`` (``file_name, content``) into the flash table in folder ``table``; returns the load's number.

    A file that can't be used gives no flashes and is listed in :func:`rejected_files`; the others are loaded all the same.
    Loading a file again replaces its flashes. ``files`` holds each name once.
    """
    spark = files.sparkSession
    load = (_lines(spark, table).agg(F.max("load")).first()[0] or 0) + 1
    parsed_path = scratch_path(spark, "parsed_granules")
    overwrite_parquet(read_granule_files(files), parsed_path)
    parsed = spark.read.parquet(parsed_path)
    flashes = parsed.where("reason IS NULL").select(
        "source_file", F.posexplode(F.arrays_zip("ts_date", "lon", "lat", "energy")).alias("flash_idx", "flash")
    )
    flashes = flashes.select(
        "source_file",
        F.col("flash_idx").cast("long").alias("flash_idx"),
        F.timestamp_micros("flash.ts_date").alias("ts_date"),
        *[F.col(f"flash.{c}").alias(c) for c in ("lon", "lat", "energy")],
    )
    overwrite_parquet(flashes, f"{table}/flashes/load={load}")
    found = F.when(F.col("reason").isNull(), F.size("lon")).otherwise(0)
    counts = parsed.select("source_file", found.cast("long").alias("flashes"), "reason")
    overwrite_parquet(counts, f"{table}/files/load={load}", single_file=True)
    return load


def _lines(spark: SparkSession, table: str) -> DataFrame:
    """One line per file and load."""
    path = f"{table}/files"
    return spark.read.schema(FILES).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], FILES)


def _latest(spark: SparkSession, table: str) -> DataFrame:
    last = F.max_by(F.struct("load", "flashes", "reason"), "load").alias("last")
    return _lines(spark, table).groupBy("source_file").agg(last).select("source_file", "last.*")


def loaded_flashes(spark: SparkSession, table: str) -> DataFrame:
    """The flash table: ``source_file, flash_idx, ts_date, lon, lat, energy``, each file as last loaded."""
    if not path_exists(spark, f"{table}/files"):
        return spark.createDataFrame([], FLASHES).drop("load")
    flashes = spark.read.schema(FLASHES).parquet(f"{table}/flashes")
    return flashes.join(_latest(spark, table), ["source_file", "load"], "left_semi").drop("load")


def rejected_files(spark: SparkSession, table: str) -> DataFrame:
    """Files whose last load found no usable content: ``source_file, reason``."""
    return _latest(spark, table).where("reason IS NOT NULL").select("source_file", "reason")


def archived_flashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads all archived granule files and returns their flashes."""
    table = scratch_path(spark, "archive")
    load_granule_files(read_table(spark, tables_dir, "granule_files"), table)
    return loaded_flashes(spark, table)

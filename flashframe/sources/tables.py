"""Reading the stored tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FLASH_SERIES = ("flash_lat", "flash_lon", "flash_energy")
SERIES_VALUE = {"flash_lat": "lat", "flash_lon": "lon", "flash_energy": "energy"}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` as a DataFrame; columns are pruned by later selects."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")

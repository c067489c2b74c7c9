"""Intermediate tables of one run, kept in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flashframe.scratch import scratch_path


def stored(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """Writes ``df`` once and reads it back, so that later steps neither repeat the work
    behind it nor depend on the executors that did it. A task reads thousands of a file's rows
    at once, so very long rows need a small ``rows_per_file``; 0 sets no limit."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shared_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Puts a small file on every machine; tasks open it as ``SparkFiles.get`` of the returned name."""
    path = spark._jvm.org.apache.hadoop.fs.Path(scratch_path(spark, name))
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(content))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return path.getName()

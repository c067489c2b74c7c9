"""Writing the series and coordinate tables.

Times are written as UTC text with microseconds (``yyyy-MM-dd HH:mm:ss.SSSSSS``) built from the
instant, so output never depends on the session zone and no precision is lost. Doubles are
written as Spark's decimal text, which reads back to the same double; NaN and null are empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flashframe.functions.timecols import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE, utc_date
from flashframe.scratch import cut_lineage, task_count

#: Names of the files that make up the last output of a folder; Spark's readers skip it.
CURRENT = "_current"


def utc_time_text(ts) -> F.Column:
    """``yyyy-MM-dd HH:mm:ss.SSSSSS`` of an instant in UTC (null stays null)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    m = F.unix_micros(t)
    in_day = F.pmod(m, F.lit(MICROS_PER_DAY))

    def two(v):
        return F.lpad(v.cast("string"), 2, "0")

    return F.concat(
        F.date_format(utc_date(t), "yyyy-MM-dd"),
        F.lit(" "),
        two((in_day / MICROS_PER_HOUR).cast("long")),
        F.lit(":"),
        two((F.pmod(in_day, F.lit(MICROS_PER_HOUR)) / MICROS_PER_MINUTE).cast("long")),
        F.lit(":"),
        two((F.pmod(in_day, F.lit(MICROS_PER_MINUTE)) / 1_000_000).cast("long")),
        F.lit("."),
        F.lpad(F.pmod(in_day, F.lit(1_000_000)).cast("string"), 6, "0"),
    )


def _inside(path: str, folder: str) -> bool:
    p, f = path.rstrip("/") + "/", folder.rstrip("/") + "/"
    return p.startswith(f)


def overwrite_parquet(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Replaces the whole table at ``path``; ``single_file`` writes one file (small tables only)."""
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Writes ``df`` partitioned by ``partition_col``, replacing only the partitions it holds."""
    (
        df.hint("rebalance", partition_col)  # a large partition is written by several tasks
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in any file system that Spark reads."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def append_table(df: DataFrame, path: str) -> str:
    """Creates the table at ``path`` on the first call and appends on later ones; returns the mode."""
    exists = path_exists(df.sparkSession, path)
    mode = "append" if exists else "errorifexists"
    df.write.mode(mode).parquet(path)
    return "append" if exists else "create"


def value_text(v) -> F.Column:
    """CSV text of a double: empty for null and NaN, else Spark's round-trip decimal text."""
    c = F.col(v) if isinstance(v, str) else v
    return F.when(c.isNull() | F.isnan(c), F.lit("")).otherwise(c.cast("string"))


def csv_line(ts, value) -> F.Column:
    """``<UTC time with microseconds>,<value>``, each field empty when missing."""
    return F.concat(F.coalesce(utc_time_text(ts), F.lit("")), F.lit(","), value_text(value))


def arrow_uri(path: str) -> str:
    """A path as ``pyarrow.fs`` reads it (``file:/x`` to ``file:///x``, ``s3a://`` to ``s3://``)."""
    if path.startswith("file:") and not path.startswith("file://"):
        return "file://" + path[len("file:"):]
    if path.startswith("s3a://"):
        return "s3://" + path[len("s3a://"):]
    return path if "://" in path else "file://" + path


def write_csv_files(rows: DataFrame, files: DataFrame, folder: str, watched: tuple[str, ...] = (), replace: bool = False) -> None:
    """Writes one headed CSV per file as ``folder/<file_name>``, replacing a file of that name.

    ``rows`` has ``file_name, order, ts_date, value``; ``files`` has ``file_name, header`` and
    may name files without rows, which get the header alone. Lines are assembled per file
    (a file is one granule, so its lines are bounded) in ``order``. Each task writes its files
    to a hidden temporary name and moves them into place, so a reader never sees a partial
    file, and a rerun rewrites the same names instead of adding new ones.

    With ``replace`` the output takes the place of all earlier ones: a list of its names is kept beside the
    files, and :func:`read_csv_files` reads no others. Files of earlier outputs are not deleted.
    """
    for w in watched:
        if _inside(folder, w) or _inside(w, folder):
            raise ValueError(f"{folder} overlaps the watched folder {w}")
    lines = rows.select("file_name", "order", csv_line("ts_date", "value").alias("line"))
    body = lines.groupBy("file_name").agg(F.array_sort(F.collect_list(F.struct("order", "line"))).alias("ls"))
    content = files.join(body, "file_name", "left").select(
        "file_name",
        F.concat(
            F.concat_ws(
                "\n",
                F.concat(F.array("header"), F.coalesce(F.transform("ls", lambda s: s["line"]), F.array().cast("array<string>"))),
            ),
            F.lit("\n"),
        ).alias("content"),
    )
    uri = arrow_uri(folder)

    def write(part):
        import uuid as _uuid

        import pyarrow.fs as pafs

        fs, base = pafs.FileSystem.from_uri(uri)
        fs.create_dir(base, recursive=True)
        tag = _uuid.uuid4().hex[:8]
        for r in part:
            tmp = f"{base}/.{r['file_name']}.{tag}.tmp"
            with fs.open_output_stream(tmp) as out:
                out.write(r["content"].encode("utf-8"))
            fs.move(tmp, f"{base}/{r['file_name']}")

    content.foreachPartition(write)
    if replace:
        overwrite_parquet(files.select("file_name").distinct(), f"{folder}/{CURRENT}")


def read_csv_files(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """Whole files written by :func:`write_csv_files`: ``file_name, content``."""
    found = spark.read.option("pathGlobFilter", glob).text(folder, wholetext=True)
    found = found.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("content"))
    current = f"{folder}/{CURRENT}"
    return found.join(spark.read.parquet(current), "file_name", "left_semi") if path_exists(spark, current) else found


def move_files(names: DataFrame, folder: str, target: str) -> None:
    """Moves ``folder/<file_name>`` to ``target/<file_name>`` for each row of ``names``, many at a time in tasks.

    The names are written down before the first move, so they may come from reading ``folder``. A task that is tried
    again passes over the files that are gone, and so does a call that repeats a stopped one.
    """
    written = cut_lineage(names.select("file_name").distinct().repartition(task_count(names.sparkSession)))
    source, aside = arrow_uri(folder), arrow_uri(target)

    def move(part):
        import pyarrow.fs as pafs

        fs, base = pafs.FileSystem.from_uri(source)
        _, goal = pafs.FileSystem.from_uri(aside)
        fs.create_dir(goal, recursive=True)
        there = lambda path: fs.get_file_info(path).type != pafs.FileType.NotFound
        for r in part:
            path = f"{base}/{r['file_name']}"
            if there(path):
                try:
                    fs.move(path, f"{goal}/{r['file_name']}")
                except OSError:
                    if there(path):  # else another try of this task was faster
                        raise

    written.foreachPartition(move)

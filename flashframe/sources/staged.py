"""Staged series CSV files: one row per file arrival (``file_name, staged_at, content``).

The same rows come from a landing folder read with ``spark.read.text(..., wholetext=True)``
(see :func:`read_landing_folder`) or from a table that snapshots one. Each file is parsed with
column expressions only: the whole text is split into lines, classified and typed in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flashframe.functions import csvlines
from flashframe.functions.names import granule_of_series_file, series_of_file


def read_landing_folder(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """Whole files of a landing folder as ``file_name, staged_at, content`` rows.

    ``staged_at`` is the file's modification time. Only ``file_name`` and the text are read.
    """
    return (
        spark.read.option("pathGlobFilter", glob)
        .text(folder, wholetext=True)
        .select(
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_modification_time").alias("staged_at"),
            F.col("value").alias("content"),
        )
    )


def latest_arrivals(staged: DataFrame) -> DataFrame:
    """One row per file name: its latest arrival (``file_name, staged_at, content, arrivals``)."""
    return staged.groupBy("file_name").agg(
        F.max("staged_at").alias("staged_at"),
        F.max_by("content", "staged_at").alias("content"),
        F.count(F.lit(1)).alias("arrivals"),
    )


def first_arrivals(staged: DataFrame) -> DataFrame:
    """One row per file name: its first arrival, as a file source that skips seen names reads it."""
    return staged.groupBy("file_name").agg(
        F.min("staged_at").alias("staged_at"),
        F.min_by("content", "staged_at").alias("content"),
        F.count(F.lit(1)).alias("arrivals"),
    )


def with_series(files: DataFrame, series: str | None = None) -> DataFrame:
    """Adds ``series`` (ene/lat/lon, null for other names); keeps one series when given."""
    out = files.withColumn("series", series_of_file("file_name"))
    if series is not None:
        if series not in csvlines.HEADERS:
            raise ValueError(f"series must be one of {sorted(csvlines.HEADERS)}, got {series!r}")
        out = out.where(F.col("series") == series)
    return out


def explode_lines(files: DataFrame) -> DataFrame:
    """One row per line of each file: ``file_name, series, line_no`` (0 = header), ``line``, ``kind``.

    ``kind`` is ``header``, ``blank``, ``data`` or ``bad``; data lines get ``ts_date`` and ``value``.
    """
    lines = files.select(
        "file_name",
        "series",
        F.posexplode(csvlines.content_lines("content")).alias("line_no", "line"),
    )
    kind = (
        F.when(F.col("line_no") == 0, "header")
        .when(csvlines.is_blank("line"), "blank")
        .when(csvlines.is_valid_data_line("line"), "data")
        .otherwise("bad")
    )
    lines = lines.withColumn("kind", kind)
    is_data = F.col("kind") == "data"
    return lines.select(
        "file_name",
        "series",
        F.col("line_no").cast("long").alias("line_no"),
        "line",
        "kind",
        F.when(is_data, csvlines.line_time("line")).alias("ts_date"),
        F.when(is_data, csvlines.line_value("line")).alias("value"),
    )


def series_rows(staged: DataFrame, series: str, arrivals: str = "latest") -> DataFrame:
    """Valid data lines of one series: ``ts_date, value, source_file`` (bad lines give no row)."""
    files = latest_arrivals(staged) if arrivals == "latest" else first_arrivals(staged)
    lines = explode_lines(with_series(files, series))
    return lines.where(F.col("kind") == "data").select(
        "ts_date", "value", F.col("file_name").alias("source_file")
    )


def bad_line_counts(staged: DataFrame, series: str | None = None, arrivals: str = "latest") -> DataFrame:
    """Per file: ``file_name, data_rows, bad_rows, blank_rows`` (the header excluded)."""
    files = latest_arrivals(staged) if arrivals == "latest" else first_arrivals(staged)
    lines = explode_lines(with_series(files, series))
    return lines.groupBy("file_name").agg(
        F.count(F.when(F.col("kind") == "data", 1)).alias("data_rows"),
        F.count(F.when(F.col("kind") == "bad", 1)).alias("bad_rows"),
        F.count(F.when(F.col("kind") == "blank", 1)).alias("blank_rows"),
    )


def route(staged: DataFrame) -> DataFrame:
    """One row per distinct file name: ``file_name, route`` (batch, stream or ignored)."""
    names = staged.select("file_name").distinct()
    return names.select(
        "file_name",
        F.when(F.col("file_name").endswith(".lat.csv") | F.col("file_name").endswith(".lon.csv"), "batch")
        .when(F.col("file_name").endswith(".ene.csv"), "stream")
        .otherwise("ignored")
        .alias("route"),
    )


def valid_line_array(content) -> F.Column:
    """Valid data lines after the header, as an array, in file order."""
    lines = csvlines.content_lines(content)
    body = F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0)))
    return F.filter(body, lambda ln: csvlines.is_valid_data_line(ln))


def file_checks(staged: DataFrame) -> DataFrame:
    """Validation of each file's latest arrival, without exploding lines.

    ``file_name, series, arrivals, header_ok, data_rows, blank_rows, bad_rows, crlf, truncated,
    quarantined``.
    """
    files = with_series(latest_arrivals(staged))
    # Lines are split and classified once per file (0 blank, 1 data, 2 bad); the separate
    # selects keep Spark from re-deriving them in every output column.
    split = files.select(
        "file_name", "series", "arrivals", "content", csvlines.content_lines("content").alias("lines")
    )
    classified = split.select(
        "file_name",
        "series",
        "arrivals",
        "content",
        F.get("lines", F.lit(0)).alias("header"),
        F.transform(
            F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(0))),
            lambda ln: F.when(csvlines.is_blank(ln), 0).when(csvlines.is_valid_data_line(ln), 1).otherwise(2),
        ).alias("kinds"),
    )
    expected_header = F.lit(None).cast("string")
    for s, h in csvlines.HEADERS.items():
        expected_header = F.when(F.col("series") == s, F.lit(h)).otherwise(expected_header)

    def count(kind):
        return F.size(F.filter("kinds", lambda k: k == kind)).cast("long")

    checked = classified.select(
        "file_name",
        "series",
        F.col("arrivals").cast("long").alias("arrivals"),
        F.coalesce(F.col("header") == expected_header, F.lit(False)).alias("header_ok"),
        count(1).alias("data_rows"),
        count(0).alias("blank_rows"),
        count(2).alias("bad_rows"),
        F.col("content").contains("\r\n").alias("crlf"),
        ((F.length("content") > 0) & ~F.col("content").endswith("\n")).alias("truncated"),
    )
    return checked.withColumn(
        "quarantined", ~F.col("header_ok") | (F.col("bad_rows") > 0) | F.col("truncated")
    )


def alignment(staged: DataFrame) -> DataFrame:
    """Per granule: valid line counts of its three files and whether they line up row for row.

    Each file's valid times are compared as arrays, so no line is exploded or shuffled.
    """
    files = with_series(latest_arrivals(staged)).where(F.col("series").isNotNull())
    per_file = files.select(
        granule_of_series_file("file_name").alias("granule"),
        "series",
        F.transform(valid_line_array("content"), lambda ln: csvlines.time_field(ln)).alias("times"),
    )
    g = per_file.groupBy("granule").agg(
        *[F.first(F.when(F.col("series") == s, F.col("times")), ignorenulls=True).alias(f"{s}_times") for s in ("ene", "lat", "lon")],
        *[F.max(F.when(F.col("series") == s, 1)).alias(f"has_{s}") for s in ("ene", "lat", "lon")],
    )

    def rows(s):
        return F.when(F.col(f"has_{s}") == 1, F.size(F.col(f"{s}_times")).cast("long"))

    aligned = (
        F.col("has_ene").isNotNull()
        & F.col("has_lat").isNotNull()
        & F.col("has_lon").isNotNull()
        & (F.col("ene_times") == F.col("lat_times"))
        & (F.col("lat_times") == F.col("lon_times"))
    )
    return g.select(
        "granule",
        rows("ene").alias("ene_rows"),
        rows("lat").alias("lat_rows"),
        rows("lon").alias("lon_rows"),
        F.coalesce(aligned, F.lit(False)).alias("aligned"),
    )

"""Profiles of the stored series: summary statistics, column profiles, time extents, slices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flashframe.functions.timecols import utc_date, utc_hour
from flashframe.operators.quantiles import exact_quantiles

QUARTILES = (0.25, 0.5, 0.75)
VALUE_STATS = ("count", "mean", "std", "min", "25%", "50%", "75%", "max")
TIME_STATS = ("count", "mean", "min", "25%", "50%", "75%", "max")

DESCRIBE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("statistic", T.StringType()),
        T.StructField("num_value", T.DoubleType()),
        T.StructField("time_value", T.TimestampType()),
    ]
)


def describe_series(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """count, mean, std, min, quartiles and max of each table's value column and ``ts_date``.

    ``tables`` maps a table name to ``(series, value column)``. Null and NaN are left out.
    Quartiles interpolate linearly at ``p*(n-1)``; time statistics are truncated to the
    microsecond. All columns go through one aggregate and one exact-quantile pass.
    """
    spark = next(iter(tables.values()))[0].sparkSession
    long_rows = None
    for name, (df, value_col) in tables.items():
        part = df.select(
            F.lit(name).alias("table_name"),
            F.explode(
                F.array(
                    F.struct(F.lit(value_col).alias("column_name"), F.col(value_col).cast("double").alias("v")),
                    F.struct(F.lit("ts_date").alias("column_name"), F.unix_micros("ts_date").cast("double").alias("v")),
                )
            ).alias("c"),
        ).select("table_name", "c.column_name", "c.v")
        long_rows = part if long_rows is None else long_rows.unionByName(part)
    long_rows = long_rows.where(F.col("v").isNotNull() & ~F.isnan("v"))

    stats = {
        (r["table_name"], r["column_name"]): r
        for r in long_rows.groupBy("table_name", "column_name")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("v").alias("mean"),
            (F.sum(F.col("v").cast("decimal(38,0)")) / F.count(F.lit(1))).alias("mean_exact"),
            F.stddev_samp("v").alias("std"),
            F.min("v").alias("min"),
            F.max("v").alias("max"),
        )
        .collect()
    }
    quarts = exact_quantiles(long_rows, ["table_name", "column_name"], "v", QUARTILES)

    import datetime as dt
    import math

    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

    def as_time(micros):
        if micros is None:
            return None
        return epoch + dt.timedelta(microseconds=int(math.floor(micros)))

    rows = []
    for name, (_, value_col) in tables.items():
        for column in (value_col, "ts_date"):
            s = stats.get((name, column))
            q = quarts.get((name, column), {})
            values = {
                "count": float(s["n"]) if s else 0.0,
                "mean": None if not s else (s["mean_exact"] if column == "ts_date" else s["mean"]),
                "std": s["std"] if s else None,
                "min": s["min"] if s else None,
                "25%": q.get(0.25),
                "50%": q.get(0.5),
                "75%": q.get(0.75),
                "max": s["max"] if s else None,
            }
            if column == "ts_date":
                for stat in TIME_STATS:
                    if stat == "count":
                        rows.append((name, column, stat, values[stat], None))
                    else:
                        rows.append((name, column, stat, None, as_time(values[stat])))
            else:
                for stat in VALUE_STATS:
                    rows.append((name, column, stat, values[stat], None))
    return spark.createDataFrame(rows, DESCRIBE_SCHEMA)


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: Spark type name, rows, non-missing rows (not null, not NaN), cells."""
    out = None
    for name, df in tables.items():
        fields = df.schema.fields
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for f in fields:
            present = F.col(f.name).isNotNull()
            if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
                present = present & ~F.isnan(f.name)
            aggs.append(F.count(F.when(present, 1)).alias(f"_nm_{f.name}"))
        counted = df.agg(*aggs)
        stacked = counted.select(
            F.lit(name).alias("table_name"),
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(f.name).alias("column_name"),
                            F.lit(f.dataType.simpleString()).alias("data_type"),
                            F.col(f"_nm_{f.name}").alias("non_missing"),
                        )
                        for f in fields
                    ]
                )
            ).alias("c"),
            F.col("_rows").alias("rows"),
        ).select(
            "table_name",
            "c.column_name",
            "c.data_type",
            F.col("rows").cast("long").alias("rows"),
            F.col("c.non_missing").cast("long").alias("non_missing"),
            (F.col("rows") * len(fields)).cast("long").alias("cells"),
        )
        out = stacked if out is None else out.unionByName(stacked)
    return out


def timestamp_counts(series: DataFrame, time: str = "ts_date") -> DataFrame:
    """Rows per non-null time, most frequent first, then by time."""
    return (
        series.where(F.col(time).isNotNull())
        .groupBy(time)
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc(time))
    )


def time_extent(series: DataFrame, time: str = "ts_date") -> DataFrame:
    """Earliest and latest non-null time (both null for no times)."""
    return series.agg(F.min(time).alias("earliest"), F.max(time).alias("latest"))


def distinct_days_hours(series: DataFrame, time: str = "ts_date") -> DataFrame:
    """One row: sorted distinct UTC dates and sorted distinct UTC hours of the non-null times.

    ``collect_set`` is combined map-side, so each task holds at most one entry per calendar
    day and per hour, never the rows themselves.
    """
    times = series.where(F.col(time).isNotNull()).select(utc_date(time).alias("day"), utc_hour(time).alias("hour"))
    return times.agg(
        F.array_sort(F.collect_set("day")).alias("days"),
        F.array_sort(F.collect_set("hour")).alias("hours"),
    )


def with_slice(points: DataFrame, time: str = "ts_date") -> DataFrame:
    """Adds UTC ``day`` (date) and ``hour`` (0-23) of the point time."""
    return points.withColumn("day", utc_date(time)).withColumn("hour", utc_hour(time))


def slice_sizes(points: DataFrame, k: int = 7, time: str = "ts_date") -> DataFrame:
    """Points per ``(day, hour)`` slice and the cluster count capped at that size."""
    return (
        with_slice(points, time)
        .groupBy("day", "hour")
        .agg(F.count(F.lit(1)).alias("points"))
        .withColumn("k_used", F.least(F.lit(k).cast("long"), F.col("points")).cast("int"))
    )

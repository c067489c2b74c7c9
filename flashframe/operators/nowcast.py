"""Forecasts of whether flashes go on in a square of the map, learned from earlier flashes.

Flashes are counted per box of ten minutes and one degree. What a forecast may see is the box itself, the half hour
before it and the squares around it, each count being sent to the boxes that see it, so one aggregate collects them all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flashframe.scratch import cut_lineage

MINUTES = 10
HISTORY = 3  # boxes before the present one
PENALTY = 1e-4

_FEATURES = [*[f"own{a}" for a in range(HISTORY + 1)], "around0", "around1", "active"]


def boxes(flashes: DataFrame) -> DataFrame:
    """Every box with flashes (``ts_date, lon, lat``), what a forecast may know of it, and whether flashes ``continued``.

    ``own0`` to ``own3`` are logarithms of the counts of the box and of those before it, ``around0, around1`` of the sums over the
    eight squares around it, and ``active`` is the number of these squares with flashes. Squares meet across the 180th meridian.
    """
    width = MINUTES * 60_000_000
    cell = lambda c: F.floor(c).cast("int")
    counted = flashes.groupBy(
        F.floor(F.unix_micros("ts_date") / width).cast("long").alias("i"), cell("lon").alias("x"), cell("lat").alias("y")
    ).count()
    # A count is seen by its own square one box earlier (as the outcome) and up to three later, and by the squares around it.
    views = [(ago, 0, 0) for ago in range(-1, HISTORY + 1)]
    views += [(ago, dx, dy) for ago in (0, 1) for dx in (-1, 0, 1) for dy in (-1, 0, 1) if dx or dy]
    view = F.explode(F.array(*[F.struct(*[F.lit(v).alias(n) for v, n in zip(way, ("ago", "dx", "dy"))]) for way in views]))
    east = F.col("x") + F.col("v.dx")
    seen = counted.withColumn("v", view).select(
        (F.col("i") + F.col("v.ago")).alias("i"),
        F.when(F.col("v.dx") == 0, F.col("x")).otherwise(F.pmod(east + 180, F.lit(360)) - 180).alias("x"),
        (F.col("y") + F.col("v.dy")).alias("y"),
        F.col("v.ago").alias("ago"),
        ((F.col("v.dx") == 0) & (F.col("v.dy") == 0)).alias("own"),
        "count",
    )
    total = lambda own, ago: F.sum(F.when((F.col("own") == own) & (F.col("ago") == ago), F.col("count")).otherwise(0))
    known = seen.groupBy("i", "x", "y").agg(
        total(True, 0).alias("flashes"),
        (total(True, -1) > 0).alias("continued"),
        *[F.log1p(total(True, a)).alias(f"own{a}") for a in range(HISTORY + 1)],
        *[F.log1p(total(False, a)).alias(f"around{a}") for a in (0, 1)],
        F.count(F.when(~F.col("own") & (F.col("ago") == 0), 1)).cast("double").alias("active"),
    )
    start = F.timestamp_micros(F.col("i") * width)
    return known.where("flashes > 0").select(
        start.alias("box_start"), F.col("x").alias("lon_cell"), F.col("y").alias("lat_cell"), "flashes", "continued", *_FEATURES
    )


def nowcast(flashes: DataFrame, start: dt.datetime) -> DataFrame:
    """Forecasts for all boxes from ``start`` on: ``box_start, lon_cell, lat_cell, flashes, continued, probability``.

    A logistic regression learns from the boxes whose following ten minutes end by ``start``. It also gets one made-up
    quiet box of either outcome, so that it can forecast from no history (then 0.5) or from one that always ended alike.
    """
    spark = flashes.sparkSession
    known = cut_lineage(VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(boxes(flashes)).drop(*_FEATURES))
    past = known.where(F.col("box_start") <= F.lit(start - dt.timedelta(minutes=2 * MINUTES)))
    quiet = spark.range(2).select(F.col("id").cast("double").alias("label"), *[F.lit(0.0).alias(c) for c in _FEATURES])
    quiet = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(quiet).select("label", "features")
    learned = past.select(F.col("continued").cast("double").alias("label"), "features").union(quiet)
    model = LogisticRegression(regParam=PENALTY).fit(learned)
    scored = model.transform(known.where(F.col("box_start") >= F.lit(start)))
    return scored.select(
        "box_start", "lon_cell", "lat_cell", "flashes", "continued", vector_to_array("probability")[1].alias("probability")
    )

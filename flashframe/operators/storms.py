"""Storms: groups of neighbouring boxes of time and space with many flashes.

Flashes are counted per box first, so what is linked and grouped is the boxes, of which a storm of any
number of flashes has few. A box's number orders boxes by time, longitude and latitude, and one step
in each of these is a constant added to it, so neighbours are found by an equi-join.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flashframe.operators.components import components
from flashframe.scratch import cut_lineage

MINUTES, DEGREES, LEAST_FLASHES = 10, 0.5, 5

_STEP_X, _STEP_T = 2**16, 2**32
_MIDDLE = 2**15  # keeps the places' part of a number positive


def storm_boxes(flashes: DataFrame, minutes: int = MINUTES, degrees: float = DEGREES) -> DataFrame:
    """Flashes per box: ``box`` (its number), ``time, x, y`` (its place in steps), ``flashes, lon, lat`` (sums).

    Boxes start at whole multiples of ``minutes`` since 1970 and of ``degrees``, lower edge included.
    """
    step = lambda c: (F.floor(F.col(c) / degrees)).cast("long")
    time = F.floor(F.unix_micros("ts_date") / (minutes * 60_000_000)).cast("long")
    placed = flashes.select(time.alias("time"), step("lon").alias("x"), step("lat").alias("y"), "lon", "lat")
    number = F.col("time") * _STEP_T + (F.col("x") + _MIDDLE) * _STEP_X + F.col("y") + _MIDDLE
    counted = placed.groupBy("time", "x", "y").agg(
        F.count("*").alias("flashes"), F.sum("lon").alias("lon"), F.sum("lat").alias("lat")
    )
    return counted.withColumn("box", number)


def storms(flashes: DataFrame, minutes: int = MINUTES, degrees: float = DEGREES, least: int = LEAST_FLASHES) -> DataFrame:
    """Storms among ``flashes`` (``ts_date, lon, lat``), each from its first to its last position.

    Boxes with at least ``least`` flashes belong to one storm if they touch in time and space, corners included, and so on
    through any chain of them. Returns per storm ``first_seen, box_lon, box_lat`` (its first box), ``last_seen``, ``boxes, flashes``
    and the mean position of its flashes in its first and last ``minutes``. A storm on the 180th meridian counts as two.
    """
    active = cut_lineage(storm_boxes(flashes, minutes, degrees).where(F.col("flashes") >= least))
    # Half of the 26 neighbours: the others find the box from their side.
    steps = [t * _STEP_T + x * _STEP_X + y for t, x, y in product((-1, 0, 1), repeat=3) if (t, x, y) > (0, 0, 0)]
    near = active.select(F.col("box").alias("a"), F.explode(F.array(*[F.col("box") + s for s in steps])).alias("b"))
    links = near.join(active.select(F.col("box").alias("b")), "b", "left_semi").select("a", "b")
    joined = components(links)
    named = active.join(joined, active["box"] == joined["node"], "left").withColumn("storm", F.coalesce("component", "box"))
    moments = named.groupBy("storm", "time").agg(
        F.count("*").alias("boxes"), *[F.sum(c).alias(c) for c in ("flashes", "lon", "lat")]
    )
    position = F.struct((F.col("lon") / F.col("flashes")).alias("lon"), (F.col("lat") / F.col("flashes")).alias("lat"))
    found = moments.groupBy("storm").agg(
        F.min("time").alias("first"),
        F.max("time").alias("last"),
        F.sum("boxes").alias("boxes"),
        F.sum("flashes").alias("flashes"),
        F.min_by(position, "time").alias("start"),
        F.max_by(position, "time").alias("end"),
    )
    # A component is named by its smallest number, that of its first box.
    start_of = lambda c: F.timestamp_micros(F.col(c) * (minutes * 60_000_000))
    edge = lambda steps: (steps - _MIDDLE) * F.lit(float(degrees))
    return found.select(
        start_of("first").alias("first_seen"),
        edge(F.shiftright("storm", 16).bitwiseAND(_STEP_X - 1)).alias("box_lon"),
        edge(F.col("storm").bitwiseAND(_STEP_X - 1)).alias("box_lat"),
        start_of("last").alias("last_seen"),
        "boxes",
        "flashes",
        F.col("start.lon").alias("start_lon"),
        F.col("start.lat").alias("start_lat"),
        F.col("end.lon").alias("end_lon"),
        F.col("end.lat").alias("end_lat"),
    )

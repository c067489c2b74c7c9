"""Storms, density frames and granule traces on flashes made up for the tests."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from flashframe.operators import storms as ST
from flashframe.plans import trace

from helpers import data_dir, diff, duck_rows

UTC = dt.timezone.utc
FLASH = "ts_date timestamp, lon double, lat double"


def flood_filled(rows, least=5):
    """Storms by visiting box after box."""
    boxes = defaultdict(list)
    for time, lon, lat in rows:
        boxes[int(time.timestamp() // 600), int(lon // 0.5), int(lat // 0.5)].append((lon, lat))
    left = {b for b, own in boxes.items() if len(own) >= least}
    while left:
        storm, edge = set(), {min(left)}
        while edge:
            storm |= edge
            left -= edge
            edge = {b for b in left if any(all(abs(p - q) <= 1 for p, q in zip(a, b)) for a in edge)}
        mean = lambda t: tuple(sum(x) / len(x) for x in zip(*(f for b in storm if b[0] == t for f in boxes[b])))
        first, last = min(storm), max(storm)
        yield (first[0] * 600, first[1] / 2, first[2] / 2, last[0] * 600, len(storm), sum(len(boxes[b]) for b in storm), *mean(first[0]), *mean(last[0]))


def rounded(rows):
    return sorted(tuple(round(v.timestamp() if isinstance(v, dt.datetime) else v, 6) for v in r) for r in rows)


def test_storms_match_a_flood_fill(spark):
    dice = random.Random(3)
    midnight = dt.datetime(2024, 6, 9, tzinfo=UTC)
    rows = []
    for storm in range(12):  # drifting storms, one of which holds most flashes, and lone flashes between them
        lon, lat, start = dice.uniform(-110, 20), dice.uniform(-8, 8), dice.uniform(-200, 200)
        for i in range(3000 if storm == 0 else 150):
            at = dice.uniform(0, 90)
            rows.append((midnight + dt.timedelta(minutes=start + at), lon + at / 40 + dice.gauss(0, 0.3), lat + dice.gauss(0, 0.3)))
    rows += [(midnight + dt.timedelta(minutes=dice.uniform(-200, 200)), dice.uniform(-1, 1), 0.1) for _ in range(300)]
    found = ST.storms(spark.createDataFrame(rows, FLASH).repartition(5)).collect()
    assert rounded(found) == rounded(flood_filled(rows))
    assert any(r.first_seen.timestamp() < midnight.timestamp() <= r.last_seen.timestamp() for r in found)
    assert ST.storms(spark.createDataFrame([], FLASH)).count() == 0


def test_a_granule_of_any_single_table_is_traced(spark):
    ending = {"listed": ".nc", "fetched": ".nc", "staged": ".ene.csv", "lat": ".lat.csv", "lon": ".lon.csv", "ene": ".ene.csv"}
    tables = {
        place: spark.createDataFrame([(("p/" if place == "listed" else "") + place + ending[place], 4), ("x.nc.md5", 1)], f"{column} string, flash_idx long")
        for place, (_, column, _) in trace.PLACES.items()
    }
    got = {r.granule: r for r in trace.granule_trace(tables).collect()}
    assert set(got) == set(trace.PLACES)
    for place, r in got.items():
        assert [r.listed, r.fetched, r.staged] == [place == p for p in ("listed", "fetched", "staged")]
        assert (r.loaded, r.flashes, r.partial_flashes) == ((True, 1, 1) if place in trace.SERIES else (False, 0, 0))
    plan = trace.granule_trace(tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan

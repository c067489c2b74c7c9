"""Merged discharges and flash forecasts on flashes made up for the tests."""

import datetime as dt
import math
import random
from flashframe.operators import nowcast as NC

from helpers import data_dir

UTC = dt.timezone.utc
MIDNIGHT = dt.datetime(2024, 6, 9, tzinfo=UTC)
FLASH = "granule string, flash_idx long, ts_date timestamp, lon double, lat double, energy double"


def kilometres(a, b):
    """The haversine distance."""
    (lon1, lat1), (lon2, lat2) = [[math.radians(v) for v in p] for p in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def merged_one_by_one(rows):
    """Discharges by comparing all flashes with each other."""
    left = sorted(rows, key=lambda r: (r[2], r[0], r[1]))
    while left:
        group, edge = [], [left.pop(0)]
        while edge:
            at = edge.pop()
            group.append(at)
            near = [r for r in left if abs(r[2] - at[2]) <= dt.timedelta(milliseconds=330) and kilometres(r[3:5], at[3:5]) <= 16.5]
            left = [r for r in left if r not in near]
            edge += near
        first, energies = min(group, key=lambda r: (r[2], r[0], r[1])), [r[5] for r in group if r[5] is not None and not math.isnan(r[5])]
        yield (*first[:3], max(r[2] for r in group), *first[3:5], len(group), round(sum(energies), 6) if energies else None)


def test_forecast_rows_match_counting(spark):
    """Boxes and outcomes by counting, and a forecast that the future does not change."""
    dice = random.Random(8)
    rows = [
        (MIDNIGHT + dt.timedelta(seconds=dice.randrange(-40_000, 40_000)), dice.choice([-180, -1, 0, 179]) + dice.random(), dice.randrange(-2, 2) + 0.5)
        for _ in range(1500)
    ]
    columns = "ts_date timestamp, lon double, lat double"
    place = lambda r: (int(r[0].timestamp() // 600), math.floor(r[1]), math.floor(r[2]))
    counts = {}
    for r in rows:
        counts[place(r)] = counts.get(place(r), 0) + 1
    found = {(int(r.box_start.timestamp() // 600), r.lon_cell, r.lat_cell): r for r in NC.nowcast(spark.createDataFrame(rows, columns), MIDNIGHT).collect()}
    first = int(MIDNIGHT.timestamp() // 600)
    assert {b: (r.flashes, r.continued) for b, r in found.items()} == {
        b: (n, (b[0] + 1, *b[1:]) in counts) for b, n in counts.items() if b[0] >= first
    }
    cut = first + 20
    earlier = NC.nowcast(spark.createDataFrame([r for r in rows if place(r)[0] <= cut], columns), MIDNIGHT).collect()
    for r in earlier:
        assert abs(r.probability - found[int(r.box_start.timestamp() // 600), r.lon_cell, r.lat_cell].probability) < 1e-9
    alone = NC.nowcast(spark.createDataFrame(rows[:1], columns), rows[0][0] - dt.timedelta(hours=1)).collect()
    assert [(r.flashes, r.continued) for r in alone] == [(1, False)] and 0 < alone[0].probability < 1
    assert NC.nowcast(spark.createDataFrame([], columns), MIDNIGHT).count() == 0

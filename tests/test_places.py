"""Filled zones and pickup hotspots against plain recomputation over made-up coordinates."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from faretrail.functions.places import CELLS_PER_DEGREE
from faretrail.jobs.complete import complete, fill_missing_zones
from faretrail.plans.completion import fill_missing_zones as fill
from faretrail.plans.completion import hidden_zone_accuracy, known_points
from faretrail.plans.hotspots import pickup_hotspots
from tests.tables import ZONES

TRIPS = (
    "trip_id long, pickup_location_id int, dropoff_location_id int, "
    "pickup_longitude double, pickup_latitude double, dropoff_longitude double, dropoff_latitude double"
)


@pytest.fixture(scope="module")
def zones(spark):
    return spark.createDataFrame([(z[0], z[2]) for z in ZONES], "location_id int, zone_name string")


def point(rng, zone):
    return -70.0 - zone / 10 + rng.gauss(0, 0.01), 40.0 + rng.gauss(0, 0.01)


@pytest.fixture(scope="module")
def rows():
    """Made-up trips between five areas; some lack a zone, a point or both, and some come twice."""
    rng, made = random.Random(8), []
    for i in range(2000):
        ends = [rng.choice([1, 1, 1, 2, 3, 4, 5]) for _ in "pd"]
        points = [point(rng, z) for z in ends]
        stored = [None if rng.random() < 0.1 else z for z in ends]
        made.append((i, *stored, *points[0], *points[1]))
    nan, inf = math.nan, math.inf
    odd = [(0.0, 40.0), (-70.1, 0.0), (None, 40.0), (nan, 40.0), (-70.1, inf), (-0.0, 40.0), (1e300, -1e300), (12.0, -3.0), (-70.5, 40.0)]
    made += [(3000 + i, None, 77, *p, *odd[-1]) for i, p in enumerate(odd)]
    return made + made[:50]


def test_filled_zones(spark, zones, rows, tmp_path):
    complete(spark.createDataFrame(rows, TRIPS), zones, str(tmp_path / "out"))
    done = {r.trip_id: r for r in spark.read.parquet(str(tmp_path / "out/trips")).collect()}
    assert len(done) == 2009 == spark.read.parquet(str(tmp_path / "out/trips")).count()
    for trip_id, pickup, dropoff, *_ in rows:
        r = done[trip_id]
        for stored, now, filled in ((pickup, r.pickup_location_id, r.pickup_filled), (dropoff, r.dropoff_location_id, r.dropoff_filled)):
            unusable = 3000 <= trip_id < 3006
            assert (now, filled) == ((stored, False) if stored else (None, False) if unusable else (now, True))
            assert unusable or now in {1, 2, 3, 4, 5, 77}
    # Areas lie far apart, so the longitude tells the true zone.
    assert all(done[t].pickup_location_id == round((-70 - x) * 10) for t, _, _, x, *_ in rows if t < 2000)
    assert done[3008].pickup_location_id == 5
    accuracy = spark.read.parquet(str(tmp_path / "out/accuracy")).first()
    assert accuracy.hidden_count > 100 and accuracy.recovered_share == 1.0


def test_one_known_point_fills_all_and_none_fills_nothing(spark, zones):
    rows = [(1, None, 99, 5.0, 5.0, 6.0, 6.0), (2, None, None, -100.0, 80.0, None, 1.0), (3, 4, None, 1.0, 1.0, 0.0, 0.0)]
    for known in (True, False):
        trips = spark.createDataFrame(rows if known else rows[:2], TRIPS)
        got = {r.trip_id: (r.pickup_location_id, r.pickup_filled) for r in fill(trips, known_points(trips, zones)).collect()}
        assert got[1] == got[2] == ((4, True) if known else (None, False))
    empty = trips.limit(0)
    assert fill(empty, known_points(empty, zones)).count() == 0
    assert tuple(hidden_zone_accuracy(known_points(empty, zones)).first()) == (0, 0, None)


def test_hidden_zones_come_back(spark, data_root):
    folder = f"{data_root}/sf0.1"
    stored = spark.read.parquet(f"{folder}/historical_trips.parquet")
    done = fill_missing_zones(spark, folder)
    assert done.count() == stored.select("trip_id").distinct().count()
    zones = spark.read.parquet(f"{folder}/taxi_zones.parquet").selectExpr("LocationID AS location_id")
    trips = stored.withColumnsRenamed({"pickup_taxizone_id": "pickup_location_id", "dropoff_taxizone_id": "dropoff_location_id"})
    accuracy = hidden_zone_accuracy(known_points(trips, zones)).first()
    assert accuracy.hidden_count > 5000 and accuracy.recovered_share > 0.8


def brute_force_hotspots(points: dict[int, tuple[float, float]]) -> list[tuple]:
    cells = Counter((math.floor(CELLS_PER_DEGREE * x), math.floor(CELLS_PER_DEGREE * y)) for x, y in points.values())
    n, m = len(cells), sum(cells.values()) / len(cells)
    s = math.sqrt(sum((c - m) ** 2 for c in cells.values()) / n)
    scores = {}
    for x, y in cells:
        around = [cells[x + i, y + j] for i in (-1, 0, 1) for j in (-1, 0, 1) if (x + i, y + j) in cells]
        k, below = len(around), s * math.sqrt((n * len(around) - len(around) ** 2) / max(n - 1, 1))
        scores[x, y] = (sum(around) - k * m) / below if below else -math.inf
    hot, spots = {c for c in cells if scores[c] >= 2.576}, []
    while hot:
        spot, open_cells = set(), [min(hot)]
        while open_cells:
            x, y = open_cells.pop()
            if (x, y) in hot:
                hot.remove((x, y))
                spot.add((x, y))
                open_cells += [(x + i, y + j) for i in (-1, 0, 1) for j in (-1, 0, 1)]
        peak = min(spot, key=lambda c: (-cells[c], c))
        spots.append((*peak, len(spot), sum(cells[c] for c in spot), round(max(scores[c] for c in spot), 9)))
    return sorted(spots)


def test_hotspots_equal_brute_force(spark, rows):
    rng, points = random.Random(4), {}
    for i in range(9000):
        x, y = -73.9 + rng.random(), 40.2 + rng.random()
        if i % 3 == 0:  # a street that bends, and two separate ranks
            t = rng.random()
            x, y = rng.choice([(-73.7 + t / 10, 40.5 + t / 10), (-73.6 + t / 20, 40.6 - t / 9), (-73.0, 41.1), (-73.85, 40.25)])
        points[i] = (x, y)
    table = [(i, *p) for i, p in points.items()]
    table += table[:900] + [(-1, 0.0, 40.5), (-2, None, 40.5), (-3, -73.7, math.nan)]
    trips = spark.createDataFrame(table, "trip_id long, pickup_longitude double, pickup_latitude double")
    got = [(r.peak_x, r.peak_y, r.cell_count, r.trip_count, round(r.peak_score, 9)) for r in pickup_hotspots(trips).collect()]
    want = brute_force_hotspots(points)
    assert len(want) > 2 and max(w[2] for w in want) > 20 and sorted(got) == want
    assert pickup_hotspots(trips.limit(0)).count() == 0
    assert pickup_hotspots(spark.createDataFrame([(1, 5.0, 5.0)], trips.schema)).count() == 0

"""Waits, taxis needed, the ranking of zones and the order of stations against plain recomputation."""

from __future__ import annotations

import bisect
import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from faretrail import catalog
from faretrail.schemas import TRIP_LAYOUT
from tests.tables import ZONES, ZONE_LAYOUT, trip


@pytest.fixture(scope="module")
def rows():
    """Made-up trips: a third of all in one zone, some that end before they start, one two years later, and repeats."""
    rng, made = random.Random(12), []
    for _ in range(1500):
        start = dt.datetime(2018, 1, 23) + dt.timedelta(seconds=rng.randrange(5 * 86_400))
        pu, do = (1, rng.choice([1, 2])) if rng.random() < 0.33 else (rng.choice([1, 2, 3, 99]), rng.choice([1, 2, 3, 4, 5, 77]))
        row = trip(str(start), 1, 1.0, pu, do, 1, 10.0)
        made.append((*row[:2], start + dt.timedelta(seconds=rng.choice([-60, 0, 1, 300, 5000, 90_000])), *row[3:]))
    made.append(trip("2020-02-10 08:00:00", 1, 3.0, 4, 1, 1, 10.0))
    return made + made[:100]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("flows"))
    spark.createDataFrame(rows, TRIP_LAYOUT).repartition(5).write.parquet(f"{path}/yellow_trips.parquet")
    spark.createDataFrame(ZONES, ZONE_LAYOUT).write.parquet(f"{path}/taxi_zones.parquet")
    return path


def test_next_pickup_wait(spark, folder, rows):
    pickups, waits = defaultdict(list), defaultdict(list)
    for r in rows:
        pickups[r[7]].append(r[1])
    for times in pickups.values():
        times.sort()
    for r in rows:
        if r[2] > r[1] and r[8] in {z[0] for z in ZONES}:
            i = bisect.bisect_left(pickups[r[8]], r[2])
            waits[r[8], r[2].hour].append((pickups[r[8]][i] - r[2]).total_seconds() if i < len(pickups[r[8]]) else float("inf"))
    names = {z[0]: z[2] for z in ZONES}
    want = []
    for (zone, hour), found in sorted(waits.items()):
        median = sorted(found)[(len(found) - 1) // 2]
        want.append((zone, names[zone], hour, len(found), None if median == float("inf") else median))
    assert any(w[4] is None for w in want) and any((w[4] or 0) > 86_400 * 300 for w in want)
    assert [tuple(r) for r in catalog.next_pickup_wait(spark, folder).collect()] == want


def dense_shares(rows, ids):
    place = {z: i for i, z in enumerate(ids)}
    counts = np.zeros((len(ids), len(ids)))
    for r in rows:
        if r[7] in place and r[8] in place:
            counts[place[r[7]], place[r[8]]] += 1
    leaving = counts.sum(axis=1, keepdims=True)
    moves = np.where(leaving > 0, 0.85 * counts / np.maximum(leaving, 1) + 0.15 / len(ids), 1 / len(ids))
    system = np.vstack([moves.T - np.eye(len(ids)), np.ones(len(ids))])
    return np.linalg.lstsq(system, np.array([0.0] * len(ids) + [1.0]), rcond=None)[0]


def test_zone_rank_equals_dense_matrix(spark, folder, rows):
    got = catalog.zone_rank(spark, folder).collect()
    want = dict(zip([z[0] for z in ZONES], dense_shares(rows, [z[0] for z in ZONES])))
    assert sum(abs(r.stop_share - want[r.location_id]) for r in got) < 1e-8 and len(got) == len(ZONES)
    assert [r.stop_share for r in got] == sorted((r.stop_share for r in got), reverse=True)


def test_zone_rank_without_trips(spark, folder):
    from faretrail.plans.flows import zone_rank

    trips, zones = catalog.trips(spark, folder), catalog.zones(spark, folder)
    assert {r.stop_share for r in zone_rank(trips.limit(0), zones).collect()} == {0.2}
    assert zone_rank(trips, zones.limit(0)).count() == 0


def fewest_taxis(trips):
    """Trips less the most that can follow another in the same taxi, by augmenting paths."""
    after = [[j for j, b in enumerate(trips) if a[8] is not None and b[7] == a[8] and b[1] >= a[2]] for a in trips]
    before = {}

    def place(i, seen):
        for j in after[i]:
            if j not in seen:
                seen.add(j)
                if j not in before or place(before[j], seen):
                    before[j] = i
                    return True
        return False

    return len(trips) - sum(place(i, set()) for i in range(len(trips)))


def test_fleet_size_equals_matching(spark, rows):
    from faretrail.plans.occupancy import fleet_size
    from faretrail.schemas import TRIP_EXTRA_CANONICAL
    from faretrail.sources.trips import trips_to_canonical

    sample = rows[:300] + rows[1490:1510] + [(*r[:7], None, *r[8:]) for r in rows[:9]] + [(*r[:8], None, *r[9:]) for r in rows[:9]]
    days = defaultdict(list)
    for r in set(sample):
        if r[2] > r[1]:
            days[r[1].date()].append(r)
    got = fleet_size(trips_to_canonical(spark.createDataFrame(sample, TRIP_LAYOUT), TRIP_EXTRA_CANONICAL))
    assert [tuple(r) for r in got.collect()] == [(d, len(t), fewest_taxis(t)) for d, t in sorted(days.items())]


def test_fleet_size_moves_no_column_it_does_not_need(spark, rows):
    from faretrail.plans.occupancy import fleet_size
    from faretrail.schemas import TRIP_EXTRA_CANONICAL
    from faretrail.sources.trips import trips_to_canonical

    first = next(r for r in rows if r[2] > r[1] and None not in r[7:9])
    sample = [first, first, (*first[:11], None, 0.5, *first[13:]), (*first[:11], 0.5, None, *first[13:]), (*first[:16], None)]
    got = fleet_size(trips_to_canonical(spark.createDataFrame(sample, TRIP_LAYOUT), TRIP_EXTRA_CANONICAL))
    text = got._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in text.splitlines() if "Exchange hashpartitioning" in line]
    assert len(dealt) == 4 and "mark" in dealt[-1] and not any("tip_amount" in line for line in dealt)
    assert [r.trip_count for r in got.collect()] == [4]


def test_station_build_order(spark, folder, rows):
    on_map = {z[0]: z for z in ZONES if z[3] != "N/A"}
    counted = [(r[7], r[8]) for r in rows if r[7] != r[8] and {r[7], r[8]} <= set(on_map)]
    opened, served, want = [], 0, []
    while len(opened) < len(on_map):
        def total(z):
            return sum(z in t if not opened else set(t) <= {*opened, z} for t in counted)

        best = min((z for z in on_map if z not in opened), key=lambda z: (-total(z), z))
        now = total(best) if opened else 0
        want.append((len(opened) + 1, best, on_map[best][1], on_map[best][2], now - served, now))
        opened, served = [*opened, best], now
    assert served == len(counted) > 0
    assert [tuple(r) for r in catalog.station_build_order(spark, folder).collect()] == want


def test_station_build_order_without_trips(spark, folder):
    from faretrail.plans.flows import station_build_order

    trips, zones = catalog.trips(spark, folder), catalog.zones(spark, folder)
    assert [(r.location_id, r.served_trips) for r in station_build_order(trips.limit(0), zones).collect()] == [(1, 0), (2, 0), (3, 0)]
    assert station_build_order(trips, zones.limit(0)).count() == 0

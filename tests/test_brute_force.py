"""Analyses against plain-Python recomputation on random, heavily skewed made-up trips.

A third of the trips start in one zone inside one five-minute slot, so the
busiest key carries a third of all rows.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from faretrail import catalog
from faretrail.schemas import TRIP_LAYOUT, ZONE_LAYOUT
from tests.tables import HISTORICAL_LAYOUT, ZONES

EPOCH = dt.datetime(1970, 1, 1)
N = 3000


def _trips(rng):
    rows = []
    for i in range(N):
        if i % 3 == 0:
            pickup = dt.datetime(2018, 1, 25, 8, 0) + dt.timedelta(seconds=rng.randrange(300))
            pu = 1
        else:
            pickup = dt.datetime(2018, 1, 1) + dt.timedelta(seconds=rng.randrange(31 * 86400))
            pu = rng.choice([1, 2, 3, 4, 5, 6, None])
        passengers = rng.choice([0, 1, 2, 3, 4, None])
        distance = rng.choice([0.0, 1.25, 29.99, 30.0, 45.5, -2.0, None])
        total = round(rng.uniform(-20, 120), 2)
        do = rng.choice([1, 2, 3, 5, 7])
        rows.append(
            (2, pickup, pickup, passengers, distance, 1, "N", pu, do, rng.choice([1, 2]), total, 0.0, 0.5, 0.0, 0.0, 0.3, total)
        )
    return rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(11)
    path = str(tmp_path_factory.mktemp("skewed"))
    trips = _trips(rng)
    spark.createDataFrame(trips, TRIP_LAYOUT).repartition(7).write.parquet(f"{path}/yellow_trips.parquet")
    spark.createDataFrame(ZONES, ZONE_LAYOUT).write.parquet(f"{path}/taxi_zones.parquet")
    hist = [(i, "yellow", r[1], r[3], "CRD", r[16], r[7]) for i, r in enumerate(trips)]
    spark.createDataFrame(hist, HISTORICAL_LAYOUT).repartition(5).write.parquet(f"{path}/historical_trips.parquet")
    return path, trips


ZONE = {z[0]: z for z in ZONES}


def _money(values):
    values = [Decimal(str(v)) for v in values if v is not None]
    return float(sum(values)) if values else None


def test_rideshare_buckets(spark, folder):
    path, trips = folder
    groups = defaultdict(list)
    for r in trips:
        if r[3] is not None and r[3] < 3 and r[7] in ZONE:
            t = r[1]
            groups[(r[7], t.replace(minute=t.minute - t.minute % 5, second=0))].append(r[16])
    want = {k: (len(v), _money(v)) for k, v in groups.items()}
    got = {(r.pickup_location_id, r.time_bucket): (r.trip_count, r.total_amount) for r in catalog.rideshare_buckets(spark, path).collect()}
    assert got == want


def test_export_buckets(spark, folder):
    path, trips = folder
    groups = defaultdict(list)
    for r in trips:
        if r[7] in ZONE:
            mark = math.floor(int((r[1] - EPOCH).total_seconds()) / 300 + 0.5)
            label = (EPOCH + dt.timedelta(seconds=mark * 300)).strftime("%Y-%m-%d %H:%M:%S")
            groups[(r[7], label)].append(r[16])
    want = {k: (len(v), _money(v)) for k, v in groups.items()}
    got = {(r.pickup_location_id, r.time_bucket): (r.trip_count, r.total_amount) for r in catalog.export_buckets(spark, path).collect()}
    assert got == want


def test_pickups_by_borough(spark, folder):
    path, trips = folder
    want = Counter(ZONE[r[7]][1] for r in trips if r[7] in ZONE)
    got = {r.borough: r.trip_count for r in catalog.pickups_by_borough(spark, path).collect()}
    assert got == dict(want)


def test_top_routes_by_length(spark, folder):
    path, trips = folder
    counts = Counter(
        (r[4] >= 30, r[7], r[8]) for r in trips if r[4] is not None and r[7] in ZONE and r[8] in ZONE
    )
    want = []
    for is_long in (False, True):
        ranked = sorted(((-n, pu, do) for (lg, pu, do), n in counts.items() if lg == is_long))[:3]
        want += [(is_long, i + 1, pu, do, -n) for i, (n, pu, do) in enumerate(ranked)]
    got = [(r.is_long, r.route_rank, r.pickup_location_id, r.dropoff_location_id, r.trip_count)
           for r in catalog.top_routes_by_length(spark, path).collect()]
    assert got == want


def test_rideshare_total(spark, folder):
    path, trips = folder
    amounts = [Decimal(str(r[16])) for r in trips]
    m = float(sum(amounts)) / len(amounts)
    n = sum(1 for r in trips if r[3] is not None and r[3] < 3 and r[7] in ZONE)
    grouped = n * 0.3
    want = grouped * 0.3 * (0.6 * m - 5.0) + grouped * 0.7 * 2.0
    (got,) = catalog.rideshare_total(spark, path).first()
    assert got == want


def test_rideshare_route_total(spark, folder):
    path, trips = folder
    amounts = [Decimal(str(r[16])) for r in trips]
    m = float(sum(amounts)) / len(amounts)
    routes = Counter()
    for r in trips:
        if r[3] is not None and r[3] < 3 and r[7] in ZONE and r[8] in ZONE:
            t = r[1]
            routes[(r[7], r[8], t.replace(minute=t.minute - t.minute % 5, second=0))] += 1
    shared = [n for n in routes.values() if n >= 2]
    grouped = sum(shared) * 0.3
    want = (len(shared), sum(shared), grouped * 0.3 * (0.6 * m - 5.0) + grouped * 0.7 * 2.0)
    assert len(shared) > 0 and sum(shared) < sum(routes.values())
    assert tuple(catalog.rideshare_route_total(spark, path).first()) == want

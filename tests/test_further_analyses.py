"""Speeds, payment methods, busy taxis, matched rides, forecasts and fare estimates against plain recomputation."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import Counter, defaultdict

import pytest

from faretrail import catalog
from faretrail.schemas import TRIP_LAYOUT
from tests.tables import ZONES, ZONE_LAYOUT, trip, ts


def lasting(row, minutes):
    return (*row[:2], row[1] + dt.timedelta(minutes=minutes), *row[3:])


@pytest.fixture(scope="module")
def rows():
    """Made-up trips over four days with a busy route, repeats, trips of days, and missing values."""
    rng = random.Random(3)
    made = []
    for _ in range(600):
        start = dt.datetime(2018, 1, 23) + dt.timedelta(minutes=rng.randrange(4 * 1440))
        pu, do = rng.choice([(1, 2), (1, 2), (2, 1), (3, 3), (99, 1), (4, 5)])
        row = trip(str(start), rng.choice([0, 1, 2, 3, None]), rng.choice([0.0, 1.5, 40.0, None, float("nan")]), pu, do, 1, 10.0)
        made.append(lasting(row, rng.choice([-5, 0, 7, 30, 90, 2000])))
    made.append(lasting(trip("2018-02-10 08:00:00", 1, 3.0, 1, 2, 1, 10.0), 6 * 1440))
    missing = list(made[0])
    missing[1:4], missing[7:9] = (None, None, 1), (1, 2)
    return made + made[:40] + [tuple(missing)] * 2


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("further"))
    spark.createDataFrame(rows, TRIP_LAYOUT).write.parquet(f"{path}/yellow_trips.parquet")
    spark.createDataFrame(ZONES, ZONE_LAYOUT).write.parquet(f"{path}/taxi_zones.parquet")
    return path


def test_trip_speed_by_hour(spark, folder, rows):
    speeds, counts = defaultdict(list), Counter()
    for r in rows:
        hour = r[1].hour if r[1] else None
        counts[hour] += 1
        if r[1] and r[2] > r[1] and r[4] is not None and r[4] == r[4]:
            speeds[hour].append(r[4] / ((r[2] - r[1]).total_seconds() / 3600))
    found = {r.pickup_hour: r for r in catalog.trip_speed_by_hour(spark, folder).collect()}
    assert {h: (r.trip_count, r.speed_count) for h, r in found.items()} == {h: (n, len(speeds[h])) for h, n in counts.items()}
    assert all(r.mean_speed == (pytest.approx(statistics.fmean(speeds[h])) if speeds[h] else None) for h, r in found.items())


def test_peak_trips_under_way(spark, folder, rows):
    moving = [(r[1], r[2]) for r in rows if r[1] and r[2] > r[1]]
    midnights = [dt.datetime(2018, 1, 20) + dt.timedelta(i) for i in range(40)]
    best = {}
    for moment in sorted({*midnights, *(m for pair in moving for m in pair)}):
        n = sum(a <= moment < b for a, b in moving)
        if n > best.get(moment.date(), (0,))[0]:
            best[moment.date()] = (n, moment)
    found = catalog.peak_trips_under_way(spark, folder).collect()
    assert {r.trip_date: (r.peak_trips, r.peak_time) for r in found} == best


def test_rideshare_matching(spark, folder, rows):
    known = {z[0] for z in ZONES}
    routes = defaultdict(list)
    for r in {repr(r): r for r in rows}.values():
        if r[3] is not None and r[3] < 3 and r[7] in known and r[8] in known:
            routes[r[7], r[8]].append(r[1])
    expected = {}
    for route, starts in routes.items():
        free, pairs = None, 0
        for start in sorted(s for s in starts if s):
            if free and start - free <= dt.timedelta(minutes=5):
                free, pairs = None, pairs + 1
            else:
                free = start
        expected[route] = (len(starts), pairs)
    found = catalog.rideshare_matching(spark, folder).collect()
    assert {(r.pickup_location_id, r.dropoff_location_id): (r.trip_count, r.shared_rides) for r in found} == expected


def test_payment_methods(spark, tmp_path):
    fields = "pickup_datetime timestamp_ntz, pickup_taxizone_id int, total_amount double, passenger_count int, payment_type string, cab_type string"
    kinds = ["CRD", " credit ", "1", "Cas", "No ", "DIS", "UNK", None]
    made = [(ts("2013-05-01 00:00:00"), 1, 1.0, 1, k, "yellow") for k in kinds] + [(None, 1, 1.0, 1, "CSH", "yellow")]
    spark.createDataFrame(made, fields).write.parquet(f"{tmp_path}/historical_trips.parquet")
    found = [tuple(r) for r in catalog.payment_method_trends(spark, str(tmp_path)).collect()]
    assert found == [
        (None, "cash", 1, 1.0), ("2013-05", "card", 3, 0.375), ("2013-05", "cash", 1, 0.125),
        ("2013-05", "dispute", 1, 0.125), ("2013-05", "no charge", 1, 0.125), ("2013-05", "unknown", 2, 0.25),
    ]


def test_forecast_beats_the_zone_means(spark, data_root):
    folder, day = str(data_root / "sf0.1"), dt.date(2018, 1, 25)
    stored, learned = Counter(), Counter()
    for r in catalog.trips(spark, folder).selectExpr("cast(pickup_ts as date) d", "hour(pickup_ts) h", "pickup_location_id z").groupBy("d", "h", "z").count().collect():
        if r.d == day:
            stored[r.z, r.h] += r["count"]
        elif r.d and dt.date(2018, 1, 1) <= r.d < day:
            learned[r.z] += r["count"]
    found = catalog.demand_forecast(spark, folder).collect()
    assert len(found) == 265 * 24 and min(r.forecast_trips for r in found) >= 0
    error = sum((r.forecast_trips - stored[r.location_id, r.pickup_hour]) ** 2 for r in found)
    plain = sum((learned[r.location_id] / 24 / 24 - stored[r.location_id, r.pickup_hour]) ** 2 for r in found)
    assert error <= 0.75 * plain


def test_forecast_and_estimate_of_empty_and_odd_trips(spark, folder, rows):
    trips = catalog.trips(spark, folder).limit(0)
    empty = catalog.forecast.demand_forecast(trips, catalog.zones(spark, folder), dt.date(2018, 1, 1), dt.date(2018, 1, 25)).collect()
    assert len(empty) == len(ZONES) * 24 and {r.forecast_trips for r in empty} == {0.0}
    found = catalog.fare_estimate(spark, folder).collect()
    assert len(found) == sum(r[1] is not None and dt.date(2018, 1, 25) <= r[1].date() <= dt.date(2018, 1, 31) for r in rows)
    assert all(r.estimated_fare == 10.0 for r in found)


def test_fare_estimate_halves_the_median_error(spark, data_root):
    folder = str(data_root / "sf0.1")
    found = catalog.fare_estimate(spark, folder).where("fare_amount IS NOT NULL").collect()
    past = catalog.trips(spark, folder).sparkSession.read.parquet(f"{folder}/yellow_trips.parquet")
    middle = past.where("tpep_pickup_datetime >= '2018-01-01' AND tpep_pickup_datetime < '2018-01-25'").selectExpr("median(fare_amount) m").first().m
    error = statistics.median(abs(r.estimated_fare - r.fare_amount) for r in found)
    assert error <= 0.5 * statistics.median(abs(middle - r.fare_amount) for r in found)

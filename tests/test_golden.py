"""Worked answers on a handful of made-up trips, including row order."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from faretrail import catalog
from tests.tables import write_tables


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("golden")))


def rows(df):
    return [tuple(r) for r in df.collect()]


MEAN = (10.0 + 20.0 + 30.0 + 5.0 - 7.5 + 10.0 + 12.34) / 7


def model(n, g):
    grouped = n * g
    return grouped * 0.3 * (0.6 * MEAN - 5.0) + grouped * 0.7 * 2.0


def test_long_short_split(spark, folder):
    assert rows(catalog.trips_by_hour_and_length(spark, folder)) == [(10, 2, 3, 1), (23, 1, 0, 0)]
    longs = catalog.filter_long_trips(spark, folder).collect()
    assert len(longs) == 3 and any(math.isnan(r.trip_distance) for r in longs)
    assert sorted(r.trip_distance for r in catalog.filter_short_trips(spark, folder).collect()) == [-1.0, 0.0, 29.99]


def test_pickups_by_zone_and_borough(spark, folder):
    assert rows(catalog.pickups_by_zone(spark, folder)) == [
        (1, "East", "Alpha", 3),
        (2, "East", "Alpha", 1),
        (3, "West", "Gamma, Upper/Lower", 1),
        (4, "Unknown", "NV", 1),
    ]
    assert rows(catalog.pickups_by_borough(spark, folder)) == [("East", 4), ("Unknown", 1), ("West", 1)]


def test_peak_hours_and_top_k(spark, folder):
    assert rows(catalog.peak_hours(spark, folder)) == [(10, 6), (23, 1)]
    assert rows(catalog.top_k(spark, folder)) == [(1, 1, 3), (2, 2, 1), (3, 3, 1), (4, 4, 1)]


def test_routes(spark, folder):
    assert rows(catalog.long_trip_routes(spark, folder)) == [(1, 2, "Alpha", "Alpha", 2)]
    assert rows(catalog.short_trip_routes(spark, folder)) == [
        (1, 2, "Alpha", "Alpha", 1),
        (2, 1, "Alpha", "Alpha", 1),
        (3, 3, "Gamma, Upper/Lower", "Gamma, Upper/Lower", 1),
    ]
    top = rows(catalog.top_routes_by_length(spark, folder))
    assert [(r[0], r[1], r[2], r[3]) for r in top] == [
        (False, 1, 1, 2), (False, 2, 2, 1), (False, 3, 3, 3), (True, 1, 1, 2)
    ]


def test_rideshare_buckets_and_totals(spark, folder):
    got = rows(catalog.rideshare_buckets(spark, folder))
    ten = dt.datetime(2018, 1, 25, 10, 0)
    assert got == [
        (1, ten, 3, 40.0, "East", "Alpha"),
        (2, dt.datetime(2018, 1, 25, 10, 5), 1, 30.0, "East", "Alpha"),
        (4, ten, 1, 12.34, "Unknown", "NV"),
    ]
    (total,) = catalog.rideshare_total(spark, folder).first()
    (proposal,) = catalog.rideshare_proposal_total(spark, folder).first()
    assert total == pytest.approx(model(5, 0.3), rel=1e-12)
    assert proposal == pytest.approx(model(5, 0.05), rel=1e-12)
    assert total == pytest.approx(6 * proposal, rel=1e-12)


def test_nearest_marks(spark, folder):
    marks = {r.pickup_ts: r.bucket_id for r in catalog.bucket_nearest(spark, folder).collect()}
    base = int(dt.datetime(2013, 5, 1, 10, 0).replace(tzinfo=dt.timezone.utc).timestamp()) // 300
    assert marks[dt.datetime(2013, 5, 1, 10, 2, 29)] == base
    assert marks[dt.datetime(2013, 5, 1, 10, 2, 30)] == base + 1
    assert marks[None] is None
    labels = dict(rows(catalog.bucket_label(spark, folder)))
    assert labels[base] == "2013-05-01 10:00:00"
    assert labels[None] is None


def test_export_buckets_cross_midnight_and_null_time(spark, folder):
    got = rows(catalog.export_buckets(spark, folder))
    assert ("2014-01-01 00:00:00" in {r[1] for r in got})
    assert (2, None, 1, None, "East", "Alpha") in got
    # Unknown id 77 and NULL ids are dropped; the two halves of 10:02:29/10:02:30 split.
    assert {r[0] for r in got} == {1, 2}
    assert len(got) == 4
    (total,) = catalog.export_total(spark, folder).first()
    mean_h = (10.0 + 20.0 + 30.0 + 5.0 + 5.0 + 40.0) / 6
    grouped = 4 * 0.05
    assert total == pytest.approx(grouped * 0.3 * (0.6 * mean_h - 5.0) + grouped * 0.7 * 2.0, rel=1e-12)


def test_payment_trends_order(spark, folder):
    got = rows(catalog.sort_mixed_keys(spark, folder))
    assert [r[1] for r in got] == [0, 1, 2, 3]
    assert [r[0] for r in got] == [1, 2, 3, 4]


def test_repeats_and_unmatched(spark, folder):
    assert rows(catalog.repeated_rows_by_date(spark, folder)) == [(dt.date(2018, 1, 25), 7, 6, 1)]
    assert rows(catalog.unmatched_zone_trips(spark, folder)) == [("pickup", 99, 1, -7.5)]


def test_historical_payment_spellings_and_years(spark, folder):
    spellings = dict(rows(catalog.payment_distribution_historical(spark, folder)))
    assert spellings == {"CRD": 3, "CSH": 1, "Cash": 1, "No ": 1, "1": 1}
    years = rows(catalog.historical_trips_by_year(spark, folder))
    assert years[0] == (None, "green", 1, None)
    assert (2014, "yellow", 2, 10.0) in years


def test_session_time_zone_changes_nothing(spark, folder):
    names = ["pickup_hour", "pickup_date", "bucket_floor", "bucket_nearest", "bucket_label", "export_buckets"]
    before = {n: sorted(map(repr, rows(getattr(catalog, n)(spark, folder)))) for n in names}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = {n: sorted(map(repr, rows(getattr(catalog, n)(spark, folder)))) for n in names}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_empty_input(spark, tmp_path):
    from faretrail.schemas import TRIP_LAYOUT, ZONE_LAYOUT
    from tests.tables import HISTORICAL_LAYOUT, ZONES

    folder = str(tmp_path)
    spark.createDataFrame(ZONES, ZONE_LAYOUT).write.parquet(f"{folder}/taxi_zones.parquet")
    spark.createDataFrame([], TRIP_LAYOUT).write.parquet(f"{folder}/yellow_trips.parquet")
    spark.createDataFrame([], HISTORICAL_LAYOUT).write.parquet(f"{folder}/historical_trips.parquet")
    assert rows(catalog.rideshare_total(spark, folder)) == [(None,)]
    assert rows(catalog.rideshare_route_total(spark, folder)) == [(0, 0, None)]
    assert rows(catalog.export_total(spark, folder)) == [(None,)]
    assert rows(catalog.global_mean(spark, folder)) == [(None,)]
    assert rows(catalog.global_sum(spark, folder)) == [(None,)]
    assert rows(catalog.distance_stats(spark, folder)) == [(0, 30, None, None, None, None)]
    assert rows(catalog.rideshare_impact(spark, folder)) == []
    assert rows(catalog.peak_hours(spark, folder)) == []
    assert [r[1] for r in rows(catalog.rideshare_scenario_sweep(spark, folder))] == [None] * 6


def test_quantiles_with_an_hour_of_only_missing_distances(spark, folder):
    got = {r.pickup_hour: r for r in catalog.distance_quantiles_by_hour(spark, folder).collect()}
    # Hour 23 holds one trip with a NaN distance: counted as a row, no quantiles.
    assert got[23].trip_count == 0 and got[23].p50 is None
    assert got[10].trip_count == 5
    assert got[10].p25 <= got[10].p50 <= got[10].p75 <= got[10].p99
    assert {got[10].p25, got[10].p50, got[10].p75, got[10].p99} <= {30.0, 29.99, 0.0, -1.0}

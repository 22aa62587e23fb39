"""Laws that tie analyses together, checked on the larger test tables."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from faretrail import catalog
from faretrail.plans import rideshare
from faretrail.sources.trips import read_trips
from faretrail.sources.zones import read_zones
from tests.helpers import rows_of


def test_long_short_and_null_cover_every_trip(spark, sf_small):
    per_hour = catalog.trips_by_hour_and_length(spark, sf_small).toPandas()
    assert per_hour[["long_count", "short_count", "null_count"]].sum().sum() == catalog.trips(spark, sf_small).count()
    longs = dict(rows_of(catalog.long_trips_by_hour(spark, sf_small)))
    assert all(longs.get(h, 0) == n for h, n in zip(per_hour.pickup_hour, per_hour.long_count))


def test_borough_counts_sum_to_known_pickups(spark, sf_small):
    by_borough = sum(r.trip_count for r in catalog.pickups_by_borough(spark, sf_small).collect())
    by_zone = sum(r.trip_count for r in catalog.pickups_by_zone(spark, sf_small).collect())
    daily = sum(r.trip_count for r in catalog.daily_pickups_by_borough(spark, sf_small).collect())
    assert by_borough == by_zone == daily


def test_report_total_is_six_times_the_proposal(spark, sf_small):
    (total,) = catalog.rideshare_total(spark, sf_small).first()
    (proposal,) = catalog.rideshare_proposal_total(spark, sf_small).first()
    sweep = dict(rows_of(catalog.rideshare_scenario_sweep(spark, sf_small)))
    assert total == pytest.approx(6 * proposal, rel=1e-12)
    assert sweep[0.3] == total and sweep[0.05] == proposal
    per_borough = sum(r.total_impact for r in catalog.rideshare_impact_by_borough(spark, sf_small).collect())
    assert per_borough == pytest.approx(total, rel=1e-9)


def test_route_total_counts_only_trips_with_a_partner(spark, sf_small):
    buckets, trips, total = catalog.rideshare_route_total(spark, sf_small).first()
    shared = [r.trip_count for r in catalog.rideshare_route_buckets(spark, sf_small).collect() if r.trip_count >= 2]
    assert (buckets, trips) == (len(shared), sum(shared))
    (all_total,) = catalog.rideshare_total(spark, sf_small).first()
    assert abs(total) <= abs(all_total)


def test_bucket_impacts_follow_the_identity(spark, sf_small):
    (m,) = catalog.global_mean(spark, sf_small).first()
    for r in catalog.rideshare_impact(spark, sf_small).limit(500).collect():
        assert r.total_impact == pytest.approx(r.trip_count * 0.3 * (0.18 * m - 0.1), rel=1e-9)


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    trips = read_trips(spark, f"{sf_small}/yellow_trips.parquet")
    zones = read_zones(spark, f"{sf_small}/taxi_zones.parquet")
    a = rows_of(rideshare.rideshare_impact(trips, zones))
    b = rows_of(rideshare.rideshare_impact(trips.repartition(13, "total_amount"), zones))
    assert a == b


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_distance_quantiles_within_one_percent_of_rank(spark, data_root, tables):
    sf_small = str(data_root / tables)
    got = catalog.distance_quantiles_by_hour(spark, sf_small).toPandas()
    trips = catalog.trips(spark, sf_small).select(F.hour("pickup_ts").alias("h"), "trip_distance").toPandas()
    trips = trips.dropna()
    for _, row in got.iterrows():
        values = trips.loc[trips.h == row.pickup_hour, "trip_distance"].sort_values().reset_index(drop=True)
        n = len(values)
        assert row.trip_count == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")):
            v = row[col]
            ranks = values.index[values == v]
            assert len(ranks) > 0
            target = q * n
            assert min(abs(ranks.min() + 1 - target), abs(ranks.max() + 1 - target)) <= 0.01 * n + 1 or (
                ranks.min() + 1 <= target <= ranks.max() + 1
            )


def test_distinct_routes_are_exact(spark, sf_small):
    got = {r.pickup_date: (r.trip_count, r.route_count) for r in catalog.distinct_routes_by_date(spark, sf_small).collect()}
    trips = catalog.trips(spark, sf_small).toPandas()
    trips["d"] = pd.to_datetime(trips.pickup_ts).dt.date
    for d, group in trips.groupby("d"):
        pairs = group[["pickup_location_id", "dropoff_location_id"]].drop_duplicates()
        assert got[d] == (len(group), len(pairs))

"""The report job derives every analysis from its base aggregates; each must equal the direct analysis."""

from __future__ import annotations

import pytest

from faretrail import catalog
from faretrail.jobs import report
from tests.helpers import rows_of

ANALYSES = {"pickups_by_zone", "pickups_by_borough", "peak_hours", "payment_trends", "top_routes_by_length",
           "long_trips_by_hour", "short_trips_by_hour", "rate_code_distribution", "payment_distribution",
           "long_trip_routes", "short_trip_routes", "rideshare_buckets", "rideshare_impact",
           "pickups_by_zone_and_hour", "top_zones_by_hour", "daily_pickups_by_borough", "trips_by_hour_and_length",
           "long_trip_share_by_borough", "rate_code_by_hour", "rideshare_scenario_sweep",
           "rideshare_impact_by_borough", "rideshare_bucket_sizes", "distinct_routes_by_date", "trip_duration_by_hour",
           "trip_speed_by_hour", "peak_trips_under_way", "fare_components_by_payment_type", "rideshare_route_buckets",
           "rideshare_route_total", "pickups_by_service_zone", "airport_pickups_by_day"}


@pytest.fixture(scope="module")
def written(spark, sf_small, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("report") / "out")
    summary = {r.analysis: r for r in report.run(
        spark, f"{sf_small}/yellow_trips.parquet", f"{sf_small}/taxi_zones.parquet", out
    ).collect()}
    return summary


def test_every_analysis_written(written):
    assert len(written) == 36
    assert all(r.row_count >= 0 for r in written.values())


@pytest.mark.parametrize("name", sorted(ANALYSES | {"distance_stats", "rideshare_total", "rideshare_proposal_total", "unmatched_zone_trips"}))
def test_matches_direct_analysis(spark, sf_small, written, name):
    got = rows_of(spark.read.parquet(written[name].path))
    want = rows_of(getattr(catalog, name)(spark, sf_small))
    assert sorted(map(repr, got)) == sorted(map(repr, want))


def test_trips_are_scanned_once(spark, sf_small):
    plan = report.counted_levels(catalog.trips(spark, sf_small))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1

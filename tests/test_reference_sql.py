"""Every analysis against its reference SQL, run in DuckDB over the same tables.

Money is summed exactly in both engines, so results must be equal value for
value, not merely close.  Ordered analyses must also return rows in the
order the SQL gives where the order is fully determined.
"""

from __future__ import annotations

import pytest

from faretrail import catalog, streaming_catalog
from faretrail import catalog_sql as sql
from faretrail.jobs import release
from tests.conftest import duck_connection
from tests.helpers import rows_of, same_rows

CASES = {
    "scan_trips": (catalog.scan_trips, sql.SCAN_TRIPS),
    "scan_trips_historical": (catalog.scan_trips_historical, sql.SCAN_TRIPS_HISTORICAL),
    "sink_csv": (catalog.sink_csv, sql.ZONES_AS_STORED),
    "project_columns": (catalog.project_columns, sql.TRIPS_WITH_THRESHOLD),
    "rename_columns": (catalog.rename_columns, sql.ZONES_RENAMED),
    "flag_long_trips": (catalog.flag_long_trips, sql.TRIPS_FLAGGED_LONG),
    "filter_long_trips": (catalog.filter_long_trips, sql.LONG_TRIPS),
    "filter_short_trips": (catalog.filter_short_trips, sql.SHORT_TRIPS),
    "filter_shareable_trips": (catalog.filter_shareable_trips, sql.SHAREABLE_TRIPS),
    "pickup_hour": (catalog.pickup_hour, sql.PICKUP_HOURS),
    "pickup_date": (catalog.pickup_date, sql.PICKUP_DATES),
    "bucket_floor": (catalog.bucket_floor, sql.FLOOR_BUCKETS),
    "bucket_nearest": (catalog.bucket_nearest, sql.NEAREST_BUCKET_IDS),
    "bucket_label": (catalog.bucket_label, sql.BUCKET_LABELS),
    "impact_columns": (catalog.impact_columns, sql.IMPACT_PER_PICKUP_ID),
    "join_pickup_zone": (catalog.join_pickup_zone, sql.TRIPS_WITH_PICKUP_ZONE),
    "join_zone_pairs": (catalog.join_zone_pairs, sql.ZONE_COUNT_PAIRS),
    "join_route_zones": (catalog.join_route_zones, sql.ROUTES_WITH_ZONES),
    "attach_global_mean": (catalog.attach_global_mean, sql.TRIPS_WITH_GLOBAL_MEAN),
    "count_by_key": (catalog.count_by_key, sql.COUNT_PER_PICKUP_ID),
    "count_by_key_pair": (catalog.count_by_key_pair, sql.COUNT_PER_PAYMENT_TYPE_AND_DATE),
    "sum_counts_by_parent": (catalog.sum_counts_by_parent, sql.BOROUGH_COUNTS),
    "count_sum_by_bucket": (catalog.count_sum_by_bucket, sql.COUNT_REVENUE_PER_FLOOR_BUCKET),
    "summary_stats": (catalog.summary_stats, sql.DISTANCE_SUMMARY),
    "global_mean": (catalog.global_mean, sql.GLOBAL_MEAN_FARE),
    "global_sum": (catalog.global_sum, sql.GLOBAL_FARE_SUM),
    "sort_by_measure": (catalog.sort_by_measure, sql.PICKUP_IDS_POSITIONED),
    "sort_mixed_keys": (catalog.sort_mixed_keys, sql.PAYMENT_DATES_POSITIONED),
    "top_k": (catalog.top_k, sql.TOP_PICKUP_IDS),
    "pickups_by_zone": (catalog.pickups_by_zone, sql.PICKUPS_PER_ZONE),
    "pickups_by_borough": (catalog.pickups_by_borough, sql.PICKUPS_PER_BOROUGH),
    "peak_hours": (catalog.peak_hours, sql.BUSIEST_HOURS),
    "pickups_by_zone_and_hour": (catalog.pickups_by_zone_and_hour, sql.PICKUPS_PER_ZONE_AND_HOUR),
    "top_zones_by_hour": (catalog.top_zones_by_hour, sql.BUSIEST_ZONES_PER_HOUR_RANKED),
    "daily_pickups_by_borough": (catalog.daily_pickups_by_borough, sql.PICKUPS_PER_BOROUGH_AND_DAY_RANKED),
    "distance_stats": (catalog.distance_stats, sql.DISTANCE_SUMMARY_WITH_THRESHOLD),
    "long_trips_by_hour": (catalog.long_trips_by_hour, sql.LONG_TRIPS_PER_HOUR_RANKED),
    "short_trips_by_hour": (catalog.short_trips_by_hour, sql.SHORT_TRIPS_PER_HOUR_RANKED),
    "trips_by_hour_and_length": (catalog.trips_by_hour_and_length, sql.LENGTH_CLASSES_PER_HOUR_RANKED),
    "long_trip_share_by_borough": (catalog.long_trip_share_by_borough, sql.LENGTH_CLASSES_PER_BOROUGH_RANKED),
    "long_trip_routes": (catalog.long_trip_routes, sql.LONG_TRIP_ROUTES_RANKED),
    "short_trip_routes": (catalog.short_trip_routes, sql.SHORT_TRIP_ROUTES_RANKED),
    "route_counts_by_length": (catalog.route_counts_by_length, sql.ROUTES_PER_LENGTH_CLASS),
    "top_routes_by_length": (catalog.top_routes_by_length, sql.TOP_ROUTES_PER_LENGTH_CLASS_RANKED),
    "distinct_routes_by_date": (catalog.distinct_routes_by_date, sql.DISTINCT_ROUTES_PER_DATE_RANKED),
    "rate_code_distribution": (catalog.rate_code_distribution, sql.TRIPS_PER_RATE_CODE_RANKED),
    "payment_distribution": (catalog.payment_distribution, sql.TRIPS_PER_PAYMENT_TYPE_RANKED),
    "payment_trends": (catalog.payment_trends, sql.PAYMENT_TRENDS),
    "rate_code_by_hour": (catalog.rate_code_by_hour, sql.TRIPS_PER_RATE_CODE_AND_HOUR_RANKED),
    "rideshare_buckets": (catalog.rideshare_buckets, sql.SHAREABLE_BUCKETS_RANKED),
    "rideshare_impact": (catalog.rideshare_impact, sql.SHAREABLE_BUCKET_IMPACT_RANKED),
    "rideshare_total": (catalog.rideshare_total, sql.SHAREABLE_GRAND_TOTAL),
    "rideshare_proposal_total": (catalog.rideshare_proposal_total, sql.PROPOSAL_GRAND_TOTAL),
    "rideshare_scenario_sweep": (catalog.rideshare_scenario_sweep, sql.GRAND_TOTAL_PER_SHARE_RANKED),
    "rideshare_impact_by_borough": (catalog.rideshare_impact_by_borough, sql.SHAREABLE_IMPACT_PER_BOROUGH_RANKED),
    "export_buckets": (catalog.export_buckets, sql.EXPORT_BUCKETS_RANKED),
    "export_impact": (catalog.export_impact, sql.EXPORT_BUCKET_IMPACT_RANKED),
    "export_total": (catalog.export_total, sql.EXPORT_GRAND_TOTAL),
    "export_impact_by_month": (catalog.export_impact_by_month, sql.EXPORT_IMPACT_PER_MONTH_RANKED),
    "export_impact_current_layout": (catalog.export_impact_current_layout, sql.EXPORT_BUCKET_IMPACT_CURRENT_LAYOUT_RANKED),
    "pickups_by_zone_historical": (catalog.pickups_by_zone_historical, sql.PICKUPS_PER_ZONE_HISTORICAL),
    "pickups_by_borough_historical": (catalog.pickups_by_borough_historical, sql.PICKUPS_PER_BOROUGH_HISTORICAL),
    "peak_hours_historical": (catalog.peak_hours_historical, sql.BUSIEST_HOURS_HISTORICAL),
    "payment_distribution_historical": (catalog.payment_distribution_historical, sql.TRIPS_PER_PAYMENT_SPELLING_RANKED),
    "rideshare_buckets_historical": (catalog.rideshare_buckets_historical, sql.SHAREABLE_BUCKETS_HISTORICAL_RANKED),
    "historical_trips_by_year": (catalog.historical_trips_by_year, sql.TRIPS_PER_YEAR_AND_CAB_RANKED),
    "repeated_rows_by_date": (catalog.repeated_rows_by_date, sql.REPEATED_ROWS_PER_DATE_RANKED),
    "unmatched_zone_trips": (catalog.unmatched_zone_trips, sql.UNMATCHED_ZONE_IDS_RANKED),
    "trip_duration_by_hour": (catalog.trip_duration_by_hour, sql.DURATION_PER_HOUR_RANKED),
    "pickups_by_service_zone": (catalog.pickups_by_service_zone, sql.PICKUPS_PER_SERVICE_CLASS_RANKED),
    "rideshare_bucket_sizes": (catalog.rideshare_bucket_sizes, sql.SHAREABLE_BUCKET_SIZES_RANKED),
    "fare_components_by_payment_type": (catalog.fare_components_by_payment_type, sql.FARE_COMPONENTS_PER_PAYMENT_TYPE),
    "airport_pickups_by_day": (catalog.airport_pickups_by_day, sql.AIRPORT_PICKUPS_PER_DAY),
    "rideshare_route_buckets": (catalog.rideshare_route_buckets, sql.SHAREABLE_ROUTE_BUCKETS),
    "rideshare_route_total": (catalog.rideshare_route_total, sql.SHAREABLE_ROUTE_GRAND_TOTAL),
    "next_pickup_wait": (catalog.next_pickup_wait, sql.MEDIAN_WAIT_PER_ZONE_AND_HOUR_RANKED),
    "fleet_size": (catalog.fleet_size, sql.TAXIS_NEEDED_PER_DATE),
    "trip_release": (release.trip_release, sql.RELEASED_TRIPS),
    "stream_demand_alerts": (streaming_catalog.stream_demand_alerts, sql.UNUSUAL_HOURS),
    "stream_pickups_by_zone": (streaming_catalog.stream_pickups_by_zone, sql.PICKUPS_PER_ZONE),
    "stream_rideshare_buckets": (streaming_catalog.stream_rideshare_buckets, sql.SHAREABLE_BUCKETS),
    "stream_export_buckets": (streaming_catalog.stream_export_buckets, sql.EXPORT_BUCKETS),
    "stream_export_total": (streaming_catalog.stream_export_total, sql.STREAM_EXPORT_RUNNING_TOTAL),
}

# Analyses whose row order is fully determined and part of the result.
ORDERED = {
    "count_by_key", "sort_by_measure", "sort_mixed_keys", "top_k", "pickups_by_zone", "pickups_by_borough",
    "peak_hours", "pickups_by_zone_historical", "pickups_by_borough_historical", "peak_hours_historical",
    "long_trips_by_hour", "short_trips_by_hour", "long_trip_routes", "short_trip_routes", "top_routes_by_length",
    "top_zones_by_hour", "rate_code_distribution", "payment_distribution", "payment_distribution_historical",
    "payment_trends", "rate_code_by_hour", "rideshare_buckets", "rideshare_buckets_historical", "rideshare_impact",
    "export_buckets", "export_impact", "export_impact_current_layout", "historical_trips_by_year",
    "distinct_routes_by_date", "trips_by_hour_and_length", "daily_pickups_by_borough", "long_trip_share_by_borough",
    "rideshare_scenario_sweep", "rideshare_impact_by_borough", "export_impact_by_month", "unmatched_zone_trips",
    "repeated_rows_by_date", "pickups_by_service_zone", "rideshare_bucket_sizes", "trip_duration_by_hour",
    "fare_components_by_payment_type", "airport_pickups_by_day", "rideshare_route_buckets",
    "next_pickup_wait", "fleet_size",
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder_and_duck(request, data_root):
    folder = str(data_root / request.param)
    return folder, duck_connection(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder_and_duck, name):
    folder, con = folder_and_duck
    run, query = CASES[name]
    df = run(spark, folder)
    rel = con.sql(query)
    assert df.columns == rel.columns
    got = rows_of(df)
    want = [tuple(r) for r in rel.fetchall()]
    want = [tuple(float(v) if type(v).__name__ == "Decimal" else ("NaN" if isinstance(v, float) and v != v else v) for v in r) for r in want]
    assert len(got) == len(want)
    assert same_rows(got, want)
    if name in ORDERED:
        assert got == want

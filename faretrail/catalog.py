"""Runnable analyses over a folder of tables.

Each function takes a session and a folder holding ``yellow_trips.parquet``,
``historical_trips.parquet`` and ``taxi_zones.parquet`` and returns the
analysis as a lazy DataFrame.  They are the entry points a scheduler or a
notebook calls; the analyses themselves live in ``faretrail.plans``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.functions.scenario import EXPORT_SCENARIO
from faretrail.functions.scenario import impact_columns as scenario_columns
from faretrail.functions.timekeys import (
    bucket_label as _bucket_label,
    floor_bucket,
    nearest_bucket_id,
    pickup_date as _pickup_date,
    pickup_hour as _pickup_hour,
)
from faretrail.operators import aggregates, filters, lookup
from faretrail.operators.ordering import by_count_desc, with_position
from faretrail.plans import demand, distance, flows, forecast, historical, hotspots, occupancy, payments, quality, rideshare, routes, waits
from faretrail.schemas import TRIP_EXTRA_CANONICAL, ZONE_LAYOUT
from faretrail.session import new_state_path
from faretrail.sources.sinks import read_csv, write_csv
from faretrail.sources.trips import read_historical_trips, read_trips
from faretrail.sources.zones import read_zones

HISTORICAL_FIELDS = (
    "pickup_datetime",
    "pickup_taxizone_id",
    "total_amount",
    "passenger_count",
    "payment_type",
    "cab_type",
)


def trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_trips(spark, f"{folder}/yellow_trips.parquet")


def raw_trips(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/yellow_trips.parquet")


def historical_trips(spark: SparkSession, folder: str, fields=HISTORICAL_FIELDS) -> DataFrame:
    return read_historical_trips(spark, f"{folder}/historical_trips.parquet", fields)


def zones(spark: SparkSession, folder: str) -> DataFrame:
    return read_zones(spark, f"{folder}/taxi_zones.parquet")


# Sources and projections.


def scan_trips(spark: SparkSession, folder: str) -> DataFrame:
    return trips(spark, folder)


def scan_trips_historical(spark: SparkSession, folder: str) -> DataFrame:
    return read_historical_trips(spark, f"{folder}/historical_trips.parquet")


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    return zones(spark, folder)


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    return trips(spark, folder).select(
        "pickup_ts", "pickup_location_id", "total_amount", F.lit(filters.LONG_TRIP_MILES).alias("threshold")
    )


# Predicates and filters.

_ROUTE_VIEW = ("pickup_ts", "pickup_location_id", "dropoff_location_id", "trip_distance")


def flag_long_trips(spark: SparkSession, folder: str) -> DataFrame:
    return filters.flag_long_trips(trips(spark, folder).select(*_ROUTE_VIEW))


def filter_long_trips(spark: SparkSession, folder: str) -> DataFrame:
    return filters.long_trips(trips(spark, folder).select(*_ROUTE_VIEW))


def filter_short_trips(spark: SparkSession, folder: str) -> DataFrame:
    return filters.short_trips(trips(spark, folder).select(*_ROUTE_VIEW))


def filter_shareable_trips(spark: SparkSession, folder: str) -> DataFrame:
    view = trips(spark, folder).select("pickup_ts", "pickup_location_id", "passenger_count", "total_amount")
    return filters.shareable_trips(view)


# Scalar time keys.


def pickup_hour(spark: SparkSession, folder: str) -> DataFrame:
    return trips(spark, folder).select("pickup_ts", _pickup_hour(F.col("pickup_ts")).alias("pickup_hour"))


def pickup_date(spark: SparkSession, folder: str) -> DataFrame:
    return trips(spark, folder).select("pickup_ts", _pickup_date(F.col("pickup_ts")).alias("pickup_date"))


def bucket_floor(spark: SparkSession, folder: str) -> DataFrame:
    return trips(spark, folder).select("pickup_ts", floor_bucket(F.col("pickup_ts")).alias("time_bucket"))


def bucket_nearest(spark: SparkSession, folder: str) -> DataFrame:
    return scan_trips_historical(spark, folder).select(
        "pickup_ts", nearest_bucket_id(F.col("pickup_ts")).alias("bucket_id")
    )


def bucket_label(spark: SparkSession, folder: str) -> DataFrame:
    ids = scan_trips_historical(spark, folder).select(nearest_bucket_id(F.col("pickup_ts")).alias("bucket_id"))
    return ids.distinct().select("bucket_id", _bucket_label(F.col("bucket_id")).alias("time_bucket"))


def impact_columns(spark: SparkSession, folder: str) -> DataFrame:
    t = trips(spark, folder)
    counts = aggregates.count_by(t, "pickup_location_id").withColumn("mean_total_amount", aggregates.mean_fare(t))
    return counts.withColumns(scenario_columns(EXPORT_SCENARIO)).drop("mean_total_amount")


# Joins.


def join_pickup_zone(spark: SparkSession, folder: str) -> DataFrame:
    view = trips(spark, folder).select("pickup_ts", "pickup_location_id", "total_amount")
    return lookup.join_zone(view, zones(spark, folder), columns=("borough", "zone_name", "service_zone"))


def join_zone_pairs(spark: SparkSession, folder: str) -> DataFrame:
    z = zones(spark, folder)
    counts = aggregates.count_by(trips(spark, folder), "pickup_location_id").select(
        F.struct(F.col("pickup_location_id").alias("location_id"), "trip_count").alias("counted")
    )
    zone = z.select(F.struct(*z.columns).alias("zone"))
    pairs = counts.join(zone, F.col("counted.location_id") == F.col("zone.location_id"), "inner")
    return pairs.select(
        F.col("counted.location_id").alias("location_id"),
        F.col("counted.trip_count").alias("trip_count"),
        F.col("zone.location_id").alias("zone_location_id"),
        F.col("zone.borough").alias("borough"),
        F.col("zone.zone_name").alias("zone_name"),
        F.col("zone.service_zone").alias("service_zone"),
    )


def join_route_zones(spark: SparkSession, folder: str) -> DataFrame:
    counts = aggregates.count_by(trips(spark, folder), "pickup_location_id", "dropoff_location_id")
    return lookup.join_route_zones(counts, zones(spark, folder)).select(
        "pickup_location_id", "dropoff_location_id", "pickup_zone", "dropoff_zone", "trip_count"
    )


def attach_global_mean(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.attach_global_mean(trips(spark, folder))


# Aggregates.


def count_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return demand.pickup_counts_by_id(trips(spark, folder)).orderBy(*by_count_desc("pickup_location_id"))


def count_by_key_pair(spark: SparkSession, folder: str) -> DataFrame:
    return payments.payment_type_by_date(trips(spark, folder))


def sum_counts_by_parent(spark: SparkSession, folder: str) -> DataFrame:
    return demand.borough_counts(trips(spark, folder), zones(spark, folder))


def count_sum_by_bucket(spark: SparkSession, folder: str) -> DataFrame:
    return rideshare.floor_bucket_counts(trips(spark, folder))


def summary_stats(spark: SparkSession, folder: str) -> DataFrame:
    return distance.summary_stats(trips(spark, folder))


def global_mean(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.global_mean(trips(spark, folder))


def global_sum(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.global_sum(trips(spark, folder))


# Orderings.


def sort_by_measure(spark: SparkSession, folder: str) -> DataFrame:
    counts = demand.pickup_counts_by_id(trips(spark, folder))
    return with_position(counts, by_count_desc("pickup_location_id"))


def sort_mixed_keys(spark: SparkSession, folder: str) -> DataFrame:
    return payments.payment_trends_positioned(trips(spark, folder))


def top_k(spark: SparkSession, folder: str) -> DataFrame:
    return demand.top_pickup_ids(trips(spark, folder))


# Demand.


def pickups_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    return demand.pickups_by_zone(trips(spark, folder), zones(spark, folder))


def pickups_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    return demand.pickups_by_borough(trips(spark, folder), zones(spark, folder))


def peak_hours(spark: SparkSession, folder: str) -> DataFrame:
    return demand.peak_hours(trips(spark, folder))


def pickups_by_zone_and_hour(spark: SparkSession, folder: str) -> DataFrame:
    return demand.pickups_by_zone_and_hour(trips(spark, folder), zones(spark, folder))


def top_zones_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return demand.top_zones_by_hour(trips(spark, folder), zones(spark, folder))


def daily_pickups_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    return demand.daily_pickups_by_borough(trips(spark, folder), zones(spark, folder))


# Distance.


def distance_stats(spark: SparkSession, folder: str) -> DataFrame:
    return distance.distance_stats(trips(spark, folder))


def long_trips_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return distance.long_trips_by_hour(trips(spark, folder))


def short_trips_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return distance.short_trips_by_hour(trips(spark, folder))


def trips_by_hour_and_length(spark: SparkSession, folder: str) -> DataFrame:
    return distance.trips_by_hour_and_length(trips(spark, folder))


def distance_quantiles_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return distance.distance_quantiles_by_hour(trips(spark, folder))


def long_trip_share_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    return distance.long_trip_share_by_borough(trips(spark, folder), zones(spark, folder))


# Routes.


def long_trip_routes(spark: SparkSession, folder: str) -> DataFrame:
    return routes.long_trip_routes(trips(spark, folder), zones(spark, folder))


def short_trip_routes(spark: SparkSession, folder: str) -> DataFrame:
    return routes.short_trip_routes(trips(spark, folder), zones(spark, folder))


def route_counts_by_length(spark: SparkSession, folder: str) -> DataFrame:
    return routes.route_counts_by_length(trips(spark, folder), zones(spark, folder))


def top_routes_by_length(spark: SparkSession, folder: str) -> DataFrame:
    return routes.top_routes_by_length(trips(spark, folder), zones(spark, folder))


def distinct_routes_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return routes.distinct_routes_by_date(trips(spark, folder))


# Payments.


def rate_code_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return payments.rate_code_distribution(trips(spark, folder))


def payment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return payments.payment_distribution(trips(spark, folder))


def payment_trends(spark: SparkSession, folder: str) -> DataFrame:
    return payments.payment_trends(trips(spark, folder))


def rate_code_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return payments.rate_code_by_hour(trips(spark, folder))


# Ride sharing, report side.


def rideshare_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return rideshare.rideshare_buckets(trips(spark, folder), zones(spark, folder))


def rideshare_impact(spark: SparkSession, folder: str) -> DataFrame:
    return rideshare.rideshare_impact(trips(spark, folder), zones(spark, folder))


def rideshare_total(spark: SparkSession, folder: str) -> DataFrame:
    return rideshare.rideshare_total(trips(spark, folder), zones(spark, folder))


def rideshare_proposal_total(spark: SparkSession, folder: str) -> DataFrame:
    return rideshare.rideshare_proposal_total(trips(spark, folder), zones(spark, folder))


def rideshare_scenario_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return rideshare.rideshare_scenario_sweep(trips(spark, folder), zones(spark, folder))


def rideshare_impact_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    return rideshare.rideshare_impact_by_borough(trips(spark, folder), zones(spark, folder))


# Ride sharing, export side.


def export_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return rideshare.export_buckets(scan_trips_historical(spark, folder), zones(spark, folder))


def export_impact(spark: SparkSession, folder: str) -> DataFrame:
    return rideshare.export_impact(scan_trips_historical(spark, folder), zones(spark, folder))


def export_total(spark: SparkSession, folder: str) -> DataFrame:
    return rideshare.export_total(scan_trips_historical(spark, folder), zones(spark, folder))


def export_impact_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return rideshare.export_impact_by_month(scan_trips_historical(spark, folder), zones(spark, folder))


def export_impact_current_layout(spark: SparkSession, folder: str) -> DataFrame:
    return rideshare.export_impact(trips(spark, folder), zones(spark, folder))


# Historical layout.


def pickups_by_zone_historical(spark: SparkSession, folder: str) -> DataFrame:
    return demand.pickups_by_zone(historical_trips(spark, folder), zones(spark, folder))


def pickups_by_borough_historical(spark: SparkSession, folder: str) -> DataFrame:
    return demand.pickups_by_borough(historical_trips(spark, folder), zones(spark, folder))


def peak_hours_historical(spark: SparkSession, folder: str) -> DataFrame:
    return demand.peak_hours(historical_trips(spark, folder))


def payment_distribution_historical(spark: SparkSession, folder: str) -> DataFrame:
    return payments.payment_distribution(historical_trips(spark, folder))


def rideshare_buckets_historical(spark: SparkSession, folder: str) -> DataFrame:
    return rideshare.rideshare_buckets(historical_trips(spark, folder), zones(spark, folder))


def historical_trips_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return historical.trips_by_year(historical_trips(spark, folder))


# Data quality.


def repeated_rows_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeated_rows_by_date(raw_trips(spark, folder))


def unmatched_zone_trips(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unmatched_zone_trips(trips(spark, folder), zones(spark, folder))


# Sink.


def sink_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the zone lookup as a new CSV folder and read it back with the declared schema."""
    dest = new_state_path(spark, "zones_csv")
    write_csv(spark.read.parquet(f"{folder}/taxi_zones.parquet"), dest)
    return read_csv(spark, dest, ZONE_LAYOUT)


# Further analyses.


def trip_duration_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    timed = read_trips(spark, f"{folder}/yellow_trips.parquet", extra=("tpep_dropoff_datetime",))
    return distance.trip_duration_by_hour(timed)


def pickups_by_service_zone(spark: SparkSession, folder: str) -> DataFrame:
    return demand.pickups_by_service_zone(trips(spark, folder), zones(spark, folder))


def rideshare_bucket_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return rideshare.rideshare_bucket_sizes(trips(spark, folder), zones(spark, folder))


def fare_components_by_payment_type(spark: SparkSession, folder: str) -> DataFrame:
    parts = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge")
    priced = read_trips(spark, f"{folder}/yellow_trips.parquet", extra=parts)
    return payments.fare_components_by_payment_type(priced)


def airport_pickups_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return demand.pickups_by_service_zone_and_day(trips(spark, folder), zones(spark, folder), "Airports")


def rideshare_route_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return rideshare.rideshare_route_buckets(trips(spark, folder), zones(spark, folder))


def rideshare_route_total(spark: SparkSession, folder: str) -> DataFrame:
    return rideshare.rideshare_route_total(trips(spark, folder), zones(spark, folder))


def trip_speed_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    timed = read_trips(spark, f"{folder}/yellow_trips.parquet", extra=("tpep_dropoff_datetime",))
    return distance.trip_speed_by_hour(timed)


def payment_method_trends(spark: SparkSession, folder: str) -> DataFrame:
    return payments.payment_method_trends(historical_trips(spark, folder))


def peak_trips_under_way(spark: SparkSession, folder: str) -> DataFrame:
    timed = read_trips(spark, f"{folder}/yellow_trips.parquet", extra=("tpep_dropoff_datetime",))
    return occupancy.peak_trips_under_way(timed)


def rideshare_matching(spark: SparkSession, folder: str) -> DataFrame:
    whole = read_trips(spark, f"{folder}/yellow_trips.parquet", extra=TRIP_EXTRA_CANONICAL)
    return rideshare.rideshare_matching(whole, zones(spark, folder))


def demand_forecast(spark: SparkSession, folder: str, first_day=dt.date(2018, 1, 1), day=dt.date(2018, 1, 25)) -> DataFrame:
    return forecast.demand_forecast(trips(spark, folder), zones(spark, folder), first_day, day)


def fare_estimate(
    spark: SparkSession, folder: str, first_day=dt.date(2018, 1, 1), day=dt.date(2018, 1, 25), last_day=dt.date(2018, 1, 31)
) -> DataFrame:
    priced = read_trips(spark, f"{folder}/yellow_trips.parquet", extra=("fare_amount",))
    return forecast.fare_estimate(priced, first_day, day, last_day)


def next_pickup_wait(spark: SparkSession, folder: str) -> DataFrame:
    timed = read_trips(spark, f"{folder}/yellow_trips.parquet", extra=("tpep_dropoff_datetime",))
    return waits.next_pickup_wait(timed, zones(spark, folder))


def zone_rank(spark: SparkSession, folder: str) -> DataFrame:
    return flows.zone_rank(trips(spark, folder), zones(spark, folder))


def pickup_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    return hotspots.pickup_hotspots(historical_trips(spark, folder, ("trip_id", "pickup_longitude", "pickup_latitude")))


def fleet_size(spark: SparkSession, folder: str) -> DataFrame:
    return occupancy.fleet_size(read_trips(spark, f"{folder}/yellow_trips.parquet", extra=TRIP_EXTRA_CANONICAL))


def station_build_order(spark: SparkSession, folder: str) -> DataFrame:
    return flows.station_build_order(trips(spark, folder), zones(spark, folder))

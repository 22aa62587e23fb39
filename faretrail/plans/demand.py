"""Where and when trips start: pickups by zone, borough, hour and day.

Each analysis counts trips per zone id first and joins the zone lookup to
the counts, so the join sees one row per id and the trip scan stays a
single map-side-combined aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.functions.timekeys import pickup_date, pickup_hour
from faretrail.operators.aggregates import count_by
from faretrail.operators.lookup import join_zone
from faretrail.operators.ordering import by_count_desc, sort_by_count, top_k, top_k_per_group

PEAK_HOURS = 4
TOP_ZONES = 4


def zone_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups per known zone: location_id, borough, zone_name, trip_count (unordered)."""
    counts = count_by(trips, "pickup_location_id")
    return join_zone(counts, zones).select(
        F.col("pickup_location_id").alias("location_id"), "borough", "zone_name", "trip_count"
    )


def pickups_by_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups per known zone, busiest first; unknown and NULL ids are left out."""
    return sort_by_count(zone_counts(trips, zones), "location_id")


def borough_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per-zone counts rolled up to boroughs, with no subtotal or total rows."""
    return zone_counts(trips, zones).groupBy("borough").agg(F.sum("trip_count").alias("trip_count"))


def pickups_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups per borough of known pickup zones, busiest first."""
    return sort_by_count(borough_counts(trips, zones), "borough")


def hour_counts(trips: DataFrame) -> DataFrame:
    """Trips per pickup hour of day, all dates pooled; trips without a time are left out."""
    hours = trips.select(pickup_hour(F.col("pickup_ts")).alias("pickup_hour")).where(
        F.col("pickup_hour").isNotNull()
    )
    return count_by(hours, "pickup_hour")


def peak_hours(trips: DataFrame, k: int = PEAK_HOURS) -> DataFrame:
    """The ``k`` busiest hours of the day; ties go to the earlier hour."""
    best = hour_counts(trips).orderBy(*by_count_desc("pickup_hour")).limit(k)
    return best.orderBy(*by_count_desc("pickup_hour"))


def pickups_by_zone_and_hour(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups per known zone and hour of day: a demand profile per zone."""
    counts = count_by(trips, "pickup_location_id", pickup_hour(F.col("pickup_ts")).alias("pickup_hour"))
    return join_zone(counts, zones).select(
        F.col("pickup_location_id").alias("location_id"), "borough", "zone_name", "pickup_hour", "trip_count"
    )


def top_zones_by_hour(trips: DataFrame, zones: DataFrame, k: int = TOP_ZONES) -> DataFrame:
    """For each hour of the day, the ``k`` known zones with the most pickups."""
    profile = pickups_by_zone_and_hour(trips, zones)
    ranked = top_k_per_group(profile, ["pickup_hour"], by_count_desc("location_id"), k, "zone_rank")
    return ranked.select("pickup_hour", "zone_rank", "location_id", "borough", "zone_name", "trip_count").orderBy(
        "pickup_hour", "zone_rank"
    )


def daily_pickups_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups per borough and pickup day, as a daily demand series."""
    counts = count_by(trips, "pickup_location_id", pickup_date(F.col("pickup_ts")).alias("pickup_date"))
    return (
        join_zone(counts, zones, columns=("borough",))
        .groupBy("borough", "pickup_date")
        .agg(F.sum("trip_count").alias("trip_count"))
        .orderBy("borough", "pickup_date")
    )


def pickup_counts_by_id(trips: DataFrame) -> DataFrame:
    """Trips per pickup id as stored, ids without a zone and NULL included."""
    return count_by(trips, "pickup_location_id")


def top_pickup_ids(trips: DataFrame, k: int = TOP_ZONES) -> DataFrame:
    """The ``k`` pickup ids with the most trips, numbered by ``rank``."""
    ranked = top_k(pickup_counts_by_id(trips), by_count_desc("pickup_location_id"), k, "rank")
    return ranked.select("rank", "pickup_location_id", "trip_count")


def pickups_by_service_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups per service class of the pickup zone (core, outer, airports, ...).

    Trips are counted per zone id first; the per-id counts are then joined
    to the lookup and summed per class, beside the number of zones of that
    class that had a pickup.
    """
    counts = count_by(trips, "pickup_location_id")
    return (
        join_zone(counts, zones, columns=("service_zone",))
        .groupBy("service_zone")
        .agg(F.count(F.lit(1)).alias("zone_count"), F.sum("trip_count").alias("trip_count"))
        .orderBy(F.desc("trip_count"), "service_zone")
    )


def pickups_by_service_zone_and_day(trips: DataFrame, zones: DataFrame, service_zone: str = "Airports") -> DataFrame:
    """Daily pickups in the zones of one service class (airports by default), per zone."""
    counts = count_by(trips, "pickup_location_id", pickup_date(F.col("pickup_ts")).alias("pickup_date"))
    chosen = zones.where(F.col("service_zone") == F.lit(service_zone))
    return (
        join_zone(counts, chosen, columns=("zone_name",))
        .select(F.col("pickup_location_id").alias("location_id"), "zone_name", "pickup_date", "trip_count")
        .orderBy("pickup_date", "location_id")
    )

"""Popular routes: directed (pickup zone, drop-off zone) pairs.

Routes are grouped by zone id, never by name, since zone names repeat; two
rows may therefore show the same pair of names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.functions.timekeys import pickup_date
from faretrail.operators.aggregates import count_by
from faretrail.operators.filters import LONG_TRIP_MILES, is_long, long_trips, short_trips
from faretrail.operators.lookup import join_route_zones
from faretrail.operators.ordering import by_count_desc, top_k_per_group

TOP_ROUTES = 3
ROUTE_COLUMNS = ("pickup_location_id", "dropoff_location_id", "pickup_zone", "dropoff_zone", "trip_count")


def route_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per directed id pair where both ends name a zone, with zone names."""
    counts = count_by(trips, "pickup_location_id", "dropoff_location_id")
    return join_route_zones(counts, zones).select(*ROUTE_COLUMNS)


def _ranked(routes: DataFrame) -> DataFrame:
    return routes.orderBy(*by_count_desc("pickup_location_id", "dropoff_location_id"))


def long_trip_routes(trips: DataFrame, zones: DataFrame, threshold: float = LONG_TRIP_MILES) -> DataFrame:
    """All routes among long trips, most driven first."""
    return _ranked(route_counts(long_trips(trips, threshold), zones))


def short_trip_routes(trips: DataFrame, zones: DataFrame, threshold: float = LONG_TRIP_MILES) -> DataFrame:
    """All routes among short trips, most driven first."""
    return _ranked(route_counts(short_trips(trips, threshold), zones))


def route_counts_by_length(trips: DataFrame, zones: DataFrame, threshold: float = LONG_TRIP_MILES) -> DataFrame:
    """Routes split into long and short trips in one pass over the trips."""
    classified = trips.where(F.col("trip_distance").isNotNull()).withColumn("is_long", is_long(threshold))
    counts = count_by(classified, "is_long", "pickup_location_id", "dropoff_location_id")
    return join_route_zones(counts, zones).select("is_long", *ROUTE_COLUMNS)


def top_routes_by_length(
    trips: DataFrame, zones: DataFrame, threshold: float = LONG_TRIP_MILES, k: int = TOP_ROUTES
) -> DataFrame:
    """The ``k`` most driven routes for long trips and for short trips."""
    ranked = top_k_per_group(
        route_counts_by_length(trips, zones, threshold),
        ["is_long"],
        by_count_desc("pickup_location_id", "dropoff_location_id"),
        k,
        "route_rank",
    )
    return ranked.select("is_long", "route_rank", *ROUTE_COLUMNS).orderBy("is_long", "route_rank")


def distinct_routes_by_date(trips: DataFrame) -> DataFrame:
    """Distinct directed id pairs driven per pickup date, beside the trip count.

    Counted exactly in two aggregation steps: per (date, pickup, drop-off)
    and then per date.  The middle result is bounded by days times the
    square of the zone-id domain, so it stays small however many trips there
    are, and both steps combine partially before their shuffles.
    """
    per_route = count_by(
        trips, pickup_date(F.col("pickup_ts")).alias("pickup_date"), "pickup_location_id", "dropoff_location_id"
    )
    return (
        per_route.groupBy("pickup_date")
        .agg(F.sum("trip_count").alias("trip_count"), F.count(F.lit(1)).alias("route_count"))
        .orderBy("pickup_date")
    )

"""Ride sharing: what grouping trips that start together would be worth.

Two bucketings exist.  The report keeps shareable trips (fewer than three
passengers) and floors pickup times to five-minute slots within the hour.
The export keeps every trip and numbers each pickup by its nearest
five-minute mark from 1970, labelled as text.  Both apply the model of
``faretrail.functions.scenario`` with the mean fare of ALL input trips,
taken before any filter or join, as a scalar subquery.

Buckets are aggregated per (zone id, bucket) before the zone lookup is
joined.  Grand totals never re-aggregate buckets: the model is linear, so
they apply it once to the number of trips that reach a bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faretrail.functions.scenario import (
    EXPORT_SCENARIO,
    REPORT_SCENARIO,
    RideShareScenario,
    impact_columns,
)
from faretrail.functions.timekeys import bucket_label, epoch_ntz, floor_bucket, nearest_bucket_id
from faretrail.operators.aggregates import count_and_revenue, count_by, mean_fare
from faretrail.operators.filters import SHAREABLE_PASSENGER_LIMIT, shareable_trips
from faretrail.operators.lookup import join_route_zones, join_zone, known_zone_ids

BUCKET_MINUTES = 5
BUCKET_SECONDS = 300
SWEEP_SHARES = (0.05, 0.10, 0.15, 0.20, 0.25, 0.30)
BUCKET_COLUMNS = ("pickup_location_id", "time_bucket", "trip_count", "total_amount", "borough", "zone_name")
IMPACT_NAMES = ("grouped_rides", "accepted_impact", "rejected_impact", "total_impact")


def _revenue_order():
    return [F.desc_nulls_last("total_amount"), "pickup_location_id", F.asc_nulls_first("time_bucket")]


# Report: shareable trips in floor buckets.


def floor_bucket_counts(trips: DataFrame, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Trips and revenue per pickup id and floor bucket, no filter and no lookup."""
    return count_and_revenue(
        trips, "pickup_location_id", floor_bucket(F.col("pickup_ts"), minutes).alias("time_bucket")
    )


def shareable_buckets(
    trips: DataFrame,
    zones: DataFrame,
    passenger_limit: int = SHAREABLE_PASSENGER_LIMIT,
    minutes: int = BUCKET_MINUTES,
) -> DataFrame:
    """Shareable trips per known pickup zone and floor bucket, unordered."""
    counts = floor_bucket_counts(shareable_trips(trips, passenger_limit), minutes)
    return join_zone(counts, zones).select(*BUCKET_COLUMNS)


def rideshare_buckets(trips: DataFrame, zones: DataFrame, **kw) -> DataFrame:
    """Shareable-trip buckets, highest revenue first."""
    return shareable_buckets(trips, zones, **kw).orderBy(*_revenue_order())


def rideshare_impact(
    trips: DataFrame, zones: DataFrame, scenario: RideShareScenario = REPORT_SCENARIO, **kw
) -> DataFrame:
    """The scenario applied to each shareable-trip bucket, highest revenue first."""
    buckets = shareable_buckets(trips, zones, **kw).withColumn("mean_total_amount", mean_fare(trips))
    return (
        buckets.withColumns(impact_columns(scenario, names=IMPACT_NAMES))
        .select(*BUCKET_COLUMNS, *IMPACT_NAMES)
        .orderBy(*_revenue_order())
    )


def known_trip_count(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """One row ``n``: trips whose pickup id names a zone, counted per id before the zones are looked up."""
    known = known_zone_ids(count_by(trips, "pickup_location_id"), zones)
    return known.agg(F.coalesce(F.sum("trip_count"), F.lit(0)).alias("n"))


def _grand_total(counted: DataFrame, trips: DataFrame, scenario: RideShareScenario) -> DataFrame:
    n = F.col("n")
    total = scenario.total_impact(n, mean_fare(trips))
    return counted.select(F.when(n > 0, total).alias("grand_total"))


def rideshare_total(
    trips: DataFrame, zones: DataFrame, scenario: RideShareScenario = REPORT_SCENARIO,
    passenger_limit: int = SHAREABLE_PASSENGER_LIMIT,
) -> DataFrame:
    """One row: the scenario's impact summed over all shareable buckets."""
    return _grand_total(known_trip_count(shareable_trips(trips, passenger_limit), zones), trips, scenario)


def rideshare_proposal_total(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """``rideshare_total`` under the documented proposal: 5% of trips groupable."""
    return rideshare_total(trips, zones, EXPORT_SCENARIO)


def rideshare_scenario_sweep(
    trips: DataFrame,
    zones: DataFrame,
    shares: Sequence[float] = SWEEP_SHARES,
    base: RideShareScenario = REPORT_SCENARIO,
) -> DataFrame:
    """The report's grand total for each groupable share in ``shares``."""
    return sweep_totals(known_trip_count(shareable_trips(trips), zones), mean_fare(trips), shares, base)


def sweep_totals(
    counted: DataFrame, mean: Column, shares: Sequence[float] = SWEEP_SHARES, base: RideShareScenario = REPORT_SCENARIO
) -> DataFrame:
    """One row per share from a one-row count ``n`` of bucketed trips and the mean fare."""
    rows = counted.select("n", F.explode(F.array(*[F.lit(float(g)) for g in shares])).alias("groupable_share"))
    a, c, d, p = base.acceptance, base.cost_reduction, base.discount, base.refusal_surcharge
    grouped = F.col("n").cast("double") * F.col("groupable_share")
    total = grouped * F.lit(a) * (F.lit(c) * mean - F.lit(d)) + grouped * F.lit(1 - a) * F.lit(p)
    return rows.select(
        "groupable_share", F.when(F.col("n") > 0, total).alias("grand_total")
    ).orderBy("groupable_share")


def rideshare_impact_by_borough(
    trips: DataFrame, zones: DataFrame, scenario: RideShareScenario = REPORT_SCENARIO
) -> DataFrame:
    """The report's bucket impacts summed per pickup borough."""
    return impact_by_borough(shareable_buckets(trips, zones), mean_fare(trips), scenario)


def impact_by_borough(buckets: DataFrame, mean: Column, scenario: RideShareScenario = REPORT_SCENARIO) -> DataFrame:
    """Buckets, trips and total impact per borough, from bucket rows and the mean fare."""
    per_borough = buckets.groupBy("borough").agg(
        F.count(F.lit(1)).alias("bucket_count"), F.sum("trip_count").alias("trip_count")
    )
    return per_borough.select(
        "borough", "bucket_count", "trip_count",
        scenario.total_impact(F.col("trip_count"), mean).alias("total_impact"),
    ).orderBy(F.desc_nulls_last("total_impact"), "borough")


# Export: every trip in nearest-mark buckets.


def nearest_bucket_counts(
    trips: DataFrame, zones: DataFrame, width_seconds: int = BUCKET_SECONDS
) -> DataFrame:
    """Trips and revenue per known pickup zone and nearest-mark bucket id."""
    counts = count_and_revenue(
        trips, "pickup_location_id", nearest_bucket_id(F.col("pickup_ts"), width_seconds).alias("bucket_id")
    )
    return join_zone(counts, zones)


def export_buckets_unordered(trips: DataFrame, zones: DataFrame, width_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Export buckets with their text label, borough and zone name, in no particular order."""
    counts = nearest_bucket_counts(trips, zones, width_seconds)
    return counts.select(
        "pickup_location_id",
        bucket_label(F.col("bucket_id"), width_seconds).alias("time_bucket"),
        "trip_count",
        "total_amount",
        "borough",
        "zone_name",
    )


def export_buckets(trips: DataFrame, zones: DataFrame, width_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """All trips per known pickup zone and nearest five-minute mark, highest revenue first."""
    return export_buckets_unordered(trips, zones, width_seconds).orderBy(*_revenue_order())


def export_impact(
    trips: DataFrame, zones: DataFrame, scenario: RideShareScenario = EXPORT_SCENARIO,
    width_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """The export scenario per nearest-mark bucket, highest total impact first."""
    buckets = export_buckets_unordered(trips, zones, width_seconds).withColumn("mean_total_amount", mean_fare(trips))
    return (
        buckets.withColumns(impact_columns(scenario, names=IMPACT_NAMES))
        .select(*BUCKET_COLUMNS, *IMPACT_NAMES)
        .orderBy(F.desc_nulls_last("total_impact"), "pickup_location_id", F.asc_nulls_first("time_bucket"))
    )


def export_total(trips: DataFrame, zones: DataFrame, scenario: RideShareScenario = EXPORT_SCENARIO) -> DataFrame:
    """One row: the export scenario's impact summed over all buckets."""
    return _grand_total(known_trip_count(trips, zones), trips, scenario)


def export_impact_by_month(
    trips: DataFrame, zones: DataFrame, scenario: RideShareScenario = EXPORT_SCENARIO,
    width_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """The export's impact summed per calendar month of the bucket labels.

    Trips are counted per zone and bucket id first, so zones are looked up and
    labels rendered once per bucket rather than once per trip.
    """
    per_bucket = count_by(trips, "pickup_location_id", nearest_bucket_id(F.col("pickup_ts"), width_seconds).alias("bucket_id"))
    per_month = known_zone_ids(per_bucket, zones).groupBy(
        F.substring(bucket_label(F.col("bucket_id"), width_seconds), 1, 7).alias("bucket_month")
    ).agg(F.sum("trip_count").alias("trip_count"))
    return per_month.select(
        "bucket_month", "trip_count",
        scenario.total_impact(F.col("trip_count"), mean_fare(trips)).alias("total_impact"),
    ).orderBy(F.asc_nulls_first("bucket_month"))


def rideshare_bucket_sizes(trips: DataFrame, zones: DataFrame, **kw) -> DataFrame:
    """How many shareable-trip buckets hold 1, 2, 3, ... trips, and the trips in them.

    The report's scenario counts every bucket, but a trip alone in its bucket
    has no partner to share with; this shows how many trips actually have one.
    """
    return bucket_sizes(shareable_buckets(trips, zones, **kw))


def bucket_sizes(buckets: DataFrame) -> DataFrame:
    """Buckets and trips per bucket size, from bucket rows."""
    return (
        buckets.groupBy(F.col("trip_count").alias("bucket_size"))
        .agg(F.count(F.lit(1)).alias("bucket_count"), F.sum("trip_count").alias("trip_count"))
        .orderBy("bucket_size")
    )


def rideshare_route_buckets(
    trips: DataFrame,
    zones: DataFrame,
    passenger_limit: int = SHAREABLE_PASSENGER_LIMIT,
    minutes: int = BUCKET_MINUTES,
) -> DataFrame:
    """Shareable trips per pickup zone, drop-off zone and floor bucket.

    A stricter view of sharing than the pickup-only buckets: trips in one row
    start in the same zone within the same slot and also end in the same
    zone.  Both ends must name a zone.  Busiest first, ties by ids and slot.
    """
    counts = count_and_revenue(
        shareable_trips(trips, passenger_limit),
        "pickup_location_id",
        "dropoff_location_id",
        floor_bucket(F.col("pickup_ts"), minutes).alias("time_bucket"),
    )
    return (
        join_route_zones(counts, zones)
        .select(
            "pickup_location_id", "dropoff_location_id", "time_bucket", "pickup_zone", "dropoff_zone",
            "trip_count", "total_amount",
        )
        .orderBy(F.desc("trip_count"), "pickup_location_id", "dropoff_location_id", F.asc_nulls_first("time_bucket"))
    )


def rideshare_route_total(
    trips: DataFrame,
    zones: DataFrame,
    scenario: RideShareScenario = REPORT_SCENARIO,
    passenger_limit: int = SHAREABLE_PASSENGER_LIMIT,
    minutes: int = BUCKET_MINUTES,
) -> DataFrame:
    """One row: the scenario applied only to trips that have a partner on their route.

    ``rideshare_total`` counts every shareable trip, even one alone in its
    slot.  Here a trip counts only when at least one other shareable trip
    starts in the same zone within the same slot and ends in the same zone.
    Trips are counted per route and slot first (partial aggregation before
    the shuffle, so a hot route costs one row per map task); the zone check
    is a semi join of the far smaller bucket rows against the zone ids, and
    the scenario is applied once to the summed count since it is linear.
    Gives the number of such buckets, their trips, and NULL for the total
    when no trip has a partner.
    """
    counts = shareable_trips(trips, passenger_limit).groupBy(
        "pickup_location_id",
        "dropoff_location_id",
        floor_bucket(F.col("pickup_ts"), minutes).alias("time_bucket"),
    ).agg(F.count(F.lit(1)).alias("trip_count"))
    known = known_zone_ids(known_zone_ids(counts, zones, "pickup_location_id"), zones, "dropoff_location_id")
    shared = known.filter(F.col("trip_count") >= 2)
    n = F.sum("trip_count")
    return shared.agg(
        F.count(F.lit(1)).alias("shared_bucket_count"),
        F.coalesce(n, F.lit(0)).alias("shared_trip_count"),
        F.when(n > 0, scenario.total_impact(n, mean_fare(trips))).alias("grand_total"),
    )


def rideshare_matching(trips: DataFrame, zones: DataFrame, gap: str = "5 minutes") -> DataFrame:
    """The most trips of each route that can be paired when both start within ``gap``.

    Copies of a row are one trip, so ``trips`` needs every stored column.  Pickups of a
    route that follow each other within the gap form a session; pairing neighbours is the
    best there is, so a session of n trips gives n/2 pairs, rounded down.  Trips are
    counted per second of pickup first, which keeps a busy route small.
    """
    route = ["pickup_location_id", "dropoff_location_id"]
    shareable = known_zone_ids(known_zone_ids(shareable_trips(trips), zones), zones, "dropoff_location_id")
    starts = count_by(shareable.distinct(), *route, "pickup_ts")
    # A session needs a time, so trips without one get any; they are kept apart and pair with none.
    timed = F.col("pickup_ts").isNotNull().alias("timed")
    starts = starts.select(*route, timed, F.coalesce("pickup_ts", epoch_ntz()).alias("start"), "trip_count")
    sessions = starts.groupBy(*route, "timed", F.session_window("start", gap)).agg(F.sum("trip_count").alias("trip_count"))
    pairs = F.when(F.col("timed"), F.floor(F.col("trip_count") / 2)).otherwise(F.lit(0))
    routes = sessions.groupBy(*route).agg(F.sum("trip_count").alias("trip_count"), F.sum(pairs).alias("shared_rides"))
    columns = [*route, "pickup_zone", "dropoff_zone", "trip_count", "shared_rides"]
    return join_route_zones(routes, zones).select(*columns).orderBy(F.desc("shared_rides"), *route)

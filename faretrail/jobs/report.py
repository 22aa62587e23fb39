"""Report job: every analysis of demand, distance, routes, payment and ride sharing.

All analyses made of counts and sums share one scan of the trips.  One aggregation with several
grouping sets counts them at every level that such an analysis needs, and is written under
``OUTPUT/_base``, one folder a level:

- ``demand``: pickup id, pickup date, pickup hour and length class;
- ``routes``: length class, pickup id and drop-off id;
- ``payments``: payment type, rate code, pickup date and pickup hour;
- ``sharing``: shareable or not, pickup id and floor bucket;
- ``totals``: all trips.

These analyses are then derived from that written table, whose size is
bounded by the key domains (zones, hours, days, buckets), not by the number
of trips.  Writing them cuts the lineage, so an executor lost late in the
job costs a retried task on a small table, never a rescan of the trips.

Analyses that need each trip (quantiles, distinct routes, durations, fare parts, buckets
per route) run beside them, each over its own few columns.

    python -m faretrail.jobs.report TRIPS_PARQUET ZONES_PARQUET OUTPUT_FOLDER
"""

from __future__ import annotations

import sys
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.functions.money import cents_sum, remainder_sum, whole_sum
from faretrail.functions.scenario import EXPORT_SCENARIO, REPORT_SCENARIO, impact_columns
from faretrail.functions.timekeys import floor_bucket, pickup_date, pickup_hour
from faretrail.operators.aggregates import distance_summary
from faretrail.operators.filters import LONG_TRIP_MILES, is_long, is_shareable, is_short
from faretrail.operators.lookup import join_route_zones, join_zone
from faretrail.operators.ordering import by_count_desc, sort_by_count, top_k_per_group
from faretrail.plans import demand, distance, occupancy, payments, rideshare
from faretrail.plans import routes as route_plans
from faretrail.plans.demand import PEAK_HOURS, TOP_ZONES
from faretrail.plans.routes import ROUTE_COLUMNS, TOP_ROUTES
from faretrail.session import new_state_path
from faretrail.sources.trips import read_trips
from faretrail.sources.zones import read_zones


KEYS = (
    "pickup_location_id", "dropoff_location_id", "pickup_date", "pickup_hour", "length_class",
    "payment_type", "rate_code", "shareable", "time_bucket",
)
LEVELS = {
    "demand": ("pickup_location_id", "pickup_date", "pickup_hour", "length_class"),
    "routes": ("length_class", "pickup_location_id", "dropoff_location_id"),
    "payments": ("payment_type", "rate_code", "pickup_date", "pickup_hour"),
    "sharing": ("shareable", "pickup_location_id", "time_bucket"),
    "totals": (),
}


def counted_levels(trips: DataFrame, threshold: float = LONG_TRIP_MILES) -> DataFrame:
    """Counts, distances and money of the trips at every level of ``LEVELS``, from one scan."""
    pickup, amount = F.col("pickup_ts"), F.col("total_amount")
    keyed = trips.withColumns({
        "pickup_date": pickup_date(pickup),
        "pickup_hour": pickup_hour(pickup),
        "length_class": F.when(is_long(threshold), "long").when(is_short(threshold), "short").otherwise("none"),
        "shareable": F.coalesce(is_shareable(), F.lit(False)),
        "time_bucket": floor_bucket(pickup),
    })
    # Spark numbers a grouping set by the keys it leaves out, the first key being the highest bit.
    level = F.lit(None).cast("string")
    for name, keys in LEVELS.items():
        left_out = sum(1 << i for i, key in enumerate(reversed(KEYS)) if key not in keys)
        level = F.when(F.grouping_id() == left_out, name).otherwise(level)
    return keyed.groupingSets([list(keys) for keys in LEVELS.values()], *KEYS).agg(
        level.alias("level"), *distance_summary(keyed), cents_sum(amount).alias("cents"),
        remainder_sum(amount).alias("remainder"), F.count(amount).alias("amounts"),
    )


def base_aggregates(counted: DataFrame, zones: DataFrame) -> dict[str, DataFrame]:
    """The tables that the analyses are derived from, out of ``counted_levels``."""
    level = {name: counted.where(F.col("level") == name) for name in LEVELS}
    money = whole_sum(F.sum("cents"), F.sum("remainder")).alias("total_amount")
    routes = level["routes"]
    roles = [
        routes.groupBy(F.lit(role).alias("role"), F.col(f"{role}_location_id").alias("location_id")).agg(F.sum("trip_count").alias("trip_count"), money)
        for role in ("pickup", "dropoff")
    ]
    with_length = routes.where(F.col("length_class") != "none").withColumn("is_long", F.col("length_class") == "long")
    distances = ("mean_distance", "stddev_distance", "min_distance", "max_distance")
    return {
        "zone_day_hour_length": level["demand"].select(*LEVELS["demand"], "trip_count"),
        "routes": join_route_zones(with_length, zones).select("is_long", *ROUTE_COLUMNS),
        "payment_rate_day_hour": level["payments"].select(*LEVELS["payments"], "trip_count"),
        # Grouping sets give no total for an empty table; this gives its one row.
        "totals": level["totals"].agg(
            F.coalesce(F.sum("trip_count"), F.lit(0)).alias("trip_count"), *[F.first(c).alias(c) for c in distances],
            F.try_divide(whole_sum(F.sum("cents"), F.sum("remainder")), F.sum("amounts").cast("double")).alias("mean_total_amount"),
        ),
        "shareable_buckets": join_zone(
            level["sharing"].where("shareable").withColumn("total_amount", whole_sum(F.col("cents"), F.col("remainder"))), zones
        ).select(*rideshare.BUCKET_COLUMNS),
        "unmatched_zone_trips": roles[0].unionByName(roles[1]).join(zones.select("location_id"), "location_id", "left_anti")
        .select("role", "location_id", "trip_count", "total_amount").orderBy("role", F.asc_nulls_first("location_id")),
    }


def _sum_counts(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("trip_count").alias("trip_count"))


def _class_count(name: str):
    return F.sum(F.when(F.col("length_class") == name, F.col("trip_count")).otherwise(F.lit(0))).alias(f"{name}_count")


def derived(base: dict[str, DataFrame], zones: DataFrame, threshold: int = LONG_TRIP_MILES) -> dict[str, DataFrame]:
    """Every analysis of the report, from the written base aggregates."""
    zdhl = base["zone_day_hour_length"]
    by_hour = zdhl.where(F.col("pickup_hour").isNotNull())
    zone_totals = join_zone(_sum_counts(zdhl, "pickup_location_id"), zones).select(
        F.col("pickup_location_id").alias("location_id"), "borough", "zone_name", "trip_count"
    )
    zone_hours = join_zone(_sum_counts(zdhl, "pickup_location_id", "pickup_hour"), zones).select(
        F.col("pickup_location_id").alias("location_id"), "borough", "zone_name", "pickup_hour", "trip_count"
    )
    zone_lengths = join_zone(
        zdhl.groupBy("pickup_location_id").agg(
            _class_count("long"), _class_count("short"), F.sum("trip_count").alias("trip_count")
        ),
        zones,
        columns=("borough",),
    )
    hour_lengths = zdhl.groupBy("pickup_hour").agg(
        _class_count("long"), _class_count("short"), _class_count("none")
    ).withColumnRenamed("none_count", "null_count")
    routes = base["routes"]
    prdh = base["payment_rate_day_hour"]
    totals = base["totals"]
    mean = totals.select("mean_total_amount").scalar()
    buckets = base["shareable_buckets"]
    n = F.sum("trip_count")

    def total_at(scenario):
        return buckets.agg(F.when(n > 0, scenario.total_impact(n, mean)).alias("grand_total"))

    route_order = by_count_desc("pickup_location_id", "dropoff_location_id")
    return {
        "pickups_by_zone": sort_by_count(zone_totals, "location_id"),
        "pickups_by_borough": sort_by_count(_sum_counts(zone_totals, "borough"), "borough"),
        "pickups_by_zone_and_hour": zone_hours,
        "top_zones_by_hour": top_k_per_group(zone_hours, ["pickup_hour"], by_count_desc("location_id"), TOP_ZONES, "zone_rank")
        .select("pickup_hour", "zone_rank", "location_id", "borough", "zone_name", "trip_count")
        .orderBy("pickup_hour", "zone_rank"),
        "daily_pickups_by_borough": _sum_counts(
            join_zone(_sum_counts(zdhl, "pickup_location_id", "pickup_date"), zones, columns=("borough",)),
            "borough", "pickup_date",
        ).orderBy("borough", "pickup_date"),
        "peak_hours": _sum_counts(by_hour, "pickup_hour").orderBy(*by_count_desc("pickup_hour")).limit(PEAK_HOURS),
        "distance_stats": totals.select(
            "trip_count", F.lit(threshold).cast("int").alias("threshold"),
            "mean_distance", "stddev_distance", "min_distance", "max_distance",
        ),
        "long_trips_by_hour": sort_by_count(
            _sum_counts(by_hour.where(F.col("length_class") == "long"), "pickup_hour"), "pickup_hour"
        ),
        "short_trips_by_hour": sort_by_count(
            _sum_counts(by_hour.where(F.col("length_class") == "short"), "pickup_hour"), "pickup_hour"
        ),
        "trips_by_hour_and_length": hour_lengths.orderBy("pickup_hour"),
        "long_trip_share_by_borough": zone_lengths.groupBy("borough")
        .agg(*[F.sum(c).alias(c) for c in ("long_count", "short_count", "trip_count")])
        .orderBy(F.desc("long_count"), "borough"),
        "long_trip_routes": routes.where("is_long").select(*ROUTE_COLUMNS).orderBy(*route_order),
        "short_trip_routes": routes.where(~F.col("is_long")).select(*ROUTE_COLUMNS).orderBy(*route_order),
        "top_routes_by_length": top_k_per_group(routes, ["is_long"], route_order, TOP_ROUTES, "route_rank")
        .select("is_long", "route_rank", *ROUTE_COLUMNS)
        .orderBy("is_long", "route_rank"),
        "rate_code_distribution": sort_by_count(_sum_counts(prdh, "rate_code"), "rate_code"),
        "rate_code_by_hour": _sum_counts(prdh, "rate_code", "pickup_hour").orderBy(
            F.asc_nulls_first("rate_code"), F.desc("trip_count"), "pickup_hour"
        ),
        "payment_distribution": sort_by_count(_sum_counts(prdh, "payment_type"), "payment_type"),
        "payment_trends": _sum_counts(prdh, "payment_type", "pickup_date").orderBy(
            F.asc_nulls_first("payment_type"), F.desc_nulls_last("pickup_date")
        ),
        "rideshare_buckets": buckets.orderBy(
            F.desc_nulls_last("total_amount"), "pickup_location_id", F.asc_nulls_first("time_bucket")
        ),
        "rideshare_impact": buckets.withColumn("mean_total_amount", mean)
        .withColumns(impact_columns(REPORT_SCENARIO))
        .drop("mean_total_amount")
        .orderBy(F.desc_nulls_last("total_amount"), "pickup_location_id", F.asc_nulls_first("time_bucket")),
        "rideshare_total": total_at(REPORT_SCENARIO),
        "rideshare_proposal_total": total_at(EXPORT_SCENARIO),
        "rideshare_scenario_sweep": rideshare.sweep_totals(buckets.agg(n.alias("n")), mean),
        "rideshare_impact_by_borough": rideshare.impact_by_borough(buckets, mean),
        "rideshare_bucket_sizes": rideshare.bucket_sizes(buckets),
        "unmatched_zone_trips": base["unmatched_zone_trips"],
    }


#: Fields that the analyses of single trips need besides the canonical ones.
TRIP_DETAILS = ("tpep_dropoff_datetime", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge")


def per_trip(trips: DataFrame, zones: DataFrame) -> dict[str, DataFrame]:
    """The analyses that cannot be derived from counts; each scan reads only the columns it needs."""
    return {
        "distance_quantiles_by_hour": distance.distance_quantiles_by_hour(trips),
        "distinct_routes_by_date": route_plans.distinct_routes_by_date(trips),
        "trip_duration_by_hour": distance.trip_duration_by_hour(trips),
        "trip_speed_by_hour": distance.trip_speed_by_hour(trips),
        "peak_trips_under_way": occupancy.peak_trips_under_way(trips),
        "fare_components_by_payment_type": payments.fare_components_by_payment_type(trips),
        "rideshare_route_buckets": rideshare.rideshare_route_buckets(trips, zones),
        "rideshare_route_total": rideshare.rideshare_route_total(trips, zones),
        "pickups_by_service_zone": demand.pickups_by_service_zone(trips, zones),
        "airport_pickups_by_day": demand.pickups_by_service_zone_and_day(trips, zones, "Airports"),
    }


def _write(name: str, df: DataFrame, folder: str) -> None:
    if _is_small(name):
        df = df.coalesce(1)
    df.write.mode("errorifexists").parquet(f"{folder}/{name}")


def run(spark: SparkSession, trips_path: str, zones_path: str, output: str, parallel: int = 8) -> DataFrame:
    """Write every analysis under ``output``; return one row per analysis with its row count.

    Up to ``parallel`` jobs run at once: the analyses of single trips while the levels are
    counted, then the small ones derived from those.
    """
    trips = read_trips(spark, trips_path, TRIP_DETAILS)
    zones = read_zones(spark, zones_path)
    frames = per_trip(trips, zones)
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        running = [pool.submit(_write, name, df, output) for name, df in frames.items()]
        levels = counted_levels(trips)
        levels.write.mode("errorifexists").partitionBy("level").parquet(f"{output}/_base")
        counted = spark.read.schema(levels.schema).parquet(f"{output}/_base")
        small = derived(base_aggregates(counted, zones), zones)
        running += [pool.submit(_write, name, df, output) for name, df in small.items()]
        for job in running:
            job.result()
    # With a schema given, counting reads the files' row counts and nothing else.
    counts = [
        spark.read.schema(df.schema).parquet(f"{output}/{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("analysis"), F.lit(f"{output}/{name}").alias("path"), "row_count"
        )
        for name, df in (frames | small).items()
    ]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


def _is_small(name: str) -> bool:
    """Analyses of at most a few thousand rows, written as one file each."""
    return name in (
        "pickups_by_zone", "pickups_by_borough", "peak_hours", "distance_stats", "long_trips_by_hour",
        "short_trips_by_hour", "top_routes_by_length", "rate_code_distribution", "payment_distribution",
        "payment_trends", "rideshare_total", "rideshare_proposal_total", "totals", "top_zones_by_hour",
        "trips_by_hour_and_length", "long_trip_share_by_borough", "rate_code_by_hour", "rideshare_scenario_sweep",
        "rideshare_impact_by_borough", "rideshare_bucket_sizes", "daily_pickups_by_borough",
    )


def trip_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report over a folder's ``yellow_trips`` and ``taxi_zones``, written below the shared folder."""
    return run(
        spark,
        f"{folder}/yellow_trips.parquet",
        f"{folder}/taxi_zones.parquet",
        new_state_path(spark, "trip_report"),
    )


def main(argv: list[str]) -> int:
    if len(argv) != 3:
        print(__doc__, file=sys.stderr)
        return 2
    spark = (
        SparkSession.builder.appName("faretrail-report")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )
    run(spark, *argv).show(truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main(sys.argv[1:]))

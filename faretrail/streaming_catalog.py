"""Runnable streaming analyses over a folder of tables.

Each function streams a trip table of the folder through its running
aggregate until every file present has been read (an available-now
trigger), then returns the current rows of the result table.  State,
progress and the result table go to a fresh folder below the session's
shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.functions.money import whole_sum
from faretrail.functions.scenario import EXPORT_SCENARIO
from faretrail.functions.timekeys import bucket_label
from faretrail.operators.lookup import join_zone
from faretrail.session import new_state_path, staged
from faretrail.sources.trips import read_trips
from faretrail.sources.zones import read_zones
from faretrail.streaming.alerts import expected_pickups, run_demand_alerts
from faretrail.streaming.feeds import historical_feed, trip_feed
from faretrail.streaming import running


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = new_state_path(spark, name)
    return f"{base}/table", f"{base}/checkpoint"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def zone_counts_view(spark: SparkSession, table: str, zones: DataFrame) -> DataFrame:
    counts = running.current_rows(spark, table, ["pickup_location_id"])
    return join_zone(counts, zones).select(
        F.col("pickup_location_id").alias("location_id"), "borough", "zone_name", "trip_count"
    )


def floor_buckets_view(spark: SparkSession, table: str, zones: DataFrame) -> DataFrame:
    rows = running.current_rows(spark, table, ["pickup_location_id", "time_bucket"])
    return join_zone(rows, zones).select(
        "pickup_location_id", "time_bucket", "trip_count",
        whole_sum(F.col("total_amount"), F.col("remainder")).alias("total_amount"), "borough", "zone_name",
    )


def nearest_buckets_view(spark: SparkSession, table: str, zones: DataFrame) -> DataFrame:
    rows = running.current_rows(spark, table, ["pickup_location_id", "bucket_id"])
    return join_zone(rows, zones).select(
        "pickup_location_id", bucket_label(F.col("bucket_id")).alias("time_bucket"), "trip_count",
        whole_sum(F.col("total_amount"), F.col("remainder")).alias("total_amount"), "borough", "zone_name",
    )


def export_total_view(spark: SparkSession, table: str) -> DataFrame:
    """One row, also before any trip has arrived: the count is 0 then and the rest NULL."""
    names = ("trip_count", "amount_sum", "remainder", "amount_count")
    # The table holds one current row at most.
    row = running.current_rows(spark, table, []).agg(*[F.max(c).alias(c) for c in names])
    mean = F.try_divide(whole_sum(F.col("amount_sum"), F.col("remainder")), F.col("amount_count").cast("double"))
    return row.select(
        F.coalesce("trip_count", F.lit(0)).alias("trip_count"),
        mean.alias("mean_total_amount"),
        F.when((F.col("trip_count") > 0) & mean.isNotNull(), EXPORT_SCENARIO.total_impact(F.col("trip_count"), mean)).alias("grand_total"),
    )


def stream_pickups_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    table, checkpoint = _paths(spark, "pickups_by_zone")
    zones = read_zones(spark, f"{folder}/taxi_zones.parquet")
    _run(running.run_pickups_by_zone(
        trip_feed(spark, f"{folder}/yellow_trips.parquet"), zones, table, checkpoint, available_now=True
    ))
    return zone_counts_view(spark, table, zones)


def stream_rideshare_buckets(spark: SparkSession, folder: str) -> DataFrame:
    table, checkpoint = _paths(spark, "rideshare_buckets")
    zones = read_zones(spark, f"{folder}/taxi_zones.parquet")
    _run(running.run_rideshare_buckets(
        trip_feed(spark, f"{folder}/yellow_trips.parquet"), zones, table, checkpoint, available_now=True
    ))
    return floor_buckets_view(spark, table, zones)


def stream_export_buckets(spark: SparkSession, folder: str) -> DataFrame:
    table, checkpoint = _paths(spark, "export_buckets")
    zones = read_zones(spark, f"{folder}/taxi_zones.parquet")
    _run(running.run_export_buckets(
        historical_feed(spark, f"{folder}/historical_trips.parquet"), zones, table, checkpoint, available_now=True
    ))
    return nearest_buckets_view(spark, table, zones)


def stream_export_total(spark: SparkSession, folder: str) -> DataFrame:
    table, checkpoint = _paths(spark, "export_total")
    zones = read_zones(spark, f"{folder}/taxi_zones.parquet")
    _run(running.run_export_total(
        historical_feed(spark, f"{folder}/historical_trips.parquet"), zones, table, checkpoint, available_now=True
    ))
    return export_total_view(spark, table)


def demand_alerts_view(spark: SparkSession, table: str, zones: DataFrame) -> DataFrame:
    alerts = spark.read.parquet(table).join(zones.select("location_id", "zone_name"), "location_id")
    return alerts.select("location_id", "zone_name", "hour_start", "expected_trips")


def stream_demand_alerts(
    spark: SparkSession, folder: str, learn_from=dt.date(2018, 1, 1), watch_from=dt.date(2018, 1, 15), watch_to=dt.date(2018, 1, 31)
) -> DataFrame:
    table, checkpoint = _paths(spark, "demand_alerts")
    zones = read_zones(spark, f"{folder}/taxi_zones.parquet")
    past = read_trips(spark, f"{folder}/yellow_trips.parquet")
    # Written once: the feed compares every batch with it.
    expected = staged(expected_pickups(past, learn_from, watch_from - dt.timedelta(1)), "expected_pickups")
    feed = trip_feed(spark, f"{folder}/yellow_trips.parquet")
    _run(run_demand_alerts(feed, zones, expected, watch_from, watch_to, table, checkpoint, available_now=True))
    return demand_alerts_view(spark, table, zones)

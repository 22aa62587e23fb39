"""How trips are distributed by length.

A trip is long at ``trip_distance >= threshold`` (30 miles by default) and
short below it; a NULL distance is neither, and NaN counts as long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.functions.timekeys import epoch_seconds, pickup_hour
from faretrail.operators.aggregates import count_by, distance_summary
from faretrail.operators.filters import LONG_TRIP_MILES, is_long, is_short, long_trips, short_trips
from faretrail.operators.lookup import join_zone
from faretrail.operators.ordering import sort_by_count

QUANTILES = (0.25, 0.5, 0.75, 0.99)
# KLL sketch size: rank error about 0.3% of the hour's count at 99% confidence,
# well inside a 1% target; a full sketch holds a few thousand values.
SKETCH_K = 1000
# Map tasks are spread over this many first-level merges per hour, so the 24
# hour groups never make 24 tasks merge every map task's sketch.
SKETCH_SPREAD = 64


def summary_stats(trips: DataFrame) -> DataFrame:
    """One row: all trips counted, and distance mean, sample deviation, min and max."""
    return trips.agg(*distance_summary(trips))


def distance_stats(trips: DataFrame, threshold: int = LONG_TRIP_MILES) -> DataFrame:
    """The distance summary with the long-trip threshold echoed."""
    stats = summary_stats(trips)
    return stats.select(
        "trip_count",
        F.lit(threshold).cast("int").alias("threshold"),
        "mean_distance",
        "stddev_distance",
        "min_distance",
        "max_distance",
    )


def _by_hour(trips: DataFrame) -> DataFrame:
    return sort_by_count(count_by(trips, pickup_hour(F.col("pickup_ts")).alias("pickup_hour")), "pickup_hour")


def long_trips_by_hour(trips: DataFrame, threshold: float = LONG_TRIP_MILES) -> DataFrame:
    """Long trips per pickup hour; hours without one have no row."""
    return _by_hour(long_trips(trips, threshold))


def short_trips_by_hour(trips: DataFrame, threshold: float = LONG_TRIP_MILES) -> DataFrame:
    """Short trips per pickup hour; hours without one have no row."""
    return _by_hour(short_trips(trips, threshold))


def trips_by_hour_and_length(trips: DataFrame, threshold: float = LONG_TRIP_MILES) -> DataFrame:
    """Long, short and distance-less trip counts side by side for every hour."""
    return (
        trips.groupBy(pickup_hour(F.col("pickup_ts")).alias("pickup_hour"))
        .agg(
            F.count(F.when(is_long(threshold), 1)).alias("long_count"),
            F.count(F.when(is_short(threshold), 1)).alias("short_count"),
            F.count(F.when(F.col("trip_distance").isNull(), 1)).alias("null_count"),
        )
        .orderBy("pickup_hour")
    )


def distance_quantiles_by_hour(
    trips: DataFrame, quantiles=QUANTILES, k: int = SKETCH_K, spread: int = SKETCH_SPREAD
) -> DataFrame:
    """Approximate distance quantiles per pickup hour beside the exact count.

    Each map task builds one mergeable KLL sketch per hour.  Sketches are
    merged in two steps: per (hour, task group), then per hour, so the merge
    work of an hour is spread over ``spread`` tasks.  Every reported value is
    a distance of that hour; its rank is within about 0.3% of the hour's
    count of the exact rank.  NULL and NaN distances are left out.
    """
    d = F.col("trip_distance")
    valid = F.when(d.isNotNull() & ~F.isnan(d), d)
    first = trips.groupBy(
        pickup_hour(F.col("pickup_ts")).alias("pickup_hour"),
        (F.spark_partition_id() % F.lit(spread)).alias("task_group"),
    ).agg(F.count(valid).alias("trip_count"), F.kll_sketch_agg_double(valid, k).alias("sketch"))
    per_hour = first.groupBy("pickup_hour").agg(
        F.sum("trip_count").alias("trip_count"), F.kll_merge_agg_double("sketch", k).alias("sketch")
    )
    names = [f"p{round(q * 100)}" for q in quantiles]
    values = F.kll_sketch_get_quantile_double("sketch", F.array(*[F.lit(float(q)) for q in quantiles]))
    return per_hour.select(
        "pickup_hour",
        "trip_count",
        *[F.when(F.col("trip_count") > 0, values[i]).alias(n) for i, n in enumerate(names)],
    ).orderBy("pickup_hour")


def long_trip_share_by_borough(trips: DataFrame, zones: DataFrame, threshold: float = LONG_TRIP_MILES) -> DataFrame:
    """Long and short trip counts per pickup borough of known zones."""
    per_zone = trips.groupBy("pickup_location_id").agg(
        F.count(F.when(is_long(threshold), 1)).alias("long_count"),
        F.count(F.when(is_short(threshold), 1)).alias("short_count"),
        F.count(F.lit(1)).alias("trip_count"),
    )
    return (
        join_zone(per_zone, zones, columns=("borough",))
        .groupBy("borough")
        .agg(*[F.sum(c).alias(c) for c in ("long_count", "short_count", "trip_count")])
        .orderBy(F.desc("long_count"), "borough")
    )


def trip_duration_by_hour(trips: DataFrame) -> DataFrame:
    """Trip duration in whole seconds (drop-off minus pickup) per pickup hour.

    Needs ``dropoff_ts`` (read the trips with ``extra=("tpep_dropoff_datetime",)``).
    Nothing is cleaned: drop-offs before pickups give negative durations and
    multi-day trips count, and both are also counted on their own so the mean
    can be read against them.  Trips without either time have no duration.
    """
    seconds = epoch_seconds(F.col("dropoff_ts")) - epoch_seconds(F.col("pickup_ts"))
    return (
        trips.groupBy(pickup_hour(F.col("pickup_ts")).alias("pickup_hour"))
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.count(seconds).alias("timed_count"),
            F.try_divide(F.sum(seconds).cast("double"), F.count(seconds).cast("double")).alias("mean_seconds"),
            F.min(seconds).alias("min_seconds"),
            F.max(seconds).alias("max_seconds"),
            F.count(F.when(seconds < 0, 1)).alias("negative_count"),
            F.count(F.when(seconds >= 86400, 1)).alias("day_or_longer_count"),
        )
        .orderBy("pickup_hour")
    )


def trip_speed_by_hour(trips: DataFrame) -> DataFrame:
    """Mean speed in miles per hour per pickup hour, every trip weighing the same.

    Needs ``dropoff_ts``.  A trip without a positive duration or without a
    distance has no speed but is counted.
    """
    seconds = epoch_seconds(F.col("dropoff_ts")) - epoch_seconds(F.col("pickup_ts"))
    d = F.col("trip_distance")
    speed = F.when((seconds > 0) & ~F.isnan(d), d / (seconds / 3600))
    return (
        trips.groupBy(pickup_hour(F.col("pickup_ts")).alias("pickup_hour"))
        .agg(F.count(F.lit(1)).alias("trip_count"), F.count(speed).alias("speed_count"), F.avg(speed).alias("mean_speed"))
        .orderBy("pickup_hour")
    )

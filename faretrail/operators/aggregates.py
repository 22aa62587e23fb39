"""Counting and summing per key.

All aggregates here are Spark built-ins, so each runs as a partial
aggregation on the map side followed by a final aggregation after the
shuffle: a zone holding a large share of all trips is collapsed to one row
per task before anything moves, so no task receives a hot key's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faretrail.functions.money import money_mean, money_sum


def trip_count() -> Column:
    return F.count(F.lit(1)).alias("trip_count")


def count_by(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Rows per key; NULL keys form their own group."""
    return df.groupBy(*keys).agg(trip_count())


def count_and_revenue(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Rows and exact sum of ``total_amount`` per key."""
    return df.groupBy(*keys).agg(trip_count(), money_sum(F.col("total_amount")).alias("total_amount"))


def distance_summary(df: DataFrame) -> list[Column]:
    """Count of all rows, and mean, sample deviation, minimum and maximum of distance."""
    d = F.col("trip_distance")
    return [
        trip_count(),
        F.avg(d).alias("mean_distance"),
        F.stddev_samp(d).alias("stddev_distance"),
        F.min(d).alias("min_distance"),
        F.max(d).alias("max_distance"),
    ]


def mean_fare(trips: DataFrame) -> Column:
    """The mean ``total_amount`` of all of ``trips`` as a scalar subquery.

    The subquery runs once per query and its single value is broadcast into
    the plan that uses it, so no join is needed to attach it to rows.
    """
    return trips.select(money_mean(F.col("total_amount"))).scalar()


def global_mean(trips: DataFrame) -> DataFrame:
    """One row: the mean total amount over every trip, before any filter."""
    return trips.agg(money_mean(F.col("total_amount")).alias("mean_total_amount"))


def global_sum(trips: DataFrame) -> DataFrame:
    """One row: the sum of total amount over every trip."""
    return trips.agg(money_sum(F.col("total_amount")).alias("sum_total_amount"))


def attach_global_mean(trips: DataFrame) -> DataFrame:
    """Every trip row with the whole-table mean total amount beside it."""
    return trips.select(
        "pickup_location_id",
        "total_amount",
        mean_fare(trips).alias("mean_total_amount"),
    )

"""Expectations learned from past trips: pickups of a coming day and fares of coming rides."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faretrail.functions.timekeys import pickup_date, pickup_hour
from faretrail.operators.aggregates import count_by

#: Weight, in trips, of the whole city's hours against a zone's own.
CITY_TRIPS = 200
#: Miles per distance class of the fare table, and where the classes end.
CLASS_MILES = 0.25
LONGEST_MILES = 100
#: A fare class with fewer trips than this takes the fare of its distance at any rate.
LEAST_TRIPS = 5


def demand_forecast(trips: DataFrame, zones: DataFrame, first_day: dt.date, day: dt.date) -> DataFrame:
    """Expected pickups per zone and hour of ``day``, from the days since ``first_day`` before it.

    A zone's daily mean is spread over the hours by the zone's own profile, which leans on
    the whole city's where the zone has few trips, and scaled by how the weekday of
    ``day`` compares with other days.  Zones without trips get 0.
    """
    days = (day - first_day).days
    if days < 1:
        raise ValueError("the forecast day must come after the first day to learn from")
    date = pickup_date(F.col("pickup_ts"))
    known = trips.where((date >= F.lit(first_day)) & (date < F.lit(day))).join(
        zones.select(F.col("location_id").alias("pickup_location_id")), "pickup_location_id", "left_semi"
    )
    same_weekday = (F.dayofweek(date) == F.dayofweek(F.lit(day))).alias("same_weekday")
    counts = count_by(known, F.col("pickup_location_id").alias("location_id"), pickup_hour(F.col("pickup_ts")).alias("pickup_hour"), same_weekday)
    matching = sum((first_day + dt.timedelta(i)).weekday() == day.weekday() for i in range(days))
    n, on_weekday = F.sum("trip_count"), F.sum(F.when(F.col("same_weekday"), F.col("trip_count")).otherwise(0))
    # How busy the weekday is against the mean day; 1 where it was never seen.
    factor = counts.select(F.coalesce(F.try_divide(on_weekday * days, n * matching), F.lit(1.0)) if matching else F.lit(1.0)).scalar()
    all_hours = zones.select("location_id", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("pickup_hour"))
    cells = all_hours.join(counts.groupBy("location_id", "pickup_hour").agg(n.alias("n")), ["location_id", "pickup_hour"], "left").fillna(0, "n")
    # At most 24 rows a zone.
    zone_trips = F.sum("n").over(Window.partitionBy("location_id"))
    city_hour = F.sum("n").over(Window.partitionBy("pickup_hour")) / counts.select(F.sum("trip_count")).scalar()
    share = (F.col("n") + CITY_TRIPS * F.col("city_hour")) / (F.col("zone_trips") + CITY_TRIPS)
    forecast = F.coalesce(F.col("zone_trips") / days * share * factor, F.lit(0.0))
    return (
        cells.withColumns({"zone_trips": zone_trips, "city_hour": city_hour})
        .select("location_id", "pickup_hour", forecast.alias("forecast_trips"))
        .orderBy("location_id", "pickup_hour")
    )


def _distance_class() -> Column:
    """Number of the distance class; -1 for unknown and negative distances."""
    d = F.col("trip_distance")
    return F.when((d >= 0) & ~F.isnan(d), F.floor(F.least(d, F.lit(float(LONGEST_MILES))) / CLASS_MILES)).otherwise(-1).cast("int")


def fare_estimate(trips: DataFrame, first_day: dt.date, day: dt.date, last_day: dt.date) -> DataFrame:
    """The fares of trips from ``day`` to ``last_day``, estimated by those from ``first_day`` until before ``day``.

    Needs ``fare_amount``.  The estimate is the median fare of past trips with the same rate
    code and distance class; then that of the distance class, then that of all trips.
    Only what is known before a ride enters it.
    """
    date = pickup_date(F.col("pickup_ts"))
    classed = trips.withColumn("distance_class", _distance_class())
    past = classed.where((date >= F.lit(first_day)) & (date < F.lit(day)) & ~F.isnan("fare_amount"))
    median = F.percentile_approx("fare_amount", 0.5, 1000)
    by_rate = past.groupBy(F.col("rate_code").alias("rate"), "distance_class").agg(median.alias("rate_fare"), F.count(F.lit(1)).alias("n"))
    by_rate = by_rate.where(F.col("n") >= LEAST_TRIPS).drop("n")
    by_distance = past.groupBy("distance_class").agg(median.alias("distance_fare"), F.count(F.lit(1)).alias("n"))
    by_distance = by_distance.where(F.col("n") >= LEAST_TRIPS).drop("n")
    overall = past.select(median).scalar()
    coming = classed.where((date >= F.lit(day)) & (date <= F.lit(last_day)))
    found = coming.join(by_distance, "distance_class", "left").join(
        by_rate.withColumnRenamed("distance_class", "class"), F.col("rate_code").eqNullSafe(F.col("rate")) & (F.col("distance_class") == F.col("class")), "left"
    )
    return found.select(
        "pickup_ts", "pickup_location_id", "dropoff_location_id", "passenger_count", "trip_distance", "rate_code", "fare_amount",
        F.coalesce("rate_fare", "distance_fare", overall, F.lit(0.0)).alias("estimated_fare"),
    )

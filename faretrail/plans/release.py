"""Trips in a form in which no passenger's trip can be singled out by its places and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faretrail.functions.marks import row_mark
from faretrail.functions.timekeys import pickup_date, pickup_hour
from faretrail.operators.lookup import zone_columns

#: A trip is released only among at least so many that look alike.
LEAST_ALIKE = 10

ROUTE_DAY = ("pickup_location_id", "dropoff_location_id", "pickup_date")
CELL = (*ROUTE_DAY, "pickup_hour")
BOROUGH_DAY = ("pickup_borough", "dropoff_borough", "pickup_date")


def distinct_trips(trips: DataFrame) -> DataFrame:
    """Each trip once, with what a release needs of it; ``trips`` needs every stored column, since copies are rows equal in all of them.

    Trips are dealt out by route and date, which brings copies together and also all trips that
    ``cell_details`` counts; both need the same order of rows, so each task sorts its trips once.
    """
    when = F.col("pickup_ts")
    needed = trips.select(
        "pickup_location_id", "dropoff_location_id", pickup_date(when).alias("pickup_date"), pickup_hour(when).alias("pickup_hour"),
        # Of copies with 0.0 and -0.0, either may be the one that is kept.
        (F.col("trip_distance") + 0.0).alias("trip_distance"), "payment_type", (F.col("total_amount") + 0.0).alias("total_amount"),
        row_mark(trips.columns).alias("mark"),
    )
    copy = F.row_number().over(Window.partitionBy(*CELL, "mark").orderBy("mark"))
    return needed.repartition(*ROUTE_DAY).withColumn("copy", copy).where("copy = 1").drop("copy", "mark")


def cell_details(trips: DataFrame, zones: DataFrame, least: int = LEAST_ALIKE) -> DataFrame:
    """``trips`` between known zones, with their boroughs and the finest ``detail`` in which enough trips of their route are alike.

    Each detail counts only the trips that no finer one releases; ``detail`` is NULL if the route has too few on that date.
    """
    alike = F.count("*").over(Window.partitionBy(*CELL))
    cells = trips.withColumn("detail", F.when(alike >= least, "zone hour"))
    for end in ("pickup", "dropoff"):
        cells = cells.join(zone_columns(zones, f"{end}_", ("borough",)), f"{end}_location_id")
    left = F.count_if(F.col("detail").isNull()).over(Window.partitionBy(*ROUTE_DAY))
    return cells.withColumn("left", left).withColumn("detail", F.coalesce("detail", F.when(F.col("left") >= least, "zone day"))).drop("left")


def borough_days(trips: DataFrame, least: int = LEAST_ALIKE) -> DataFrame:
    """The pairs of boroughs and dates with enough trips that have no ``detail`` yet."""
    return trips.where("detail IS NULL").groupBy(*BOROUGH_DAY).agg(F.count("*").alias("left")).where(F.col("left") >= least).drop("left")


def release(trips: DataFrame, days: DataFrame) -> DataFrame:
    """One row per released trip, with its places and time as exact as its ``detail`` allows; trips without one need their boroughs and date in ``days``."""
    days = days.select(*[F.col(c).alias(f"day_{c}") for c in BOROUGH_DAY], F.lit("borough day").alias("day_detail"))
    same = [F.col(c).eqNullSafe(F.col(f"day_{c}")) for c in BOROUGH_DAY]
    by_zone = F.col("detail").isNotNull()
    return trips.join(days, same, "left").where(by_zone | F.col("day_detail").isNotNull()).select(
        F.coalesce("detail", "day_detail").alias("detail"),
        "pickup_date",
        F.when(F.col("detail") == "zone hour", F.col("pickup_hour")).alias("pickup_hour"),
        *[F.when(by_zone, F.col(c)).alias(c) for c in ("pickup_location_id", "dropoff_location_id")],
        "pickup_borough", "dropoff_borough", "trip_distance", "payment_type", "total_amount",
    )

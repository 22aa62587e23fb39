"""Trip predicates.

SQL NULL rules apply: a NULL distance is neither long nor short, and a NULL
passenger count is not shareable.  NaN distances follow Spark's ordering, in
which NaN is larger than any number, so they count as long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONG_TRIP_MILES = 30
SHAREABLE_PASSENGER_LIMIT = 3


def is_long(threshold: float = LONG_TRIP_MILES) -> Column:
    return F.col("trip_distance") >= F.lit(threshold)


def is_short(threshold: float = LONG_TRIP_MILES) -> Column:
    return F.col("trip_distance") < F.lit(threshold)


def is_shareable(limit: int = SHAREABLE_PASSENGER_LIMIT) -> Column:
    return F.col("passenger_count") < F.lit(limit)


def flag_long_trips(trips: DataFrame, threshold: float = LONG_TRIP_MILES) -> DataFrame:
    """Add ``is_long``: distance at least ``threshold`` (NULL for a NULL distance)."""
    return trips.withColumn("is_long", is_long(threshold))


def long_trips(trips: DataFrame, threshold: float = LONG_TRIP_MILES) -> DataFrame:
    """Trips of at least ``threshold`` miles; exactly the threshold is long."""
    return trips.where(is_long(threshold))


def short_trips(trips: DataFrame, threshold: float = LONG_TRIP_MILES) -> DataFrame:
    """Trips below ``threshold`` miles, zero and negative distances included."""
    return trips.where(is_short(threshold))


def shareable_trips(trips: DataFrame, limit: int = SHAREABLE_PASSENGER_LIMIT) -> DataFrame:
    """Trips with fewer than ``limit`` passengers, zero included."""
    return trips.where(is_shareable(limit))

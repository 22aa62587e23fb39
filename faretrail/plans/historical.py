"""Analyses specific to the historical layout (2009 to 2016, yellow and green cabs).

The layout-independent analyses (pickups by zone and borough, peak hours,
payment types, ride-sharing buckets) run on historical trips unchanged once
they are read with the fields they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.functions.timekeys import pickup_year
from faretrail.operators.aggregates import count_and_revenue


def trips_by_year(trips: DataFrame) -> DataFrame:
    """Trips and revenue per pickup year and cab type; a NULL time forms a NULL year."""
    return count_and_revenue(trips, pickup_year(F.col("pickup_ts")).alias("pickup_year"), "cab_type").orderBy(
        F.asc_nulls_first("pickup_year"), "cab_type"
    )

"""Small hand-built tables in the stored layouts, written to a folder for the analyses to read."""

from __future__ import annotations

import datetime as dt

from faretrail.schemas import TRIP_LAYOUT, ZONE_LAYOUT
from pyspark.sql import types as T

HISTORICAL_LAYOUT = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("cab_type", T.StringType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("pickup_taxizone_id", T.IntegerType()),
    ]
)

# Made-up zones: two zones share a name, and 'Unknown' and 'N/A' are real boroughs.
ZONES = [
    (1, "East", "Alpha", "Core Zone"),
    (2, "East", "Alpha", "Core Zone"),
    (3, "West", "Gamma, Upper/Lower", "Outer Zone"),
    (4, "Unknown", "NV", "N/A"),
    (5, "N/A", "Outside of City", "N/A"),
]


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def trip(pickup, passengers, distance, pu, do, payment, total, rate=1):
    """One current-layout row; fields the analyses do not read get fixed values."""
    return (
        1, ts(pickup), ts(pickup) + dt.timedelta(minutes=10), passengers, distance, rate, "N",
        pu, do, payment, total, 0.0, 0.5, 0.0, 0.0, 0.3, total,
    )


# Made-up trips covering the boundaries: distance exactly 30, NaN, NULL and
# negative; 0, 3 and NULL passengers; bucket edges; an unknown zone id; an
# exact repeated row.
TRIPS = [
    trip("2018-01-25 10:00:00", 1, 30.0, 1, 2, 1, 10.00),
    trip("2018-01-25 10:04:59", 2, 29.99, 1, 2, 2, 20.00),
    trip("2018-01-25 10:05:00", 0, 0.0, 2, 1, 1, 30.00),
    trip("2018-01-25 10:02:30", 3, -1.0, 3, 3, 1, 5.00),
    trip("2018-01-25 23:57:30", None, float("nan"), 99, 1, 0, -7.50, rate=None),
    trip("2018-01-25 10:00:00", 1, 30.0, 1, 2, 1, 10.00),
    trip("2018-01-25 10:02:29", 1, None, 4, 5, 3, 12.34),
]

HISTORICAL = [
    (1, "yellow", ts("2013-05-01 10:02:29"), 1, "CSH", 10.0, 1),
    (2, "yellow", ts("2013-05-01 10:02:30"), 1, "Cash", 20.0, 1),
    (3, "green", ts("2013-12-31 23:57:30"), 2, "CRD", 30.0, 2),
    (4, "green", None, 1, "No ", None, 2),
    (5, "yellow", ts("2014-01-01 00:01:00"), 5, "CRD", 5.0, None),
    (5, "yellow", ts("2014-01-01 00:01:00"), 5, "CRD", 5.0, None),
    (6, "yellow", ts("2015-07-04 12:00:00"), 1, "1", 40.0, 77),
]


def write_tables(spark, folder: str) -> str:
    spark.createDataFrame(ZONES, ZONE_LAYOUT).coalesce(1).write.parquet(f"{folder}/taxi_zones.parquet")
    spark.createDataFrame(TRIPS, TRIP_LAYOUT).coalesce(1).write.parquet(f"{folder}/yellow_trips.parquet")
    spark.createDataFrame(HISTORICAL, HISTORICAL_LAYOUT).coalesce(1).write.parquet(
        f"{folder}/historical_trips.parquet"
    )
    return folder

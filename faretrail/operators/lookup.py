"""Joins to the zone lookup.

Spark chooses the join from the lookup's size in bytes: a small lookup is
broadcast, a large one is joined by a shuffle.  Trips are aggregated by zone id
before they meet the lookup, so either join sees one row per id rather than
one per trip, and a busy zone never moves as trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def zone_columns(zones: DataFrame, prefix: str = "", columns=("borough", "zone_name")) -> DataFrame:
    """The lookup's id and chosen attributes, renamed with ``prefix`` for one join role."""
    return zones.select(
        F.col("location_id").alias(f"{prefix}location_id"),
        *[F.col(c).alias(f"{prefix}{c}") for c in columns],
    )


def join_zone(
    df: DataFrame,
    zones: DataFrame,
    key: str = "pickup_location_id",
    columns=("borough", "zone_name"),
) -> DataFrame:
    """Inner join of ``df.key`` to the zone id, adding the chosen zone attributes.

    Rows whose id is NULL or names no zone are dropped.
    """
    side = zones.select("location_id", *columns)
    return df.join(side, df[key] == side["location_id"], "inner").drop(side["location_id"])


def known_zone_ids(df: DataFrame, zones: DataFrame, key: str = "pickup_location_id") -> DataFrame:
    """Rows of ``df`` whose ``key`` names a zone (a semi join; no columns added)."""
    side = zones.select("location_id")
    return df.join(side, df[key] == side["location_id"], "left_semi")


def join_route_zones(routes: DataFrame, zones: DataFrame) -> DataFrame:
    """Attach ``pickup_zone`` and ``dropoff_zone`` names; both ends must name a zone.

    The lookup plays two roles, each through its own renamed projection, so
    the two joins never share a column name.
    """
    pu = zones.select(F.col("location_id").alias("pu_id"), F.col("zone_name").alias("pickup_zone"))
    do = zones.select(F.col("location_id").alias("do_id"), F.col("zone_name").alias("dropoff_zone"))
    return (
        routes.join(pu, F.col("pickup_location_id") == F.col("pu_id"), "inner")
        .join(do, F.col("dropoff_location_id") == F.col("do_id"), "inner")
        .drop("pu_id", "do_id")
    )

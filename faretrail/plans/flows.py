"""What the flow of trips between zones says: where cabs end up, and where a transit line should stop first."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faretrail.operators.aggregates import count_by
from faretrail.operators.lookup import known_zone_ids
from faretrail.session import staged

#: Chance that a cab takes a fare where it stands instead of going anywhere at random.
TAKES_FARE = 0.85
#: The shares returned differ from the exact ones by at most this much in total.
TOLERANCE = 1e-9


def zone_rank(trips: DataFrame, zones: DataFrame, takes_fare: float = TAKES_FARE, tolerance: float = TOLERANCE) -> DataFrame:
    """Share of its stops that a cab spends in each zone in the long run, highest first.

    At every stop the cab takes one of the trips that start there, all equally likely, with
    probability ``takes_fare``; otherwise, and where no trip starts, it goes to any zone.

    Trips are counted per pair of zones once.  Each round moves all shares one stop on by a join of
    these counts with the shares, and writes the result.  A move shrinks the distance to the
    lasting shares at least to ``takes_fare`` of what it was, which tells when to stop.
    """
    known = known_zone_ids(known_zone_ids(count_by(trips, "pickup_location_id", "dropoff_location_id"), zones), zones, "dropoff_location_id")
    leaving = F.sum("trip_count").over(Window.partitionBy("pickup_location_id"))
    flows = staged(known.select("pickup_location_id", "dropoff_location_id", (F.col("trip_count") / leaving).alias("part")), "flows")
    starts = flows.select(F.col("pickup_location_id").alias("location_id"), F.lit(True).alias("starts")).distinct()
    n = zones.count()
    shares = staged(zones.select("location_id").join(starts, "location_id", "left").withColumn("share", F.lit(1 / max(n, 1))), "shares")
    taking = F.coalesce(F.sum(F.when(F.col("starts"), F.col("share"))), F.lit(0.0)).alias("taking")
    state, change = shares.agg(taking).first(), 1.0
    while n and change * takes_fare > tolerance * (1 - takes_fare):
        arriving = flows.join(shares, flows["pickup_location_id"] == shares["location_id"])
        arriving = arriving.groupBy(F.col("dropoff_location_id").alias("location_id")).agg(F.sum(F.col("part") * F.col("share")).alias("arriving"))
        at_random = (1 - takes_fare * state["taking"]) / n
        new = takes_fare * F.coalesce("arriving", F.lit(0.0)) + at_random
        moved = staged(shares.join(arriving, "location_id", "left").select("location_id", "starts", new.alias("share"), F.col("share").alias("was")), "shares")
        state = moved.agg(taking, F.sum(F.abs(F.col("share") - F.col("was"))).alias("change")).first()
        shares, change = moved.drop("was"), state["change"]
    return shares.join(zones.select("location_id", "zone_name"), "location_id").select(
        "location_id", "zone_name", F.col("share").alias("stop_share")
    ).orderBy(F.desc("stop_share"), "location_id")


#: Service class of the zones that lie off the map.
OFF_MAP = "N/A"


def _opening_order(links: pd.DataFrame) -> pd.DataFrame:
    """Zones in the order in which they open, from ``trips`` between ``location_id`` and ``other``; each zone is also linked to itself."""
    near = {zone: part.set_index("other")["trips"] for zone, part in links.groupby("location_id")}
    # Sorted by id, so the first of equal zones is the one with the smallest id.
    gain = links.groupby("location_id")["trips"].sum()
    zone, gain = gain.idxmax(), gain * 0
    rows, served = [], 0
    while True:
        added = int(gain[zone])
        served += added
        rows.append((len(rows) + 1, zone, added, served))
        gain = gain.drop(zone)
        if gain.empty:
            return pd.DataFrame(rows, columns=["build_order", "location_id", "added_trips", "served_trips"])
        gain += near[zone].reindex(gain.index, fill_value=0)
        zone = gain.idxmax()


def station_build_order(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """The order in which to open a transit line's stations, one per zone on the map.

    The line serves a trip between two zones once both have a station.  The first station opens
    in the zone with most such trips, each further one where it adds most served trips; equal
    zones open by id.  Trips are counted per pair of zones on all tasks.  The order itself is
    found in one task, because every choice depends on the one before; its input is one row per
    pair of zones with trips, so it is bounded by the lookup and not by the trips.
    """
    stations = zones.where(~F.col("service_zone").eqNullSafe(OFF_MAP))
    counts = count_by(trips.where("pickup_location_id <> dropoff_location_id"), "pickup_location_id", "dropoff_location_id")
    served = known_zone_ids(known_zone_ids(counts, stations), stations, "dropoff_location_id")
    ends = [("pickup_location_id", "dropoff_location_id"), ("dropoff_location_id", "pickup_location_id")]
    both = served.select(F.inline(F.array(*[F.struct(F.col(a).alias("location_id"), F.col(b).alias("other")) for a, b in ends])), "trip_count")
    own = stations.select("location_id", F.col("location_id").alias("other"), F.lit(0).cast("bigint").alias("trip_count"))
    links = both.unionByName(own).groupBy("location_id", "other").agg(F.sum("trip_count").alias("trips"))
    order = links.groupBy().applyInPandas(_opening_order, "build_order int, location_id int, added_trips bigint, served_trips bigint")
    return order.join(stations, "location_id").select(
        "build_order", "location_id", "borough", "zone_name", "added_trips", "served_trips"
    ).orderBy("build_order")

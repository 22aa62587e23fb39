"""Zones for trips that came without one, learned from the coordinates of trips that have one.

Known pickups and drop-offs are counted per grid cell and zone.  A point belongs to the
zone most common in its cell.  Where a cell has too few points, the next larger cell
around it decides, each twice as wide, up to one cell that holds everything: a search
from near to far in which every step is an equal-key join.  Everything after the first
count works on cells, whose number is bounded by the area served and not by the trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faretrail.functions.places import cell, is_usable
from faretrail.operators.lookup import known_zone_ids

#: How often cells double in width before one cell holds everything.
DOUBLINGS = 12
#: A cell with fewer known points leaves the decision to the next larger one.
LEAST_POINTS = 3
#: One trip in so many is hidden to measure how many zones come back.
HIDDEN_ONE_IN = 10

ENDS = ("pickup", "dropoff")
FIELDS = (
    "trip_id", "pickup_taxizone_id", "dropoff_taxizone_id", "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude",
)


def _point(end: str) -> tuple[Column, Column]:
    return F.col(f"{end}_longitude"), F.col(f"{end}_latitude")


def known_points(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Points per cell (``x``, ``y``), zone and whether they are ``hidden``: the pickups of one trip in ten, chosen by its id."""
    hidden = F.pmod(F.xxhash64("trip_id"), F.lit(HIDDEN_ONE_IN)) == 0
    ends = [
        F.struct(
            is_usable(*_point(end)).alias("usable"), *[cell(c).alias(n) for c, n in zip(_point(end), "xy")],
            F.col(f"{end}_location_id").alias("location_id"), (hidden & F.lit(end == "pickup")).alias("hidden"),
        )
        for end in ENDS
    ]
    points = trips.select(F.inline(F.array(*ends))).where("usable AND location_id IS NOT NULL")
    return known_zone_ids(points.groupBy("x", "y", "location_id", "hidden").agg(F.count("*").alias("points")), zones, "location_id")


def _around(cells: DataFrame) -> DataFrame:
    """``cells`` once for every width, with the ``level`` and the larger cell (``at_x``, ``at_y``) around them."""
    wide = cells.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(DOUBLINGS))))
    larger = {f"at_{c}": F.when(F.col("level") < DOUBLINGS, F.expr(f"shiftright({c}, level)")).otherwise(0) for c in "xy"}
    return wide.withColumns(larger)


def zone_grid(points: DataFrame) -> DataFrame:
    """The most common zone of every cell of every width that has enough points; of equally common ones the least id."""
    counts = _around(points).groupBy("level", "at_x", "at_y", "location_id").agg(F.sum("points").alias("points"))
    best = F.max_by("location_id", F.struct("points", -F.col("location_id"))).alias("zone")
    grid = counts.groupBy("level", "at_x", "at_y").agg(best, F.sum("points").alias("points"))
    return grid.where((F.col("points") >= LEAST_POINTS) | (F.col("level") == DOUBLINGS)).drop("points")


def locate(cells: DataFrame, grid: DataFrame) -> DataFrame:
    """The ``zone`` of each distinct cell (``x``, ``y``), from the smallest cell around it that has one."""
    found = _around(cells.select("x", "y").distinct()).join(grid, ["level", "at_x", "at_y"])
    return found.groupBy("x", "y").agg(F.min_by("zone", "level").alias("zone"))


def fill_missing_zones(trips: DataFrame, points: DataFrame) -> DataFrame:
    """One row per ``trip_id`` with both zones, the missing ones filled where the point is usable, and whether they were.

    ``points`` come from ``known_points``; without any, nothing is filled.  Stored zones never change.
    """
    missing = {end: F.col(f"{end}_location_id").isNull() & is_usable(*_point(end)) for end in ENDS}
    needed = [F.struct(missing[end].alias("missing"), *[cell(c).alias(n) for c, n in zip(_point(end), "xy")]) for end in ENDS]
    located = locate(trips.select(F.inline(F.array(*needed))).where("missing"), zone_grid(points))
    filled = trips.dropDuplicates(["trip_id"])
    for end in ENDS:
        x, y = _point(end)
        # Trips that need no zone match nothing; their ids as keys spread them over all tasks.
        keyed = filled.withColumns({"__x": F.when(missing[end], cell(x)), "__y": F.when(missing[end], cell(y)).otherwise(F.col("trip_id"))})
        side = located.select(F.col("x").alias("__x"), F.col("y").alias("__y"), F.col("zone").alias(f"{end}_zone"))
        filled = keyed.join(side, ["__x", "__y"], "left").drop("__x", "__y")
    return filled.select(
        "trip_id",
        *[F.coalesce(f"{end}_location_id", f"{end}_zone").alias(f"{end}_location_id") for end in ENDS],
        *[F.col(f"{end}_zone").isNotNull().alias(f"{end}_filled") for end in ENDS],
    )


def hidden_zone_accuracy(points: DataFrame) -> DataFrame:
    """One row: how many hidden pickups there are, and how many get their own zone back from all other points."""
    hidden = points.where("hidden")
    found = hidden.join(locate(hidden, zone_grid(points.where("NOT hidden"))), ["x", "y"], "left")
    right = F.coalesce(F.sum(F.when(F.col("zone") == F.col("location_id"), F.col("points"))), F.lit(0))
    total = F.coalesce(F.sum("points"), F.lit(0))
    return found.agg(total.alias("hidden_count"), right.alias("recovered_count"), F.try_divide(right, total).alias("recovered_share"))

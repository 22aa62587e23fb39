"""Areas with significantly many pickups, found from coordinates instead of zone borders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.functions.places import cell, is_usable
from faretrail.operators.components import components

#: Standard score from which a cell is hot: a chance of 1 in 200 under even spread.
HOT_SCORE = 2.576


def cell_scores(trips: DataFrame) -> DataFrame:
    """``trip_count`` and ``score`` of every grid cell (``x``, ``y``) with a pickup; one trip per ``trip_id`` counts.

    The score compares the pickups in a cell and the cells around it with what as many cells have on
    average, in standard deviations.  It is NULL where nothing varies.  Trips are counted per cell before anything else.
    """
    points = trips.dropDuplicates(["trip_id"]).where(is_usable(F.col("pickup_longitude"), F.col("pickup_latitude")))
    cells = points.groupBy(cell(F.col("pickup_longitude")).alias("x"), cell(F.col("pickup_latitude")).alias("y")).agg(F.count("*").alias("trip_count"))
    c = F.col("trip_count").cast("decimal(38,0)")
    spread = cells.select(F.struct(F.count("*").cast("double").alias("n"), F.sum(c).cast("double").alias("total"), F.stddev_pop("trip_count").alias("s"))).scalar()
    # Every cell tells its neighbours and itself about its trips; what nobody owns has no pickup and drops out.
    steps = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    told = cells.select("x", "y", "trip_count", F.inline(steps))
    own = F.max(F.when((F.col("dx") == 0) & (F.col("dy") == 0), F.col("trip_count")))
    around = told.groupBy((F.col("x") + F.col("dx")).alias("x"), (F.col("y") + F.col("dy")).alias("y")).agg(
        own.alias("trip_count"), F.count("*").alias("k"), F.sum("trip_count").alias("t")
    )
    around = around.where("trip_count IS NOT NULL").withColumn("all", spread)
    n, k = F.col("all.n"), F.col("k")
    deviation = F.col("all.s") * F.sqrt(F.try_divide(n * k - k * k, n - 1))
    return around.select("x", "y", "trip_count", F.try_divide(F.col("t") - k * (F.col("all.total") / n), deviation).alias("score"))


def pickup_hotspots(trips: DataFrame, hot_score: float = HOT_SCORE) -> DataFrame:
    """One row per hotspot: hot cells that touch, at corners too, directly or through others."""
    hot = cell_scores(trips).where(F.col("score") >= hot_score).withColumn("cell", F.struct("x", "y"))
    # Half of the eight directions reach every touching pair once.
    steps = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in ((0, 1), (1, -1), (1, 0), (1, 1))])
    beside = hot.select(F.col("cell").alias("left"), "x", "y", F.inline(steps))
    beside = beside.select("left", F.struct((F.col("x") + F.col("dx")).alias("x"), (F.col("y") + F.col("dy")).alias("y")).alias("right"))
    labels = components(beside.join(hot.select(F.col("cell").alias("right")), "right"))
    named = hot.join(labels, hot["cell"] == labels["key"], "left").withColumn("spot", F.coalesce("label", "cell"))
    peak = F.max_by("cell", F.struct("trip_count", -F.col("x"), -F.col("y"))).alias("peak")
    spots = named.groupBy("spot").agg(
        peak, F.count("*").alias("cell_count"), F.sum("trip_count").alias("trip_count"), F.max("score").alias("peak_score")
    )
    return spots.select(F.col("peak.x").alias("peak_x"), F.col("peak.y").alias("peak_y"), "cell_count", "trip_count", "peak_score").orderBy(
        F.desc("trip_count"), "peak_x", "peak_y"
    )

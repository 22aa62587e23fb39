"""How long a cab waits for its next fare: from each drop-off to the next pickup in the same zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faretrail.functions.timekeys import epoch_seconds
from faretrail.operators.lookup import known_zone_ids

DAY = 86_400


def next_pickups(trips: DataFrame) -> DataFrame:
    """Drop-offs per zone and second, with the second of the first pickup there at or after it (NULL without one).

    Needs ``dropoff_ts``.  Trips are first summed per zone and second, then followed back in time day by
    day: a task holds at most one zone's seconds of one day, however busy the zone is.  Each day
    also gets the first pickup of the days after it, so that waits can last past midnight or for years.
    """
    turns = [
        F.struct(F.col("pickup_location_id").alias("location_id"), epoch_seconds(F.col("pickup_ts")).alias("second"), F.lit(0).alias("dropoffs")),
        F.struct(
            F.when(F.col("dropoff_ts") > F.col("pickup_ts"), F.col("dropoff_location_id")).alias("location_id"),
            epoch_seconds(F.col("dropoff_ts")).alias("second"), F.lit(1).alias("dropoffs"),
        ),
    ]
    moves = trips.select(F.inline(F.array(*turns))).where("location_id IS NOT NULL AND second IS NOT NULL")
    pickup = F.max(F.when(F.col("dropoffs") == 0, F.col("second"))).alias("pickup")
    seconds = moves.groupBy("location_id", F.floor(F.col("second") / DAY).alias("day"), "second").agg(F.sum("dropoffs").alias("dropoffs"), pickup)
    # Both windows run backwards, since Spark adds up a frame that starts at its row anew for every row.
    later_days = Window.partitionBy("location_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = seconds.groupBy("location_id", "day").agg(F.min("pickup").alias("first"))
    carried = days.select("location_id", "day", F.min("first").over(later_days).alias("second")).where("second IS NOT NULL")
    carried = carried.select("location_id", "day", "second", F.lit(0).cast("long").alias("dropoffs"), F.col("second").alias("pickup"))
    from_now = Window.partitionBy("location_id", "day").orderBy(F.desc("second"))
    followed = seconds.unionByName(carried).withColumn("next_pickup", F.min("pickup").over(from_now))
    return followed.where("dropoffs > 0").select("location_id", "second", "dropoffs", "next_pickup")


def next_pickup_wait(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Median wait per zone and hour of drop-off: the least wait that half of the drop-offs don't exceed.

    A drop-off that no pickup follows waits longest of all; where it is the median, the median is NULL.
    """
    hour = F.floor(F.pmod(F.col("second"), F.lit(DAY)) / 3600).cast("int").alias("dropoff_hour")
    wait = (F.col("next_pickup") - F.col("second")).alias("wait")
    waits = known_zone_ids(next_pickups(trips), zones, "location_id").groupBy("location_id", hour, wait).agg(F.sum("dropoffs").alias("dropoffs"))
    cell = Window.partitionBy("location_id", "dropoff_hour")
    counted = waits.withColumns(
        {"so_far": F.sum("dropoffs").over(cell.orderBy(F.asc_nulls_last("wait"))), "dropoff_count": F.sum("dropoffs").over(cell)}
    )
    middle = counted.where("2 * so_far >= dropoff_count AND 2 * (so_far - dropoffs) < dropoff_count")
    return (
        middle.join(zones.select("location_id", "zone_name"), "location_id")
        .select("location_id", "zone_name", "dropoff_hour", "dropoff_count", F.col("wait").cast("double").alias("median_wait_seconds"))
        .orderBy("location_id", "dropoff_hour")
    )

"""How many trips are under way at once, and how many taxis they need."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faretrail.functions.marks import row_mark
from faretrail.functions.timekeys import pickup_date, pickup_hour


def peak_trips_under_way(trips: DataFrame) -> DataFrame:
    """Per date, the most trips under way at one moment and the first moment with that number.

    Needs ``dropoff_ts``.  A trip is under way from its pickup until just before its
    drop-off.  Starts and ends are first summed per moment, so the running count of a date
    covers at most its moments, however many trips there are.  Each date begins with the
    trips still under way at midnight, which the sums of the earlier dates give.
    """
    turns = [F.struct(F.col(end).alias("moment"), F.lit(change).alias("change")) for end, change in (("pickup_ts", 1), ("dropoff_ts", -1))]
    moved = trips.where("pickup_ts < dropoff_ts").select(F.inline(F.array(*turns)))
    changes = moved.groupBy("moment").agg(F.sum("change").alias("change")).withColumn("trip_date", pickup_date(F.col("moment")))
    # One row per date, so that one task can number them.
    dates = Window.orderBy("trip_date")
    closing = changes.groupBy("trip_date").agg(F.sum("change").alias("change"))
    closing = closing.select("trip_date", F.sum("change").over(dates).alias("still"), F.lead("trip_date").over(dates).alias("next_date"))
    # Every date that trips reach into, also one on which none starts or ends.
    midnights = closing.where("still > 0").select(
        F.explode(F.sequence(F.date_add("trip_date", 1), "next_date")).alias("trip_date"), F.col("still").alias("change")
    )
    midnights = midnights.select(F.col("trip_date").cast("timestamp_ntz").alias("moment"), "change", "trip_date")
    moments = changes.unionByName(midnights).groupBy("trip_date", "moment").agg(F.sum("change").alias("change"))
    under_way = moments.withColumn("trips", F.sum("change").over(Window.partitionBy("trip_date").orderBy("moment")))
    return (
        under_way.where("trips > 0")
        .groupBy("trip_date")
        .agg(F.max("trips").alias("peak_trips"), F.min_by("moment", F.struct(-F.col("trips"), "moment")).alias("peak_time"))
        .orderBy("trip_date")
    )


def fleet_size(trips: DataFrame) -> DataFrame:
    """Per date, the fewest taxis that serve all its trips if cabs wait where they drop off and never drive empty.

    Copies of a row are one trip, so ``trips`` needs every stored column.  Trips that do not
    end after they start are left out.  A pickup takes a taxi that an earlier trip of the date
    left in the zone, if one still waits there.  So each zone needs as many taxis of its own as its
    pickups are ever ahead of its drop-offs.  Pickups without a zone need one taxi each.

    The lead is first counted within each hour of a zone, so a busy zone is spread over many
    tasks, and the hours of a day are then added up.
    """
    where_and_when = [f"{end}_{what}" for end in ("pickup", "dropoff") for what in ("location_id", "ts")]
    once = trips.where("pickup_ts < dropoff_ts").select(*where_and_when, row_mark(trips.columns).alias("mark")).distinct()
    ends = [
        F.struct(F.col(f"{end}_location_id").alias("location_id"), F.col(f"{end}_ts").alias("moment"), F.lit(taken).alias("taken"))
        for end, taken in (("pickup", 1), ("dropoff", -1))
    ]
    moves = once.select(pickup_date(F.col("pickup_ts")).alias("trip_date"), F.inline(F.array(*ends)))
    # A cab that arrives after midnight, or nowhere known, serves no further trip of the date.
    useful = moves.where((F.col("taken") > 0) | (F.col("location_id").isNotNull() & (pickup_date(F.col("moment")) == F.col("trip_date"))))
    zone, hour = ("trip_date", "location_id"), ("trip_date", "location_id", "hour")
    ahead = F.sum("taken").over(Window.partitionBy(*hour).orderBy("moment"))
    hours = useful.withColumn("hour", pickup_hour(F.col("moment"))).withColumn("ahead", ahead).groupBy(*hour).agg(
        F.count_if(F.col("taken") > 0).alias("started"), F.sum("taken").alias("taken"), F.max("ahead").alias("ahead")
    )
    before = F.sum("taken").over(Window.partitionBy(*zone).orderBy("hour")) - F.col("taken")
    zones = hours.withColumn("ahead", before + F.col("ahead")).groupBy(*zone).agg(
        F.sum("started").alias("started"), F.greatest(F.max("ahead"), F.lit(0)).alias("taxis")
    )
    return zones.groupBy("trip_date").agg(F.sum("started").alias("trip_count"), F.sum("taxis").alias("taxis_needed")).orderBy("trip_date")

"""Data-quality views of what the analyses count but do not clean."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.functions.money import money_sum
from faretrail.functions.timekeys import pickup_date
from faretrail.sources.trips import validate_trip_layout, wall_clock


def repeated_rows_by_date(raw_trips: DataFrame) -> DataFrame:
    """Exact repeated rows per pickup date in the current layout.

    Two rows are copies when all 17 fields are equal (NULL equal to NULL,
    NaN equal to NaN, as in Spark grouping).  Copies are first collapsed per
    distinct row, then counted per date; both steps combine partially, so a
    row repeated many times never crowds one task.
    """
    names = validate_trip_layout(raw_trips.schema)
    stored = {f.name: f for f in raw_trips.schema.fields}
    pickup = names["tpep_pickup_datetime"]
    columns = [F.col(f"`{names[k]}`") for k in names]
    day = pickup_date(wall_clock(F.col(f"`{pickup}`"), stored[pickup].dataType)).alias("pickup_date")
    distinct_rows = raw_trips.groupBy(day, *columns).agg(F.count(F.lit(1)).alias("copies"))
    return (
        distinct_rows.groupBy("pickup_date")
        .agg(F.sum("copies").alias("stored_rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .select("pickup_date", "stored_rows", "distinct_rows", (F.col("stored_rows") - F.col("distinct_rows")).alias("repeated_rows"))
        .orderBy("pickup_date")
    )


def unmatched_zone_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips the zone joins drop: counts per pickup or drop-off id that names no zone.

    Each trip is read once and contributes two (role, id) rows; they are
    counted per role and id, and only then compared with the lookup.
    """
    ids = zones.select("location_id")
    roles = trips.select(
        F.inline(
            F.array(
                F.struct(F.lit("pickup").alias("role"), F.col("pickup_location_id").alias("location_id")),
                F.struct(F.lit("dropoff").alias("role"), F.col("dropoff_location_id").alias("location_id")),
            )
        ),
        "total_amount",
    )
    per_id = roles.groupBy("role", "location_id").agg(
        F.count(F.lit(1)).alias("trip_count"), money_sum(F.col("total_amount")).alias("total_amount")
    )
    unmatched = per_id.join(ids, "location_id", "left_anti")
    return unmatched.select("role", "location_id", "trip_count", "total_amount").orderBy(
        "role", F.asc_nulls_first("location_id")
    )

"""Alerts for hours in which a zone has unusually many pickups.

A streaming count per zone and clock hour is compared with what past days lead to expect.
There is no watermark: rows count however late they come, and the state holds one number
per zone and hour of the days watched.  Every micro-batch writes the alerts that have become due with
it to ``TABLE/batch_id=N``, less those that earlier batches wrote.  A batch that is replayed after a
failure writes the same folder again, so each alert is in the table once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faretrail.functions.timekeys import floor_bucket, pickup_date, pickup_hour
from faretrail.operators.aggregates import count_by
from faretrail.operators.lookup import known_zone_ids

#: An hour is unusual from this many pickups, and beyond this many standard deviations.
LEAST_PICKUPS = 5
DEVIATIONS = 3
ALERTS = "location_id int, hour_start timestamp_ntz, expected_trips double"


def _between(trips: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Trips picked up from ``first_day`` to ``last_day``; a filter on the time itself, which reaches the files."""
    end = last_day + dt.timedelta(1)
    return trips.where((F.col("pickup_ts") >= F.lit(first_day).cast("timestamp_ntz")) & (F.col("pickup_ts") < F.lit(end).cast("timestamp_ntz")))


def expected_pickups(trips: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Mean pickups per day, for each zone id and hour of the day, from ``first_day`` to ``last_day``."""
    counts = count_by(_between(trips, first_day, last_day), F.col("pickup_location_id").alias("location_id"), pickup_hour(F.col("pickup_ts")).alias("hour"))
    return counts.select("location_id", "hour", (F.col("trip_count") / F.lit((last_day - first_day).days + 1)).alias("expected_trips"))


def due_alerts(counts: DataFrame, expected: DataFrame) -> DataFrame:
    """The rows of ``counts`` (``location_id``, ``hour_start``, ``trip_count``) with unusually many pickups."""
    compared = counts.withColumn("hour", F.hour("hour_start")).join(expected, ["location_id", "hour"], "left").fillna(0.0, "expected_trips")
    unusual = F.col("trip_count") > F.col("expected_trips") + DEVIATIONS * F.sqrt("expected_trips")
    return compared.where(unusual & (F.col("trip_count") >= LEAST_PICKUPS)).select("location_id", "hour_start", "expected_trips")


def run_demand_alerts(
    feed: DataFrame, zones: DataFrame, expected: DataFrame, first_day: dt.date, last_day: dt.date,
    table: str, checkpoint: str, available_now: bool = False, name: str | None = None,
) -> StreamingQuery:
    """Watch ``feed`` for pickups in known zones from ``first_day`` to ``last_day`` and write alerts to ``table``.

    ``expected`` (from ``expected_pickups``) must stay the same when the query is started again.
    """
    spark = feed.sparkSession
    # An empty first folder lets the table be read before the first alert.
    spark.createDataFrame([], ALERTS).write.mode("overwrite").parquet(f"{table}/batch_id=-1")

    def send(counts: DataFrame, batch_id: int) -> None:
        batch_spark = counts.sparkSession
        sent = batch_spark.read.schema(f"{ALERTS}, batch_id long").parquet(table).where(F.col("batch_id") < batch_id)
        new = due_alerts(counts, expected).join(sent.select("location_id", "hour_start"), ["location_id", "hour_start"], "left_anti")
        new.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    watched = known_zone_ids(_between(feed, first_day, last_day), zones)
    counts = watched.groupBy(F.col("pickup_location_id").alias("location_id"), floor_bucket(F.col("pickup_ts"), 60).alias("hour_start")).count()
    writer = counts.withColumnRenamed("count", "trip_count").writeStream.outputMode("update").foreachBatch(send).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

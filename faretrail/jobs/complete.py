"""Completion job: historical trips with the zones they lack, and how far to trust them.

Writes one row per trip to ``OUTPUT/trips`` and the measured accuracy to ``OUTPUT/accuracy``.

    python -m faretrail.jobs.complete HISTORICAL_TRIPS_PATH ZONES.parquet OUTPUT
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from faretrail.plans import completion
from faretrail.session import new_state_path, staged
from faretrail.sources.trips import read_historical_trips
from faretrail.sources.zones import read_zones


def complete(trips: DataFrame, zones: DataFrame, output: str) -> None:
    """Fill the missing zones of ``trips``; the known points are counted once for both results."""
    points = staged(completion.known_points(trips, zones), "known_points")
    completion.hidden_zone_accuracy(points).write.parquet(f"{output}/accuracy")
    completion.fill_missing_zones(trips, points).write.parquet(f"{output}/trips")


def fill_missing_zones(spark: SparkSession, folder: str) -> DataFrame:
    """The completed historical trips of a folder of tables."""
    output = new_state_path(spark, "completed_trips")
    trips = read_historical_trips(spark, f"{folder}/historical_trips.parquet", completion.FIELDS)
    complete(trips, read_zones(spark, f"{folder}/taxi_zones.parquet"), output)
    return spark.read.parquet(f"{output}/trips")


def main(argv: list[str]) -> int:
    if len(argv) != 3:
        print(__doc__, file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("faretrail-complete").getOrCreate()
    complete(read_historical_trips(spark, argv[0], completion.FIELDS), read_zones(spark, argv[1]), argv[2])
    accuracy = spark.read.parquet(f"{argv[2]}/accuracy").first()
    print(f"{accuracy['recovered_count']} of {accuracy['hidden_count']} hidden zones recovered")
    return 0


if __name__ == "__main__":
    raise SystemExit(main(sys.argv[1:]))

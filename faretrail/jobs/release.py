"""Release job: publish trips so that nobody who knows where and when a passenger rode can single out the trip.

Every released trip looks like at least nine others in its places and time.  Trips on busy
routes keep both zones and the hour, others only the date, or boroughs in place of zones; the
rest is withheld.  The released trips are written to OUTPUT, a new folder of Parquet files.

    python -m faretrail.jobs.release TRIPS_PATH ZONES.parquet OUTPUT
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from faretrail.plans import release as plan
from faretrail.schemas import TRIP_EXTRA_CANONICAL
from faretrail.session import new_state_path, staged
from faretrail.sources.trips import read_trips
from faretrail.sources.zones import read_zones


def release(trips: DataFrame, zones: DataFrame, output: str) -> None:
    """Write what can be released of ``trips``, which are made distinct and compared with their route once."""
    once = staged(plan.cell_details(plan.distinct_trips(trips), zones), "trip_details")
    # Written first, so that Spark knows the size of this table and does not shuffle the trips for a small one.
    plan.release(once, staged(plan.borough_days(once), "borough_days")).write.parquet(output)


def trip_release(spark: SparkSession, folder: str) -> DataFrame:
    """The released trips of a folder of tables."""
    output = new_state_path(spark, "released_trips")
    trips = read_trips(spark, f"{folder}/yellow_trips.parquet", extra=TRIP_EXTRA_CANONICAL)
    release(trips, read_zones(spark, f"{folder}/taxi_zones.parquet"), output)
    return spark.read.parquet(output)


def main(argv: list[str]) -> int:
    if len(argv) != 3:
        print(__doc__, file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("faretrail-release").getOrCreate()
    release(read_trips(spark, argv[0], extra=TRIP_EXTRA_CANONICAL), read_zones(spark, argv[1]), argv[2])
    return 0


if __name__ == "__main__":
    raise SystemExit(main(sys.argv[1:]))

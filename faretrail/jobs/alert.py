"""Watch a folder that trip files land in, and write an alert for each hour with unusually many pickups in a zone.

    python -m faretrail.jobs.alert PAST_TRIPS FEED_FOLDER ZONES.parquet TABLE CHECKPOINT LEARN_FROM WATCH_FROM WATCH_TO [--once]

Days are written as 2018-01-31.  What to expect is learned from PAST_TRIPS, from LEARN_FROM until the day before
WATCH_FROM.  Starting again with the same arguments resumes where the last run stopped.
"""

from __future__ import annotations

import datetime as dt
import sys

from pyspark.sql import SparkSession

from faretrail.jobs.stream import ROCKSDB, STATE_STORE
from faretrail.sources.trips import read_trips
from faretrail.sources.zones import read_zones
from faretrail.streaming.alerts import expected_pickups, run_demand_alerts
from faretrail.streaming.feeds import trip_feed


def main(argv: list[str]) -> int:
    once = "--once" in argv
    args = [a for a in argv if a != "--once"]
    if len(args) != 8:
        print(__doc__, file=sys.stderr)
        return 2
    past, feed, zones, table, checkpoint = args[:5]
    learn_from, watch_from, watch_to = map(dt.date.fromisoformat, args[5:])
    spark = SparkSession.builder.appName("faretrail-alert").config(STATE_STORE, ROCKSDB).getOrCreate()
    expected = expected_pickups(read_trips(spark, past), learn_from, watch_from - dt.timedelta(1))
    run_demand_alerts(trip_feed(spark, feed), read_zones(spark, zones), expected, watch_from, watch_to, table, checkpoint, once).awaitTermination()
    return 0


if __name__ == "__main__":
    raise SystemExit(main(sys.argv[1:]))

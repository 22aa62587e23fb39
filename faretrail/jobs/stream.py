"""Run one of the running aggregates over a folder that trip files land in.

    python -m faretrail.jobs.stream KIND FEED_FOLDER ZONES_PARQUET TABLE CHECKPOINT [--once]
    python -m faretrail.jobs.stream compact KIND TABLE [THROUGH_BATCH]

KIND is one of ``pickups_by_zone``, ``rideshare_buckets`` (current layout),
``export_buckets`` or ``export_total`` (historical layout).  Without
``--once`` the query runs until stopped; with it, it processes the files
present and stops.  Restarting with the same CHECKPOINT resumes where the
last run stopped.  Read current values with
``faretrail.streaming.current_rows`` or the views in
``faretrail.streaming_catalog``.

``compact`` folds the result table's batches (up to THROUGH_BATCH, by
default all written) into one row per key, so reads stop scanning every
batch ever written; run it on a schedule beside the query.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from faretrail.sources.zones import read_zones
from faretrail.streaming import feeds, running

CURRENT_LAYOUT = {"pickups_by_zone": running.run_pickups_by_zone, "rideshare_buckets": running.run_rideshare_buckets}
HISTORICAL_LAYOUT = {"export_buckets": running.run_export_buckets, "export_total": running.run_export_total}
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# The key columns of each kind's result table.
TABLE_KEYS = {
    "pickups_by_zone": ["pickup_location_id"],
    "rideshare_buckets": ["pickup_location_id", "time_bucket"],
    "export_buckets": ["pickup_location_id", "bucket_id"],
    "export_total": [],
}


def start(spark: SparkSession, kind: str, feed: str, zones_path: str, table: str, checkpoint: str, once: bool):
    zones = read_zones(spark, zones_path)
    if kind in CURRENT_LAYOUT:
        return CURRENT_LAYOUT[kind](feeds.trip_feed(spark, feed), zones, table, checkpoint, once, name=kind)
    if kind in HISTORICAL_LAYOUT:
        return HISTORICAL_LAYOUT[kind](feeds.historical_feed(spark, feed), zones, table, checkpoint, once, name=kind)
    raise ValueError(f"unknown kind {kind!r}")


def compact(spark: SparkSession, kind: str, table: str, through_batch: int | None = None) -> int | None:
    if kind not in TABLE_KEYS:
        raise ValueError(f"unknown kind {kind!r}")
    return running.compact(spark, table, TABLE_KEYS[kind], through_batch)


def main(argv: list[str]) -> int:
    if argv[:1] == ["compact"] and len(argv) in (3, 4):
        spark = SparkSession.builder.appName(f"faretrail-compact-{argv[1]}").getOrCreate()
        through = compact(spark, argv[1], argv[2], int(argv[3]) if len(argv) == 4 else None)
        print("nothing to compact" if through is None else f"compacted through batch {through}")
        return 0
    once = "--once" in argv
    args = [a for a in argv if a != "--once"]
    if len(args) != 5:
        print(__doc__, file=sys.stderr)
        return 2
    # State grows with zones and time spans: RocksDB keeps it on disk, not on the executors' heaps.
    spark = SparkSession.builder.appName(f"faretrail-stream-{args[0]}").config(STATE_STORE, ROCKSDB).getOrCreate()
    query = start(spark, *args, once=once)
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    raise SystemExit(main(sys.argv[1:]))

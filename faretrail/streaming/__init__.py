"""Keep bucket and zone counts current over a feed of trip files.

Structured Streaming reads the trip files as they arrive, keeps running
aggregates in its state store, and writes each micro-batch's updated rows
to a table.  Progress and state live in a checkpoint folder, so a stopped
query resumes where it stopped and no trip is counted twice or lost.
``compact`` folds the written batches into one row per key so that reads
of the table stay proportional to its keys, not to its update history.
"""

from faretrail.streaming.feeds import historical_feed, trip_feed
from faretrail.streaming.running import (
    compact,
    current_rows,
    run_export_buckets,
    run_export_total,
    run_pickups_by_zone,
    run_rideshare_buckets,
)

__all__ = [
    "compact",
    "current_rows",
    "historical_feed",
    "run_export_buckets",
    "run_export_total",
    "run_pickups_by_zone",
    "run_rideshare_buckets",
    "trip_feed",
]

"""Merge one batch of historical trips into the export bucket table.

    python -m faretrail.jobs.merge TABLE_FOLDER BATCH_ID BATCH_PATH ZONES_PARQUET

Creates the table on first use.  A BATCH_ID already merged is skipped, so a
scheduler can rerun a failed or repeated run safely.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from faretrail.plans.bucket_table import BucketTable
from faretrail.sources.trips import read_historical_trips
from faretrail.sources.zones import read_zones


def main(argv: list[str]) -> int:
    if len(argv) != 4:
        print(__doc__, file=sys.stderr)
        return 2
    table_path, batch_id, batch_path, zones_path = argv
    spark = SparkSession.builder.appName("faretrail-merge").getOrCreate()
    table = BucketTable(spark, table_path)
    merged = table.merge(batch_id, read_historical_trips(spark, batch_path), read_zones(spark, zones_path))
    print(f"batch {batch_id}: {'merged' if merged else 'already merged, skipped'}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main(sys.argv[1:]))

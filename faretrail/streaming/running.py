"""Running aggregates over trip feeds.

Each query is a streaming aggregation in update mode.  Late rows are never
dropped (there is no watermark), so the state holds one row per key: per
zone, or per zone and bucket.  Every micro-batch writes its updated keys,
each with its full running value, to ``table/batch_id=N``; rewriting a
batch's folder on replay makes the write idempotent.  ``current_rows``
reads the table back and keeps, per key, the row of the latest batch.

Without compaction a read scans every batch ever written, so its cost grows
with the number of updates.  ``compact`` folds the batches up to one id
into a snapshot of one row per key (the previous snapshot plus the batches
after it), stored in ``table/_compacted/through=N`` and made current by an
entry in ``table/_compacted_log``.  Readers then scan the latest snapshot
and only the batches after it.  Spark's file listing skips folders whose
names start with an underscore, so the batch folders read as before.
Nothing is deleted: batches a snapshot covers stay in place and can be
removed by whoever runs the table once no reader needs them.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from faretrail.functions.money import cents_sum, remainder_sum
from faretrail.functions.timekeys import floor_bucket, nearest_bucket_id
from faretrail.operators.filters import SHAREABLE_PASSENGER_LIMIT, is_shareable
from faretrail.operators.lookup import known_zone_ids

_COMPACTED = "_compacted"
_COMPACTED_LOG = "_compacted_log"
_LOG_SCHEMA = T.StructType([T.StructField("through_batch", T.LongType())])


def _batch_writer(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    return write


def _start(
    aggregated: DataFrame, table: str, checkpoint: str, available_now: bool, name: str | None
) -> StreamingQuery:
    spark = aggregated.sparkSession
    # An empty first folder gives the table its schema before any batch arrives.
    spark.createDataFrame([], aggregated.schema).write.mode("overwrite").parquet(f"{table}/batch_id=-1")
    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(_batch_writer(table))
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _counted() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("trip_count"),
        cents_sum(F.col("total_amount")).alias("total_amount"),
        remainder_sum(F.col("total_amount")).alias("remainder"),
    ]


def run_pickups_by_zone(
    feed: DataFrame, zones: DataFrame, table: str, checkpoint: str, available_now: bool = False, name: str | None = None
) -> StreamingQuery:
    """Running pickups per known zone id."""
    known = known_zone_ids(feed, zones)
    aggregated = known.groupBy("pickup_location_id").agg(F.count(F.lit(1)).alias("trip_count"))
    return _start(aggregated, table, checkpoint, available_now, name)


def run_rideshare_buckets(
    feed: DataFrame,
    zones: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = False,
    passenger_limit: int = SHAREABLE_PASSENGER_LIMIT,
    minutes: int = 5,
    name: str | None = None,
) -> StreamingQuery:
    """Running count and revenue of shareable trips per known zone and floor bucket."""
    keys = [F.col("pickup_location_id"), floor_bucket(F.col("pickup_ts"), minutes).alias("time_bucket")]
    known = known_zone_ids(feed.where(is_shareable(passenger_limit)), zones)
    aggregated = known.groupBy(*keys).agg(*_counted())
    return _start(aggregated, table, checkpoint, available_now, name)


def run_export_buckets(
    feed: DataFrame,
    zones: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = False,
    width_seconds: int = 300,
    name: str | None = None,
) -> StreamingQuery:
    """Running count and revenue of all trips per known zone and nearest-mark bucket id."""
    keys = [F.col("pickup_location_id"), nearest_bucket_id(F.col("pickup_ts"), width_seconds).alias("bucket_id")]
    known = known_zone_ids(feed, zones)
    aggregated = known.groupBy(*keys).agg(*_counted())
    return _start(aggregated, table, checkpoint, available_now, name)


def run_export_total(
    feed: DataFrame, zones: DataFrame, table: str, checkpoint: str, available_now: bool = False, name: str | None = None
) -> StreamingQuery:
    """Running count of trips in known zones, and sum and count of all amounts."""
    ids = zones.select(F.col("location_id").alias("known_id"))
    flagged = feed.join(ids, F.col("pickup_location_id") == F.col("known_id"), "left")
    amount = F.col("total_amount")
    aggregated = flagged.groupBy().agg(
        F.count(F.col("known_id")).alias("trip_count"),
        cents_sum(amount).alias("amount_sum"),
        remainder_sum(amount).alias("remainder"),
        F.count(amount).alias("amount_count"),
    )
    return _start(aggregated, table, checkpoint, available_now, name)


def _compacted_through(spark: SparkSession, table: str) -> int | None:
    """The last batch id covered by the table's current snapshot, if any."""
    try:
        log = spark.read.schema(_LOG_SCHEMA).parquet(f"{table}/{_COMPACTED_LOG}")
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    row = log.agg(F.max("through_batch").alias("n")).first()
    return None if row["n"] is None else int(row["n"])


def _last_batch(spark: SparkSession, table: str) -> int | None:
    """The highest batch id in the table, from the file listing alone (no job is run)."""
    found = (re.search(r"/batch_id=(-?\d+)/", f) for f in spark.read.parquet(table).inputFiles())
    return max((int(m.group(1)) for m in found if m), default=None)


def _latest_per_key(written: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row of the highest batch id, with that id."""
    values = [c for c in written.columns if c not in (*keys, "batch_id")]
    if not keys:
        return written.orderBy(F.desc("batch_id")).limit(1).select(*values, "batch_id")
    newest = written.groupBy(*keys).agg(F.max_by(F.struct(*values, "batch_id"), F.col("batch_id")).alias("v"))
    return newest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in (*values, "batch_id")])


def _written_rows(spark: SparkSession, table: str) -> DataFrame:
    """Snapshot rows plus the batch rows written after the snapshot, with batch ids."""
    batches = spark.read.parquet(table)
    through = _compacted_through(spark, table)
    if through is None:
        return batches
    snapshot = spark.read.parquet(f"{table}/{_COMPACTED}/through={through}")
    later = batches.where(F.col("batch_id") > F.lit(through))
    return snapshot.unionByName(later.select(*snapshot.columns))


def compact(spark: SparkSession, table: str, keys: Sequence[str], through_batch: int | None = None) -> int | None:
    """Fold the batches up to ``through_batch`` into a snapshot; returns the id folded through.

    ``through_batch`` defaults to the highest batch id in the table; pass the
    query's last completed batch (``query.lastProgress["batchId"]``) when
    compacting while the query runs, so a batch still being written is left
    out.  The snapshot is written in full before its log entry makes it
    current, so a compaction that stops midway leaves readers on the
    previous snapshot.  Returns None when there is nothing new to fold.
    """
    table = table.rstrip("/")
    if through_batch is None:
        through_batch = _last_batch(spark, table)
    previous = _compacted_through(spark, table)
    if through_batch is None or through_batch < 0 or (previous is not None and through_batch <= previous):
        return None
    rows = _written_rows(spark, table).where(F.col("batch_id") <= F.lit(through_batch))
    _latest_per_key(rows, keys).write.mode("overwrite").parquet(f"{table}/{_COMPACTED}/through={through_batch}")
    entry = spark.createDataFrame([(through_batch,)], _LOG_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(f"{table}/{_COMPACTED_LOG}")
    return through_batch


def current_rows(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """The latest running value of every key written to ``table``."""
    latest = _latest_per_key(_written_rows(spark, table.rstrip("/")), keys)
    return latest.drop("batch_id")

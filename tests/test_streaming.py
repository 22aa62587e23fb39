"""Running aggregates over a feed of trip files: late files, restarts and replays."""

from __future__ import annotations

import re

import pytest

from faretrail import catalog, streaming_catalog
from faretrail.schemas import TRIP_LAYOUT
from faretrail.sources.zones import read_zones
from faretrail.streaming import (
    compact,
    current_rows,
    historical_feed,
    run_export_buckets,
    run_export_total,
    run_rideshare_buckets,
    trip_feed,
)
from tests.helpers import rows_of, same_rows
from tests.tables import HISTORICAL, HISTORICAL_LAYOUT, TRIPS, write_tables


def _reads_batches_after(df, batch_id: int) -> bool:
    """Whether the batch folders are scanned with a pruning filter for ids after ``batch_id``."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.search(rf"PartitionFilters: \[isnotnull\(batch_id#\d+\), \(batch_id#\d+ > {batch_id}\)\]", plan) is not None


def _drain(query):
    query.awaitTermination()
    assert query.exception() is None


@pytest.fixture()
def tables(spark, tmp_path):
    return write_tables(spark, str(tmp_path / "tables"))


def test_rideshare_buckets_survive_restart_and_late_files(spark, tmp_path, tables):
    feed_dir, table, ckpt = str(tmp_path / "feed"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    zones = read_zones(spark, f"{tables}/taxi_zones.parquet")
    # First two files arrive, the query drains them and stops.
    spark.createDataFrame(TRIPS[3:], TRIP_LAYOUT).coalesce(1).write.mode("append").parquet(feed_dir)
    spark.createDataFrame(TRIPS[1:3], TRIP_LAYOUT).coalesce(1).write.mode("append").parquet(feed_dir)
    _drain(run_rideshare_buckets(trip_feed(spark, feed_dir, max_files_per_trigger=1), zones, table, ckpt, True))
    # A late file with earlier pickups arrives; the restarted query resumes from its checkpoint.
    spark.createDataFrame(TRIPS[:1], TRIP_LAYOUT).coalesce(1).write.mode("append").parquet(feed_dir)
    _drain(run_rideshare_buckets(trip_feed(spark, feed_dir, max_files_per_trigger=1), zones, table, ckpt, True))
    # A restart with nothing new changes nothing.
    _drain(run_rideshare_buckets(trip_feed(spark, feed_dir), zones, table, ckpt, True))
    got = rows_of(streaming_catalog.floor_buckets_view(spark, table, zones))
    want = rows_of(catalog.rideshare_buckets(spark, tables))
    assert same_rows(got, want)


def test_export_buckets_and_total_over_a_feed(spark, tmp_path, tables):
    feed_dir = str(tmp_path / "hfeed")
    zones = read_zones(spark, f"{tables}/taxi_zones.parquet")
    for chunk in (HISTORICAL[4:], HISTORICAL[:2], HISTORICAL[2:4]):
        spark.createDataFrame(chunk, HISTORICAL_LAYOUT).coalesce(1).write.mode("append").parquet(feed_dir)
    b_table, b_ckpt = str(tmp_path / "bt"), str(tmp_path / "bc")
    t_table, t_ckpt = str(tmp_path / "tt"), str(tmp_path / "tc")
    _drain(run_export_buckets(historical_feed(spark, feed_dir, max_files_per_trigger=1), zones, b_table, b_ckpt, True))
    _drain(run_export_total(historical_feed(spark, feed_dir, max_files_per_trigger=1), zones, t_table, t_ckpt, True))
    got = rows_of(streaming_catalog.nearest_buckets_view(spark, b_table, zones))
    assert same_rows(got, rows_of(catalog.export_buckets(spark, tables)))
    total = streaming_catalog.export_total_view(spark, t_table).first()
    (batch_total,) = catalog.export_total(spark, tables).first()
    assert total.trip_count == 4
    assert total.grand_total == batch_total




def test_stream_job_runs_each_kind_once(spark, tmp_path, tables):
    from faretrail.jobs import stream

    feed_dir = str(tmp_path / "feed")
    spark.createDataFrame(TRIPS, TRIP_LAYOUT).coalesce(1).write.parquet(feed_dir)
    table, ckpt = str(tmp_path / "t"), str(tmp_path / "c")
    zones_path = f"{tables}/taxi_zones.parquet"
    _drain(stream.start(spark, "pickups_by_zone", feed_dir, zones_path, table, ckpt, once=True))
    got = rows_of(streaming_catalog.zone_counts_view(spark, table, read_zones(spark, zones_path)))
    assert same_rows(got, rows_of(catalog.pickups_by_zone(spark, tables)))
    with pytest.raises(ValueError):
        stream.start(spark, "nope", feed_dir, zones_path, table, ckpt, once=True)
    assert stream.main(["compact", "pickups_by_zone", table]) == 0
    assert same_rows(rows_of(streaming_catalog.zone_counts_view(spark, table, read_zones(spark, zones_path))), got)
    assert stream.compact(spark, "pickups_by_zone", table) is None
    with pytest.raises(ValueError):
        stream.compact(spark, "nope", table)


def test_feed_that_starts_empty(spark, tmp_path, tables):
    feed_dir, table, ckpt = str(tmp_path / "empty"), str(tmp_path / "t"), str(tmp_path / "c")
    (tmp_path / "empty").mkdir()
    zones = read_zones(spark, f"{tables}/taxi_zones.parquet")
    _drain(run_rideshare_buckets(trip_feed(spark, feed_dir), zones, table, ckpt, True))
    assert streaming_catalog.floor_buckets_view(spark, table, zones).count() == 0
    spark.createDataFrame(TRIPS, TRIP_LAYOUT).coalesce(1).write.mode("append").parquet(feed_dir)
    _drain(run_rideshare_buckets(trip_feed(spark, feed_dir), zones, table, ckpt, True))
    got = rows_of(streaming_catalog.floor_buckets_view(spark, table, zones))
    assert same_rows(got, rows_of(catalog.rideshare_buckets(spark, tables)))


def test_compaction_keeps_current_rows_and_reads_only_later_batches(spark, tmp_path, tables):
    feed_dir, table, ckpt = str(tmp_path / "feed"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    zones = read_zones(spark, f"{tables}/taxi_zones.parquet")
    keys = ["pickup_location_id", "time_bucket"]
    for chunk in (TRIPS[3:], TRIPS[1:3]):
        spark.createDataFrame(chunk, TRIP_LAYOUT).coalesce(1).write.mode("append").parquet(feed_dir)
    _drain(run_rideshare_buckets(trip_feed(spark, feed_dir, max_files_per_trigger=1), zones, table, ckpt, True))
    before = rows_of(current_rows(spark, table, keys))
    assert compact(spark, table, keys) == 1
    assert compact(spark, table, keys) is None
    assert same_rows(rows_of(current_rows(spark, table, keys)), before)
    # A late file updates keys the snapshot already holds; the next snapshot folds it in.
    spark.createDataFrame(TRIPS[:1], TRIP_LAYOUT).coalesce(1).write.mode("append").parquet(feed_dir)
    _drain(run_rideshare_buckets(trip_feed(spark, feed_dir, max_files_per_trigger=1), zones, table, ckpt, True))
    want = rows_of(catalog.rideshare_buckets(spark, tables))
    assert same_rows(rows_of(streaming_catalog.floor_buckets_view(spark, table, zones)), want)
    assert _reads_batches_after(current_rows(spark, table, keys), 1)
    assert compact(spark, table, keys) == 2
    assert _reads_batches_after(current_rows(spark, table, keys), 2)
    assert same_rows(rows_of(streaming_catalog.floor_buckets_view(spark, table, zones)), want)


def test_compacted_total_keeps_the_latest_row(spark, tmp_path, tables):
    feed_dir = str(tmp_path / "hfeed")
    zones = read_zones(spark, f"{tables}/taxi_zones.parquet")
    for chunk in (HISTORICAL[4:], HISTORICAL[:2], HISTORICAL[2:4]):
        spark.createDataFrame(chunk, HISTORICAL_LAYOUT).coalesce(1).write.mode("append").parquet(feed_dir)
    table, ckpt = str(tmp_path / "tt"), str(tmp_path / "tc")
    _drain(run_export_total(historical_feed(spark, feed_dir, max_files_per_trigger=1), zones, table, ckpt, True))
    before = streaming_catalog.export_total_view(spark, table).first()
    assert compact(spark, table, [], through_batch=1) == 1
    assert streaming_catalog.export_total_view(spark, table).first() == before
    assert compact(spark, table, []) == 2
    assert streaming_catalog.export_total_view(spark, table).first() == before


@pytest.mark.parametrize("name", ["pickups_by_zone", "rideshare_buckets", "export_buckets", "export_total"])
@pytest.mark.parametrize("files", [1, 3])
def test_streams_equal_batch_on_folders_of_part_files(spark, tmp_path, name, files):
    source = write_tables(spark, str(tmp_path / "source"))
    folder = str(tmp_path / "tables")
    for table in ("yellow_trips", "historical_trips", "taxi_zones"):
        spark.read.parquet(f"{source}/{table}.parquet").repartition(files).write.parquet(f"{folder}/{table}.parquet")
    got = getattr(streaming_catalog, f"stream_{name}")(spark, folder)
    want = getattr(catalog, name)(spark, folder)
    shared = [c for c in want.columns if c in got.columns]
    assert same_rows(rows_of(got.select(*shared)), rows_of(want.select(*shared))) and want.count()


def test_total_before_any_trip(spark, tmp_path):
    zones = read_zones(spark, write_tables(spark, str(tmp_path / "tables")) + "/taxi_zones.parquet")
    (tmp_path / "feed").mkdir()
    _drain(run_export_total(historical_feed(spark, str(tmp_path / "feed")), zones, str(tmp_path / "t"), str(tmp_path / "c"), True))
    assert tuple(streaming_catalog.export_total_view(spark, str(tmp_path / "t")).first()) == (0, None, None)

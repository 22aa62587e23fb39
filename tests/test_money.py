"""Money sums keep fractions of a cent, large values and NaN, in batch, merge and stream."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from faretrail.functions.money import money_mean, money_sum
from faretrail.plans.bucket_table import BucketTable
from faretrail.sources import read_zones
from faretrail.sources.trips import read_historical_trips
from faretrail.streaming import historical_feed, run_export_buckets
from faretrail.streaming_catalog import nearest_buckets_view
from tests.tables import write_tables

CASES = [([0.125] * 4, 0.5), ([1.0, 1e17], 1e17 + 1), ([10.0, float("nan")], float("nan")), ([0.1, 0.2, None], 0.3), ([1e17], 1e17), ([None], None)]


def same(got, want):
    return got is want or (got is not None and want is not None and (got == want or (math.isnan(got) and math.isnan(want))))


@pytest.mark.parametrize("amounts, total", CASES)
def test_sum_and_mean(spark, amounts, total):
    row = spark.createDataFrame([(a,) for a in amounts], "a double").agg(money_sum(F.col("a")).alias("s"), money_mean(F.col("a")).alias("m")).first()
    count = sum(a is not None for a in amounts)
    assert same(row.s, total)
    assert same(row.m, None if total is None else total / count)


def test_merge_and_stream(spark, tmp_path):
    tables = write_tables(spark, str(tmp_path / "tables"))
    zones = read_zones(spark, f"{tables}/taxi_zones.parquet")
    time = dt.datetime(2010, 1, 1)
    feed = str(tmp_path / "feed")
    fields = "pickup_datetime timestamp_ntz, pickup_taxizone_id int, total_amount double"
    spark.createDataFrame([(time, 1, a) for a in [0.125] * 4 + [1e17]], fields).repartition(3).write.parquet(feed)

    merged = BucketTable(spark, str(tmp_path / "merged"))
    merged.merge("a", read_historical_trips(spark, feed), zones)
    merged.merge("b", read_historical_trips(spark, feed), zones)
    assert merged.read(zones).first().total_amount == 2e17 + 1

    table = str(tmp_path / "streamed")
    run_export_buckets(historical_feed(spark, feed), zones, table, str(tmp_path / "checkpoint"), True).awaitTermination()
    assert nearest_buckets_view(spark, table, zones).first().total_amount == 1e17 + 0.5

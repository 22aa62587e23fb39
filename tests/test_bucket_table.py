"""Merging batches into the export bucket table."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from faretrail import catalog
from faretrail.plans.bucket_table import BucketTable
from faretrail.sources.trips import read_historical_trips
from faretrail.sources.zones import read_zones
from tests.helpers import rows_of, same_rows
from tests.tables import write_tables


def test_any_order_and_repeated_batches(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "tables"))
    trips = read_historical_trips(spark, f"{folder}/historical_trips.parquet")
    zones = read_zones(spark, f"{folder}/taxi_zones.parquet")
    year = F.year("pickup_ts")
    batches = {
        "early": trips.where(year < 2014),
        "late": trips.where(year >= 2014),
        "no-time": trips.where(F.col("pickup_ts").isNull()),
    }
    want = rows_of(catalog.export_buckets(spark, folder))
    for i, order in enumerate(itertools.islice(itertools.permutations(batches), 3)):
        table = BucketTable(spark, str(tmp_path / f"table{i}"))
        for name in order:
            assert table.merge(name, batches[name], zones)
        assert not table.merge(order[0], batches[order[0]], zones)
        assert table.merged_batches() == set(batches)
        assert same_rows(rows_of(table.read(zones)), want)


def test_merging_the_same_rows_twice_under_new_ids_adds_them(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "tables"))
    trips = read_historical_trips(spark, f"{folder}/historical_trips.parquet")
    zones = read_zones(spark, f"{folder}/taxi_zones.parquet")
    table = BucketTable(spark, str(tmp_path / "t"))
    table.merge("a", trips, zones)
    table.merge("b", trips, zones)
    once = {(r[0], r[1]): r[2] for r in rows_of(catalog.export_buckets(spark, folder))}
    twice = {(r[0], r[1]): r[2] for r in rows_of(table.read(zones))}
    assert twice == {k: 2 * v for k, v in once.items()}


def test_a_merge_rewrites_only_the_months_its_batch_reaches(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "tables"))
    trips = read_historical_trips(spark, f"{folder}/historical_trips.parquet")
    zones = read_zones(spark, f"{folder}/taxi_zones.parquet")
    in_may = F.col("pickup_ts") < F.lit("2013-06-01 00:00:00").cast("timestamp_ntz")
    table = BucketTable(spark, str(tmp_path / "t"))
    table.merge("may", trips.where(in_may), zones)
    assert table.months() == {"2013-05": 1}
    table.merge("rest", trips.where(~in_may | F.col("pickup_ts").isNull()), zones)
    # 2013-12-31 23:57:30 rounds to the first mark of 2014; May is left where it was written.
    assert table.months() == {"2013-05": 1, "2014-01": 2, "none": 2}
    table.merge("may again", trips.where(in_may), zones)
    assert table.months() == {"2013-05": 3, "2014-01": 2, "none": 2}
    once = {(r[0], r[1]): r[2] for r in rows_of(catalog.export_buckets(spark, folder))}
    got = {(r[0], r[1]): r[2] for r in rows_of(table.read(zones))}
    assert got == {k: (2 * n if (k[1] or "").startswith("2013-05") else n) for k, n in once.items()}


def test_month_of_a_mark_follows_the_nearest_rounding(spark):
    from faretrail.plans.bucket_table import bucket_month
    from faretrail.functions.timekeys import nearest_bucket_id

    rows = spark.createDataFrame(
        [("2014-01-31 23:57:29",), ("2014-01-31 23:57:30",), ("1969-12-31 23:59:00",), (None,)], "ts string"
    ).select(bucket_month(nearest_bucket_id(F.col("ts").cast("timestamp_ntz"))).alias("m"))
    assert [r["m"] for r in rows.collect()] == ["2014-01", "2014-02", "1970-01", "none"]

"""The trip store holds every distinct trip once, and a repeated load adds nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from faretrail.jobs import load


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_store_holds_each_trip_once(spark, data_root, tmp_path, size):
    store = str(tmp_path / "store")
    expected = 0
    for source, table in (("current", "yellow_trips"), ("historical", "historical_trips")):
        raw = spark.read.parquet(f"{data_root}/{size}/{table}.parquet")
        expected += raw.distinct().count()
        load.load(raw.limit(50), source, store)
        load.load(raw, source, store)
    trips, quarantined = load.read_store(spark, store), spark.read.parquet(f"{store}/quarantine")
    assert trips.count() + quarantined.count() == expected
    assert trips.where("pickup_ts IS NULL OR dropoff_ts < pickup_ts").isEmpty()
    assert quarantined.where("reason IS NULL").isEmpty()
    again = load.trip_store(spark, f"{data_root}/{size}")
    assert again.dtypes == list(load.STORE_COLUMNS.items())
    assert again.exceptAll(trips.drop("pickup_month")).isEmpty() and again.count() == trips.count()


def test_a_load_reads_only_its_months(spark, data_root, tmp_path):
    raw = spark.read.parquet(f"{data_root}/sf0.001/historical_trips.parquet")
    store = str(tmp_path / "store")
    load.load(raw, "historical", store)
    one = raw.where("pickup_datetime >= '2013-05-01' AND pickup_datetime < '2013-06-01'")
    assert load.batch_months(one, "historical") == ["2013-05"]
    stored = spark.read.parquet(f"{store}/trips")
    keys = load.stored_keys(spark, f"{store}/trips", stored.schema, F.col("pickup_month").isin(["2013-05"]))
    plan = keys._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_month" in plan and "2013-05" in plan
    assert keys.count() == one.distinct().where("dropoff_datetime >= pickup_datetime OR dropoff_datetime IS NULL").count() > 0


def _trips(spark, copies: int):
    """Made-up historical trips of two months, each ``copies`` times, every tenth with a drop-off before its pickup."""
    rows = spark.range(0, 400 * copies, 1, 4).selectExpr("id % 400 AS n")
    pickup = F.expr("timestamp_ntz'2013-05-20 08:00:00' + make_dt_interval(0, n, 0, 0)")
    values = {
        "trip_id": F.col("n"), "pickup_datetime": pickup, "dropoff_datetime": pickup + F.expr("make_dt_interval(0, 0, if(n % 10 = 0, -5, 5), 0)"),
        "cab_type": F.lit("green"),
    }
    names = {load.SOURCE_NAMES["historical"].get(n, n): k for n, k in load.STORE_COLUMNS.items() if n != "source"}
    return rows.select(*[values.get(n, F.lit(None).cast(k)).alias(n) for n, k in ({"trip_id": "long"} | names).items()])


def test_trips_are_shuffled_once_and_stored_ones_by_key_alone(spark, tmp_path):
    raw, store = _trips(spark, 3), str(tmp_path / "store")
    plan = load.trip_rows(raw, "historical")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "Exchange rangepartitioning(pickup_datetime" in plan
    assert plan.count("Sort [") == 1 and "Sort [pickup_month" in plan and "Aggregate" not in plan
    load.load(raw, "historical", store)
    stored = spark.read.parquet(f"{store}/trips")
    assert stored.count() == 360 and spark.read.parquet(f"{store}/quarantine").count() == 40
    assert {r.n for r in stored.select(F.length("trip_key").alias("n")).distinct().collect()} == {16}
    keys = load.stored_keys(spark, f"{store}/trips", stored.schema, F.lit(True))
    assert keys.columns == ["trip_key"]
    assert load.missing_trips(raw.where("dropoff_datetime > pickup_datetime"), keys).isEmpty()
    assert load.missing_trips(raw, keys).select("trip_id").distinct().count() == 40


def test_trips_stored_under_long_text_keys_are_not_added_again(spark, tmp_path):
    raw, first, store = _trips(spark, 2), str(tmp_path / "first"), str(tmp_path / "store")
    load.load(raw.where("trip_id < 300"), "historical", first)
    for table, partitions in (("trips", ["source", "pickup_month"]), ("quarantine", ["source"])):
        text = F.rpad(F.lower(F.hex("trip_key")), 64, "0")
        spark.read.parquet(f"{first}/{table}").withColumn("trip_key", text).write.partitionBy(*partitions).parquet(f"{store}/{table}")
    load.load(raw, "historical", store)
    assert load.read_store(spark, store).count() == 360
    assert spark.read.schema("reason string").parquet(f"{store}/quarantine").count() == 40


def test_a_load_reads_its_input_no_more_than_needed(spark, tmp_path, monkeypatch):
    raw, store = _trips(spark, 2), str(tmp_path / "store")
    looked_up = []
    months = load.batch_months
    monkeypatch.setattr(load, "batch_months", lambda *a: looked_up.append(a[1]) or months(*a))
    load.load(raw.where("trip_id < 300"), "historical", store)
    assert looked_up == []
    stored = load.stored_keys(spark, f"{store}/trips", spark.read.parquet(f"{store}/trips").schema, F.lit(True))
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    # What is missing is read from where it was written, without a further join with the input.
    some = load.missing_trips(raw.where("trip_id % 10 > 0"), stored)
    assert "Join" not in plan(some) and some.count() == 180
    assert plan(load.missing_trips(raw.where("trip_id < 300 AND trip_id % 10 > 0"), stored)).startswith("LocalRelation <empty>")
    load.load(raw, "historical", store)
    assert looked_up == ["historical"]
    assert load.read_store(spark, store).count() == 360
    assert spark.read.schema("reason string").parquet(f"{store}/quarantine").count() == 40


def test_quarantined_trips_are_not_added_again_with_a_new_month(spark, tmp_path):
    raw, store = _trips(spark, 1), str(tmp_path / "store")
    load.load(raw.where("trip_id % 10 = 0"), "historical", store)
    assert load.read_store(spark, store).isEmpty()
    for _ in range(2):
        load.load(raw, "historical", store)
    assert load.read_store(spark, store).count() == 360
    assert spark.read.schema("reason string").parquet(f"{store}/quarantine").count() == 40

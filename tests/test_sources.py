"""Readers and the CSV sink: layout checks, type conversion and round trips."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faretrail.schemas import TRIP_LAYOUT, ZONE_LAYOUT
from faretrail.sources import read_csv, read_historical_trips, read_trips, read_zones_csv, write_csv
from faretrail.sources.trips import validate_trip_layout
from tests.tables import TRIPS, ZONES


def test_layout_accepts_any_case_and_extra_fields(spark, tmp_path):
    upper = T.StructType([T.StructField(f.name.upper(), f.dataType) for f in TRIP_LAYOUT.fields])
    df = spark.createDataFrame(TRIPS, upper).withColumn("extra_field", F.lit(1))
    df.write.parquet(str(tmp_path / "t"))
    got = read_trips(spark, str(tmp_path / "t"))
    assert got.count() == len(TRIPS)
    assert got.columns[:2] == ["pickup_ts", "passenger_count"]


def test_layout_rejects_missing_and_mistyped_fields():
    missing = T.StructType([f for f in TRIP_LAYOUT.fields if f.name != "RatecodeID"])
    with pytest.raises(ValueError, match="RatecodeID: missing"):
        validate_trip_layout(missing)
    mistyped = T.StructType(
        [T.StructField(f.name, T.StringType() if f.name == "trip_distance" else f.dataType) for f in TRIP_LAYOUT.fields]
    )
    with pytest.raises(ValueError, match="trip_distance"):
        validate_trip_layout(mistyped)


def test_historical_text_times(spark, tmp_path):
    rows = [("2013-05-01 10:02:29", "7", 1.5), ("not a time", None, None), (None, "x", 2.0)]
    schema = "pickup_datetime string, pickup_taxizone_id string, total_amount double"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "h"))
    got = read_historical_trips(spark, str(tmp_path / "h")).collect()
    assert got[0].pickup_ts == dt.datetime(2013, 5, 1, 10, 2, 29) and got[0].pickup_location_id == 7
    assert got[1].pickup_ts is None
    assert got[2].pickup_location_id is None


def test_zones_csv_quoted_crlf(spark, tmp_path):
    path = tmp_path / "zones.csv"
    # Made-up zone rows: quoted commas, a slash, non-ASCII letters, N/A and a bad id.
    lines = [
        '"LocationID","Borough","Zone","service_zone"',
        '"1","East","Alpha, North/South","Core Zone"',
        '"2","N/A","Zürich Höfe","N/A"',
        '"x","Unknown"," padded ","N/A"',
    ]
    path.write_bytes(("\r\n".join(lines) + "\r\n").encode("utf-8"))
    got = [tuple(r) for r in read_zones_csv(spark, str(path)).collect()]
    assert got == [
        (1, "East", "Alpha, North/South", "Core Zone"),
        (2, "N/A", "Zürich Höfe", "N/A"),
        (None, "Unknown", " padded ", "N/A"),
    ]


def test_sink_round_trip_and_refusal(spark, tmp_path):
    dest = str(tmp_path / "out")
    zones = spark.createDataFrame(ZONES, ZONE_LAYOUT).repartition(3)
    write_csv(zones, dest)
    parts = list(Path(dest).glob("part-*.csv"))
    assert parts and all(p.read_text().startswith("LocationID,Borough,Zone,service_zone") for p in parts if p.stat().st_size)
    back = spark.read.option("header", "true").schema(ZONE_LAYOUT).csv(dest)
    assert sorted(map(tuple, back.collect())) == sorted(ZONES)
    before = sorted(p.name for p in Path(dest).iterdir())
    with pytest.raises(Exception):
        write_csv(zones, dest)
    assert sorted(p.name for p in Path(dest).iterdir()) == before


def test_instants_read_as_utc_wall_clock(spark, tmp_path):
    layout = T.StructType(
        [T.StructField(f.name, T.TimestampType() if f.name.startswith("tpep_") else f.dataType) for f in TRIP_LAYOUT.fields]
    )
    rows = [tuple(dt.datetime(2018, 1, 25, 10, 0, tzinfo=dt.timezone.utc) if i in (1, 2) else v for i, v in enumerate(r)) for r in TRIPS[:1]]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        spark.createDataFrame(rows, layout).write.parquet(str(tmp_path / "ltz"))
        got = read_trips(spark, str(tmp_path / "ltz")).first().pickup_ts
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == dt.datetime(2018, 1, 25, 10, 0)


def test_csv_keeps_every_text(spark, tmp_path):
    rows = [(1, " lead", "trail ", ""), (2, None, 'a "quoted", text', "two\nlines"), (3, "back\\slash", "\\", '"')]
    write_csv(spark.createDataFrame(rows, ZONE_LAYOUT), str(tmp_path / "texts"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "texts"), ZONE_LAYOUT).collect())) == rows

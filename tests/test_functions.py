"""Time keys and the ride-sharing model on single values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faretrail.functions import (
    REPORT_SCENARIO,
    bucket_label,
    floor_bucket,
    impact_columns,
    nearest_bucket_id,
    pickup_date,
    pickup_hour,
)

TIMES = [
    "2018-03-11 02:30:00",  # inside the New York daylight-saving gap
    "2018-11-04 01:30:00",  # inside the repeated hour
    "2018-01-25 10:07:30",
    "2018-01-25 10:59:59",
    "2018-12-31 23:57:30",
    "2039-06-01 12:00:00",
    None,
]


@pytest.fixture(params=["UTC", "America/New_York"])
def times(spark, request):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    schema = T.StructType([T.StructField("ts", T.TimestampNTZType())])
    df = spark.createDataFrame([(None if t is None else dt.datetime.fromisoformat(t),) for t in TIMES], schema)
    yield df
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_wall_clock_keys(times):
    got = times.select(
        pickup_hour(F.col("ts")).alias("h"),
        pickup_date(F.col("ts")).alias("d"),
        floor_bucket(F.col("ts"), 7).alias("f7"),
        floor_bucket(F.col("ts")).alias("f5"),
        bucket_label(nearest_bucket_id(F.col("ts"))).alias("label"),
    ).collect()
    assert [r.h for r in got] == [2, 1, 10, 10, 23, 12, None]
    assert got[0].f5 == dt.datetime(2018, 3, 11, 2, 30)
    assert got[0].label == "2018-03-11 02:30:00"
    assert got[2].f7 == dt.datetime(2018, 1, 25, 10, 7)
    assert got[3].f7 == dt.datetime(2018, 1, 25, 10, 56)
    assert got[3].f5 == dt.datetime(2018, 1, 25, 10, 55)
    assert got[4].label == "2019-01-01 00:00:00"
    assert got[4].d == dt.date(2018, 12, 31)
    assert got[5].label == "2039-06-01 12:00:00"
    assert got[6].f5 is None and got[6].label is None


def test_bucket_width_is_checked():
    with pytest.raises(ValueError):
        floor_bucket(None, 0)
    with pytest.raises(ValueError):
        floor_bucket(None, 61)


def test_model_identity(spark):
    df = spark.createDataFrame([(n, 25.5) for n in (0, 1, 7, 1000)], "trip_count long, mean_total_amount double")
    for r in df.withColumns(impact_columns(REPORT_SCENARIO)).collect():
        assert r.total_impact == pytest.approx(r.trip_count * 0.3 * (0.18 * 25.5 - 0.1), rel=1e-12, abs=1e-12)
        assert r.total_impact == pytest.approx(r.accepted_impact + r.rejected_impact)

"""Time keys against plain Python arithmetic on many random wall-clock times."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from faretrail.functions import bucket_label, floor_bucket, nearest_bucket_id

EPOCH = dt.datetime(1970, 1, 1)


def test_buckets_match_python(spark):
    rng = random.Random(7)
    times = [EPOCH + dt.timedelta(seconds=rng.randrange(0, 3_000_000_000)) for _ in range(2000)]
    times += [dt.datetime(2018, 1, 25, 10, 2, 29), dt.datetime(2018, 1, 25, 10, 2, 30), dt.datetime(2018, 12, 31, 23, 57, 30)]
    schema = T.StructType([T.StructField("ts", T.TimestampNTZType())])
    df = spark.createDataFrame([(t,) for t in times], schema)
    for width in (1, 5, 7, 60):
        got = df.select("ts", floor_bucket(F.col("ts"), width).alias("b")).collect()
        for r in got:
            t = r.ts
            assert r.b == t.replace(minute=t.minute - t.minute % width, second=0, microsecond=0)
    got = df.select("ts", nearest_bucket_id(F.col("ts")).alias("id"), bucket_label(nearest_bucket_id(F.col("ts"))).alias("label")).collect()
    for r in got:
        seconds = int((r.ts - EPOCH).total_seconds())
        expected = math.floor(seconds / 300 + 0.5)
        assert r.id == expected
        assert r.label == (EPOCH + dt.timedelta(seconds=expected * 300)).strftime("%Y-%m-%d %H:%M:%S")

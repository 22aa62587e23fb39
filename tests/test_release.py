"""Released trips equal a plain count of look-alikes, and the trips are dealt out once."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timedelta

import pytest

from faretrail.functions.marks import row_mark
from faretrail.jobs.release import release
from faretrail.plans import release as plan
from faretrail.schemas import TRIP_EXTRA_CANONICAL, TRIP_LAYOUT, ZONE_LAYOUT
from faretrail.sources.trips import trips_to_canonical
from faretrail.sources.zones import zones_to_canonical

ZONES = [(1, "A", "one", "x"), (2, "A", "two", "x"), (3, "B", "three", "x"), (4, None, "four", "x"), (None, "B", "none", "x")]


def made_up_trips():
    """Made-up trips: busy and quiet routes, copies, missing times, zones and fares."""
    rows = []
    for i in range(900):
        at = datetime(2018, 1, 1 + i % 2, i % 5 * (i % 3)) + timedelta(seconds=i)
        pickup = (1, 1, 2, 3, 4, None, 9)[i % 7]
        fare = (1.5, -0.0, None, math.nan)[i % 4]
        rows.append((1, None if i % 11 == 0 else at, at + timedelta(minutes=9), 1, i / 4, 1, "N", pickup, (1, 2, 3, 4)[i // 9 % 4], 1, 1.0, *[0.0] * 5, fare))
    # The same values in other columns make another trip; 0.0 in place of -0.0 does not.
    first = rows[0]
    return [*rows, *rows[::3], (*first[:11], None, 0.5, *first[13:]), (*first[:11], 0.5, None, *first[13:]), *[(*r[:16], 0.0) for r in rows[1::4]]]


def told(value):
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def expected(rows, zones):
    distinct = {tuple(map(told, r)) for r in rows}
    cells = [(r, p[1], q[1]) for r in distinct for p in zones for q in zones if None not in (r[7], r[8]) and (p[0], q[0]) == (r[7], r[8])]
    when = lambda r: (r[1] and r[1].date(), r[1] and r[1].hour)
    out, left = Counter(), cells
    alone = Counter((r[7], r[8], *when(r)) for r in distinct)
    for detail, key in (
        ("zone hour", lambda r, p, q: (r[7], r[8], *when(r))), ("zone day", lambda r, p, q: (r[7], r[8], when(r)[0])), ("borough day", lambda r, p, q: (p, q, when(r)[0])),
    ):
        counts = alone if detail == "zone hour" else Counter(key(*c) for c in left)
        for r, p, q in (c for c in left if counts[key(*c)] >= 10):
            ids = (None, None) if detail == "borough day" else (r[7], r[8])
            out[(detail, when(r)[0], when(r)[1] if detail == "zone hour" else None, *ids, p, q, r[4], r[9], r[16])] += 1
        left = [c for c in left if counts[key(*c)] < 10]
    return out


@pytest.mark.parametrize("repeated", [0, 1])
def test_released_trips_equal_plain_counts(spark, tmp_path, repeated):
    rows, zones = made_up_trips(), ZONES + ZONES[2:2 + repeated]
    trips = trips_to_canonical(spark.createDataFrame(rows, TRIP_LAYOUT), TRIP_EXTRA_CANONICAL)
    release(trips, zones_to_canonical(spark.createDataFrame(zones, ZONE_LAYOUT)), str(tmp_path / "out"))
    got = Counter(tuple(map(told, r)) for r in spark.read.parquet(str(tmp_path / "out")).collect())
    assert got == expected(rows, zones)
    assert {r[0] for r in got} == {"zone hour", "zone day", "borough day"}
    assert not any(math.copysign(1, r[9]) < 0 for r in got if r[9] == 0)


def test_trips_are_dealt_out_and_sorted_once(spark, data_root):
    trips = trips_to_canonical(spark.read.parquet(f"{data_root}/sf0.001/yellow_trips.parquet"), TRIP_EXTRA_CANONICAL)
    zones = zones_to_canonical(spark.read.parquet(f"{data_root}/sf0.001/taxi_zones.parquet"))
    text = plan.cell_details(plan.distinct_trips(trips), zones)._jdf.queryExecution().executedPlan().toString()
    assert text.count("Exchange hashpartitioning") == 1 and text.count("Sort [") == 1


def test_mark_tells_rows_apart(spark):
    rows = [(1, None, 0.0), (None, 1, 0.0), (None, None, math.nan), (None, None, None), (1, None, -0.0), (None, None, math.nan)]
    marks = [r[0] for r in spark.createDataFrame(rows, "a int, b int, c double").select(row_mark("abc")).collect()]
    assert len(set(marks)) == 4 and marks[0] == marks[4] and marks[2] == marks[5]

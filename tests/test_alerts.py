"""Demand alerts: equal to plain counting, sent once each, also after a restart and with late files."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

from faretrail import streaming_catalog
from faretrail.schemas import TRIP_LAYOUT
from faretrail.sources.trips import read_trips
from faretrail.sources.zones import read_zones
from faretrail.streaming.alerts import expected_pickups, run_demand_alerts
from faretrail.streaming.feeds import trip_feed
from tests.tables import ZONES, ZONE_LAYOUT, trip

LEARN, WATCH, END = dt.date(2018, 1, 1), dt.date(2018, 1, 15), dt.date(2018, 1, 31)


def made_up_rows():
    """Made-up trips in three zones and an unknown one, with a few crowded hours and a stray date."""
    rng, rows = random.Random(3), []
    for _ in range(6000):
        start = dt.datetime(2018, 1, 1) + dt.timedelta(minutes=rng.randrange(33 * 1440))
        rows.append(trip(str(start), 1, 1.0, rng.choice([1, 1, 2, 99]), 1, 1, 10.0))
    for zone, hour in ((1, "2018-01-20 08"), (2, "2018-01-31 23"), (3, "2018-01-15 00"), (99, "2018-01-18 05"), (1, "2018-02-01 00"), (2, "2001-01-20 08")):
        rows += [trip(f"{hour}:{rng.randrange(60):02}:00", 1, 1.0, zone, 1, 1, 10.0) for _ in range(30)]
    rng.shuffle(rows)
    return rows


def plain_alerts(rows):
    known = {z[0]: z[2] for z in ZONES}
    past = Counter((r[7], r[1].hour) for r in rows if LEARN <= r[1].date() < WATCH)
    hours = Counter((r[7], r[1].replace(minute=0, second=0)) for r in rows if WATCH <= r[1].date() <= END and r[7] in known)
    found = {(z, known[z], h, past[z, h.hour] / 14): n for (z, h), n in hours.items()}
    return sorted(a for a, n in found.items() if n >= 5 and n > a[3] + 3 * math.sqrt(a[3]))


def test_alerts_are_sent_once(spark, tmp_path):
    rows, folder = made_up_rows(), str(tmp_path / "tables")
    spark.createDataFrame(ZONES, ZONE_LAYOUT).write.parquet(f"{folder}/taxi_zones.parquet")
    spark.createDataFrame(rows, TRIP_LAYOUT).coalesce(1).write.parquet(f"{folder}/yellow_trips.parquet")
    want = plain_alerts(rows)
    assert len(want) > 3
    assert sorted(map(tuple, streaming_catalog.stream_demand_alerts(spark, folder).collect())) == want

    feed, table, checkpoint = (str(tmp_path / name) for name in ("feed", "alerts", "checkpoint"))
    zones = read_zones(spark, f"{folder}/taxi_zones.parquet")
    expected = expected_pickups(read_trips(spark, f"{folder}/yellow_trips.parquet"), LEARN, WATCH - dt.timedelta(1))
    seen = 0
    for part in range(3):
        for half in range(2):
            spark.createDataFrame(rows[part * 2 + half :: 6], TRIP_LAYOUT).coalesce(1).write.mode("append").parquet(feed)
        query = run_demand_alerts(trip_feed(spark, feed, max_files_per_trigger=1), zones, expected, WATCH, END, table, checkpoint, available_now=True)
        query.awaitTermination()
        assert query.exception() is None
        sent = sorted(map(tuple, streaming_catalog.demand_alerts_view(spark, table, zones).collect()))
        assert len(sent) == len(set(sent)) >= seen and set(sent) <= set(want)
        seen = len(sent)
    assert sent == want and len({r.batch_id for r in spark.read.parquet(table).collect()}) > 1

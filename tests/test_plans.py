"""Physical plans: no Python evaluation, broadcast zone joins, pruned and pushed-down scans."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from faretrail import catalog
from faretrail.operators.filters import long_trips
from faretrail.operators.lookup import join_zone
from faretrail.plans import demand
from faretrail.sources.trips import read_trips
from faretrail.sources.zones import read_zones


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize(
    "name",
    ["pickups_by_borough", "rideshare_impact", "export_impact", "top_routes_by_length", "distance_quantiles_by_hour",
     "repeated_rows_by_date", "rideshare_scenario_sweep", "daily_pickups_by_borough"],
)
def test_no_python_evaluation(spark, sf_small, name):
    text = plan(getattr(catalog, name)(spark, sf_small))
    assert not any(node in text for node in PYTHON_NODES)


def test_zone_join_is_broadcast_after_aggregation(spark, sf_small):
    text = plan(catalog.pickups_by_zone(spark, sf_small))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    # Trips are aggregated (partial, then final) before they meet the lookup.
    assert text.count("HashAggregate") >= 2


def test_scan_reads_only_needed_columns(spark, sf_small):
    trips = read_trips(spark, f"{sf_small}/yellow_trips.parquet")
    zones = read_zones(spark, f"{sf_small}/taxi_zones.parquet")
    text = plan(demand.pickups_by_zone(trips, zones))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line and "yellow_trips" in line][0]
    assert "ReadSchema: struct<PULocationID:int>" in scan


def test_distance_filter_reaches_the_scan(spark, sf_small):
    trips = read_trips(spark, f"{sf_small}/yellow_trips.parquet")
    text = plan(long_trips(trips))
    assert "PushedFilters: [IsNotNull(trip_distance), GreaterThanOrEqual(trip_distance,30.0)]" in text


def test_mean_is_a_scalar_subquery_not_a_join(spark, sf_small):
    text = plan(catalog.rideshare_impact(spark, sf_small))
    assert "Subquery" in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_lookup_is_broadcast_only_while_it_is_small(spark, tmp_path):
    path = str(tmp_path / "zones")
    columns = ["id AS location_id", "CAST(id AS STRING) AS borough", "repeat(CAST(id AS STRING), 9) AS zone_name"]
    counts = spark.range(10_000_000).select(F.col("id").alias("pickup_location_id"))
    for rows, join in ((265, "BroadcastHashJoin"), (1_000_000, "SortMergeJoin")):
        spark.range(rows).selectExpr(*columns).write.mode("overwrite").parquet(path)
        assert join in plan(join_zone(counts, spark.read.parquet(path)))


def test_route_total_aggregates_before_the_zone_check(spark, sf_small):
    text = plan(catalog.rideshare_route_total(spark, sf_small))
    assert not any(node in text for node in PYTHON_NODES)
    # Trips are counted per route and slot (partial, then final) before the
    # semi joins against the zone ids, which are broadcast.
    semi = [i for i, line in enumerate(text.splitlines()) if "BroadcastHashJoin" in line and "LeftSemi" in line]
    partial = [
        i for i, line in enumerate(text.splitlines())
        if "HashAggregate(keys=[pickup_location_id" in line and "partial_count" in line
    ]
    assert len(semi) == 2 and len(partial) == 1
    # The tree prints from the root down, so the route counting lies below both joins.
    assert max(semi) < min(partial)
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "yellow_trips" in line]
    # One scan feeds the routes and one the mean fare, each reading only its columns.
    assert sorted(line.split("ReadSchema: ")[1] for line in scans) == [
        "struct<total_amount:double>",
        "struct<tpep_pickup_datetime:timestamp_ntz,passenger_count:int,PULocationID:int,DOLocationID:int>",
    ]

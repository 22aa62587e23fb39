"""Export job: ride-sharing impact per pickup zone and five-minute mark, as CSV.

Reads historical-layout trips from the input path and the zone lookup from a
CSV file, writes one row per known pickup zone and nearest five-minute mark
with the export scenario's impact to a new CSV folder, and prints the grand
total.  The total is computed from the written files, so the buckets are
aggregated once and nothing is cached.

    python -m faretrail.jobs.export INPUT_PATH OUTPUT_DESTINATION ZONES_CSV
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faretrail.functions.scenario import EXPORT_SCENARIO, RideShareScenario
from faretrail.plans.rideshare import export_impact
from faretrail.sources.sinks import read_csv, write_csv
from faretrail.sources.trips import read_historical_trips
from faretrail.sources.zones import read_zones_csv

# Column names of the exported file, in order, with their types.
EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("pickup_taxizone_id", T.IntegerType()),
        T.StructField("total_trips", T.LongType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("time_bucket", T.StringType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("groupedRides", T.DoubleType()),
        T.StructField("acceptedGroupedRidesEconomicImpact", T.DoubleType()),
        T.StructField("rejectedGroupedRidesEconomicImpact", T.DoubleType()),
        T.StructField("totalImpact", T.DoubleType()),
    ]
)


def export_rows(trips: DataFrame, zones: DataFrame, scenario: RideShareScenario = EXPORT_SCENARIO) -> DataFrame:
    """The export's rows under the exported column names, highest total impact first."""
    impact = export_impact(trips, zones, scenario)
    return impact.select(
        F.col("pickup_location_id").alias("pickup_taxizone_id"),
        F.col("trip_count").alias("total_trips"),
        "total_amount",
        "time_bucket",
        F.col("borough").alias("Borough"),
        F.col("zone_name").alias("Zone"),
        F.col("grouped_rides").alias("groupedRides"),
        F.col("accepted_impact").alias("acceptedGroupedRidesEconomicImpact"),
        F.col("rejected_impact").alias("rejectedGroupedRidesEconomicImpact"),
        F.col("total_impact").alias("totalImpact"),
    )


def read_export(spark: SparkSession, dest: str) -> DataFrame:
    """An exported CSV folder's rows, highest total impact first as they were written.

    Spark reads part files in an order of its own, so the rows are sorted again.
    """
    order = [F.desc_nulls_last("totalImpact"), "pickup_taxizone_id", F.asc_nulls_first("time_bucket")]
    return read_csv(spark, dest, EXPORT_SCHEMA).orderBy(*order)


def run(spark: SparkSession, input_path: str, dest: str, zones_csv: str, show=print) -> DataFrame:
    """Run the export; returns the written rows read back from ``dest``."""
    raw = spark.read.parquet(input_path)
    show(raw.schema.treeString())
    trips = read_historical_trips(spark, input_path)
    zones = read_zones_csv(spark, zones_csv)
    write_csv(export_rows(trips, zones), dest)
    written = read_export(spark, dest)
    show(f"grand_total: {grand_total(read_csv(spark, dest, EXPORT_SCHEMA)).first()['grand_total']}")
    return written


def grand_total(written: DataFrame) -> DataFrame:
    """One row: the total impact of the written rows."""
    return written.agg(F.sum("totalImpact").alias("grand_total"))


def main(argv: list[str]) -> int:
    if len(argv) != 3:
        print(__doc__, file=sys.stderr)
        return 2
    spark = (
        SparkSession.builder.appName("faretrail-export")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )
    run(spark, *argv)
    return 0


if __name__ == "__main__":
    raise SystemExit(main(sys.argv[1:]))

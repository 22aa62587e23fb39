"""The zone lookup: 265 zones, each with one borough, a name and a service class."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.schemas import ZONE_CANONICAL, ZONE_LAYOUT


def zones_to_canonical(raw: DataFrame) -> DataFrame:
    """Rename the stored zone columns to canonical names; values are unchanged."""
    return raw.select(
        *[F.col(stored).cast(ZONE_LAYOUT[stored].dataType).alias(name) for stored, name in ZONE_CANONICAL.items()]
    )


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup from Parquet as canonical columns."""
    return zones_to_canonical(spark.read.parquet(path))


def read_zones_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup from a quoted CSV file with a header line.

    The schema is declared, not inferred.  'N/A' and 'Unknown' stay strings,
    white space is kept, and a LocationID that is not an integer reads as NULL.
    """
    raw = (
        spark.read.option("header", "true")
        .option("mode", "PERMISSIVE")
        .option("quote", '"')
        .option("escape", '"')
        .schema(ZONE_LAYOUT)
        .csv(path)
    )
    return zones_to_canonical(raw)

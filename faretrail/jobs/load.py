"""Load job: the trips of both file layouts in one table, each trip once.

The table is stored by source and pickup month under ``STORE/trips``; trips that cannot be
placed in time go to ``STORE/quarantine`` with their reason.  A trip is known by a digest
of its whole stored row, so repeated rows are one trip, and loading a file again, or
after a load that was cut off, adds only what is missing.  Only one load may run at a time.

    python -m faretrail.jobs.load current|historical TRIPS_PATH STORE_FOLDER
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faretrail.functions.timekeys import pickup_month
from faretrail.session import new_state_path, staged
from faretrail.sources.trips import wall_clock

STORE_COLUMNS = {
    "source": "string", "cab_type": "string", "vendor_id": "string", "pickup_ts": "timestamp_ntz", "dropoff_ts": "timestamp_ntz",
    "passenger_count": "int", "trip_distance": "double", "rate_code": "int", "store_and_fwd_flag": "string",
    "pickup_location_id": "int", "dropoff_location_id": "int", "payment_type": "string", "fare_amount": "double", "extra": "double",
    "mta_tax": "double", "tip_amount": "double", "tolls_amount": "double", "improvement_surcharge": "double", "total_amount": "double",
}

#: Stored names of the columns that each layout names in its own way.
SOURCE_NAMES = {
    "current": {
        "vendor_id": "VendorID", "pickup_ts": "tpep_pickup_datetime", "dropoff_ts": "tpep_dropoff_datetime", "rate_code": "RatecodeID",
        "pickup_location_id": "PULocationID", "dropoff_location_id": "DOLocationID",
    },
    "historical": {
        "pickup_ts": "pickup_datetime", "dropoff_ts": "dropoff_datetime", "rate_code": "rate_code_id",
        "pickup_location_id": "pickup_taxizone_id", "dropoff_location_id": "dropoff_taxizone_id",
    },
}


def _trip_key(raw: DataFrame) -> Column:
    """First 16 bytes of the SHA-256 of all stored values; NULL differs from text, and 0.0 equals -0.0."""
    values = [F.col(f"`{name}`") + 0.0 if kind == "double" else F.col(f"`{name}`") for name, kind in raw.dtypes]
    digest = F.sha2(F.to_json(F.struct(*[v.cast("string").alias(f"c{i}") for i, v in enumerate(values)])), 256)
    return F.unhex(F.substring(digest, 1, 32))


def _stored_column(raw: DataFrame, source: str, name: str) -> Column:
    """The values of ``raw`` for one of ``STORE_COLUMNS``."""
    if name == "source":
        return F.lit(source)
    if name == "cab_type" and source == "current":
        return F.lit("yellow")
    stored, kind = SOURCE_NAMES[source].get(name, name), STORE_COLUMNS[name]
    value = F.col(f"`{stored}`")
    return wall_clock(value, raw.schema[stored].dataType) if kind == "timestamp_ntz" else value.cast(kind)


def quarantine_reason(raw: DataFrame, source: str) -> Column:
    """Why a trip of ``raw`` cannot be placed in time; NULL if it can."""
    pickup, dropoff = (_stored_column(raw, source, name) for name in ("pickup_ts", "dropoff_ts"))
    return F.when(pickup.isNull(), "no pickup time").when(dropoff < pickup, "drop-off before pickup")


def trip_rows(raw: DataFrame, source: str) -> DataFrame:
    """Each trip of ``raw`` once, in the common columns with its ``trip_key`` and ``pickup_month``.

    Copies have equal times, so one shuffle into ranges of time brings them together and also gives
    each month few files, while a month that holds most trips is still split.  Within a task, one sort
    by month, times and key serves both finding copies and writing month after month.
    """
    times = [SOURCE_NAMES[source][name] for name in ("pickup_ts", "dropoff_ts")]
    month = pickup_month(_stored_column(raw, source, "pickup_ts"))
    keyed = raw.repartitionByRange(*times).withColumn("trip_key", _trip_key(raw)).withColumn("pickup_month", month)
    copy = F.row_number().over(Window.partitionBy("pickup_month", *times, "trip_key").orderBy("trip_key"))
    once = keyed.withColumn("copy", copy).where("copy = 1")
    return once.select("trip_key", *[_stored_column(raw, source, name).alias(name) for name in STORE_COLUMNS], "pickup_month")


def quarantine_rows(raw: DataFrame, source: str) -> DataFrame:
    """Each trip of ``raw`` once, in the common columns with its ``trip_key`` and ``reason``."""
    columns = [_stored_column(raw, source, name).alias(name) for name in STORE_COLUMNS]
    return raw.select(_trip_key(raw).alias("trip_key"), *columns, quarantine_reason(raw, source).alias("reason")).dropDuplicates(["trip_key"])


def batch_months(raw: DataFrame, source: str) -> list[str]:
    """The pickup months in ``raw``, read from its pickup times alone."""
    stored = SOURCE_NAMES[source]["pickup_ts"]
    month = pickup_month(wall_clock(F.col(f"`{stored}`"), raw.schema[stored].dataType)).alias("month")
    return [r.month for r in raw.select(month).distinct().where("month IS NOT NULL").collect()]


def stored_keys(spark: SparkSession, path: str, schema: T.StructType, within: Column) -> DataFrame:
    """The keys of the trips that the table at ``path`` holds, from the partitions that ``within`` selects."""
    key = F.col("trip_key")
    # Stores once held the whole digest as 64 hexadecimal digits.
    short = F.when(F.length(key) == 64, F.unhex(F.substring(key.cast("string"), 1, 32))).otherwise(key)
    return spark.read.schema(schema).parquet(path).where(within).select(short.alias("trip_key"))


def missing_trips(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows of ``raw`` whose trips are not among the ``stored`` keys; only keys are compared, so stored trips are never shuffled whole.

    Missing rows are written once, so that whoever uses them reads neither ``raw`` nor the stored keys again.
    """
    if stored.isEmpty():
        return raw
    keyed = raw.withColumn("trip_key", _trip_key(raw))
    new = staged(keyed.select("trip_key").join(stored, "trip_key", "left_anti"), "new_trip_keys")
    if new.isEmpty():
        return raw.limit(0)
    return staged(keyed.join(new, "trip_key", "left_semi").drop("trip_key"), "new_trips")


def _table(raw: DataFrame, source: str, rows: Callable[[DataFrame, str], DataFrame], path: str, *partitions: str) -> T.StructType:
    """The columns of the table at ``path`` that holds what ``rows`` makes of trips; it is created if it is not there."""
    layout = rows(raw, source).limit(0)
    layout.write.mode("ignore").partitionBy(*partitions).parquet(path)
    return layout.schema


def load(raw: DataFrame, source: str, store: str) -> None:
    """Add the trips of ``raw`` that ``store`` does not hold yet.

    Equal trips have equal months, so only the stored months that ``raw`` reaches are compared with it, and its
    months are looked up only if trips of its source are stored.  If some must be compared, one comparison serves both tables.
    """
    spark, trips, quarantine = raw.sparkSession, f"{store}/trips", f"{store}/quarantine"
    own, unplaced = F.col("source") == source, quarantine_reason(raw, source).isNotNull()
    layout = _table(raw, source, trip_rows, trips, "source", "pickup_month")
    quarantined = stored_keys(spark, quarantine, _table(raw, source, quarantine_rows, quarantine, "source"), own)
    stored = stored_keys(spark, trips, layout, own)
    if not stored.isEmpty():
        stored = stored_keys(spark, trips, layout, own & F.col("pickup_month").isin(batch_months(raw, source)))
    if stored.isEmpty():
        placed, other = raw.where(~unplaced), missing_trips(raw.where(unplaced), quarantined)
    else:
        new = missing_trips(raw, stored.unionByName(quarantined))
        placed, other = new.where(~unplaced), new.where(unplaced)
    trip_rows(placed, source).write.mode("append").partitionBy("source", "pickup_month").parquet(trips)
    quarantine_rows(other, source).write.mode("append").partitionBy("source").parquet(quarantine)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """All trips of the store, with their ``pickup_month``; a filter on it reads only those months."""
    layout = ", ".join(f"{n} {k}" for n, k in STORE_COLUMNS.items())
    return spark.read.schema(f"{layout}, pickup_month string").parquet(f"{store}/trips").select(*STORE_COLUMNS, "pickup_month")


def trip_store(spark: SparkSession, folder: str) -> DataFrame:
    """Both trip tables of a folder in a new store, loaded twice to show that a repeated load adds nothing."""
    store = new_state_path(spark, "trip_store")
    for _ in range(2):
        load(spark.read.parquet(f"{folder}/yellow_trips.parquet"), "current", store)
        load(spark.read.parquet(f"{folder}/historical_trips.parquet"), "historical", store)
    return read_store(spark, store).drop("pickup_month")


def main(argv: list[str]) -> int:
    if len(argv) != 3 or argv[0] not in SOURCE_NAMES:
        print(__doc__, file=sys.stderr)
        return 2
    source, path, store = argv
    spark = SparkSession.builder.appName("faretrail-load").getOrCreate()
    load(spark.read.parquet(path), source, store)
    return 0


if __name__ == "__main__":
    raise SystemExit(main(sys.argv[1:]))

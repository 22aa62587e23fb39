"""Trip readers: the current 17-field layout and the historical layout.

Both return the canonical columns of ``faretrail.schemas`` so that every
analysis runs on either layout.  Reads are plain Parquet scans followed by a
projection, so Spark prunes the unused columns and pushes filters placed on
the result down to the files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faretrail.functions.timekeys import epoch_ntz
from faretrail.schemas import (
    HISTORICAL_CANONICAL,
    HISTORICAL_CORE,
    TRIP_CANONICAL,
    TRIP_EXTRA_CANONICAL,
    TRIP_LAYOUT,
)

# Stored types that read losslessly as each declared type.
_READABLE_AS = {
    T.IntegerType(): (T.ByteType(), T.ShortType(), T.IntegerType()),
    T.DoubleType(): (T.ByteType(), T.ShortType(), T.IntegerType(), T.FloatType(), T.DoubleType()),
    T.StringType(): (T.StringType(),),
    T.TimestampNTZType(): (T.TimestampNTZType(), T.TimestampType()),
}


def _field_map(schema: T.StructType) -> dict[str, T.StructField]:
    return {f.name.lower(): f for f in schema.fields}


def wall_clock(col: Column, data_type: T.DataType) -> Column:
    """A column as a zoneless wall-clock timestamp, whatever the session time zone.

    Zoneless timestamps pass through.  Instants are read as UTC wall-clock
    time.  Text in ``yyyy-MM-dd HH:mm:ss`` form means that time; text that
    does not parse gives NULL.
    """
    if isinstance(data_type, T.TimestampNTZType):
        return col
    if isinstance(data_type, T.TimestampType):
        return F.timestamp_add("MICROSECOND", F.unix_micros(col), epoch_ntz())
    return col.cast("string").try_cast("timestamp_ntz")


def validate_trip_layout(schema: T.StructType) -> dict[str, str]:
    """Check a stored schema against the 17-field trip layout.

    Names match regardless of case and extra fields are ignored.  Returns the
    stored name of each layout field; raises ``ValueError`` listing every
    field that is missing or not readable as its declared type.
    """
    stored = _field_map(schema)
    names, problems = {}, []
    for field in TRIP_LAYOUT.fields:
        found = stored.get(field.name.lower())
        if found is None:
            problems.append(f"{field.name}: missing")
        elif found.dataType not in _READABLE_AS[field.dataType]:
            problems.append(
                f"{field.name}: stored as {found.dataType.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
        else:
            names[field.name] = found.name
    if problems:
        raise ValueError("trip layout mismatch: " + "; ".join(problems))
    return names


def trips_to_canonical(raw: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    """Validate a current-layout DataFrame and project the canonical columns.

    ``extra`` names further layout fields to keep (such as
    ``tpep_dropoff_datetime``), under the names of ``TRIP_EXTRA_CANONICAL``.
    """
    names = validate_trip_layout(raw.schema)
    stored = _field_map(raw.schema)
    wanted = {**TRIP_CANONICAL, **{f: TRIP_EXTRA_CANONICAL[f] for f in extra}}
    cols = []
    for field in TRIP_LAYOUT.fields:
        canonical = wanted.get(field.name)
        if canonical is None:
            continue
        source = stored[names[field.name].lower()]
        col = F.col(f"`{source.name}`")
        if isinstance(field.dataType, T.TimestampNTZType):
            col = wall_clock(col, source.dataType)
        else:
            col = col.cast(field.dataType)
        cols.append(col.alias(canonical))
    return raw.select(*cols)


def read_trips(spark: SparkSession, path: str, extra: Iterable[str] = ()) -> DataFrame:
    """Read current-layout trips from Parquet as canonical columns.

    The layout is checked against the file schema before any rows are read,
    so a file with a missing or mistyped field fails up front.
    """
    return trips_to_canonical(spark.read.parquet(path), extra)


def historical_to_canonical(raw: DataFrame, fields: Iterable[str] = HISTORICAL_CORE) -> DataFrame:
    """Project named historical-layout fields to canonical names and types.

    The historical files declare no schema, so every field is converted
    defensively: unreadable values become NULL instead of failing the job.
    """
    stored = _field_map(raw.schema)
    cols = []
    for name in fields:
        canonical, type_name = HISTORICAL_CANONICAL[name]
        source = stored.get(name.lower())
        if source is None:
            raise ValueError(f"historical layout: field {name} is missing")
        col = F.col(f"`{source.name}`")
        if type_name == "timestamp_ntz":
            col = wall_clock(col, source.dataType)
        elif source.dataType.simpleString() != type_name:
            col = col.try_cast(type_name)
        cols.append(col.alias(canonical))
    return raw.select(*cols)


def read_historical_trips(
    spark: SparkSession, path: str, fields: Iterable[str] = HISTORICAL_CORE
) -> DataFrame:
    """Read historical-layout trips from Parquet; by default the three export fields."""
    return historical_to_canonical(spark.read.parquet(path), fields)

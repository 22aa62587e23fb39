"""Trip feeds: Parquet files read as a stream, in canonical columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from faretrail.schemas import HISTORICAL_CANONICAL, HISTORICAL_CORE, TRIP_LAYOUT
from faretrail.sources.trips import historical_to_canonical, trips_to_canonical


# The fields of the historical layout, for a feed without files.
HISTORICAL_LAYOUT = ", ".join(f"{stored} {kind}" for stored, (_, kind) in HISTORICAL_CANONICAL.items())


def _file_stream(
    spark: SparkSession,
    path: str,
    files: str,
    max_files_per_trigger: int | None,
    empty_schema: T.StructType | str,
) -> DataFrame:
    try:
        schema = spark.read.option("pathGlobFilter", files).parquet(path).schema
    except AnalysisException as err:
        if err.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        schema = empty_schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", files)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Spark streams a folder by its path, but a single file only by a pattern that matches it.
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def trip_feed(
    spark: SparkSession, path: str, files: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Current-layout trips as a stream: the file at ``path``, or the files in that folder that match ``files``.

    The layout is checked against the files present when the stream is
    defined; a folder with no files yet is read with the declared layout.
    """
    return trips_to_canonical(_file_stream(spark, path, files, max_files_per_trigger, TRIP_LAYOUT))


def historical_feed(
    spark: SparkSession,
    path: str,
    files: str = "*.parquet",
    fields: Iterable[str] = HISTORICAL_CORE,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Historical-layout trips as a stream: the file at ``path``, or the files in that folder that match ``files``."""
    return historical_to_canonical(_file_stream(spark, path, files, max_files_per_trigger, HISTORICAL_LAYOUT), fields)

"""CSV output, and reading it back unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Spaces around a text are part of it, and quotes inside it are doubled.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, dest: str) -> None:
    """Write ``df`` as a new folder of CSV part files, each with a header line.

    An empty text is written as two quotes, NULL as nothing.  The write refuses an
    existing destination and leaves it untouched.
    """
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(dest)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by ``write_csv``: every text as it was, line breaks included."""
    # With a value for NULL that no text has, two quotes stay an empty text.
    return spark.read.options(**CSV_OPTIONS, nullValue="\0", multiLine="true").schema(schema).csv(path)

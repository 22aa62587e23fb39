"""Intermediate tables, written to the shared folder so that any executor can be lost."""

from __future__ import annotations

from pyspark.sql import DataFrame

from faretrail.session import new_state_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back."""
    spark = df.sparkSession
    path = new_state_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

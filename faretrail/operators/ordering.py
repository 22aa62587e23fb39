"""Orderings, positions and top-k.

Orderings always end with the grouping keys, so ties never make a result
depend on the run.  Positions over a whole result are computed without
gathering it in one task: the sorted result is checkpointed to the shared
checkpoint folder (which fixes its range partitions), each partition numbers
its own rows, and a table of one row per partition supplies the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faretrail.session import reliable_checkpoints


def by_count_desc(*ties: str) -> list[Column]:
    """``trip_count`` descending (NULLs last), then ``ties`` ascending."""
    return [F.desc_nulls_last("trip_count"), *[F.asc_nulls_first(t) for t in ties]]


def sort_by_count(df: DataFrame, *ties: str) -> DataFrame:
    return df.orderBy(*by_count_desc(*ties))


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based, gap-free position in ``order`` and sort by it.

    ``order`` must be total (end with unique keys) for positions to be
    reproducible.  The sorted rows are checkpointed once, so the numbering
    and the per-partition counts see the same partitions.
    """
    reliable_checkpoints(df.sparkSession)
    sorted_rows = df.orderBy(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    sizes = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    numbered = sorted_rows.withColumn("_local", local).join(F.broadcast(offsets), "_part")
    position = (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("bigint").alias(name)
    return numbered.select(position, *df.columns).orderBy(name)


def _numbered_small(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Number at most a handful of rows (a top-k result) in ``order``."""
    w = Window.orderBy(*order)
    return df.select(F.row_number().over(w).cast("bigint").alias(name), *df.columns).orderBy(name)


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k.

    The sort and limit plan as one take-ordered step: each task keeps only
    its own best ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    return _numbered_small(best, order, name)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, name: str
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k as an int."""
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(name, F.row_number().over(w))
    return ranked.where(F.col(name) <= k)

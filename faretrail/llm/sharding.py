"""Balanced shards from a consistent-hash ring with virtual nodes and bounded loads.

The ring is cut into a fixed number of cells.  Every shard owns many virtual nodes at
hashed places on it, and each cell belongs to the next virtual node clockwise, so a
further shard takes cells only for itself.  A row belongs to the cell its key hashes
to.  No shard may hold more than its share of the rows, so shard sizes differ by at
most one row.  Rows that find their shard full continue clockwise to the next cell
whose shard has an open place; a shard offers its open places evenly over its cells.
Only rows beyond a full shard's bound leave the shard they hash to.

The placement is worked out on one row per cell.  The rows themselves are numbered
within their cell and look their place up there: one shuffle of narrow rows, and no
step that one task or the driver must do over all of them.

Rows without a key are placed by a hash of their text, so that many of them do not
meet in one cell.  Repeated rows are placed one by one.  A NULL text has no bytes.
An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faretrail.llm.staging import staged

CELLS = 16_384
NODES_PER_SHARD = 128


def cell_of(hashed: Column, cells: int = CELLS) -> Column:
    """The ring cell of a 64-bit hash."""
    return F.pmod(hashed, F.lit(cells)).cast("int")


def ring(spark: SparkSession, shards: int, cells: int = CELLS, nodes: int = NODES_PER_SHARD) -> DataFrame:
    """One row per cell (``cell``, ``shard``): the owner is the next virtual node clockwise."""
    node = spark.range(shards * nodes).select(
        (F.col("id") % shards).cast("int").alias("shard"), F.floor(F.col("id") / shards).alias("node")
    )
    placed = node.groupBy(cell_of(F.xxhash64("shard", "node"), cells).alias("cell")).agg(
        F.min_by("shard", F.xxhash64("node", "shard")).alias("owner")
    )
    seen = Window.orderBy(F.desc("cell")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everywhere = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        spark.range(cells)
        .select(F.col("id").cast("int").alias("cell"))
        .join(placed, "cell", "left")
        .select(
            "cell",
            F.coalesce(
                F.last("owner", True).over(seen), F.min_by("owner", F.when(F.col("owner").isNotNull(), F.col("cell"))).over(everywhere)
            ).alias("shard"),
        )
    )


def _loads(owners: DataFrame, counts: DataFrame, shards: int) -> DataFrame:
    """Per cell: rows that stay home, rows that must move on, open places, and their slots."""
    everywhere = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    of_shard = Window.partitionBy("shard")
    so_far = of_shard.orderBy("cell").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("rows").over(everywhere)
    bound = F.floor(total / shards) + (F.col("shard") < total % shards).cast("long")
    filled = owners.join(counts, "cell", "left").select(
        "cell",
        "shard",
        F.coalesce("rows", F.lit(0)).alias("rows"),
    )
    filled = filled.withColumn("bound", bound).withColumns(
        {
            "before": F.sum("rows").over(so_far) - F.col("rows"),
            "own": F.sum("rows").over(of_shard),
            "nth": F.row_number().over(of_shard.orderBy("cell")) - 1,
            "cells": F.count("*").over(of_shard),
        }
    )
    open_places = F.greatest(F.lit(0), F.col("bound") - F.col("own"))
    filled = filled.withColumns(
        {
            "home": F.greatest(F.lit(0), F.least("rows", F.col("bound") - F.col("before"))),
            "room": F.floor(open_places / F.col("cells")) + (F.col("nth") < open_places % F.col("cells")).cast("long"),
        }
    )
    return filled.select(
        "cell",
        "shard",
        "home",
        "before",
        "room",
        (F.col("rows") - F.col("home")).alias("over"),
        (F.least("own", "bound") + F.sum("room").over(so_far) - F.col("room")).alias("room_slot"),
    )


def _places(loads: DataFrame) -> DataFrame:
    """Where the rows of each cell go: ranks ``first`` to ``last`` take slots from ``slot`` on in ``shard``.

    Clockwise from the cell after which no place has to wait for a row, the n-th row
    that must move on takes the n-th open place.
    """
    ahead = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everywhere = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    waiting = loads.withColumn("waiting", F.sum(F.col("over") - F.col("room")).over(ahead))
    start = F.min_by("cell", F.struct("waiting", "cell")).over(everywhere)
    turned = waiting.withColumn("start", start).withColumn("past", F.col("cell") <= F.col("start"))
    walked = Window.orderBy("past", "cell").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    walk = turned.withColumns(
        {"over_at": F.sum("over").over(walked) - F.col("over"), "room_at": F.sum("room").over(walked) - F.col("room")}
    )
    leaving = F.struct("cell", "home", F.col("over_at").alias("at"))
    entering = F.struct("shard", "room_slot", F.col("room_at").alias("at"))
    cuts = (
        walk.where("over > 0").select(F.col("over_at").alias("at"), leaving.alias("source"), F.lit(None).alias("target"))
        .unionByName(walk.where("room > 0").select(F.col("room_at").alias("at"), F.lit(None).alias("source"), entering.alias("target")))
        .groupBy("at")
        .agg(F.max("source").alias("source"), F.max("target").alias("target"))
    )
    along = Window.orderBy("at")
    moved = cuts.select(
        "at",
        F.lead("at").over(along).alias("end"),
        F.last("source", True).over(along).alias("source"),
        F.last("target", True).over(along).alias("target"),
    )
    first = F.col("source.home") + F.col("at") - F.col("source.at")
    return moved.select(
        F.col("source.cell").alias("cell"),
        first.alias("first"),
        F.coalesce(first + F.col("end") - F.col("at"), F.lit(2**62)).alias("last"),
        F.col("target.shard").alias("shard"),
        (F.col("target.room_slot") + F.col("at") - F.col("target.at")).alias("slot"),
    ).unionByName(
        loads.where("home > 0").select(
            "cell", F.lit(0).cast("long").alias("first"), F.col("home").alias("last"), "shard", F.col("before").alias("slot")
        )
    )


def assign_shards(rows: DataFrame, key: str, spread: str, shards: int) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    ``key`` places a row on the ring; where it is NULL, ``spread`` does.  ``rows`` is
    written once to the shared folder, so it should hold only what the result needs.
    """
    hashed = F.when(F.col(key).isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(spread))
    keyed = staged(rows.withColumn("cell", cell_of(hashed)), "ring-rows")
    counts = keyed.groupBy("cell").agg(F.count("*").alias("rows"))
    loads = staged(_loads(ring(rows.sparkSession, shards), counts, shards), "ring-loads")
    within = Window.partitionBy("cell").orderBy(*[F.col(c) for c in rows.columns])
    ranked = keyed.withColumn("rank", F.row_number().over(within) - 1)
    # At most three rows per ring cell, however many rows are dealt.
    places = F.broadcast(_places(loads))
    here = (ranked["cell"] == places["cell"]) & (ranked["rank"] >= places["first"]) & (ranked["rank"] < places["last"])
    return ranked.join(places, here).select(
        *[ranked[c] for c in rows.columns], places["shard"], (places["slot"] + ranked["rank"] - places["first"]).alias("slot")
    )


def document_shards(spark: SparkSession, sf_dir: str, shards: int = 16) -> DataFrame:
    """Every document's shard and slot, with its size in bytes (plus one) and the checksum of its text."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return assign_shards(docs, "doc_id", "text_crc32", shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )

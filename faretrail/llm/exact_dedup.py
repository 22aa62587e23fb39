"""Exact deduplication against a persistent index of text digests.

The index is a bucketed table with one row per text seen so far: the SHA-256 of
the normalised text and the id of the document that represents it.  A new batch
is reduced to one row per digest, anti-joined with the index and appended.  The
index side of that join is already hashed into its buckets, so only the batch
moves, however large the index has become.

Two texts are equal when they are identical after lower-casing A-Z only.  A NULL
text counts as empty.  Of equal texts within one batch the row with the largest id
represents the text; a text indexed earlier keeps its first representative.  Rows
without an id lose to rows with one.  Rows repeated with the same id and text
share their verdict in ``verdicts``; ``drop_copies`` keeps one of them.  An empty table gives an empty result.

Every batch has a name, and the index knows which batch brought a text.  So documents that are
delivered again in a later batch go, while a batch that is run again under its old name, after a
failure for instance, gets the same verdicts as before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.llm.staging import staged
from faretrail.session import new_state_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def normalised(text: Column) -> Column:
    """The text with A-Z lower-cased and nothing else changed; NULL becomes empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text in UTF-8, as 32 bytes."""
    return F.unhex(F.sha2(normalised(text).cast("binary"), 256))


class DigestIndex:
    """A persistent table of known digests, bucketed and sorted by digest."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        """Open the index stored in the folder ``path``, or start one there.

        ``buckets`` must stay the same for the life of an index; aim for a few hundred
        megabytes per bucket at its final size.
        """
        self.spark = spark
        self.name = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {self.name} (digest BINARY, keep_id BIGINT, batch STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS "
            f"LOCATION '{path}'"
        )
        self.buckets = int(buckets)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def append_new(self, texts: DataFrame, batch: str) -> None:
        """Add those of ``texts`` (digest, keep_id; one row per digest) that are not indexed yet, as brought by ``batch``."""
        new = texts.select("digest", "keep_id", F.lit(batch).alias("batch")).join(self.read().select("digest").hint("merge"), "digest", "left_anti")
        # One task per bucket, so that every append adds one sorted file to each bucket.
        new.repartition(self.buckets, "digest").write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)


def verdicts(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text", batch: str | None = None) -> DataFrame:
    """Add the texts of ``docs`` to ``index`` and tell for every row whether it stays.

    ``batch`` names the batch; by default it is a new one.

    Returns one row per input row: the id, ``keep_id`` (the representative of its
    text), ``group_size`` (rows of this batch with that text), ``kept`` and ``digest``.
    """
    keyed = staged(docs.select(F.col(id_col).cast("long").alias("doc_id"), text_digest(F.col(text_col)).alias("digest")), "digests")
    groups = keyed.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    batch = batch or uuid.uuid4().hex
    index.append_new(groups, batch)
    known = groups.drop("keep_id").join(index.read().select("digest", "keep_id", (F.col("batch") == batch).alias("new")), "digest")
    # One text may hold a large share of the rows: adaptive execution splits its side of this join.
    return keyed.join(known.hint("merge"), "digest").select(
        "doc_id", "keep_id", "group_size", (F.col("new") & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"), "digest"
    )


def new_index(spark: SparkSession, buckets: int = 64) -> DigestIndex:
    """An empty index in a fresh folder below the shared checkpoint folder."""
    return DigestIndex(spark, new_state_path(spark, "digest-index"), buckets)


def drop_copies(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text", batch: str | None = None) -> DataFrame:
    """The rows of ``docs`` that represent a text new to ``index``, with all their columns."""
    no_id = F.lit(-(2**63))
    kept = verdicts(docs, index, id_col, text_col, batch).where("kept").select(F.coalesce("doc_id", no_id).alias("__id"), F.col("digest").alias("__digest"))
    keyed = docs.withColumn("__id", F.coalesce(F.col(id_col).cast("long"), no_id)).withColumn("__digest", text_digest(F.col(text_col)))
    return keyed.join(kept, ["__id", "__digest"], "left_semi").dropDuplicates(["__id", "__digest"]).drop("__id", "__digest")


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the document that represents its text, the group's size and whether it stays."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return verdicts(docs, new_index(spark)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )

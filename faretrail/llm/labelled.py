"""Bounded samples of labelled documents, for models that are trained on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_TRAINING_ROWS = 12_000
#: Bytes of text in a sample; features take up to eight times as much on the driver.
MAX_TRAINING_BYTES = 32 << 20


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: one in five, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int = MAX_TRAINING_ROWS, max_bytes: int = MAX_TRAINING_BYTES
) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``max_rows`` documents and ``max_bytes`` of text that are not held out.

    The sample is the same on every run: the labelled documents whose ids have the lowest hashes,
    with whole texts.  Documents that alone take over a hundredth of ``max_bytes`` are not learned from.
    """
    order = [F.xxhash64("doc_id"), "label"]
    chosen = (
        labels.where(F.col(label_col).isin(0, 1) & ~held_out(F.col("doc_id")))
        .select("doc_id", F.col(label_col).cast("int").alias("label"))
        .orderBy(*order)
        .limit(max_rows)
    )
    # At most max_rows pairs of an id and a label, here and below.
    sizes = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("size")).join(F.broadcast(chosen), "doc_id")
    sizes = sizes.groupBy("doc_id", "label").agg(F.sum("size").alias("size")).where(F.col("size") <= max_bytes // 100)
    fitting = sizes.withColumn("total", F.sum("size").over(Window.orderBy(*order))).where(F.col("total") <= max_bytes)
    return docs.select("doc_id", "text").join(F.broadcast(fitting.select("doc_id", "label")), "doc_id").select("label", "text")

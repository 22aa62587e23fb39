"""Connected groups of linked keys, found by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.session import staged


def components(links: DataFrame) -> DataFrame:
    """``key`` and ``label`` for every key in ``links`` (``left``, ``right``); linked keys share their label.

    Keys can be of any type with an order, and the label is the least key of the group.  In each round every
    key takes the least label around it and then the label of that label, so chains shorten by half.
    """
    both = staged(links.select("left", "right").unionByName(links.select(F.col("right").alias("left"), F.col("left").alias("right"))), "links")
    labels = staged(both.groupBy(F.col("left").alias("key")).agg(F.least("key", F.min("right")).alias("label")), "labels")
    while True:
        around = both.join(labels, both["right"] == labels["key"]).groupBy("left").agg(F.min("label").alias("near"))
        nearer = labels.join(around, labels["key"] == around["left"]).select("key", F.least("label", "near").alias("label"), F.col("label").alias("was"))
        jump = labels.select(F.col("key").alias("label"), F.col("label").alias("next"))
        new = staged(nearer.join(jump, "label").select("key", F.least("label", "next").alias("label"), "was"), "labels")
        labels = new.select("key", "label")
        if new.where("label <> was").isEmpty():
            return labels

"""Session settings the library relies on."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written state.

    Jobs that cut lineage or keep streaming progress write below it, so the
    files survive the loss of any executor.  On a cluster the setting must
    be present.  A single-machine session (``local`` master) without it gets
    a fresh folder on that machine, which is then the shared folder.
    """
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(f"{CHECKPOINT_DIR_KEY} is not set; name a shared folder for checkpoints and state")
        path = tempfile.mkdtemp(prefix="faretrail-")
        spark.conf.set(CHECKPOINT_DIR_KEY, path)
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_state_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run of ``name``."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back, so that a lost executor never repeats what led to it."""
    spark = df.sparkSession
    path = new_state_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def reliable_checkpoints(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write below the shared checkpoint folder."""
    path = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)

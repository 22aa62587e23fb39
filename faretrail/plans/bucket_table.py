"""A bucket table kept current by merging batches of newly arrived trips.

The table holds the export's buckets (known pickup zone, nearest
five-minute mark) with exact running sums, stored per calendar month of the
mark.  Each merge is an upsert that touches only the months the batch
reaches:

1. The batch is aggregated per (zone, bucket) and staged as Parquet, so the
   batch is scanned once.
2. The stored rows of the touched months are combined with the staged rows
   through a full outer join on the key, NULL-safe so that trips without a
   time keep their one bucket; existing keys add the batch's count and
   revenue, new keys are inserted.  The result is written, partitioned by
   month, as the new version's folder.
3. A manifest for the new version names, for every month, the version folder
   that holds it: the new folder for touched months, the previous holder for
   all others.  Untouched months are never read or rewritten.
4. Only then is the batch recorded in the table's log, which makes the new
   version current.  A batch that failed midway is merged again in full and
   a batch already recorded is skipped.

A month of five-minute buckets is bounded by zones × 8,928 marks, so a merge
costs what the batch and its months cost, not what the whole table holds.
The month list itself (at most twelve entries per year covered) is the only
thing read to the driver.

One writer merges at a time; readers always see a complete version.  Older
versions stay in place for reading back; the table never deletes them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faretrail.functions.money import cents_sum, remainder_sum, whole_sum
from faretrail.functions.timekeys import bucket_label, nearest_bucket_id
from faretrail.operators.lookup import join_zone, known_zone_ids

KEYS = ("pickup_location_id", "bucket_id")
SUM_TYPE = "decimal(28,2)"
NO_TIME_MONTH = "none"
_LOG_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.StringType()), T.StructField("version", T.LongType())]
)
_MANIFEST_SCHEMA = T.StructType(
    [T.StructField("month", T.StringType()), T.StructField("data_version", T.LongType())]
)
_DATA_SCHEMA = T.StructType(
    [
        T.StructField("pickup_location_id", T.IntegerType()),
        T.StructField("bucket_id", T.LongType()),
        T.StructField("trip_count", T.LongType()),
        T.StructField("total_amount", T.DecimalType(28, 2)),
        T.StructField("remainder", T.DoubleType()),
    ]
)
_STAGED_SCHEMA = T.StructType(
    [
        T.StructField("pickup_location_id", T.IntegerType()),
        T.StructField("bucket_id", T.LongType()),
        T.StructField("d_count", T.LongType()),
        T.StructField("d_amount", T.DecimalType(28, 2)),
        T.StructField("d_remainder", T.DoubleType()),
        T.StructField("month", T.StringType()),
    ]
)


def bucket_month(bucket_id: Column, width_seconds: int = 300) -> Column:
    """Calendar month of a mark as ``yyyy-MM`` (``none`` for a NULL id), zone-free."""
    days = F.floor(bucket_id * F.lit(width_seconds) / F.lit(86400)).cast("int")
    day = F.date_add(F.lit("1970-01-01").cast("date"), days)
    label = F.format_string("%04d-%02d", F.year(day), F.month(day))
    return F.when(bucket_id.isNull(), F.lit(NO_TIME_MONTH)).otherwise(label)


def _added(a: Column, b: Column) -> Column:
    """The sum of two values of which either may be missing."""
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


class BucketTable:
    """Export buckets stored under ``path``.

    ``versions/version=N/month=M`` hold data, ``manifests/version=N`` map each
    month to the version folder holding it, ``log`` lists merged batches.
    """

    def __init__(self, spark: SparkSession, path: str, width_seconds: int = 300):
        self.spark = spark
        self.path = path.rstrip("/")
        self.width_seconds = width_seconds

    @property
    def _log_path(self) -> str:
        return f"{self.path}/log"

    def _version_path(self, version: int) -> str:
        return f"{self.path}/versions/version={version}"

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/manifests/version={version}"

    def _staging_path(self, version: int) -> str:
        return f"{self.path}/staging/version={version}"

    def _log(self) -> DataFrame:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(self._log_path)
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                return self.spark.createDataFrame([], _LOG_SCHEMA)
            raise

    def create(self) -> None:
        """Create the table with an empty first version if it does not exist."""
        if self.current_version() is None:
            self._write_manifest(0, {})
            self._record("__created__", 0)

    def _record(self, batch_id: str, version: int) -> None:
        entry = self.spark.createDataFrame([(batch_id, version)], _LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self._log_path)

    def _write_manifest(self, version: int, holders: dict[str, int]) -> None:
        rows = sorted(holders.items())
        self.spark.createDataFrame(rows, _MANIFEST_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            self._manifest_path(version)
        )

    def _manifest(self, version: int) -> dict[str, int]:
        rows = self.spark.read.schema(_MANIFEST_SCHEMA).parquet(self._manifest_path(version)).collect()
        return {r["month"]: int(r["data_version"]) for r in rows}

    def current_version(self) -> int | None:
        row = self._log().agg(F.max("version").alias("v")).first()
        return None if row is None or row["v"] is None else int(row["v"])

    def merged_batches(self) -> set[str]:
        return {r["batch_id"] for r in self._log().where(F.col("batch_id") != "__created__").collect()}

    def is_merged(self, batch_id: str) -> bool:
        return self._log().where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def months(self) -> dict[str, int]:
        """For the current version, each stored month and the version folder that holds it."""
        version = self.current_version()
        if version is None:
            raise ValueError(f"no bucket table at {self.path}")
        return self._manifest(version)

    def _stored(self, holders: dict[str, int]) -> DataFrame:
        paths = [f"{self._version_path(v)}/month={m}" for m, v in sorted(holders.items())]
        if not paths:
            return self.spark.createDataFrame([], _DATA_SCHEMA)
        return self.spark.read.schema(_DATA_SCHEMA).parquet(*paths)

    def merge(self, batch_id: str, trips: DataFrame, zones: DataFrame) -> bool:
        """Upsert one batch of canonical trips; returns False if the batch was already merged."""
        self.create()
        if self.is_merged(batch_id):
            return False
        version = self.current_version()
        new = version + 1
        amount = F.col("total_amount")
        bucket = nearest_bucket_id(F.col("pickup_ts"), self.width_seconds)
        counted = trips.groupBy("pickup_location_id", bucket.alias("bucket_id")).agg(
            F.count(F.lit(1)).alias("d_count"),
            cents_sum(amount).cast(SUM_TYPE).alias("d_amount"),
            remainder_sum(amount).alias("d_remainder"),
        )
        staged = (
            known_zone_ids(counted, zones)
            .withColumn("month", bucket_month(F.col("bucket_id"), self.width_seconds))
        )
        staged.write.mode("overwrite").parquet(self._staging_path(new))
        delta = self.spark.read.schema(_STAGED_SCHEMA).parquet(self._staging_path(new))
        touched = sorted(r["month"] for r in delta.select("month").distinct().collect())

        holders = self._manifest(version)
        current = self._stored({m: holders[m] for m in touched if m in holders})
        on = [current[k].eqNullSafe(delta[k]) for k in KEYS]
        merged = current.join(delta, on, "full_outer").select(
            *[F.coalesce(current[k], delta[k]).alias(k) for k in KEYS],
            (F.coalesce(current["trip_count"], F.lit(0)) + F.coalesce(delta["d_count"], F.lit(0))).alias("trip_count"),
            _added(current["total_amount"], delta["d_amount"]).cast(SUM_TYPE).alias("total_amount"),
            _added(current["remainder"], delta["d_remainder"]).alias("remainder"),
        )
        if touched:
            merged.withColumn("month", bucket_month(F.col("bucket_id"), self.width_seconds)).write.mode(
                "overwrite"
            ).partitionBy("month").parquet(self._version_path(new))
        self._write_manifest(new, {**holders, **{m: new for m in touched}})
        self._record(batch_id, new)
        return True

    def read(self, zones: DataFrame) -> DataFrame:
        """The current buckets with label, revenue as a double, borough and zone name."""
        rows = self._stored(self.months())
        return join_zone(rows, zones).select(
            "pickup_location_id",
            bucket_label(F.col("bucket_id"), self.width_seconds).alias("time_bucket"),
            "trip_count",
            whole_sum(F.col("total_amount"), F.col("remainder")).alias("total_amount"),
            "borough",
            "zone_name",
        )

"""How people pay: trips per payment type, per rate code, and their trends.

Codes are never decoded into labels; every code, 0 and 99 included, is a
value like any other, and a NULL code is its own group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faretrail.functions.money import money_sum
from faretrail.functions.timekeys import pickup_date, pickup_hour, pickup_month
from faretrail.operators.aggregates import count_by
from faretrail.operators.ordering import sort_by_count, with_position


def payment_distribution(trips: DataFrame) -> DataFrame:
    """Trips per payment type, most used first.

    Works on both layouts: the historical layout keeps its payment types as
    the feed wrote them, so different spellings stay separate rows.
    """
    return sort_by_count(count_by(trips, "payment_type"), "payment_type")


def rate_code_distribution(trips: DataFrame) -> DataFrame:
    """Trips per rate code, most used first."""
    return sort_by_count(count_by(trips, "rate_code"), "rate_code")


def payment_type_by_date(trips: DataFrame) -> DataFrame:
    """Trips per payment type and pickup date (unordered)."""
    return count_by(trips, "payment_type", pickup_date(F.col("pickup_ts")).alias("pickup_date"))


def _trend_order():
    return [F.asc_nulls_first("payment_type"), F.desc_nulls_last("pickup_date")]


def payment_trends(trips: DataFrame) -> DataFrame:
    """Trips per payment type and day: type ascending, newest day first."""
    return payment_type_by_date(trips).orderBy(*_trend_order())


def payment_trends_positioned(trips: DataFrame) -> DataFrame:
    """``payment_trends`` with each row's 1-based position in that order."""
    return with_position(payment_type_by_date(trips), _trend_order())


def rate_code_by_hour(trips: DataFrame) -> DataFrame:
    """Trips per rate code and pickup hour: code ascending, then busiest hour first."""
    counts = count_by(trips, "rate_code", pickup_hour(F.col("pickup_ts")).alias("pickup_hour"))
    return counts.orderBy(F.asc_nulls_first("rate_code"), F.desc("trip_count"), "pickup_hour")


FARE_COMPONENTS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount")


def fare_components_by_payment_type(trips: DataFrame) -> DataFrame:
    """Exact sums of every fare component per payment type.

    Needs the component columns (read the trips with ``extra`` naming
    ``fare_amount``, ``extra``, ``mta_tax``, ``tip_amount``, ``tolls_amount``
    and ``improvement_surcharge``).  Tips are recorded for card payments
    only, which this makes visible per type.
    """
    return (
        trips.groupBy("payment_type")
        .agg(F.count(F.lit(1)).alias("trip_count"), *[money_sum(F.col(c)).alias(c) for c in FARE_COMPONENTS])
        .orderBy(F.desc("trip_count"), "payment_type")
    )


#: The historical feed's spellings of each payment method, lower-cased and without outer spaces.
PAYMENT_SPELLINGS = {
    "card": ("crd", "credit", "cre", "1"),
    "cash": ("csh", "cash", "cas", "2"),
    "no charge": ("no charge", "noc", "no", "3"),
    "dispute": ("dispute", "dis", "4"),
}


def payment_method(payment_type: Column) -> Column:
    """The method a spelling stands for; ``unknown`` for any other text and for NULL."""
    spelling = F.lower(F.trim(payment_type))
    method = F.lit("unknown")
    for name, spellings in PAYMENT_SPELLINGS.items():
        method = F.when(spelling.isin(*spellings), name).otherwise(method)
    return method


def payment_method_trends(trips: DataFrame) -> DataFrame:
    """Trips per calendar month and payment method, and the method's share of the month."""
    counts = count_by(trips, pickup_month(F.col("pickup_ts")).alias("pickup_month"), payment_method(F.col("payment_type")).alias("payment_method"))
    month_total = F.sum("trip_count").over(Window.partitionBy("pickup_month"))
    return counts.withColumn("trip_share", F.col("trip_count") / month_total).orderBy("pickup_month", "payment_method")

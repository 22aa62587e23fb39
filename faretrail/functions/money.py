"""Exact sums and means of money columns.

Amounts are dollars with cents.  Summing them as ``DECIMAL(18,2)`` makes the
result independent of row order and partitioning, which a sum of doubles is
not; the sum is turned back into a double once, at the end.  What an amount
has beyond that type (fractions of a cent, values too large for it, NaN) is
summed beside it as a double and added at the end.  For whole cents that
remainder is zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"


def cents_sum(col: Column) -> Column:
    """Sum of the amounts as decimals with cents; NULL if none fits."""
    return F.sum(col.try_cast(MONEY_TYPE))


def remainder_sum(col: Column) -> Column:
    """Sum of what the decimals leave over; NULL if there are no amounts."""
    return F.sum(col - F.coalesce(col.try_cast(MONEY_TYPE).cast("double"), F.lit(0.0)))


def whole_sum(cents: Column, remainder: Column) -> Column:
    """The sum of the amounts as a double, from the two sums above."""
    return F.when(remainder.isNotNull(), F.coalesce(cents.cast("double"), F.lit(0.0)) + remainder)


def money_sum(col: Column) -> Column:
    """Sum of the non-NULL amounts as a double; NULL if there are none."""
    return whole_sum(cents_sum(col), remainder_sum(col))


def money_mean(col: Column) -> Column:
    """Mean of the non-NULL amounts: their sum over their number."""
    return F.try_divide(money_sum(col), F.count(col).cast("double"))

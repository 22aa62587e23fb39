"""Short marks that stand for whole rows, so that copies can be found without moving every column."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_mark(names: Iterable[str]) -> Column:
    """A 64-bit hash of the named columns that is equal for copies: NULL equals NULL, NaN equals NaN and 0.0 equals -0.0.

    Different rows share a mark with a chance of 1 in 2**64, so compare it together with
    columns that few rows have in common.  The hash skips NULLs; which values are missing is hashed as well.
    """
    values = [F.col(f"`{name}`") for name in names]
    return F.xxhash64(*values, *[v.isNull() for v in values])

"""Coordinates as cells of a grid."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Cells a degree, about 500 metres each.
CELLS_PER_DEGREE = 200


def is_usable(longitude: Column, latitude: Column) -> Column:
    """Whether a point is known: feeds write unknown coordinates as 0, NULL or NaN."""
    known = [(F.abs(c) > 0) & (F.abs(c) < float("inf")) for c in (longitude, latitude)]
    return F.coalesce(known[0] & known[1], F.lit(False))


def cell(degrees: Column) -> Column:
    """Number of the grid's column or row that a longitude or latitude lies in."""
    return F.floor(degrees * CELLS_PER_DEGREE)

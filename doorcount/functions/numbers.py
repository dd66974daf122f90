"""Arithmetic of the provider's counting rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column | str) -> Column:
    """Round to a whole number, exact halves to the even neighbour; stays double."""
    return F.bround(F.col(col) if isinstance(col, str) else col, 0).cast("double")


def truncate_toward_zero(col: Column | str) -> Column:
    """Drop the fraction toward zero (75.75 -> 75, -1.5 -> -1) as a long."""
    return (F.col(col) if isinstance(col, str) else col).cast("long")

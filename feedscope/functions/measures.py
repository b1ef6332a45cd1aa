"""Product metric definitions: views, likes, rates and acquisition channels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Differences below this tolerance are treated as floating-point error.
ZERO_TOLERANCE = 1e-9

# Acquisition channels, in the order used to break ties between a user's earliest rows.
CHANNELS = ("ads", "organic", "other")


def is_view() -> Column:
    return F.col("action") == "view"


def is_like() -> Column:
    return F.col("action") == "like"


def count_views() -> Column:
    return F.count_if(is_view()).alias("views")


def count_likes() -> Column:
    return F.count_if(is_like()).alias("likes")


def ctr() -> Column:
    """Compute click-through rate as `likes / views`, or null if there are no views."""
    return F.try_divide("likes", "views").alias("ctr")


def relative_change(value: Column | str, baseline: Column | str) -> Column:
    """Return `value / baseline - 1`, or null if the baseline is 0 or null."""
    return F.try_divide(value, baseline) - 1


def total(column: str, where: Column | None = None) -> Column:
    """Sum a column with an optional row filter, keeping its name. Returns 0 if no rows match."""
    return F.zeroifnull(
        F.sum(column if where is None else F.when(where, F.col(column)))
    ).alias(column)


def snap_to_zero(value: Column) -> Column:
    """Replace values within `ZERO_TOLERANCE` of zero with exactly 0."""
    return F.when(F.abs(value) <= ZERO_TOLERANCE, 0.0).otherwise(value)


def channel() -> Column:
    """Map the `source` column to an acquisition channel in `CHANNELS`."""
    *known_channels, fallback = CHANNELS
    return F.when(F.col("source").isin(known_channels), F.col("source")).otherwise(
        fallback
    )

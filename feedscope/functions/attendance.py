"""User activity bitmaps: active dates packed into a few longs, which Spark aggregates as cheaply as counts."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedscope.functions.times import Period

_DAYS_PER_BLOCK = 63


def activity_bitmap(period: Period, where: Column | None = None) -> Column:
    """Aggregate the period's rows into a bitmap, stored as an array of longs with 63 bits each.

    Bit n, indexed across the whole array, is set if a row is dated n days before the period's last date.
    """
    age = F.datediff(F.lit(period.last), "dt")
    day_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), age % _DAYS_PER_BLOCK
    )
    row_filter = F.lit(True) if where is None else where
    block_filters = [
        age.between(low, low + _DAYS_PER_BLOCK - 1)
        for low in range(0, period.days, _DAYS_PER_BLOCK)
    ]
    return F.array(
        *[
            F.bit_or(F.when(row_filter & in_block, day_mask).otherwise(0))
            for in_block in block_filters
        ]
    )


def union_activity_bitmaps(bitmap: Column, period: Period) -> Column:
    """Aggregate the period's activity bitmaps with bitwise OR."""
    return F.array(
        *[
            F.bit_or(bitmap[block])
            for block in range(math.ceil(period.days / _DAYS_PER_BLOCK))
        ]
    )


def count_active_days(bitmap: Column, period: Period) -> Column:
    return sum(
        F.bit_count(bitmap[block])
        for block in range(math.ceil(period.days / _DAYS_PER_BLOCK))
    )


def slice_activity_bitmap(bitmap: Column, days: int, skip: int = 0) -> Column:
    """Extract the window ending `skip` days before the bitmap's last date into the lowest `days` bits of one long."""
    block, offset = divmod(skip, _DAYS_PER_BLOCK)
    next_block_bits = F.shiftleft(
        F.zeroifnull(F.get(bitmap, block + 1)), _DAYS_PER_BLOCK - offset
    )
    return newest(F.shiftright(bitmap[block], offset).bitwiseOR(next_block_bits), days)


def newest(bits: Column, days: int) -> Column:
    """Mask a `slice_activity_bitmap` result to its most recent `days` dates."""
    return bits.bitwiseAND(2**days - 1)


def days_since_last_visit(bits: Column) -> Column:
    return F.bit_count(bits.bitwiseAND(-bits) - 1)


def days_from_first_visit_inclusive(bits: Column) -> Column:
    """Count the days from the earliest active date to the end of the window, inclusive."""
    return F.length(F.bin(bits))

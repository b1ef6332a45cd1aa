"""Shared helpers for jobs that write date-partitioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedscope.functions.times import Period
from feedscope.sources.tables import PartitionedTable


def filter_by_period(df: DataFrame, period: Period | None) -> DataFrame:
    """Return the rows within `period`, or all rows if it is None."""
    return df if period is None else df.filter(period.holds())


def overwrite_date_partitions(
    df: DataFrame, target: str, period: Period | None, **table_options
) -> DataFrame:
    """Overwrite the date partitions in `period`, or those present in `df` if it is None. Returns the full table."""
    table = PartitionedTable.like(df, target, "dt", **table_options)
    if period is None:
        table.overwrite(df)
    else:
        table.replace(df, period.dates())
    return table.read()

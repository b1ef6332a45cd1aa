"""Jobs that maintain the daily activity tables: per slice (gender, age and OS) and per user."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.functions.times import Period
from feedscope.jobs.by_date import overwrite_date_partitions, filter_by_period
from feedscope.operators.loading.slices import (
    compute_daily_slices,
    delivered,
    user_daily_activity,
)
from feedscope.operators.reshape import union_logs
from feedscope.sources import schemas
from feedscope.sources.app_data import AppData
from feedscope.sources.run_log import Run, RunLog
from feedscope.sources.tables import PartitionedTable


def get_or_create_slice_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the slice table at `path`, creating it if it does not exist."""
    table = PartitionedTable(
        spark, path, schemas.SLICES, ["event_date"], summaries=True
    )
    table.create()
    return table


def adopt_slices(data: AppData, target: str) -> None:
    """Bootstrap the target table from previously stored slices, skipping date partitions that already exist."""
    table = get_or_create_slice_table(data.spark, target)
    table.overwrite(
        data.stored_slices.filter(
            ~F.col("event_date").cast("string").isin(sorted(table.parts()))
        )
    )


def load_slices(data: AppData, target: str, day: date) -> DataFrame:
    """Run the nightly load: rebuild one date partition from the logs and return the full slice table."""
    return backfill_slices(data, target, day, day)


def backfill_slices(data: AppData, target: str, first: date, last: date) -> DataFrame:
    """Rebuild an inclusive range of date partitions in one job and return the full slice table."""
    table = get_or_create_slice_table(data.spark, target)
    _rebuild_slice_partitions(data, table, Period(first, last).dates())
    return table.read()


def refresh_slices(
    data: AppData, target: str, runs: str, loaded_after: datetime | None = None
) -> DataFrame:
    """Rebuild only the date partitions with new log rows since the last refresh, and return the rebuilt rows.

    `runs` is the run log directory. The first run uses `loaded_after` as its watermark, or does a full load if unset.
    """
    table = get_or_create_slice_table(data.spark, target)
    run_log = RunLog(data.spark, runs)
    last_run = run_log.last()
    if not last_run.run_no:
        last_run = Run(loaded_until=loaded_after)
    new_events_df = union_logs(data.feed, delivered(data.messages)).filter(
        last_run.arrived_since()
    )
    stale_dates, max_loaded_at = new_events_df.agg(
        F.collect_set("dt"), F.max("loaded_at")
    ).first()
    if stale_dates:
        _rebuild_slice_partitions(data, table, stale_dates)
        run_log.record(last_run.followed_by(max_loaded_at))
    return table.read(stale_dates)


def store_user_activity(
    data: AppData, target: str, period: Period | None = None
) -> DataFrame:
    """Write each user's daily feed and messenger counts, partitioned by date."""
    return overwrite_date_partitions(
        user_daily_activity(
            filter_by_period(data.feed, period), filter_by_period(data.messages, period)
        ),
        target,
        period,
    )


def _rebuild_slice_partitions(
    data: AppData, table: PartitionedTable, dates: Sequence[date]
) -> None:
    # The range predicate also prunes raw logs; `isin` alone would only prune date-partitioned logs.
    date_filter = Period(min(dates), max(dates)).holds() & F.col("dt").isin(list(dates))
    table.replace(
        compute_daily_slices(
            data.feed.filter(date_filter), data.messages.filter(date_filter)
        ),
        dates,
    )

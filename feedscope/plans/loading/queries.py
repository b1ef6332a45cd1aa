"""Queries that load and validate the logs and their aggregate tables."""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.functions.times import DAY
from feedscope.jobs import logs as log_jobs
from feedscope.jobs import slices as slice_jobs
from feedscope.operators.loading import quality, slices
from feedscope.plans import study
from feedscope.session import new_work_dir
from feedscope.sources.app_data import AppData


def daily_slice_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly load to overwrite one date and return the stored slice table."""
    data = AppData(spark, data_dir)
    output_dir = new_work_dir(spark, "slices")
    slice_jobs.adopt_slices(data, output_dir)
    return slice_jobs.load_slices(data, output_dir, study.LOAD_DATE)


def slice_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every date in the study period and return the stored slice table."""
    data = AppData(spark, data_dir)
    output_dir = new_work_dir(spark, "slices")
    slice_jobs.adopt_slices(data, output_dir)
    return slice_jobs.backfill_slices(
        data, output_dir, study.BACKFILL_PERIOD.first, study.BACKFILL_PERIOD.last
    )


def slice_late_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload and return the slices for dates with rows that arrived after the last nightly load."""
    data = AppData(spark, data_dir)
    work_dir = new_work_dir(spark, "refresh")
    slice_jobs.adopt_slices(data, f"{work_dir}/slices")
    return slice_jobs.refresh_slices(
        data, f"{work_dir}/slices", f"{work_dir}/runs", study.LAST_NIGHTLY_LOAD
    )


def slice_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored slice table against the logs to find missing, duplicated or stale dates."""
    data = AppData(spark, data_dir)
    return slices.reconcile_slices(data.stored_slices, data.feed, data.messages)


def user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each user's daily feed and messenger activity counts, partitioned by date."""
    return slice_jobs.store_user_activity(
        AppData(spark, data_dir), new_work_dir(spark, "user-activity")
    )


def received_by_receiver_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received messages by the receiver's gender, age and OS."""
    data = AppData(spark, data_dir)
    return slices.received_by_receiver(data.feed, data.messages)


def load_feed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed log into a date-partitioned table and return its control totals."""
    return log_jobs.load_feed_log(
        AppData(spark, data_dir), new_work_dir(spark, "feed-log")
    )


def append_message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the message log in three incremental runs, retry the second, and return counts per run and date."""
    data = AppData(spark, data_dir)
    work_dir = new_work_dir(spark, "message-log")
    cutoff_1, cutoff_2 = (
        datetime.combine(day, time(quality.NIGHTLY_LOAD_HOUR))
        for day in study.INCREMENTAL_RUN_DATES
    )
    for cutoff in (cutoff_1, cutoff_2, None, cutoff_2):
        log_jobs.append_messages(data, work_dir, cutoff)
    return (
        log_jobs.stored_messages(data, work_dir)
        .groupBy("run_no", "dt")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("user_id").alias("senders"),
            F.count_distinct("receiver_id").alias("receivers"),
        )
    )


def user_attribute_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest user attributes from both logs in three batches and return the resulting table."""
    data = AppData(spark, data_dir)
    work_dir = new_work_dir(spark, "users")
    for day in study.INCREMENTAL_RUN_DATES:
        log_jobs.upsert_users(data, work_dir, datetime.combine(day - DAY, time.max))
    return log_jobs.upsert_users(data, work_dir)


def ingest_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest exported lines into the two logs or quarantine, returning each line's status and typed fields."""
    return log_jobs.ingest_exports(
        AppData(spark, data_dir), new_work_dir(spark, "exports")
    )


def log_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, late-arriving and incomplete rows per log and date."""
    data = AppData(spark, data_dir)
    return quality.audit_logs(data.feed, data.messages)

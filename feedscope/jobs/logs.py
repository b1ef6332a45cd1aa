"""Jobs that ingest raw logs and maintain the derived user table."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.functions.times import Period
from feedscope.jobs.by_date import overwrite_date_partitions, filter_by_period
from feedscope.operators.loading.export_lines import (
    FIELDS,
    FIELDS_BY_LOG,
    STATUS_OK,
    parse_export_lines,
)
from feedscope.operators.loading.quality import compute_feed_control_totals
from feedscope.operators.loading.users import get_latest_user_attributes
from feedscope.operators.reshape import union_by_name
from feedscope.session import materialize
from feedscope.sources.app_data import LOG_SORT_COLUMNS, AppData
from feedscope.sources.results import save_table
from feedscope.sources.run_log import Run, RunLog
from feedscope.sources.tables import PartitionedTable


def load_feed_log(
    data: AppData, target: str, period: Period | None = None
) -> DataFrame:
    """Load the raw feed log into a date-partitioned table and return that table's control totals.

    Jobs that read this table can prune their scans by date, slot and load time.
    """
    return compute_feed_control_totals(
        overwrite_date_partitions(
            filter_by_period(data.feed, period),
            target,
            period,
            sorted_by=LOG_SORT_COLUMNS,
        )
    )


def append_messages(
    data: AppData, folder: str, loaded_until: datetime | None = None
) -> None:
    """Append messages loaded since the last run, up to `loaded_until` if given, to the message table.

    Each run writes its own partition, which a retry overwrites. Completed runs are skipped.
    """
    run_log = RunLog(data.spark, f"{folder}/runs")
    last_run = run_log.last()
    if run := _plan_next_run(last_run, loaded_until, data.messages):
        _get_message_table(data, folder).replace_part(
            data.messages.filter(_arrived_between_runs(last_run, run)), run.run_no
        )
        run_log.record(run)


def stored_messages(data: AppData, folder: str) -> DataFrame:
    """Read the table written by `append_messages`, including the `run_no` column."""
    return _get_message_table(data, folder).read()


def upsert_users(
    data: AppData, folder: str, loaded_until: datetime | None = None
) -> DataFrame:
    """Upsert rows loaded since the last run, up to `loaded_until` if given, into the user table.

    The table alternates between two snapshots. A run writes the inactive one, which becomes current when the run is
    recorded, so a failure at any point leaves the last completed run's snapshot intact.
    """
    run_log = RunLog(data.spark, f"{folder}/runs")
    last_run = run_log.last()
    run = _plan_next_run(last_run, loaded_until, data.feed, data.messages)
    existing_df = (
        data.spark.read.parquet(f"{folder}/{_user_snapshot_name(last_run)}")
        if last_run.run_no
        else None
    )
    if run is None:
        return (
            get_latest_user_attributes(data.feed, data.messages).limit(0)
            if existing_df is None
            else existing_df
        )
    is_new = _arrived_between_runs(last_run, run)
    users_df = get_latest_user_attributes(
        data.feed.filter(is_new), data.messages.filter(is_new), existing_df
    )
    snapshot_df = save_table(users_df, folder, _user_snapshot_name(run))
    run_log.record(run)
    return snapshot_df


def ingest_exports(data: AppData, folder: str) -> DataFrame:
    """Parse exported lines into the `feed` and `message` tables, writing invalid lines to `quarantine`.

    Previously ingested lines are skipped, so reruns are idempotent and later exports can append to
    existing dates. Returns every stored line with its status and fields.
    """
    is_valid = F.col("status") == STATUS_OK
    parsed_df = parse_export_lines(data.export_lines)
    lines_df = materialize(
        parsed_df.withColumn("raw_line", F.when(~is_valid, F.col("raw_line")))
    )
    rejected_df = lines_df.filter(~is_valid).select(
        *data.export_lines.columns, "status"
    )
    stored_dfs = [_append_new_lines(rejected_df, f"{folder}/quarantine", "status")]
    for log_name, fields in FIELDS_BY_LOG.items():
        valid_df = lines_df.filter(is_valid & (F.col("log_name") == log_name))
        records_df = valid_df.select(
            "line_id", *fields, F.col("time").cast("date").alias("dt")
        )
        stored_df = _append_new_lines(records_df, f"{folder}/{log_name}", "dt")
        stored_dfs.append(
            stored_df.withColumns(
                {"log_name": F.lit(log_name), "status": F.lit(STATUS_OK)}
            )
        )
    return union_by_name(stored_dfs).select("line_id", "log_name", "status", *FIELDS)


def _plan_next_run(
    last_run: Run, loaded_until: datetime | None, *logs: DataFrame
) -> Run | None:
    """Return the run that follows `last_run`, or None if there is nothing to process."""
    if loaded_until is None:
        loaded_until = (
            union_by_name(logs)
            .filter(last_run.arrived_since())
            .agg(F.max("loaded_at"))
            .first()[0]
        )
    return (
        None
        if loaded_until is None or last_run.covers(loaded_until)
        else last_run.followed_by(loaded_until)
    )


def _arrived_between_runs(last_run: Run, run: Run) -> Column:
    return last_run.arrived_since() & run.arrived_by()


def _get_message_table(data: AppData, folder: str) -> PartitionedTable:
    template_df = data.messages.withColumn("run_no", F.lit(0))
    return PartitionedTable.like(
        template_df, f"{folder}/messages", "run_no", "dt", sorted_by=LOG_SORT_COLUMNS
    )


def _user_snapshot_name(run: Run) -> str:
    return f"users_{run.run_no % 2}"


def _append_new_lines(df: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Append lines not yet in the table to a new `load` subpartition of each partition. Returns the full table."""
    df = df.withColumn("load", F.lit(uuid.uuid4().hex))
    table = PartitionedTable.like(df, path, partition_col, "load")
    if table.parts():
        affected_partitions = df.agg(F.collect_set(partition_col)).first()[0]
        df = df.join(table.read(affected_partitions), "line_id", "left_anti")
    table.overwrite(df)
    return table.read()

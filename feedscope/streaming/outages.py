"""Streaming outage detection. The quartile alerts miss outages because an empty slot produces no data point.

Each row is counted once, in the first check it is visible to. When that slot closes, its counts are written to the
`history` table in the job's folder and reused by the checks at the same time of day on later dates. A slot with no
events therefore still has baseline counts to compare against.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedscope.functions.times import DAY, SLOT, timestamp_ntz_literal, slot_start
from feedscope.operators.reshape import union_logs, explode_values
from feedscope.sources.app_data import AppData
from feedscope.streaming.closing import (
    END_OF_LOGS,
    aggregate_closed_slots,
    get_last_closed_slot,
    send_heartbeat,
    start_closed_slot_query,
)
from feedscope.streaming.live_table import (
    LiveTable,
    open_batch_table,
    batch_partition_columns,
)


def stream_slot_outages(
    data: AppData,
    folder: str,
    dimension: str = "os",
    days: int = 7,
    min_busy_days: int = 5,
    grace_minutes: int = 5,
    every: str | None = None,
    max_files: int | None = None,
) -> LiveTable:
    """Report slots where a slice has no events but was active at that time on most of the previous `days` dates.

    A slot is checked once either log advances `grace_minutes` past its end, so a full outage of one log is detected
    from the other's timestamps. The two logs must therefore be delivered in sync. With `max_files`, one could be read
    ahead of the other, so the job waits for both or for a heartbeat, and sends its own heartbeat for the data present
    at startup. Heartbeats for this job should specify a timestamp, since every slot after the end of the logs would
    otherwise be reported as an outage.
    """
    close_delay = SLOT + timedelta(minutes=grace_minutes)
    log_streams = [data.feed_stream(max_files), data.message_stream(max_files)]
    events_df = union_logs(*log_streams)
    arrivals_df = _with_first_check_slot(events_df, days, close_delay).select(
        "log_name", dimension, "days_late", "ts", "action"
    )
    key_columns_ddl = f"{arrivals_df.select('log_name', dimension, 'ts').schema.toNullable().toDDL()}, "
    table = open_batch_table(
        data.spark,
        f"{folder}/table",
        key_columns_ddl + "busy_days int, usual_rows double, whole_log boolean",
    )
    history_table = open_batch_table(
        data.spark, f"{folder}/history", key_columns_ddl + "days_late int, rows bigint"
    )

    def write_batch(counts_df: DataFrame, batch_id: int) -> None:
        history_table.overwrite(
            counts_df.withColumns(batch_partition_columns("ts", batch_id))
        )
        first_slot = get_last_closed_slot(data.spark, folder, batch_id - 1) + SLOT
        last_slot = get_last_closed_slot(data.spark, folder, batch_id)
        if first_slot <= last_slot:
            lookback_start = str(first_slot.date() - days * DAY)
            recent_df = history_table.read(
                day for day in history_table.parts() if day >= lookback_start
            )
            due_checks_df = _explode_by_check(recent_df, days).filter(
                F.col("ts").between(
                    timestamp_ntz_literal(first_slot), timestamp_ntz_literal(last_slot)
                )
            )
            table.overwrite(
                _detect_outages(
                    due_checks_df, dimension, days, min_busy_days
                ).withColumns(batch_partition_columns("ts", batch_id))
            )

    if max_files is not None and (
        max_loaded_at := union_logs(data.feed, data.messages)
        .agg(F.max("loaded_at"))
        .first()[0]
    ):
        send_heartbeat(data.spark, folder, max_loaded_at)
    closed_slots = aggregate_closed_slots(
        arrivals_df,
        "ts",
        close_delay,
        [events_df] if max_files is None else log_streams,
        folder,
    )
    return LiveTable(
        start_closed_slot_query(closed_slots, write_batch, folder, every, max_files),
        table,
    )


def _with_first_check_slot(
    events_df: DataFrame, days: int, close_delay: timedelta
) -> DataFrame:
    """Add `ts`, the slot of the first check the row is visible to, `days_late` days after its event-time slot.

    Rows visible to no check are assigned to `END_OF_LOGS` rather than dropped, so their arrival can still close slots.
    """
    end_of_logs = timestamp_ntz_literal(END_OF_LOGS)
    event_slot = F.col("own_slot")
    days_late = F.col("days_late")
    lateness = F.col("loaded_at") - event_slot - F.lit(close_delay)
    ceil_days_late = F.extract(
        F.lit("DAY"), lateness + F.lit(DAY - timedelta.resolution)
    )
    first_check = F.when(days_late == 0, event_slot).when(
        days_late <= days, event_slot + days_late * F.lit(DAY)
    )
    return (
        events_df.filter(F.isnotnull("loaded_at"))
        .withColumn("own_slot", slot_start(F.coalesce("time", end_of_logs)))
        .withColumn(
            "days_late", F.least(F.greatest(ceil_days_late, F.lit(0)), F.lit(days + 1))
        )
        .withColumn("ts", first_check.otherwise(end_of_logs))
    )


def _explode_by_check(counts_df: DataFrame, days: int) -> DataFrame:
    """Explode each count into one row per check that uses it, at slot `ts`, `days_ago` days after the event slot."""
    return (
        counts_df.withColumn("days_ago", explode_values(range(days + 1)))
        .filter("days_ago >= days_late")
        .withColumn(
            "ts", F.col("ts") + (F.col("days_ago") - F.col("days_late")) * F.lit(DAY)
        )
    )


def _detect_outages(
    counts_df: DataFrame, dimension: str, days: int, min_busy_days: int
) -> DataFrame:
    slices_df = counts_df.groupBy("log_name", dimension, "ts").agg(
        (F.min("days_ago") > 0).alias("is_silent"),
        # Late rows produce multiple counts per date. A distinct count of dates would need an extra shuffle.
        sum(
            F.bool_or(F.col("days_ago") == day).cast("int") for day in range(days + 1)
        ).alias("busy_days"),
        (F.sum("rows") / days).alias("usual_rows"),
    )
    flagged_df = slices_df.withColumn(
        "whole_log", F.min("is_silent").over(Window.partitionBy("log_name", "ts"))
    )
    return flagged_df.filter(
        F.isnotnull(dimension)
        & F.col("is_silent")
        & (F.col("busy_days") >= min_busy_days)
    )

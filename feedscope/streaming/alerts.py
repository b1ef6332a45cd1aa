"""Streaming anomaly alerts: each 15-minute slot is checked once, using the data available when it closes.

A late row that misses its slot's check only contributes to the history for checks on later days. Each row is
held in state until the first check that can include it, identified by the slot in `checked`. The rows emitted
for a check update two tables in the job directory, which later checks read with a 30-day lookback:

- `visitors`: active users per slot, so that late rows do not double-count a user;
- `history`: the increments to each slot's counts at each check.

Both are partitioned by time of day first, so a check reads one directory per date and prunes other slots. Every table
is also partitioned by micro-batch, so a replayed batch overwrites exactly its own previous output.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedscope.functions.measures import total
from feedscope.functions.times import DAY, SLOT, slot_of_day, slot_start
from feedscope.operators.anomalies.alerts import format_alert_message
from feedscope.operators.anomalies.detector import (
    IQR_FACTOR,
    flag_anomalies,
    with_quartiles,
)
from feedscope.operators.anomalies.history import same_time_of_day_window
from feedscope.operators.anomalies.slots import (
    ALERT_DIMENSIONS,
    HISTORY_DAYS,
    SLICE_COLUMNS,
    explode_slices,
    unpivot_metrics,
)
from feedscope.operators.reshape import union_logs, union_by_name
from feedscope.session import cached
from feedscope.sources.app_data import AppData
from feedscope.sources.tables import PartitionedTable
from feedscope.streaming.closing import aggregate_closed_slots, start_closed_slot_query
from feedscope.streaming.live_table import (
    LiveTable,
    open_batch_table,
    batch_partition_columns,
)

_SLOT_KEYS = ["log_name", *SLICE_COLUMNS, "ts"]
_USER_SLOT_KEYS = ["log_name", "ts", "user_id"]
_COUNTERS = ("users", "rows", "views", "likes")
_ALERTS_SCHEMA = (
    "ts timestamp_ntz, dimension string, slice_value string, metric string, "
    "value double, median double, deviation double, message string"
)


def stream_alerts(
    data: AppData,
    folder: str,
    dimensions: Sequence[str] = ALERT_DIMENSIONS,
    factor: float = IQR_FACTOR,
    grace_minutes: int = 5,
    every: str | None = None,
    max_files: int | None = None,
) -> LiveTable:
    """Check each 15-minute slot of both logs `grace_minutes` after it ends and write anomalies to the alert table."""
    close_delay = SLOT + timedelta(minutes=grace_minutes)
    logs = [data.feed_stream(max_files), data.message_stream(max_files)]
    lateness = (
        F.col("loaded_at") - F.col("ts") - F.lit(close_delay + timedelta.resolution)
    )
    days_late = F.when(
        lateness >= F.lit(timedelta(0)), F.extract(F.lit("DAY"), lateness) + 1
    ).otherwise(0)
    events = (
        union_logs(*logs)
        .withColumn("ts", slot_start())
        .filter(days_late <= HISTORY_DAYS)
        .select(
            *_USER_SLOT_KEYS,
            *dimensions,
            "action",
            (F.col("ts") + days_late * F.lit(DAY)).alias("checked"),
        )
    )
    alerts = open_batch_table(data.spark, f"{folder}/table", _ALERTS_SCHEMA)
    run_checks = partial(
        _run_checks, folder=folder, alerts=alerts, dimensions=dimensions, factor=factor
    )
    released = aggregate_closed_slots(events, "checked", close_delay, logs, folder)
    return LiveTable(
        start_closed_slot_query(released, run_checks, folder, every, max_files), alerts
    )


def _run_checks(
    released: DataFrame,
    batch: int,
    folder: str,
    alerts: PartitionedTable,
    dimensions: Sequence[str],
    factor: float,
) -> None:
    spark = released.sparkSession
    with cached(released):
        check_date = F.col("checked").cast("date")
        is_late = F.col("checked") > F.col("ts")
        min_check_date, max_check_date, slots, late_slots, min_event_date = (
            released.agg(
                F.min(check_date),
                F.max(check_date),
                F.collect_set(slot_of_day("checked")),
                F.collect_set(F.when(is_late, slot_of_day("checked"))),
                F.min("ts").cast("date"),
            ).first()
        )
        if not slots:
            return
        # Partition by the latest check date, so a catch-up batch spanning many dates writes one directory per slot.
        partition_columns = {
            "slot": slot_of_day("checked"),
            "until": F.lit(max_check_date),
            "batch": F.lit(batch).cast("long"),
        }
        batch_df = released.withColumns(partition_columns)
        is_prior_batch = F.col("batch") < batch
        visits = batch_df.select(
            *_USER_SLOT_KEYS, *dimensions, "checked", *partition_columns
        )
        visitors_table = PartitionedTable.like(
            visits, f"{folder}/visitors", *partition_columns
        )
        prior_visits = visitors_table.read_since(late_slots, min_event_date).filter(
            is_prior_batch
        )
        visitors_table.overwrite(visits)
        with cached(
            _compute_count_increments(
                batch_df, prior_visits, batch, dimensions
            ).withColumns(partition_columns)
        ) as increments:
            history_table = PartitionedTable.like(
                increments, f"{folder}/history", *partition_columns, summaries=True
            )
            history = (
                history_table.read_since(slots, min_check_date - HISTORY_DAYS * DAY)
                .filter(is_prior_batch)
                .unionByName(increments)
            )
            history_table.overwrite(increments)
            alerts.overwrite(
                _detect_batch_anomalies(history, batch, factor).withColumns(
                    batch_partition_columns("ts", batch)
                )
            )


def _compute_count_increments(
    released: DataFrame, prior_visits: DataFrame, batch: int, dimensions: Sequence[str]
) -> DataFrame:
    """Compute count increments per slot and check. Users count once per slot, at the first check that includes them."""
    matched_visits = prior_visits.join(
        released.filter("checked > ts"), _USER_SLOT_KEYS, "left_semi"
    )
    first_visits = (
        explode_slices(union_by_name([matched_visits, released]), dimensions)
        .groupBy(*_SLOT_KEYS, "user_id")
        .agg(
            F.min("checked").alias("checked"), (F.min("batch") == batch).alias("is_new")
        )
        .filter("is_new")
        .withColumn("users", F.lit(1))
    )
    increments = union_by_name([explode_slices(released, dimensions), first_visits])
    return increments.groupBy(*_SLOT_KEYS, "checked").agg(*map(total, _COUNTERS))


def _detect_batch_anomalies(history: DataFrame, batch: int, factor: float) -> DataFrame:
    """Detect anomalies in the slots closed by this batch, using each slot's history as of its check time."""
    # Each check that increments a slot creates a version, valid until the next one or until the slot leaves the lookback.
    version_window = Window.partitionBy(*_SLOT_KEYS).orderBy("checked")
    valid_until = F.coalesce(
        F.lead("checked").over(version_window),
        F.col("ts") + F.lit((HISTORY_DAYS + 1) * DAY),
    )
    versions = history.withColumns(
        {
            "outdated": valid_until,
            **{name: F.sum(name).over(version_window) for name in _COUNTERS},
        }
    )
    recent_versions = F.collect_list(F.struct("outdated", "value")).over(
        same_time_of_day_window([*SLICE_COLUMNS, "metric"], "checked")
    )
    batch_metrics = (
        unpivot_metrics(
            versions, [*SLICE_COLUMNS, "ts", "checked", "outdated", "batch"]
        )
        .withColumn("recent", recent_versions)
        .filter((F.col("batch") == batch) & (F.col("checked") == F.col("ts")))
    )
    baseline_values = F.filter(
        "recent", lambda version: version["outdated"] > F.col("checked")
    )["value"]
    return (
        flag_anomalies(with_quartiles(batch_metrics, baseline_values), factor)
        .filter("is_anomaly")
        .withColumn("message", format_alert_message())
    )

"""Jobs that run scheduled anomaly detection and store the history of the monitored metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.functions.times import Period, last_complete_slot, timestamp_ntz_literal
from feedscope.jobs.by_date import overwrite_date_partitions, filter_by_period
from feedscope.operators.anomalies.alerts import (
    CustomMetrics,
    build_alert_records,
    anomaly_sweep,
    build_rule_alert_records,
    rule_sweep,
)
from feedscope.operators.anomalies.detector import IQR_FACTOR
from feedscope.operators.anomalies.slots import ALERT_DIMENSIONS, slot_metrics
from feedscope.sources.app_data import AppData
from feedscope.sources.tables import PartitionedTable


def raise_alerts(
    data: AppData,
    target: str,
    now: datetime,
    dimensions: Sequence[str] = ALERT_DIMENSIONS,
    factor: float = IQR_FACTOR,
    same_weekday: bool = False,
) -> DataFrame:
    """Detect anomalies in the last complete 15-minute slot, write them to the alert table and return them.

    The table has one partition per checked slot, so a retry overwrites only its own alerts.
    """
    sweep_df = anomaly_sweep(
        data.feed, data.messages, now, dimensions, factor, same_weekday
    )
    return (
        _write_alert_run(build_alert_records(sweep_df), target, now)
        .read([_format_run_name(now)])
        .drop("run")
    )


def raise_rule_alerts(
    data: AppData,
    alert_rules: DataFrame,
    target: str,
    now: datetime,
    own_metrics: CustomMetrics | None = None,
) -> DataFrame:
    """Evaluate all rules on the last complete 15-minute slot, write the alerts and return the full alert table.

    `own_metrics` adds custom metrics to the built-in ones. A retry overwrites only its own alerts.
    """
    alerts = build_rule_alert_records(
        rule_sweep(data.feed, data.messages, alert_rules, now, own_metrics)
    )
    run_alerts_df = alerts.select(
        timestamp_ntz_literal(last_complete_slot(now)).alias("run_slot"), "*"
    )
    return _write_alert_run(run_alerts_df, target, now).read().drop("run")


def store_slot_history(
    data: AppData,
    target: str,
    period: Period | None = None,
    by: Sequence[str] = ALERT_DIMENSIONS,
) -> DataFrame:
    """Write 15-minute feed and message metrics, grouped by all the `by` columns, to a date-partitioned table."""
    metrics = slot_metrics(
        filter_by_period(data.feed, period), filter_by_period(data.messages, period), by
    )
    return overwrite_date_partitions(
        metrics.withColumn("dt", F.col("ts").cast("date")),
        target,
        period,
        summaries=True,
    ).drop("dt")


def _write_alert_run(alerts: DataFrame, target: str, now: datetime) -> PartitionedTable:
    table = PartitionedTable.like(
        alerts.withColumn("run", F.lit(_format_run_name(now))), target, "run"
    )
    table.replace_part(alerts, _format_run_name(now))
    return table


def _format_run_name(now: datetime) -> str:
    return f"{last_complete_slot(now):%Y-%m-%d_%H%M}"

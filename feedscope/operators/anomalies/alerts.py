"""Alerts from a single detector run, which compares the last complete slot with the same slot on previous days."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedscope.functions.measures import count_likes, count_views, total
from feedscope.functions.text import format_decimal, signed_percent_text
from feedscope.functions.times import (
    last_complete_slot,
    timestamp_ntz_literal,
    slot_start,
)
from feedscope.operators.anomalies.detector import (
    IQR_FACTOR,
    flag_anomalies,
    get_latest_points,
)
from feedscope.operators.anomalies.slots import (
    ALERT_DIMENSIONS,
    HISTORY_DAYS,
    SLICE_COLUMNS,
    is_in_history_window,
    explode_slices,
    unpivot_metrics,
    aggregate_slot_counts,
)
from feedscope.operators.joins import skew_aware_join
from feedscope.operators.reshape import (
    FEED,
    MESSAGE,
    union_logs,
    unpivot_dimensions,
    by_metric,
    union_by_name,
)

# The log columns that an alert rule may slice by.
RULE_COLUMNS = ("os", "gender", "source", "city")

# Maps a log name to aliased aggregate expressions over its rows.
CustomMetrics = Mapping[str, Sequence[Column]]

# The rule attributes that determine which series of its log a rule monitors.
_RULE_GROUPING_COLUMNS = ["same_weekday", *[f"by_{name}" for name in RULE_COLUMNS]]


def anomaly_sweep(
    feed: DataFrame,
    messages: DataFrame,
    now: datetime,
    dimensions: Sequence[str] = ALERT_DIMENSIONS,
    factor: float = IQR_FACTOR,
    same_weekday: bool = False,
) -> DataFrame:
    """Check every slice and metric of both logs for anomalies, treating each dimension independently.

    `same_weekday` restricts the history to the same weekday. An empty slot produces no data point, so an inactive
    slice is evaluated on an earlier day's point and has `is_current` set to false.
    """
    events = explode_slices(
        union_logs(feed, messages).filter(is_in_history_window(now, same_weekday)),
        dimensions,
    )
    points = unpivot_metrics(
        aggregate_slot_counts(events, SLICE_COLUMNS), [*SLICE_COLUMNS, "ts"]
    )
    flagged_points = flag_anomalies(
        get_latest_points(points, [*SLICE_COLUMNS, "metric"]), factor
    )
    return flagged_points.withColumn(
        "is_current", F.col("ts") == timestamp_ntz_literal(last_complete_slot(now))
    )


def format_alert_message(slice_label: Column | None = None) -> Column:
    """Format the alert message for an evaluated point. The slice label defaults to the `SLICE_COLUMNS` values."""
    slice_label = (
        F.concat_ws(": ", *SLICE_COLUMNS) if slice_label is None else slice_label
    )
    summary = F.format_string(
        "Metric %s in slice %s is %s",
        "metric",
        slice_label,
        format_decimal(F.col("value"), 2),
    )
    deviation = F.concat(
        F.lit("("),
        signed_percent_text(F.col("deviation")),
        F.lit(" against the median)"),
    )
    return F.concat_ws(" ", summary, deviation)


def build_alert_records(sweep_results: DataFrame) -> DataFrame:
    """Return the anomalies from `anomaly_sweep`, each with its alert message and its history for charting."""
    return sweep_results.filter("is_anomaly").select(
        *SLICE_COLUMNS,
        "metric",
        "ts",
        "value",
        "deviation",
        "history",
        format_alert_message().alias("message"),
    )


def rule_sweep(
    feed: DataFrame,
    messages: DataFrame,
    alert_rules: DataFrame,
    now: datetime,
    own_metrics: CustomMetrics | None = None,
) -> DataFrame:
    """Evaluate all alert rules in one pass over the logs, skipping rules that reference an unknown log or column.

    `own_metrics` adds custom metrics to the built-in ones. Rules that differ only in IQR factor share their series.
    There are at most 64 groupings (2 logs, 16 column sets, 2 history modes), so the cost of processing the logs
    does not grow with the number of rules.
    """
    has_valid_columns = (
        F.size(F.array_except("slice_columns", F.lit(list(RULE_COLUMNS)))) == 0
    )
    rules = alert_rules.filter(
        F.col("log_name").isin(FEED, MESSAGE) & has_valid_columns
    )
    rules = rules.withColumns(
        {f"by_{name}": F.array_contains("slice_columns", name) for name in RULE_COLUMNS}
    )
    groupings = F.broadcast(
        rules.select("log_name", *_RULE_GROUPING_COLUMNS).distinct()
    )

    def expand_by_grouping(df: DataFrame) -> DataFrame:
        return (
            df.join(groupings, "log_name")
            .filter(
                ~F.col("same_weekday")
                | (F.weekday("ts") == last_complete_slot(now).weekday())
            )
            .filter(
                ~F.greatest(
                    *[F.col(f"by_{name}") & F.isnull(name) for name in RULE_COLUMNS]
                )
            )
            .withColumns(
                {
                    name: F.when(F.col(f"by_{name}"), F.col(name))
                    for name in RULE_COLUMNS
                }
            )
        )

    series_keys = ["log_name", *_RULE_GROUPING_COLUMNS, *RULE_COLUMNS]
    events = (
        union_logs(feed, messages)
        .filter(is_in_history_window(now))
        .withColumn("ts", slot_start())
    )
    user_slot_counts = events.groupBy("log_name", "ts", "user_id", *RULE_COLUMNS).agg(
        F.count("*").alias("rows"), count_views(), count_likes()
    )
    aggregations = [
        F.count_distinct("user_id").alias("users"),
        total("rows"),
        total("views"),
        total("likes"),
    ]
    point_dfs = [
        unpivot_metrics(
            expand_by_grouping(user_slot_counts)
            .groupBy(*series_keys, "ts")
            .agg(*aggregations),
            [*series_keys, "ts"],
        )
    ]
    for log_name, metrics in (own_metrics or {}).items():
        custom_series = (
            expand_by_grouping(events.filter(F.col("log_name") == log_name))
            .groupBy(*series_keys, "ts")
            .agg(*metrics)
        )
        point_dfs.append(
            by_metric(custom_series, [*series_keys, "ts"]).filter(F.isnotnull("value"))
        )
    latest_points = get_latest_points(
        union_by_name(point_dfs), [*series_keys, "metric"]
    )
    flagged_points = flag_anomalies(
        skew_aware_join(
            latest_points,
            rules.drop("slice_columns"),
            ["log_name", *_RULE_GROUPING_COLUMNS],
        ),
        F.col("iqr_factor"),
    )
    return flagged_points.select(
        "rule_id",
        *RULE_COLUMNS,
        "metric",
        "ts",
        "value",
        "q25",
        "q75",
        "is_anomaly",
        "deviation",
        "history",
    )


def build_rule_alert_records(sweep_results: DataFrame) -> DataFrame:
    """Return the anomalies from `rule_sweep`, each with its history and a message listing all its slice columns."""
    slice_label = F.concat_ws(
        ", ",
        *[
            F.concat(F.lit(f"{name}: "), F.col(name).cast("string"))
            for name in RULE_COLUMNS
        ],
    )
    message = format_alert_message(
        F.when(slice_label != "", slice_label).otherwise("all users")
    )
    return (
        sweep_results.filter("is_anomaly")
        .drop("q25", "q75", "is_anomaly")
        .withColumn("message", message)
    )


def slot_contributors(
    feed: DataFrame,
    messages: DataFrame,
    now: datetime,
    dimensions: Sequence[str] = (*RULE_COLUMNS, "exp_group", "user_id"),
    top: int = 5,
) -> DataFrame:
    """Attribute an alert to the values, per log and dimension, whose row counts changed most in the last complete slot.

    `usual_rows` is the mean for the same slot on previous dates, including empty ones, so a value that
    disappeared has a negative `extra_rows`. Null is treated as a separate value.
    """
    slot_date = last_complete_slot(now).date()
    baseline_days = HISTORY_DAYS - (now.date() - slot_date).days
    events = unpivot_dimensions(
        union_logs(feed, messages).filter(is_in_history_window(now)),
        dimensions,
        ["log_name", "dt"],
    )
    # Scale by the number of baseline days so the deltas stay integers and compare exactly.
    scaled_delta = F.col("slot_rows") * baseline_days - F.col("earlier_rows")
    rank_window = Window.partitionBy("log_name", "dimension").orderBy(
        F.abs(scaled_delta).desc(), "dimension_value"
    )
    return (
        events.groupBy("log_name", "dimension", "dimension_value")
        .agg(
            F.count_if(F.col("dt") == slot_date).alias("slot_rows"),
            F.count_if(F.col("dt") < slot_date).alias("earlier_rows"),
        )
        .withColumns(
            {
                "usual_rows": F.col("earlier_rows") / baseline_days,
                "extra_rows": scaled_delta / baseline_days,
            }
        )
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top)
        .drop("earlier_rows")
    )

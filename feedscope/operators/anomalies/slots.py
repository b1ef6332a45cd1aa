"""Feed and message metrics aggregated into 15-minute slots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.functions.measures import count_likes, count_views, ctr, total
from feedscope.functions.times import (
    DAY,
    SLOT_MINUTES,
    Period,
    last_complete_slot,
    slot_of_day,
    slot_start,
)
from feedscope.operators.reshape import union_logs, unpivot_dimensions, is_feed_row

ALERT_DIMENSIONS = ("os", "gender")

# The columns that identify a slice when each dimension is monitored independently.
SLICE_COLUMNS = ("dimension", "slice_value")

# Lookback period: a slot is compared with the same time of day on this many previous days.
HISTORY_DAYS = 30


def is_in_history_window(now: datetime, same_weekday: bool = False) -> Column:
    """Check whether a log row matches the last complete slot's time of day, within the 31 days ending today."""
    target_slot = last_complete_slot(now)
    date_range = Period(now.date() - HISTORY_DAYS * DAY, target_slot.date())
    slot_number = (target_slot.hour * 60 + target_slot.minute) // SLOT_MINUTES
    # Files written without `slot_no` read it as null and cannot be pruned.
    in_slot = (slot_of_day() == slot_number) & (
        (F.col("slot_no") == slot_number) | F.isnull("slot_no")
    )
    return (
        date_range.holds()
        & in_slot
        & (F.weekday("dt") == target_slot.weekday() if same_weekday else F.lit(True))
    )


def explode_slices(events: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Unpivot `dimensions` into `SLICE_COLUMNS`, producing one row per event and non-null dimension."""
    id_columns = [name for name in events.columns if name not in dimensions]
    return unpivot_dimensions(
        events, dimensions, id_columns, value_name="slice_value", keep_nulls=False
    )


def aggregate_slot_counts(events: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count `users`, `rows`, `views` and `likes` in the output of `union_logs`, per log, `by` columns and slot `ts`."""
    return events.groupBy("log_name", *by, slot_start().alias("ts")).agg(
        F.count_distinct("user_id").alias("users"),
        F.count("*").alias("rows"),
        count_views(),
        count_likes(),
    )


def unpivot_metrics(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot `aggregate_slot_counts` output into `keys`, `metric` and `value`, omitting CTR if there are no views."""

    def build_metric_map(**metrics: Column) -> Column:
        return F.create_map(
            *[
                part
                for name, value in metrics.items()
                for part in (F.lit(name), value.cast("double"))
            ]
        )

    feed_metrics = build_metric_map(
        feed_au=F.col("users"), views=F.col("views"), likes=F.col("likes"), ctr=ctr()
    )
    message_metrics = build_metric_map(
        message_au=F.col("users"), num_messages=F.col("rows")
    )
    metrics = F.explode(
        F.when(is_feed_row(), feed_metrics).otherwise(message_metrics)
    ).alias("metric", "value")
    return counts.select(*keys, metrics).filter(F.isnotnull("value"))


def slot_metrics(
    feed: DataFrame, messages: DataFrame, by: Sequence[str] = ALERT_DIMENSIONS
) -> DataFrame:
    """Return feed and message metrics in wide format, grouped by slot and `by` columns. Nulls form their own group."""
    by = [by] if isinstance(by, str) else list(dict.fromkeys(by))
    return (
        aggregate_slot_counts(union_logs(feed, messages), by)
        .groupBy("ts", *by)
        .agg(
            total("users", where=is_feed_row()).alias("feed_au"),
            total("views"),
            total("likes"),
            total("users", where=~is_feed_row()).alias("message_au"),
            total("rows", where=~is_feed_row()).alias("num_messages"),
        )
        .select(
            "ts", *by, "feed_au", "views", "likes", ctr(), "message_au", "num_messages"
        )
    )

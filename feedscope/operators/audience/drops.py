"""Attribute a drop in daily active users to user segments."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.functions.attendance import (
    activity_bitmap,
    count_active_days,
    union_activity_bitmaps,
    slice_activity_bitmap,
)
from feedscope.functions.measures import total
from feedscope.functions.times import Period
from feedscope.operators.joins import skew_aware_join
from feedscope.operators.ranking import count_distribution
from feedscope.operators.reshape import unpivot_dimensions, create_small_df
from feedscope.session import materialize

BASELINE_DAYS = 7

_STEPS_SCHEMA = "step int, dimension string, dimension_value string, day_users bigint, baseline_mean double, excess_loss double"


def audience_drop(
    feed: DataFrame,
    day: date,
    dimensions: Sequence[str] = ("gender", "age", "os", "source", "city"),
    baseline_days: int = BASELINE_DAYS,
) -> DataFrame:
    """Rank each dimension's segments by users lost on `day` relative to the mean of the preceding `baseline_days`."""
    period = _get_period_with_baseline(day, baseline_days)
    segments = materialize(
        _count_segment_users(
            _build_user_activity(feed, period, dimensions), period, dimensions
        ).withColumn(
            "lost_visits", F.col("baseline_visits") - baseline_days * F.col("day_users")
        )
    )
    ranks = count_distribution(segments, ["dimension"], "lost_visits").select(
        "dimension",
        "lost_visits",
        (F.col("n_total") - F.col("n_so_far") + 1).cast("int").alias("loss_rank"),
    )
    return skew_aware_join(
        segments, ranks, ["dimension", "lost_visits"], table_rows=segments.count()
    ).select(
        "dimension",
        "dimension_value",
        "day_users",
        (F.col("baseline_visits") / baseline_days).alias("baseline_mean"),
        (F.col("lost_visits") / baseline_days).alias("lost_users"),
        "loss_rank",
    )


def drop_drilldown(
    feed: DataFrame,
    day: date,
    dimensions: Sequence[str] = ("city", "gender", "os", "source"),
    baseline_days: int = BASELINE_DAYS,
) -> DataFrame:
    """Drill down into the drop, greedily selecting the segment with the largest excess loss at each step.

    `excess_loss` is a segment's expected user count, had it changed at the same rate as its parent, minus
    its actual count. Each step runs one aggregation, whose top row determines the next filter.
    """
    period = _get_period_with_baseline(day, baseline_days)
    activity_df = materialize(_build_user_activity(feed, period, dimensions))
    parent = _count_users(activity_df, period, []).first()
    remaining_dimensions, steps = list(dimensions), []
    while remaining_dimensions and parent.baseline_visits:
        # Scale excess losses by the parent's baseline so they are integers and compare exactly.
        baseline_visits, day_users = (
            F.col(name).cast("decimal(19, 0)")
            for name in ("baseline_visits", "day_users")
        )
        top_segment = (
            _count_segment_users(activity_df, period, remaining_dimensions)
            .withColumn(
                "excess",
                baseline_visits * parent.day_users - day_users * parent.baseline_visits,
            )
            .filter(F.isnotnull("dimension_value") & (F.col("excess") > 0))
            .orderBy(F.desc("excess"), "dimension", "dimension_value")
            .first()
        )
        if top_segment is None:
            break
        baseline_mean = top_segment.baseline_visits / baseline_days
        excess_loss = int(top_segment.excess) / parent.baseline_visits
        steps.append(
            (
                len(steps) + 1,
                top_segment.dimension,
                top_segment.dimension_value,
                top_segment.day_users,
                baseline_mean,
                excess_loss,
            )
        )
        activity_df = activity_df.filter(
            F.col(top_segment.dimension).cast("string") == top_segment.dimension_value
        )
        remaining_dimensions.remove(top_segment.dimension)
        parent = top_segment
    return create_small_df(feed.sparkSession, steps, _STEPS_SCHEMA)


def _get_period_with_baseline(day: date, baseline_days: int) -> Period:
    return Period(Period.before(day, baseline_days).first, day)


def _build_user_activity(
    feed: DataFrame, period: Period, dimensions: Sequence[str]
) -> DataFrame:
    """Build the `days` activity bitmap for each user and combination of dimension values."""
    return (
        feed.filter(period.holds())
        .groupBy("user_id", *dimensions)
        .agg(activity_bitmap(period).alias("days"))
    )


def _count_segment_users(
    activity_df: DataFrame, period: Period, dimensions: Sequence[str]
) -> DataFrame:
    unpivoted_df = unpivot_dimensions(activity_df, dimensions, ["user_id", "days"])
    return _count_users(unpivoted_df, period, ["dimension", "dimension_value"])


def _count_users(
    activity_df: DataFrame, period: Period, group_cols: Sequence[str]
) -> DataFrame:
    """Count distinct users on the period's last day, and sum the earlier daily counts as `baseline_visits`."""
    bitmap = union_activity_bitmaps(F.col("days"), period)
    active_on_last_day = slice_activity_bitmap(bitmap, 1)
    return (
        activity_df.groupBy(*group_cols, "user_id")
        .agg(
            active_on_last_day.alias("day_users"),
            (count_active_days(bitmap, period) - active_on_last_day).alias(
                "baseline_visits"
            ),
        )
        .groupBy(*group_cols)
        .agg(total("day_users"), total("baseline_visits"))
    )

"""User acquisition, cohort retention, and the effect of advertising campaigns on both.

A user's earliest feed event determines their acquisition time and channel. Users who predate the log
count as new at their first logged event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedscope.functions.measures import CHANNELS, channel, relative_change, total
from feedscope.operators.reshape import explode_values
from feedscope.session import materialize

RETENTION_DAYS = (1, 3, 7, 14, 28)


def _first_visit_time_aggregates() -> list[Column]:
    """Return one min(time) aggregate per channel. Unlike a min over structs, this avoids sorting the log."""
    return [
        F.min(F.when(channel() == name, F.col("time"))).alias(name) for name in CHANNELS
    ]


def _earliest_visit() -> Column:
    """Return the earliest (time, channel) struct from the `_first_visit_time_aggregates` columns."""
    visits = [
        F.when(
            F.isnotnull(c), F.struct(F.col(c).alias("time"), F.lit(c).alias("channel"))
        )
        for c in CHANNELS
    ]
    return F.least(*visits)


def first_visits(feed: DataFrame) -> DataFrame:
    """Return the `time` and `channel` of each user's first visit."""
    return (
        feed.groupBy("user_id")
        .agg(*_first_visit_time_aggregates())
        .withColumn("visit", _earliest_visit())
        .select("user_id", "visit.*")
    )


def retention_by_source(feed: DataFrame) -> DataFrame:
    """Compute day-N retention by acquisition channel and cohort date, omitting days with no active users."""
    cohort_window = Window.partitionBy("channel", "cohort_date")
    return (
        feed.groupBy("user_id", "dt")
        .agg(*_first_visit_time_aggregates())
        .withColumn(
            "visit", F.min(_earliest_visit()).over(Window.partitionBy("user_id"))
        )
        .select(
            "dt", "visit.channel", F.col("visit.time").cast("date").alias("cohort_date")
        )
        .groupBy(
            "channel", "cohort_date", F.datediff("dt", "cohort_date").alias("day_n")
        )
        .agg(F.count("*").alias("active_users"))
        .withColumn("cohort_users", F.max("active_users").over(cohort_window))
        .select("channel", "cohort_date", "day_n", "cohort_users", "active_users")
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def campaign_effect(feed: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compare launch-day new users with the baseline daily mean, per campaign and channel."""
    daily_new_users = (
        first_visits(feed)
        .groupBy("channel", F.col("time").cast("date").alias("cohort_date"))
        .agg(F.count("*").alias("users"))
    )
    baseline_users = total("users", where=_is_baseline_cohort())
    return (
        campaigns.withColumn("channel", explode_values(CHANNELS))
        .join(daily_new_users, "channel", "left")
        .groupBy("campaign_id", "channel", "baseline_days")
        .agg(
            total("users", where=_is_launch_cohort()).alias("new_users"),
            F.when(
                F.col("baseline_days") >= 1,
                F.try_divide(baseline_users, "baseline_days"),
            ).alias("baseline_mean"),
        )
        .drop("baseline_days")
        .withColumn("extra_users", F.col("new_users") - F.col("baseline_mean"))
        .withColumn("lift", relative_change("new_users", "baseline_mean"))
    )


def campaign_retention(
    feed: DataFrame, campaigns: DataFrame, days: Sequence[int] = RETENTION_DAYS
) -> DataFrame:
    """Compute retention of ad-acquired users for each campaign's launch and baseline cohorts.

    A user is eligible for `day_n` once the log covers that day.
    """
    days = sorted(set(days))
    cohorts = materialize(retention_by_source(feed))
    visit_date = F.date_add("cohort_date", "day_n")
    eligible_cohorts = (
        cohorts.filter(F.col("channel") == "ads")
        .withColumnRenamed("day_n", "active_day")
        .withColumn("day_n", explode_values(days))
        .filter(visit_date <= cohorts.agg(F.max(visit_date)).scalar())
        .groupBy("cohort_date", "day_n")
        .agg(
            F.max("cohort_users").alias("eligible_users"),
            total("active_users", where=F.col("active_day") == F.col("day_n")).alias(
                "retained_users"
            ),
        )
    )
    in_cohort = F.when(F.col("cohort") == "launch", _is_launch_cohort()).otherwise(
        _is_baseline_cohort()
    )
    return (
        campaigns.withColumn("cohort", explode_values(["launch", "baseline"]))
        .withColumn("day_n", explode_values(days))
        .join(eligible_cohorts, "day_n", "left")
        .groupBy("campaign_id", "cohort", "day_n")
        .agg(
            total("eligible_users", where=in_cohort),
            total("retained_users", where=in_cohort),
        )
        .withColumn("retention", F.try_divide("retained_users", "eligible_users"))
    )


def _is_launch_cohort() -> Column:
    return F.col("cohort_date") == F.col("launch_date")


def _is_baseline_cohort() -> Column:
    return F.datediff("launch_date", "cohort_date").between(1, F.col("baseline_days"))

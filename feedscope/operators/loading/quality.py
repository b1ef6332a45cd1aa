"""Control totals and data quality checks for the logs."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.functions.measures import (
    count_likes,
    count_views,
    is_like,
    is_view,
    total,
)
from feedscope.functions.times import DAY
from feedscope.operators.loading.slices import DIMENSIONS
from feedscope.operators.reshape import union_logs, is_feed_row, union_by_name
from feedscope.session import get_shuffle_partitions

NIGHTLY_LOAD_HOUR = 3

# Duplicate detection keeps all of a task's distinct rows in memory, at roughly 250 bytes per row.
_ROWS_PER_TASK = 200_000


def compute_feed_control_totals(feed: DataFrame) -> DataFrame:
    """Compute daily control totals for reconciling a copy of the feed log with its source."""
    return feed.groupBy("dt").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("post_id").alias("posts"),
        count_views(),
        count_likes(),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def audit_logs(
    feed: DataFrame, messages: DataFrame, load_hour: int = NIGHTLY_LOAD_HOUR
) -> DataFrame:
    """Count duplicate, late, early and incomplete rows per log and date.

    Late rows missed the next nightly load; early rows were loaded before their event time.
    `split_users` counts users with more than one combination of gender, age and os on that date.
    """
    events = union_logs(feed, messages)
    deadline = F.col("dt").cast("timestamp_ntz") + F.lit(
        DAY + timedelta(hours=load_hour)
    )
    content_columns = events.drop("loaded_at", "loaded_on").columns
    flagged = events.select(
        *content_columns,
        (F.col("loaded_at") > deadline).alias("is_late"),
        (F.col("loaded_at") < F.col("time")).alias("is_early"),
    )
    distinct_rows = _group_duplicates(
        flagged,
        content_columns,
        F.count("*").alias("n_rows"),
        F.count_if("is_late").alias("late_rows"),
        F.count_if("is_early").alias("early_rows"),
    )
    defect_conditions = {
        "null_attribute_rows": F.greatest(*map(F.isnull, [*DIMENSIONS, "exp_group"])),
        "null_target_rows": F.coalesce("post_id", "receiver_id").isNull(),
        "unknown_action_rows": is_feed_row()
        & ~(is_view() | is_like()).eqNullSafe(True),
    }
    profile_counts = distinct_rows.groupBy(
        "log_name", "dt", "user_id", *DIMENSIONS
    ).agg(
        total("n_rows"),
        F.sum(F.col("n_rows") - 1).alias("repeated_rows"),
        total("late_rows"),
        total("early_rows"),
        *[
            total("n_rows", where=condition).alias(name)
            for name, condition in defect_conditions.items()
        ],
    )
    aggregations = [
        total(name)
        for name in (
            "n_rows",
            "repeated_rows",
            "late_rows",
            "early_rows",
            *defect_conditions,
        )
    ]
    return (
        profile_counts.groupBy("log_name", "dt", "user_id")
        .agg(*aggregations, F.count("*").alias("profiles"))
        .groupBy("log_name", "dt")
        .agg(*aggregations, F.count_if(F.col("profiles") > 1).alias("split_users"))
    )


def _group_duplicates(
    rows: DataFrame, content: Sequence[str], *aggregations: Column
) -> DataFrame:
    """Aggregate log rows by all `content` columns, scaling the number of partitions with the row count.

    Most rows are distinct, so map-side aggregation would hold a task's entire input in memory for little benefit.
    Rows are instead repartitioned first, by user and 15-minute slot, which also allows partial aggregation per user
    before the next shuffle. Only hot keys that would overload a task, such as a burst of duplicates, are aggregated
    map-side and then shuffled by `content`.
    """
    partition_keys = ("user_id", "dt", "slot_no")
    key_hash = F.hash(*partition_keys)
    hash_counts = rows.groupBy(key_hash.alias("route")).count()
    hash_if_hot = F.when(F.col("count") > _ROWS_PER_TASK, F.col("route"))
    num_rows, hot_hashes = hash_counts.agg(
        total("count"), F.collect_list(hash_if_hot)
    ).first()
    num_partitions = max(
        get_shuffle_partitions(rows.sparkSession), math.ceil(num_rows / _ROWS_PER_TASK)
    )
    subsets = [
        rows.filter(~key_hash.isin(hot_hashes)).repartition(
            num_partitions, *partition_keys
        ),
        rows.filter(key_hash.isin(hot_hashes)),
    ]
    return union_by_name(
        subset.groupBy(*content).agg(*aggregations) for subset in subsets
    )

"""Daily activity per user, and its aggregates by gender, age and os.

Messages without a receiver were never delivered and are excluded from all counts. A message row has only the
sender's attributes, so received messages are also grouped by those. Use `received_by_receiver` to group them by
the receiver's attributes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedscope.functions.measures import count_likes, count_views, total
from feedscope.operators.reshape import (
    union_logs,
    unpivot_dimensions,
    explode_values,
    explode_rows,
    is_feed_row,
    union_by_name,
)
from feedscope.sources.schemas import SLICE_COUNTERS

DIMENSIONS = ("gender", "age", "os")

# The stored table has no nulls: unknown attributes get this placeholder and are aggregated with real zeros.
UNKNOWN_VALUE = "0"


def delivered(messages: DataFrame) -> DataFrame:
    """Return the messages that have a receiver."""
    return messages.filter(F.isnotnull("receiver_id"))


def _count_messages_by_pair(
    messages: DataFrame, attributes: Sequence[str] = ()
) -> DataFrame:
    return (
        delivered(messages)
        .groupBy("dt", "user_id", "receiver_id", *attributes)
        .agg(F.count("*").alias("messages"))
    )


def user_daily_activity(
    feed: DataFrame, messages: DataFrame, attributes: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Compute feed and messenger counters per date, user and combination of attributes."""
    keys = ["dt", "user_id", *attributes]
    counters = ["messages_sent", "users_sent", "messages_received", "users_received"]
    sender_row = (F.col("user_id"), F.col("messages"), 1, 0, 0)
    receiver_row = (F.col("receiver_id"), 0, 0, F.col("messages"), 1)
    message_activity = _count_messages_by_pair(messages, attributes).select(
        "dt",
        *attributes,
        explode_rows(["user_id", *counters], [sender_row, receiver_row]),
    )
    events = union_by_name([feed.select(*keys, "action"), message_activity])
    return events.groupBy(*keys).agg(
        count_views(), count_likes(), *map(total, counters)
    )


def sum_by_dimension(
    activity: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    counters: Sequence[str] = SLICE_COUNTERS,
) -> DataFrame:
    """Sum counters per date for each dimension separately, using the schema of the stored slice table."""
    return (
        unpivot_dimensions(activity, dimensions, ["dt", *counters])
        .fillna(UNKNOWN_VALUE, subset=["dimension_value"])
        .groupBy(F.col("dt").alias("event_date"), "dimension", "dimension_value")
        .agg(*map(total, counters))
    )


def compute_daily_slices(
    feed: DataFrame, messages: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Build the slice table for all dates in the logs. `users_sent` and `users_received` count sender-receiver pairs.

    Equivalent to applying `sum_by_dimension` to `user_daily_activity`, but avoids shuffling the feed by user.
    """
    keys = ["dt", *dimensions]
    events = union_by_name(
        [feed.select(*keys, "action"), _count_messages_by_pair(messages, dimensions)]
    )
    pair_count = F.count("messages").alias("pairs")
    totals = events.groupBy(*keys).agg(
        count_views(), count_likes(), total("messages"), pair_count
    )
    return sum_by_dimension(with_message_counters(totals), dimensions)


def with_message_counters(totals: DataFrame) -> DataFrame:
    """Derive the four messenger counters from `messages` and `pairs`. Sent and received counts are equal per slice."""
    message_count = F.col("messages")
    pair_count = F.col("pairs")
    return totals.withColumns(
        {
            "messages_sent": message_count,
            "messages_received": message_count,
            "users_sent": pair_count,
            "users_received": pair_count,
        }
    )


def received_by_receiver(
    feed: DataFrame, messages: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Count received messages per date by the receiver's latest known attributes as of that date.

    Attribute history and received messages are pre-aggregated by user and date, so each user's window partition
    has at most one row per date, regardless of event volume.
    """
    attribute_history = (
        union_logs(feed, messages)
        .groupBy("user_id", "dt", *dimensions)
        .agg(F.max("time").alias("time"))
        .select("user_id", "dt", F.struct("time", *dimensions).alias("seen"))
    )
    received_counts = _count_messages_by_pair(messages).select(
        F.col("receiver_id").alias("user_id"), "dt", "messages"
    )
    user_days = (
        union_by_name([attribute_history, received_counts])
        .groupBy("user_id", "dt")
        .agg(
            F.max("seen").alias("seen"),
            total("messages"),
            F.count("messages").alias("senders"),
        )
    )
    receivers = (
        user_days.withColumn(
            "seen", F.max("seen").over(Window.partitionBy("user_id").orderBy("dt"))
        )
        .filter("senders > 0")
        .select("dt", "messages", "senders", "seen.*")
    )
    return (
        unpivot_dimensions(receivers, dimensions, ["dt", "messages", "senders"])
        .groupBy("dt", "dimension", "dimension_value")
        .agg(
            F.sum("messages").alias("messages_received"),
            F.sum("senders").alias("users_received"),
            F.count("*").alias("receivers"),
        )
    )


def reconcile_slices(
    stored_slices: DataFrame,
    feed: DataFrame,
    messages: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Reconcile the stored slice table against the log totals for each date and dimension.

    `status` is the first match among 'missing', 'repeated', 'no_log', 'differs' and 'equal'.
    """
    stored_totals = (
        stored_slices.filter(F.col("dimension").isin(list(dimensions)))
        .groupBy("event_date", "dimension")
        .agg(
            F.count("*").alias("stored_rows"),
            F.count_distinct("dimension_value").alias("stored_values"),
            F.sum("views").alias("stored_views"),
            F.sum("likes").alias("stored_likes"),
            F.sum("messages_sent").alias("stored_messages"),
        )
    )
    log_totals = (
        union_logs(feed, delivered(messages))
        .groupBy(F.col("dt").alias("event_date"))
        .agg(
            F.count("*").alias("log_rows"),
            count_views().alias("log_views"),
            count_likes().alias("log_likes"),
            F.count_if(~is_feed_row()).alias("log_messages"),
        )
    )
    expected = union_by_name(
        [log_totals, stored_slices.select("event_date")]
    ).withColumn("dimension", explode_values(dimensions))
    metric_columns = [
        f"{source}_{name}"
        for source in ("stored", "log")
        for name in ("views", "likes", "messages")
    ]
    status = (
        F.when(F.col("stored_rows") == 0, "missing")
        .when(F.col("stored_rows") > F.col("stored_values"), "repeated")
        .when(F.col("log_rows") == 0, "no_log")
        .when(F.array(*metric_columns[:3]) != F.array(*metric_columns[3:]), "differs")
        .otherwise("equal")
    )
    return (
        union_by_name([stored_totals, expected])
        .groupBy("event_date", "dimension")
        .agg(*map(total, ["stored_rows", "stored_values", "log_rows", *metric_columns]))
        .select(
            "event_date",
            "dimension",
            "stored_rows",
            *metric_columns,
            status.alias("status"),
        )
    )

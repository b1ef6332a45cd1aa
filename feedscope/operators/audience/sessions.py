"""Sessionize user activity across the feed and messenger by inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedscope.functions.measures import count_likes, count_views, total
from feedscope.operators.reshape import union_logs, is_feed_row


def user_sessions(
    feed: DataFrame, messages: DataFrame, gap_minutes: int = 30
) -> DataFrame:
    """Return one row per session, numbered from 1 per user. Only a gap longer than `gap_minutes` ends a session.

    Events are pre-aggregated into tumbling windows of that length, which cannot contain a session break. This limits
    skew: the per-user window function sees at most one row per interval, however many events a bot sends.
    """
    time_buckets = (
        union_logs(feed, messages)
        .groupBy("user_id", F.window("time", f"{gap_minutes} minutes"))
        .agg(
            F.min("time").alias("start_time"),
            F.max("time").alias("end_time"),
            F.count_if(is_feed_row()).alias("feed_rows"),
            F.count_if(~is_feed_row()).alias("message_rows"),
            count_views(),
            count_likes(),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("start_time")
    inactivity_gap = F.col("start_time") - F.lag("end_time").over(user_window)
    return (
        time_buckets.withColumn(
            "follows_pause", inactivity_gap > F.lit(timedelta(minutes=gap_minutes))
        )
        .withColumn(
            "session_no",
            (F.count_if("follows_pause").over(user_window) + 1).cast("int"),
        )
        .groupBy("user_id", "session_no")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            *map(total, ("feed_rows", "message_rows", "views", "likes")),
        )
    )

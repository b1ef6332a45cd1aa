"""User dimension table, derived from event attributes because the app has no user table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.functions.measures import total
from feedscope.operators.reshape import union_logs, is_feed_row

ATTRIBUTES = ("gender", "age", "os", "exp_group")


def get_latest_user_attributes(
    feed: DataFrame, messages: DataFrame, existing_users: DataFrame | None = None
) -> DataFrame:
    """Return one row per user with their latest attributes, merged into `existing_users` if provided.

    Ties are broken by the greatest attribute values. Every column is merged with min, max or sum, so the result
    does not depend on how the logs are batched, and late-arriving rows never overwrite newer attributes.
    """
    attribute_history = (
        union_logs(feed, messages)
        .groupBy("user_id", *ATTRIBUTES)
        .agg(
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.count_if(is_feed_row()).alias("feed_rows"),
            F.count_if(~is_feed_row()).alias("message_rows"),
        )
    )
    return (
        (
            attribute_history
            if existing_users is None
            else attribute_history.unionByName(existing_users)
        )
        .groupBy("user_id")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max(F.struct("last_time", *ATTRIBUTES)).alias("latest"),
            total("feed_rows"),
            total("message_rows"),
        )
        .select("user_id", "first_time", "latest.*", "feed_rows", "message_rows")
    )

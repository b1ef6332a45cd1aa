"""Metrics on the sender-receiver graph built from the message log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.functions.measures import total
from feedscope.operators.components import label_connected_components
from feedscope.operators.joins import skew_aware_join
from feedscope.operators.loading.slices import delivered
from feedscope.operators.reshape import explode_rows
from feedscope.session import materialize


def _aggregate_user_pairs(messages: DataFrame, *group_cols: str) -> DataFrame:
    """Count messages `from_a` and `from_b` per user pair a <= b. Self-messages and null receivers have a = b."""
    sender = F.col("user_id")
    receiver = F.col("receiver_id")
    return messages.groupBy(
        *group_cols,
        F.least(sender, receiver).alias("a"),
        F.greatest(sender, receiver).alias("b"),
    ).agg(
        F.count_if(sender <= receiver).alias("from_a"),
        F.count_if(sender >= receiver).alias("from_b"),
    )


def _is_mutual() -> Column:
    return (F.col("a") != F.col("b")) & (F.col("from_a") > 0) & (F.col("from_b") > 0)


def daily_conversations(messages: DataFrame) -> DataFrame:
    """Return the daily count, two-way share and mean message count of conversations between distinct users."""
    return (
        _aggregate_user_pairs(messages.filter("receiver_id != user_id"), "dt")
        .groupBy("dt")
        .agg(
            F.count("*").alias("conversations"),
            (F.count_if(_is_mutual()) / F.count("*")).alias("answered_share"),
            (F.sum(F.col("from_a") + F.col("from_b")) / F.count("*")).alias(
                "messages_per_conversation"
            ),
        )
    )


def message_degrees(messages: DataFrame) -> DataFrame:
    """Count each user's sent and received messages, distinct receivers and senders, and mutual contacts."""
    a, b, from_a, from_b = map(F.col, ("a", "b", "from_a", "from_b"))
    user_a_row = (a, from_a, from_b)
    user_b_row = (F.nullif(b, a), from_b, from_a)
    endpoints = explode_rows(
        ["user_id", "messages_sent", "messages_received"], [user_a_row, user_b_row]
    )
    return (
        _aggregate_user_pairs(delivered(messages))
        .select(_is_mutual().alias("is_mutual"), endpoints)
        .filter(F.isnotnull("user_id"))
        .groupBy("user_id")
        .agg(
            total("messages_sent"),
            total("messages_received"),
            F.count_if(F.col("messages_sent") > 0).alias("users_sent"),
            F.count_if(F.col("messages_received") > 0).alias("users_received"),
            F.count_if("is_mutual").alias("mutual_contacts"),
        )
    )


def contact_components(messages: DataFrame) -> DataFrame:
    """Assign users to connected components of the mutual contact graph, each identified by its minimum user ID."""
    pairs = materialize(
        _aggregate_user_pairs(messages).select(
            "a", "b", _is_mutual().alias("is_mutual")
        )
    )
    users = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    user_labels = materialize(
        users.join(
            label_connected_components(pairs.filter("is_mutual").select("a", "b")),
            "node",
            "left",
        ).select(
            F.col("node").alias("user_id"), F.coalesce("label", "node").alias("label")
        )
    )
    components = user_labels.groupBy("label").agg(
        F.min("user_id").alias("component_id"), F.count("*").alias("component_size")
    )
    return skew_aware_join(user_labels, components, ["label"]).drop("label")

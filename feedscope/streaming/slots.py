"""Streaming metrics per 15-minute slot."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.functions.measures import ctr, total
from feedscope.functions.times import SLOT, slot_start
from feedscope.operators.anomalies.slots import (
    ALERT_DIMENSIONS,
    SLICE_COLUMNS,
    explode_slices,
)
from feedscope.operators.reporting.stickiness import user_sketch
from feedscope.operators.reshape import union_logs, explode_rows, union_by_name
from feedscope.sources.app_data import AppData
from feedscope.streaming.closing import aggregate_closed_slots, start_closed_slot_query
from feedscope.streaming.distinct import pre_aggregate_in_partitions
from feedscope.streaming.live_table import (
    LiveTable,
    open_batch_table,
    batch_partition_columns,
    start_upsert_sink,
)

_FEED_SLOTS_SCHEMA = "ts timestamp_ntz, dimension string, slice_value string, feed_au bigint, views bigint, likes bigint, ctr double"


def stream_feed_slots(
    data: AppData,
    folder: str,
    dimensions: Sequence[str] = ALERT_DIMENSIONS,
    grace_minutes: int = 60,
    every: str | None = None,
    max_files: int | None = None,
) -> LiveTable:
    """Write feed metrics once per 15-minute slot, `grace_minutes` after it ends. Rows loaded later are dropped."""
    close_delay = SLOT + timedelta(minutes=grace_minutes)
    feed_df = data.feed_stream(max_files)
    on_time_df = (
        feed_df.withColumn("ts", slot_start())
        .filter(F.col("loaded_at") <= F.col("ts") + F.lit(close_delay))
        .select("ts", *dimensions, "user_id", "action")
    )
    table = open_batch_table(data.spark, f"{folder}/table", _FEED_SLOTS_SCHEMA)

    def write_batch(visits_df: DataFrame, batch_id: int) -> None:
        table.overwrite(
            explode_slices(visits_df, dimensions)
            .groupBy("ts", *SLICE_COLUMNS)
            .agg(
                F.count_distinct("user_id").alias("feed_au"),
                total("views"),
                total("likes"),
            )
            .withColumns({"ctr": ctr(), **batch_partition_columns("ts", batch_id)})
        )

    closed_slots = aggregate_closed_slots(
        on_time_df, "ts", close_delay, [feed_df], folder
    )
    return LiveTable(
        start_closed_slot_query(closed_slots, write_batch, folder, every, max_files),
        table,
    )


def stream_message_slots(
    data: AppData,
    folder: str,
    dimensions: Sequence[str] = ALERT_DIMENSIONS,
    every: str | None = None,
    max_files: int | None = None,
) -> LiveTable:
    """Upsert sender and message counts per 15-minute slot, updating past slots when late rows arrive."""
    messages_df = data.message_stream(max_files).select(
        "dt", slot_start().alias("ts"), "user_id", *dimensions
    )
    senders_df = explode_slices(
        pre_aggregate_in_partitions(messages_df), dimensions
    ).dropDuplicates()
    message_counts_df = explode_slices(messages_df, dimensions).withColumn(
        "num_messages", F.lit(1)
    )
    slots_df = (
        union_by_name(
            [message_counts_df, senders_df.withColumn("message_au", F.lit(1))]
        )
        .groupBy("dt", "ts", *SLICE_COLUMNS)
        .agg(total("message_au"), total("num_messages"))
    )
    return start_upsert_sink(slots_df, folder, ["dt", "ts", *SLICE_COLUMNS], every)


def stream_approx_users(
    data: AppData, folder: str, every: str | None = None, max_files: int | None = None
) -> LiveTable:
    """Estimate active users across both logs per 15-minute slot and per day, with one bounded HLL sketch for each."""
    periods = explode_rows(
        ["grain", "ts"],
        [("slot", F.col("slot")), ("day", F.col("dt").cast("timestamp_ntz"))],
    )
    estimates_df = (
        union_logs(data.feed_stream(max_files), data.message_stream(max_files))
        .withColumn("slot", slot_start())
        .select("dt", "user_id", periods)
        .groupBy("dt", "grain", "ts")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_estimate(user_sketch()).alias("active_users"),
        )
    )
    return start_upsert_sink(estimates_df, folder, ["dt", "grain", "ts"], every)

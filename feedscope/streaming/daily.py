"""Streaming daily metrics. Late rows are never dropped, so the state retains the distinct keys for every date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.functions.measures import count_likes, count_views, total
from feedscope.operators.loading.slices import (
    DIMENSIONS,
    delivered,
    sum_by_dimension,
    with_message_counters,
)
from feedscope.operators.reporting.kpis import FEED_MESSAGE, ONLY_FEED, ONLY_MESSAGE
from feedscope.operators.reshape import FEED, MESSAGE, union_logs, union_by_name
from feedscope.sources.app_data import AppData
from feedscope.streaming.distinct import pre_aggregate_in_partitions
from feedscope.streaming.live_table import LiveTable, start_upsert_sink


def stream_daily_slices(
    data: AppData,
    folder: str,
    dimensions: Sequence[str] = DIMENSIONS,
    every: str | None = None,
    max_files: int | None = None,
) -> LiveTable:
    """Upsert daily activity by gender, age and OS, as a streaming alternative to the nightly load."""
    feed = data.feed_stream(max_files)
    messages = data.message_stream(max_files)
    sent = delivered(messages).select("dt", *dimensions, "user_id", "receiver_id")
    distinct_pairs = pre_aggregate_in_partitions(sent).dropDuplicates()
    totals = (
        union_by_name(
            [
                feed,
                sent.withColumn("messages", F.lit(1)),
                distinct_pairs.withColumn("pairs", F.lit(1)),
            ]
        )
        .groupBy("dt", *dimensions)
        .agg(count_views(), count_likes(), total("messages"), total("pairs"))
    )

    def aggregate_slices(df: DataFrame) -> DataFrame:
        return sum_by_dimension(with_message_counters(df), dimensions)

    return start_upsert_sink(
        totals, folder, ["dt", *dimensions], every, aggregate_slices
    )


def stream_dau_by_product(
    data: AppData, folder: str, every: str | None = None, max_files: int | None = None
) -> LiveTable:
    """Stream daily active user counts for three segments: feed only, messenger only and both.

    Distinct user counts for each log and for their union only increase. The segments are derived from them
    by inclusion-exclusion, so no retractions are needed when a user changes segment.
    """
    union_scope = "either"
    streams = data.feed_stream(max_files), data.message_stream(max_files)
    logs = [pre_aggregate_in_partitions(log.select("dt", "user_id")) for log in streams]
    visits = union_logs(*logs).select(
        "dt",
        "user_id",
        F.explode(F.array("log_name", F.lit(union_scope))).alias("scope"),
    )
    feed_dau, message_dau, total_dau = (
        F.count_if(F.col("scope") == scope) for scope in (FEED, MESSAGE, union_scope)
    )
    dau_by_product = (
        visits.dropDuplicates()
        .groupBy("dt")
        .agg(
            (total_dau - message_dau).alias(ONLY_FEED),
            (total_dau - feed_dau).alias(ONLY_MESSAGE),
            (feed_dau + message_dau - total_dau).alias(FEED_MESSAGE),
        )
    )
    return start_upsert_sink(dau_by_product, folder, ["dt"], every)

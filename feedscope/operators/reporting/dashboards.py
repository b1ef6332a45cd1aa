"""Aggregate tables for the feed dashboards."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedscope.functions.measures import count_likes, count_views, ctr, total
from feedscope.functions.times import DAY, SLOT_MINUTES, slot_at, slot_of_day
from feedscope.operators.joins import fill_missing_keys, skew_aware_join
from feedscope.operators.reshape import explode_values, explode_rows, union_by_name
from feedscope.session import materialize

FILTERS = ("gender", "os", "source")

_WORD_BITS = 64


def feed_dashboard(feed: DataFrame, filters: Sequence[str] = FILTERS) -> DataFrame:
    """Compute a cube of daily metrics over the filter columns. `grouped_by` names the grouping set ('all' if empty).

    Each cube cell (an output row for a date) is assigned one bit in a bitmap of as many 64-bit words as that date
    needs. The bitmasks are ORed per user and per post, which gives exact distinct counts without replicating rows
    for every grouping set.
    """
    keys = ["dt", *filters]
    counters = ["dau", "posts", "views", "likes"]
    cells = materialize(_build_indexed_cells(feed, filters))
    word_index = F.expr(f"_number div {_WORD_BITS}")
    cell_bit = F.expr(f"shiftleft(1L, _number % {_WORD_BITS})")
    masks = cells.groupBy(*keys, word_index.alias("_word")).agg(
        F.bit_or(cell_bit).alias("_mask")
    )
    events_with_masks = skew_aware_join(
        feed.select(*keys, "user_id", "post_id"),
        masks,
        keys,
        match_nulls=True,
        table_rows=cells.count(),
    )
    return (
        union_by_name(
            [cells.drop(*filters), _count_distinct_per_cell(events_with_masks)]
        )
        .groupBy("dt", "_number")
        .agg(F.first("_cell", ignorenulls=True).alias("_cell"), *map(total, counters))
        .select("dt", "_cell.*", *counters, ctr())
    )


def feed_today(
    feed: DataFrame, now: datetime, days_back: Sequence[int] = (0, 1, 7)
) -> DataFrame:
    """Compute metrics and cumulative users for today's completed 15-minute slots and the same slots on earlier days."""
    dates = sorted({now.date() - lag_days * DAY for lag_days in days_back})
    num_complete_slots = (now.hour * 60 + now.minute) // SLOT_MINUTES
    slot_metrics = (
        feed.withColumn("slot", slot_of_day())
        .filter(
            F.col("dt").isin(dates)
            & F.col("dt").between(dates[0], dates[-1])
            & (F.col("slot") < num_complete_slots)
        )
        .groupBy("dt", "user_id", "slot")
        .agg(count_views(), count_likes())
        .withColumn(
            "arrives",
            F.col("slot") == F.min("slot").over(Window.partitionBy("dt", "user_id")),
        )
        .groupBy("dt", "slot")
        .agg(
            F.count("*").alias("feed_au"),
            total("views"),
            total("likes"),
            F.count_if("arrives").alias("arrivals"),
        )
    )
    time_spine = feed.sparkSession.range(num_complete_slots).select(
        explode_values(dates).alias("dt"), F.col("id").alias("slot")
    )
    return fill_missing_keys(
        slot_metrics, time_spine, zeros=["feed_au", "views", "likes", "arrivals"]
    ).select(
        F.datediff(F.lit(now.date()), "dt").alias("days_back"),
        slot_at(F.col("dt"), F.col("slot")).alias("ts"),
        "feed_au",
        "views",
        "likes",
        ctr(),
        F.sum("arrivals")
        .over(Window.partitionBy("dt").orderBy("slot"))
        .alias("users_so_far"),
    )


def _build_indexed_cells(feed: DataFrame, filters: Sequence[str]) -> DataFrame:
    """Aggregate views and likes by date and all filter columns, then explode to one row per matching cube `_cell`.

    Each date's cells get a `_number` in descending order of row count, so most events have all their bits in one word.
    """

    def build_cell_key(grouping_set: Sequence[str]) -> Column:
        values = [
            (F.col(name) if name in grouping_set else F.lit(None)).alias(name)
            for name in filters
        ]
        return F.struct(
            F.lit(",".join(grouping_set) or "all").alias("grouped_by"), *values
        )

    cell_keys = [
        build_cell_key(grouping_set)
        for size in range(len(filters) + 1)
        for grouping_set in combinations(filters, size)
    ]
    return (
        feed.groupBy("dt", *filters)
        .agg(F.count("*").alias("_rows"), count_views(), count_likes())
        .repartition("dt")
        .withColumn("_cell", F.explode(F.array(*cell_keys)))
        .withColumn("_rows", F.sum("_rows").over(Window.partitionBy("dt", "_cell")))
        .withColumn(
            "_number",
            F.dense_rank().over(
                Window.partitionBy("dt").orderBy(F.desc("_rows"), "_cell")
            )
            - 1,
        )
        .drop("_rows")
    )


def _count_distinct_per_cell(events_with_masks: DataFrame) -> DataFrame:
    """Count distinct users (`dau`) and `posts` per date and cell `_number`, from each event's `_mask` per `_word`."""
    ids = explode_rows(
        ["is_user", "id"], [(True, F.col("user_id")), (False, F.col("post_id"))]
    )
    return (
        events_with_masks.select("dt", "_word", "_mask", ids)
        .filter(F.isnotnull("id"))
        .groupBy("dt", "_word", "is_user", "id")
        .agg(F.bit_or("_mask").alias("_mask"))
        .groupBy("dt", "_word", "_mask")
        .agg(
            F.count_if("is_user").alias("dau"),
            F.count_if(~F.col("is_user")).alias("posts"),
        )
        .withColumn("bit", explode_values(range(_WORD_BITS)))
        .filter(F.getbit("_mask", "bit") == 1)
        .groupBy("dt", (F.col("_word") * _WORD_BITS + F.col("bit")).alias("_number"))
        .agg(total("dau"), total("posts"))
    )

"""Post performance metrics and rankings by views. Rows with a null `post_id` are ignored."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedscope.functions.measures import (
    count_likes,
    count_views,
    ctr,
    is_like,
    is_view,
    total,
)
from feedscope.functions.times import DAY, Period, timestamp_ntz_literal
from feedscope.operators.joins import skew_aware_join
from feedscope.operators.reporting.kpis import REPORT_DAYS
from feedscope.operators.reshape import explode_values, union_by_name
from feedscope.session import materialize

TOP_POSTS = 15


def _drop_null_post_ids(feed: DataFrame) -> DataFrame:
    return feed.filter(F.isnotnull("post_id"))


def _get_top_viewed_posts(posts: DataFrame, by: Sequence[str], top: int) -> DataFrame:
    # Spark pushes down the row_number limit, so each task shuffles at most `top` rows per group.
    position = F.row_number().over(
        Window.partitionBy(*by).orderBy(F.desc("views"), "post_id")
    )
    ranked = posts.withColumn("position", position).filter(F.col("position") <= top)
    return ranked.select(*by, "position", "post_id", "views", "likes", ctr())


def top_posts(
    feed: DataFrame,
    report_date: date,
    days: int = REPORT_DAYS,
    top: int = TOP_POSTS,
    whole_last_day: bool = False,
) -> DataFrame:
    """Return the most viewed posts in the `days` days before `report_date`, breaking ties by lowest `post_id`.

    By default, the report window ends at 00:00 (inclusive) on its last date.
    Set `whole_last_day` to include the rest of that date.
    """
    period = Period.before(report_date, days)
    events = _drop_null_post_ids(feed).filter(period.holds())
    if not whole_last_day:
        events = events.filter(
            F.col("time")
            <= timestamp_ntz_literal(datetime.combine(period.last, time.min))
        )
    top_df = (
        events.groupBy("post_id")
        .agg(count_views(), count_likes())
        .orderBy(F.desc("views"), "post_id")
        .limit(top)
    )
    sorted_posts = F.sort_array(
        F.collect_list(F.struct(-F.col("views"), "post_id", "views", "likes"))
    )
    return (
        top_df.agg(sorted_posts.alias("posts"))
        .select(F.posexplode("posts").alias("index", "post"))
        .select(
            (F.col("index") + 1).alias("position"),
            "post.post_id",
            "post.views",
            "post.likes",
        )
        .select("*", ctr())
    )


def top_posts_history(
    feed: DataFrame, days: int = REPORT_DAYS, top: int = TOP_POSTS
) -> DataFrame:
    """Return the most viewed posts in the `days` full days before each report date (each event date plus one day)."""
    daily_counts = materialize(
        _drop_null_post_ids(feed)
        .groupBy("dt", "post_id")
        .agg(count_views(), count_likes())
    )
    rolling_counts = (
        daily_counts.withColumn("age", explode_values(range(1, days + 1)))
        .groupBy(F.date_add("dt", "age").alias("report_date"), "post_id")
        .agg(total("views"), total("likes"))
    )
    report_dates = daily_counts.select(
        F.date_add("dt", 1).alias("report_date")
    ).distinct()
    return _get_top_viewed_posts(rolling_counts, ["report_date"], top).join(
        report_dates, "report_date", "left_semi"
    )


def frequent_posts(feed: DataFrame, share: float = 0.005) -> DataFrame:
    """Find posts with at least `share` of a date's views, using one frequent-items sketch per date.

    There are no false negatives, and posts below `share / 2` are never returned. The sketch overestimates
    a post's share of views by less than `share / 20`, and its size depends only on `share`.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError("The share must lie between 0.0001 and 1.")
    candidates = F.call_function(
        "approx_top_k",
        "post_id",
        F.lit(math.ceil(2 / share)),
        F.lit(math.ceil(60 / share)),
    )
    return (
        _drop_null_post_ids(feed)
        .filter(is_view())
        .groupBy("dt")
        .agg(F.count("*").alias("total_views"), candidates.alias("candidates"))
        .select("dt", "total_views", F.inline("candidates"))
        .filter(F.col("count") >= 0.9 * share * F.col("total_views"))
        .select(
            "dt",
            F.col("item").alias("post_id"),
            "total_views",
            F.col("count").alias("views"),
        )
    )


def post_performance(feed: DataFrame) -> DataFrame:
    """Compute each post's lifetime views, likes, reach and CTR, plus its views in the first 24 hours."""
    events = _drop_null_post_ids(feed)
    lifetime_aggs = [
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        count_views(),
        count_likes(),
    ]
    posts = materialize(events.groupBy("post_id").agg(*lifetime_aggs))
    # There are nearly as many (post, user) pairs as events, so keep only the columns needed for reach.
    post_user_flags = (
        events.filter(is_view() | is_like())
        .groupBy("post_id", "user_id")
        .agg(F.bool_or(is_view()).alias("viewed"), F.bool_or(is_like()).alias("liked"))
    )
    views_with_cutoff = skew_aware_join(
        # Salting skips TIMESTAMP_NTZ columns, so add a hash of `time` to salt hot posts. The hash is not shuffled.
        events.filter(is_view()).select(
            "post_id", "time", F.hash("time").alias("spread")
        ),
        posts.select(
            "post_id", (F.col("first_time") + F.lit(DAY)).alias("first_day_end")
        ),
        ["post_id"],
        table_rows=posts.count(),
        key_counts=posts.select("post_id", F.col("views").alias("count")),
    )
    early_views = views_with_cutoff.filter("time < first_day_end").select(
        "post_id", F.lit(1).alias("first_day_views")
    )
    counts = (
        union_by_name([post_user_flags, early_views])
        .groupBy("post_id")
        .agg(
            F.count_if("viewed").alias("viewers"),
            F.count_if("liked").alias("likers"),
            total("first_day_views"),
        )
    )
    return (
        posts.join(counts, "post_id", "left")
        .fillna(0, subset=["viewers", "likers", "first_day_views"])
        .select(*posts.columns, "viewers", "likers", ctr(), "first_day_views")
    )

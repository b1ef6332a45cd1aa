"""View-to-like conversion funnel. A pair is a distinct (user, post) combination across the whole log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.functions.measures import is_like, is_view, total
from feedscope.functions.times import micros_between
from feedscope.operators.joins import skew_aware_join
from feedscope.operators.ranking import distribution, quantile
from feedscope.operators.reshape import explode_rows, union_by_name
from feedscope.session import stored

_USER_POST_KEYS = ["user_id", "post_id"]


def view_like_funnel(feed: DataFrame) -> DataFrame:
    """Count the pairs first viewed on each date, and compute their conversions to likes and the delay in seconds.

    `orphan_pairs` counts pairs first liked on that date with no prior view. These inflate click-through rate.
    """
    events = feed.filter(F.isnotnull("post_id") & (is_view() | is_like()))
    view_time = F.when(is_view(), F.col("time"))
    like_time = F.when(is_like(), F.col("time"))
    aggregations = [
        F.min(view_time).alias("seen"),
        F.min(like_time).alias("liked"),
        F.max(like_time).alias("last_liked"),
    ]
    pairs = stored(events.groupBy(*_USER_POST_KEYS).agg(*aggregations), "pairs")

    orphan_like_time = F.when(
        F.isnull("seen") | (F.col("liked") < F.col("seen")), F.col("liked")
    )
    count_rows = [
        (F.col("seen").cast("date"), 1, 0),
        (orphan_like_time.cast("date"), 0, 1),
    ]
    counts = pairs.select(
        explode_rows(["dt", "seen_pairs", "orphan_pairs"], count_rows)
    ).filter(F.isnotnull("dt"))
    delay_seconds = micros_between(F.col("seen"), F.col("liked")) / 1e6
    delays = _find_conversions(pairs, events).select(
        F.col("seen").cast("date").alias("dt"), delay_seconds.alias("delay")
    )
    conversion_stats = (
        distribution(delays, ["dt"], "delay")
        .groupBy("dt")
        .agg(
            F.sum("n").alias("converted"),
            quantile("delay", 0.5).alias("median"),
            quantile("delay", 0.9).alias("p90"),
        )
    )
    converted_count = F.zeroifnull("converted")
    return (
        counts.groupBy("dt")
        .agg(total("seen_pairs"), total("orphan_pairs"))
        .join(conversion_stats, "dt", "left")
        .select(
            "dt",
            "seen_pairs",
            converted_count.alias("converted_pairs"),
            "orphan_pairs",
            F.try_divide(converted_count, "seen_pairs").alias("conversion"),
            F.col("median").alias("median_delay"),
            F.col("p90").alias("p90_delay"),
        )
    )


def _find_conversions(pairs: DataFrame, events: DataFrame) -> DataFrame:
    """Return each converted pair's first view time (`seen`) and the first like time at or after it (`liked`).

    Only the few pairs with likes both before and after their first view need to be joined back to the log.
    """
    unresolved_pairs = pairs.filter("liked < seen AND seen <= last_liked").select(
        *_USER_POST_KEYS, "seen"
    )
    likes = skew_aware_join(
        events.filter(is_like()).select(*_USER_POST_KEYS, "time"),
        unresolved_pairs,
        _USER_POST_KEYS,
    ).filter("time >= seen")
    first_likes_after_view = likes.groupBy(*_USER_POST_KEYS, "seen").agg(
        F.min("time").alias("liked")
    )
    return union_by_name(
        [pairs.filter("liked >= seen"), first_likes_after_view]
    ).select("seen", "liked")

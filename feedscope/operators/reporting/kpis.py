"""Daily key figures of the feed and the messenger. Only sending counts as use of the messenger."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.functions.measures import count_likes, count_views, ctr, total
from feedscope.functions.times import Period, period_start
from feedscope.operators.ranking import count_distribution, quantile
from feedscope.operators.reshape import union_logs, explode_rows, is_feed_row

PRODUCT_GROUPS = ONLY_FEED, ONLY_MESSAGE, FEED_MESSAGE = (
    "only_feed",
    "only_message",
    "feed_message",
)

REPORT_DAYS = 10
MONTH_DAYS = 31


def feed_kpis(feed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Active users, likes, views and click-through rate per date, and per `by` columns if given."""
    counts = feed.groupBy(*by, "dt").agg(
        F.count_distinct("user_id").alias("dau"), count_likes(), count_views()
    )
    return counts.select("*", ctr())


def aggregate_user_days(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """What each user did in each log on each date. Counters that a caller does not use are never computed."""
    return (
        union_logs(feed, messages)
        .groupBy("dt", "user_id")
        .agg(
            F.count_if(is_feed_row()).alias("feed_rows"),
            count_views(),
            count_likes(),
            F.count_if(~is_feed_row()).alias("message_rows"),
            F.count("receiver_id").alias("delivered"),
        )
    )


def classify_product_group() -> Column:
    """Which of `PRODUCT_GROUPS` an active user is in, from their `feed_rows` and `message_rows`."""
    reads = F.col("feed_rows") > 0
    sends = F.col("message_rows") > 0
    return (
        F.when(reads & sends, FEED_MESSAGE)
        .when(reads, ONLY_FEED)
        .otherwise(ONLY_MESSAGE)
    )


def active_users_by_product(
    feed: DataFrame,
    messages: DataFrame,
    grains: Sequence[str] = ("day", "week", "month"),
) -> DataFrame:
    """Users of the feed only, the messenger only and both, in every day, week or month."""
    periods = explode_rows(
        ["grain", "period_start"], [(grain, period_start(grain)) for grain in grains]
    )
    return (
        aggregate_user_days(feed, messages)
        .select("*", periods)
        .groupBy("grain", "period_start", "user_id")
        .agg(total("feed_rows"), total("message_rows"))
        .withColumn("product", classify_product_group())
        .groupBy("grain", "period_start")
        .agg(
            *[
                F.count_if(F.col("product") == group).alias(group)
                for group in PRODUCT_GROUPS
            ]
        )
    )


def ctr_by_segment(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Pooled daily click-through rate of feed users who did and did not send a message that day."""
    return (
        aggregate_user_days(feed, messages)
        .filter("feed_rows > 0")
        .groupBy("dt", classify_product_group().alias("segment"))
        .agg(F.count("*").alias("users"), total("likes"), total("views"))
        .select("*", ctr())
    )


def activity_per_user(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Feed actions and delivered messages per active user and date: mean, median, 90th percentile and maximum."""
    amounts = (
        union_logs(feed, messages)
        .groupBy("log_name", "dt", "user_id")
        .agg(F.count_if(is_feed_row() | F.isnotnull("receiver_id")).alias("amount"))
    )
    users = F.sum("n")
    actions = F.sum(F.col("n") * F.col("amount"))
    return (
        count_distribution(amounts, ["log_name", "dt"], "amount")
        .groupBy("log_name", "dt")
        .agg(
            users.alias("users"),
            actions.alias("actions"),
            (actions / users).alias("per_user"),
            quantile("amount", 0.5).alias("median_amount"),
            quantile("amount", 0.9).alias("p90_amount"),
            F.max("amount").alias("max_amount"),
        )
    )


def compute_app_kpis(
    feed: DataFrame, messages: DataFrame, report_date: date, days: int = REPORT_DAYS
) -> DataFrame:
    """The app report's metrics on the `days` dates before the report date, one row per metric and date.

    A ratio comes with its `numerator` and `denominator`, so that it can be printed exactly; a count has no
    denominator. Stickiness divides every date by one monthly audience, that of the 31 dates up to the report's.
    """
    shown = Period.before(report_date, days).holds()
    monthly_users = feed.filter(Period.ending(report_date, MONTH_DAYS).holds()).agg(
        F.count_distinct("user_id")
    )
    is_in = {group: F.col("product") == group for group in PRODUCT_GROUPS}
    feed_groups = (ONLY_FEED, FEED_MESSAGE)
    daily = (
        aggregate_user_days(feed.filter(shown), messages.filter(shown))
        .withColumn("product", classify_product_group())
        .groupBy("dt")
        .agg(
            *[F.count_if(is_in[group]).alias(group) for group in PRODUCT_GROUPS],
            *[
                total("likes", where=is_in[group]).alias(f"likes_{group}")
                for group in feed_groups
            ],
            *[
                total("views", where=is_in[group]).alias(f"views_{group}")
                for group in feed_groups
            ],
            total("feed_rows"),
            total("delivered"),
        )
        .withColumn("monthly_users", monthly_users.scalar())
    )
    readers = F.col(ONLY_FEED) + F.col(FEED_MESSAGE)
    senders = F.col(ONLY_MESSAGE) + F.col(FEED_MESSAGE)
    metrics = [
        *[(f"dau_{group}", True, F.col(group), None) for group in PRODUCT_GROUPS],
        *[
            (
                f"ctr_{group}",
                readers > 0,
                F.col(f"likes_{group}"),
                F.col(f"views_{group}"),
            )
            for group in feed_groups
        ],
        ("num_actions_per_user", readers > 0, F.col("feed_rows"), readers),
        ("num_messages_per_user", senders > 0, F.col("delivered"), senders),
        ("dau_mau", readers > 0, readers, F.col("monthly_users")),
    ]
    value = F.try_divide("numerator", F.coalesce("denominator", F.lit(1)))
    return (
        daily.select(
            "dt",
            explode_rows(["metric", "applies", "numerator", "denominator"], metrics),
        )
        .filter("applies")
        .select("metric", "dt", value.alias("value"), "numerator", "denominator")
    )

"""Pre-treatment features of the users in an experiment.

Numeric features are bucketed into at most a few hundred values, so each value can be evaluated as a split threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.functions.attendance import activity_bitmap, count_active_days
from feedscope.functions.measures import count_likes, count_views, ctr, total
from feedscope.functions.times import Period
from feedscope.operators.experiments.units import Pair, filter_experiment_rows
from feedscope.operators.loading.slices import delivered
from feedscope.operators.reshape import union_logs, explode_rows, is_feed_row

CATEGORICAL_FEATURES = ("gender", "os", "source", "city")
PRE_PERIOD_COUNTS = (
    "earlier_active_days",
    "earlier_views",
    "earlier_messages_sent",
    "earlier_messages_received",
)
NUMERIC_FEATURES = ("age", "earlier_ctr", *PRE_PERIOD_COUNTS)

_VALID_AGE_RANGE = (1, 110)
_RATE_STEPS = 20


def build_unit_profiles(
    feed: DataFrame,
    messages: DataFrame,
    period: Period,
    pair: Pair,
    earlier_days: int = 14,
) -> DataFrame:
    """Return CTR samples for units with views, along with their `CATEGORICAL_FEATURES` and `NUMERIC_FEATURES`."""
    bucketed_features = {
        "age": F.when(F.col("age").between(*_VALID_AGE_RANGE), F.col("age")),
        "earlier_ctr": _round_up_rate(F.col("earlier_ctr")),
        **{
            name: _round_up_to_one_significant_digit(F.zeroifnull(name))
            for name in PRE_PERIOD_COUNTS
        },
    }
    pre_period_metrics = _aggregate_user_behaviour(
        feed, messages, Period.before(period.first, earlier_days)
    )
    return (
        _get_rates_and_attributes(feed, period, pair)
        .join(pre_period_metrics, "user_id", "left")
        .withColumns(bucketed_features)
    )


def _get_rates_and_attributes(feed: DataFrame, period: Period, pair: Pair) -> DataFrame:
    """Return each unit's CTR as `value`, with the attributes from its earliest row."""
    attributes = ("age", *CATEGORICAL_FEATURES)
    return (
        filter_experiment_rows(feed, period, pair.arms)
        .groupBy("exp_group", "user_id", *attributes)
        .agg(F.min("time").alias("time"), count_likes(), count_views())
        .groupBy("exp_group", "user_id")
        .agg(
            F.min(F.struct("time", *attributes)).alias("first"),
            total("likes"),
            total("views"),
        )
        .filter("views > 0")
        .select(
            "user_id",
            (F.col("exp_group") == pair.treat).alias("is_treat"),
            ctr().alias("value"),
            "first.*",
        )
        .drop("time")
    )


def _aggregate_user_behaviour(
    feed: DataFrame, messages: DataFrame, period: Period
) -> DataFrame:
    participants = explode_rows(
        ["user_id", "is_sender"],
        [(F.col("user_id"), True), (F.col("receiver_id"), False)],
    )
    return (
        union_logs(feed, delivered(messages).select("dt", participants))
        .filter(period.holds())
        .groupBy("user_id")
        .agg(
            count_active_days(
                activity_bitmap(period, where=is_feed_row()), period
            ).alias("earlier_active_days"),
            count_views().alias("earlier_views"),
            F.count_if("is_sender").alias("earlier_messages_sent"),
            F.count_if(~F.col("is_sender")).alias("earlier_messages_received"),
            F.try_divide(count_likes(), count_views()).alias("earlier_ctr"),
        )
    )


def _round_up_rate(rate: Column) -> Column:
    """Round a rate up to its bucket edge. Likes without views can push it above 1, where buckets widen with the rate."""
    return F.when(rate <= 1, F.ceil(rate * _RATE_STEPS) / _RATE_STEPS).otherwise(
        _round_up_to_one_significant_digit(F.ceil(rate))
    )


def _round_up_to_one_significant_digit(count: Column) -> Column:
    magnitude = F.pow(10, F.length(count.cast("string")) - 1)
    return F.ceil(count / magnitude) * magnitude

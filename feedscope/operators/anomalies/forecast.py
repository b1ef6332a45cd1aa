"""Forecast active users per 15-minute slot, accounting for trend and weekly seasonality.

A slot's expected value is the forecast daily volume times the slot's typical share of a day. Both are estimated
per slice from the previous 30 days, using medians and clipping to stay robust to past spikes and outages.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedscope.functions.times import (
    SLOTS_PER_DAY,
    WEEK_DAYS,
    Period,
    slot_at,
    slot_of_day,
)
from feedscope.operators.anomalies.detector import IQR_FACTOR, with_quartiles
from feedscope.operators.anomalies.slots import HISTORY_DAYS
from feedscope.operators.reshape import explode_range
from feedscope.session import materialize

# Growth is measured between dates this far apart, which fall on the same weekday.
_GROWTH_SPAN_DAYS = 2 * WEEK_DAYS

# The daily volume at which the same-weekday estimate, based on few samples, gets the same weight as the all-days one.
_WEEKDAY_HALF_WEIGHT = 75


def slot_forecast(feed: DataFrame, day: date, dimension: str = "os") -> DataFrame:
    """Return the active-user `baseline` (30-day median) and `forecast` for each slice and slot of `day`.

    Only rows dated before `day` are read.
    """
    slot_histories = materialize(
        _build_slot_histories(
            feed.filter((F.col("dt") < day) & F.isnotnull(dimension)), day, dimension
        )
    )
    clipped_total = F.aggregate("clipped", F.lit(0.0), lambda acc, users: acc + users)
    slot_share = F.zeroifnull(
        F.try_divide("usual", F.sum("usual").over(Window.partitionBy(dimension)))
    )
    return (
        slot_histories.withColumn("usual", clipped_total)
        .join(_forecast_daily_volume(slot_histories, dimension), dimension)
        .withColumn("expected", slot_share * F.col("volume"))
        .select(
            dimension,
            slot_at(F.lit(day), F.col("slot")).alias("ts"),
            F.col("median").alias("baseline"),
            _poisson_median(F.col("expected")).alias("forecast"),
        )
    )


def _build_slot_histories(
    past_events: DataFrame, day: date, dimension: str
) -> DataFrame:
    """Return the `median` and `clipped` user counts (latest first) of the previous 30 days, per slice and slot."""
    observed = (
        past_events.filter(Period.before(day, HISTORY_DAYS).holds())
        .groupBy(
            dimension,
            slot_of_day().alias("slot"),
            F.datediff(F.lit(day), "dt").alias("days_ago"),
        )
        .agg(F.count_distinct("user_id").cast("double").alias("users"))
        .groupBy(dimension, "slot")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("days_ago", "users"))).alias(
                "seen"
            )
        )
    )
    grid = (
        past_events.select(dimension)
        .distinct()
        .withColumn("slot", explode_range(0, SLOTS_PER_DAY - 1))
    )
    lags = F.sequence(F.lit(1), F.lit(HISTORY_DAYS))
    values = F.transform(lags, lambda lag: F.coalesce(F.col("seen")[lag], F.lit(0.0)))
    histories = with_quartiles(grid.join(observed, [dimension, "slot"], "left"), values)

    # Widen the bounds by one user so clipping keeps the rare visits in sparse slots, where both quartiles are 0.
    margin = IQR_FACTOR * (F.col("q75") - F.col("q25")) + 1
    lower_bound = F.col("q25") - margin
    upper_bound = F.col("q75") + margin
    clipped = F.transform(
        values, lambda users: F.greatest(lower_bound, F.least(users, upper_bound))
    )
    return histories.select(dimension, "slot", "median", clipped.alias("clipped"))


def _forecast_daily_volume(slot_histories: DataFrame, dimension: str) -> DataFrame:
    """Forecast each slice's total over all slots by extrapolating past daily totals with the median daily growth."""
    recency_window = Window.partitionBy(dimension).orderBy("days_ago")
    daily_growth = (
        F.col("volume") - F.lead("volume", _GROWTH_SPAN_DAYS).over(recency_window)
    ) / _GROWTH_SPAN_DAYS
    median_growth = F.median("step").over(Window.partitionBy(dimension))
    overall_median = F.median("carried")
    weekday_median = F.median(
        F.when(F.col("days_ago") % WEEK_DAYS == 0, F.col("carried"))
    )
    weekday_weight = overall_median / (overall_median + _WEEKDAY_HALF_WEIGHT)
    return (
        slot_histories.select(
            dimension, F.posexplode("clipped").alias("index", "users")
        )
        .groupBy(dimension, (F.col("index") + 1).alias("days_ago"))
        .agg(F.sum("users").alias("volume"))
        .withColumn("step", daily_growth)
        .withColumn(
            "carried",
            F.greatest(F.col("volume") + median_growth * F.col("days_ago"), F.lit(0.0)),
        )
        .groupBy(dimension)
        .agg(
            (
                weekday_weight * weekday_median + (1 - weekday_weight) * overall_median
            ).alias("volume")
        )
    )


def _poisson_median(mean: Column) -> Column:
    """Approximate the Poisson median (Choi, 1994), which minimizes expected absolute error. Matters in sparse slots."""
    return F.floor(mean + 1 / 3).cast("double")

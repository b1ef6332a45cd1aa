"""Historical analysis of full logs: detector backtests and checks for anomalies that the detector misses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedscope.functions.measures import total
from feedscope.functions.times import DAY, SLOT, slot_of_day, slot_start
from feedscope.operators.anomalies.detector import (
    IQR_FACTOR,
    outside_fences,
    with_quartiles,
)
from feedscope.operators.anomalies.slots import (
    ALERT_DIMENSIONS,
    HISTORY_DAYS,
    SLICE_COLUMNS,
    explode_slices,
    unpivot_metrics,
    aggregate_slot_counts,
)
from feedscope.operators.joins import skew_aware_join
from feedscope.operators.ranking import count_distribution, quantile
from feedscope.operators.reshape import union_logs, explode_values
from feedscope.session import materialize


def same_time_of_day_window(keys: Sequence[str], time: str = "ts") -> WindowSpec:
    """Return a window over the same series and time of day, covering the row's date and the previous 30 days."""
    date_window = Window.partitionBy(*keys, slot_of_day(time)).orderBy(
        F.unix_date(F.col(time).cast("date"))
    )
    return date_window.rangeBetween(-HISTORY_DAYS, Window.currentRow)


def _with_rolling_quartiles(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    return with_quartiles(
        points, F.collect_list("value").over(same_time_of_day_window(keys))
    )


def backtest(
    feed: DataFrame,
    messages: DataFrame,
    factors: Sequence[float] = (1.5, 2.0, 3.0),
    dimensions: Sequence[str] = ALERT_DIMENSIONS,
) -> DataFrame:
    """Count the low and high alerts that each IQR factor would have raised, per date, dimension and metric."""
    counts = aggregate_slot_counts(
        explode_slices(union_logs(feed, messages), dimensions), SLICE_COLUMNS
    )
    is_low, is_high = outside_fences(F.col("iqr_factor"))
    return (
        _with_rolling_quartiles(
            unpivot_metrics(counts, [*SLICE_COLUMNS, "ts"]), [*SLICE_COLUMNS, "metric"]
        )
        .withColumn(
            "iqr_factor", explode_values(sorted({float(factor) for factor in factors}))
        )
        .groupBy(
            F.col("ts").cast("date").alias("dt"), "dimension", "metric", "iqr_factor"
        )
        .agg(
            F.count("*").alias("n_points"),
            F.count_if(is_low).alias("low_alerts"),
            F.count_if(is_high).alias("high_alerts"),
        )
    )


def incidents(
    feed: DataFrame,
    messages: DataFrame,
    dimension: str = "os",
    factor: float = IQR_FACTOR,
) -> DataFrame:
    """Merge a slice's consecutive slots with abnormally low or high active users into one row per incident."""
    keys = ["log_name", dimension]
    counts = aggregate_slot_counts(
        union_logs(feed, messages).filter(F.isnotnull(dimension)), [dimension]
    )
    is_low, is_high = outside_fences(factor)
    # Gaps and islands: time and row number advance together over consecutive slots, so their difference is constant.
    incident_key = F.col("ts") - F.row_number().over(
        Window.partitionBy(*keys, "direction").orderBy("ts")
    ) * F.lit(SLOT)
    return (
        _with_rolling_quartiles(
            counts.select(*keys, "ts", F.col("users").cast("double").alias("value")),
            keys,
        )
        .filter(is_low | is_high)
        .withColumn("direction", F.when(is_low, "low").otherwise("high"))
        .withColumn("run", incident_key)
        .groupBy(*keys, "direction", "run")
        .agg(
            F.min("ts").alias("start_ts"),
            (F.max("ts") + F.lit(SLOT)).alias("end_ts"),
            F.count("*").cast("int").alias("n_slots"),
            F.sum(F.col("value") - F.col("median")).alias("excess_users"),
        )
        .select(*keys, "start_ts", "end_ts", "direction", "n_slots", "excess_users")
    )


def outages(
    feed: DataFrame,
    messages: DataFrame,
    dimension: str = "os",
    days: int = 7,
    min_busy_days: int = 5,
) -> DataFrame:
    """Find a slice's empty slots that had events on at least `min_busy_days` of the previous `days` days.

    `whole_log` flags slots in which the entire log was empty. Slots after a log's latest row are not outages.
    """
    counts = materialize(
        union_logs(feed, messages)
        .groupBy("log_name", dimension, slot_start().alias("ts"))
        .agg(F.count("*").alias("rows"))
    )
    missing_slots = (
        counts.filter(F.isnotnull(dimension))
        .withColumn("age", explode_values(range(days + 1)))
        .groupBy(
            "log_name", dimension, (F.col("ts") + F.col("age") * F.lit(DAY)).alias("ts")
        )
        .agg(
            F.min("age").alias("age"),
            F.count("*").cast("int").alias("busy_days"),
            total("rows"),
        )
        .filter((F.col("age") > 0) & (F.col("busy_days") >= min_busy_days))
    )
    latest_slots = counts.groupBy("log_name").agg(F.max("ts").alias("last_ts"))
    active_slots = counts.groupBy("log_name", "ts").agg(
        F.count("*").alias("other_slices")
    )
    return (
        skew_aware_join(missing_slots, latest_slots, ["log_name"], table_rows=2)
        .filter("ts <= last_ts")
        .join(active_slots, ["log_name", "ts"], "left")
        .select(
            "log_name",
            dimension,
            "ts",
            "busy_days",
            (F.col("rows") / days).alias("usual_rows"),
            F.isnull("other_slices").alias("whole_log"),
        )
    )


def activity_outliers(feed: DataFrame, factor: float = IQR_FACTOR) -> DataFrame:
    """Find users, such as bots, whose daily feed action count exceeds the upper IQR fence of that date's users."""
    daily_user_actions = materialize(
        feed.groupBy("dt", "user_id").agg(F.count("*").alias("actions"))
    )
    fences = (
        count_distribution(daily_user_actions, ["dt"], "actions")
        .groupBy("dt")
        .agg(
            quantile("actions", 0.25).alias("q25"),
            quantile("actions", 0.75).alias("q75"),
            F.sum(F.col("actions") * F.col("n")).alias("day_actions"),
        )
        .withColumn(
            "upper_fence", F.col("q75") + factor * (F.col("q75") - F.col("q25"))
        )
    )
    share = F.col("actions") / F.col("day_actions")
    return (
        skew_aware_join(daily_user_actions, fences, ["dt"])
        .filter("actions > upper_fence")
        .select(
            "dt",
            "user_id",
            "actions",
            "q25",
            "q75",
            "upper_fence",
            share.alias("day_share"),
        )
    )

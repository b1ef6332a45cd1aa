"""IQR anomaly detection (Tukey's fences): flag values more than a given multiple of the IQR outside the quartiles.

A series has one point per date or slot, so its length depends on the time range rather than the log volume.
The evaluated point is included in its own history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.functions.measures import ZERO_TOLERANCE, relative_change
from feedscope.operators.reshape import by_metric

IQR_FACTOR = 1.5

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}


def with_quartiles(df: DataFrame, values: Column) -> DataFrame:
    """Add the linearly interpolated `q25`, `median` and `q75` of a non-empty array of values."""

    def interpolate_quantile(probability: float) -> Column:
        position = (F.size("_sorted") - 1) * probability
        lower, upper = (
            F.get("_sorted", index.cast("int"))
            for index in (position, F.ceil(position))
        )
        return lower + position % 1 * (upper - lower)

    quartiles = {
        name: interpolate_quantile(probability)
        for name, probability in QUARTILES.items()
    }
    return (
        df.withColumn("_sorted", F.sort_array(values))
        .withColumns(quartiles)
        .drop("_sorted")
    )


def outside_fences(factor: Column | float = IQR_FACTOR) -> tuple[Column, Column]:
    """Return flags for `value` below the lower and above the upper IQR fence. Neither is set for non-finite fences."""
    value = F.col("value")
    q25 = F.col("q25")
    q75 = F.col("q75")
    margin = (q75 - q25) * factor
    is_finite = F.abs(margin) < float("inf")
    return is_finite & (q25 - margin - value > ZERO_TOLERANCE), is_finite & (
        value - (q75 + margin) > ZERO_TOLERANCE
    )


def flag_anomalies(points: DataFrame, factor: Column | float = IQR_FACTOR) -> DataFrame:
    """Add `is_anomaly` and `deviation` (the relative change from the median) to points with quartiles."""
    is_low, is_high = outside_fences(factor)
    return points.withColumns(
        {
            "is_anomaly": is_low | is_high,
            "deviation": relative_change("value", "median"),
        }
    )


def get_latest_points(
    points: DataFrame, keys: Sequence[str], time: str = "ts"
) -> DataFrame:
    """Return the latest point of each series, with `n_points`, the quartiles and the full `history` sorted by time."""
    series = points.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(time, "value"))).alias("history")
    )
    last_entry = F.element_at("history", -1)
    latest_points = series.select(
        *keys,
        F.size("history").alias("n_points"),
        last_entry[time].alias(time),
        last_entry["value"].alias("value"),
        "history",
    )
    return with_quartiles(latest_points, F.col("history.value"))


def iqr_anomalies(
    series: DataFrame,
    by: Sequence[str],
    time: str = "ts",
    metrics: Sequence[str] | None = None,
    factor: float = IQR_FACTOR,
) -> DataFrame:
    """Apply the IQR rule to the latest value of each slice and metric. `metrics` defaults to all remaining columns."""
    points = by_metric(series, [*by, time], metrics).filter(F.isnotnull("value"))
    return flag_anomalies(get_latest_points(points, [*by, "metric"], time), factor)


def detect_metric_anomalies(
    events: DataFrame,
    metrics: Sequence[Column],
    by: Sequence[str],
    time: str = "dt",
    factor: float = IQR_FACTOR,
) -> DataFrame:
    """Compute the aliased aggregates in `metrics` per slice and `time` value, then apply `iqr_anomalies`."""
    return iqr_anomalies(
        events.groupBy(*by, time).agg(*metrics), by, time, factor=factor
    )

"""Human-readable digests of the latest values in a daily time series."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from feedscope.functions.measures import relative_change
from feedscope.functions.text import DECIMAL_MARK, format_quotient, format_ratio, words
from feedscope.operators.reshape import by_metric

MISSING_VALUE_TEXT = "n/a"

# Maps each change column of a series digest to its lag in days.
CHANGE_LAG_DAYS = {"day_change": 1, "week_change": 7}


def with_feed_digest(kpis: DataFrame, decimal_mark: str = DECIMAL_MARK) -> DataFrame:
    """Add `digest`, the text of the morning feed report, to the latest row of `feed_kpis`."""
    ctr_text = F.coalesce(
        format_quotient(F.col("likes"), F.col("views"), 2, decimal_mark),
        F.lit(MISSING_VALUE_TEXT),
    )
    date_text = F.date_format("dt", "yyyy-MM-dd")
    text = F.format_string(
        "Feed report %s\nDAU: %d\nLikes: %d\nViews: %d\nCTR: %s",
        date_text,
        "dau",
        "likes",
        "views",
        ctr_text,
    )
    return kpis.withColumn(
        "digest", F.when(F.col("dt") == kpis.agg(F.max("dt")).scalar(), text)
    )


def with_formatted_values(
    kpis: DataFrame, decimal_mark: str = DECIMAL_MARK
) -> DataFrame:
    """Flag each metric's latest row from `compute_app_kpis` with `is_newest` and add its formatted value as `shown`."""
    numerator = F.col("numerator")
    denominator = F.col("denominator")
    quotient = format_quotient(numerator, denominator, 3, decimal_mark)
    text = F.when(denominator.isNull(), numerator.cast("string")).otherwise(quotient)
    is_newest = F.col("dt") == F.max("dt").over(Window.partitionBy("metric"))
    return kpis.withColumn("is_newest", is_newest).withColumn(
        "shown", F.when(F.col("is_newest"), text)
    )


def app_digest(formatted_kpis: DataFrame, report_date: date) -> DataFrame:
    """Render the app report text from the output of `with_formatted_values`.

    Each value is labeled with its own date, which may be earlier than yesterday.
    """
    line = F.format_string(
        "%s (%s): %s",
        words("metric"),
        F.date_format("dt", "yyyy-MM-dd"),
        F.coalesce("shown", F.lit(MISSING_VALUE_TEXT)),
    )
    lines = F.sort_array(F.collect_list(line))
    return formatted_kpis.filter("is_newest").agg(
        F.concat_ws("\n", F.lit(f"App report {report_date}"), lines).alias("digest")
    )


def render_digest_text(
    series: DataFrame, title: str, decimal_mark: str = DECIMAL_MARK, day: str = "dt"
) -> DataFrame:
    """Return the latest date and its `digest`: a heading and one line per metric. Expects one row per date."""
    lines = [F.concat(F.lit(f"{title} "), F.date_format(day, "yyyy-MM-dd"))]
    for metric in series.drop(day).schema:
        value = F.col(metric.name)
        is_ratio = isinstance(metric.dataType, FractionalType)
        formatted_value = (
            format_ratio(value, 3, decimal_mark) if is_ratio else value.cast("string")
        )
        lines.append(
            F.concat(
                words(F.lit(f"{metric.name}: ")),
                F.coalesce(formatted_value, F.lit(MISSING_VALUE_TEXT)),
            )
        )
    return (
        series.orderBy(F.desc(day))
        .limit(1)
        .select(day, F.concat_ws("\n", *lines).alias("digest"))
    )


def compute_series_digest(
    series: DataFrame,
    keys: Sequence[str] = (),
    day: str = "dt",
    change_lags: Mapping[str, int] = CHANGE_LAG_DAYS,
) -> DataFrame:
    """Compute each metric's latest value and relative changes for a series with one row per `keys` and date.

    All other columns are treated as metrics. A change is null unless there is a non-zero value at its exact lag in days.
    """
    latest_date = F.max(day).over(Window.partitionBy(*keys, "metric"))
    metric_values = by_metric(series, [*keys, day]).withColumn(
        "_age", F.datediff(latest_date, day)
    )
    value_by_lag = {
        lag_days: F.max(F.when(F.col("_age") == lag_days, F.col("value")))
        for lag_days in (0, *change_lags.values())
    }
    return metric_values.groupBy(*keys, "metric").agg(
        F.max(day).alias(day),
        value_by_lag[0].alias("value"),
        *[
            relative_change(value_by_lag[0], value_by_lag[lag_days]).alias(name)
            for name, lag_days in change_lags.items()
        ],
    )

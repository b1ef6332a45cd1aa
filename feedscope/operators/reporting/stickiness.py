"""Rolling active user counts, computed exactly from the log or estimated from compact daily sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedscope.functions.measures import total
from feedscope.operators.reshape import explode_range

# Trailing window length for each active user metric, in calendar days.
WINDOW_DAYS = {"dau": 1, "wau": 7, "mau": 31}
_MAX_WINDOW_DAYS = max(WINDOW_DAYS.values())

# HyperLogLog with 2^14 registers takes at most 16 KB and has a standard error of 0.8%.
_SKETCH_BITS = 14


def rolling_stickiness(feed: DataFrame) -> DataFrame:
    """Compute exact DAU, WAU and MAU, plus the DAU/WAU and DAU/MAU ratios, for each date with events.

    Each user is counted once per window, by their latest visit in it, so a visit counts only until the next one.
    This allows visits to be pre-aggregated by date and gap, so only the counts are exploded across dates.
    """
    next_visit = F.lead("dt").over(Window.partitionBy("user_id").orderBy("dt"))
    visit_counts = (
        feed.select("user_id", "dt")
        .distinct()
        .withColumn(
            "lasts", F.least(F.datediff(next_visit, "dt"), F.lit(_MAX_WINDOW_DAYS))
        )
        .groupBy("dt", "lasts")
        .agg(F.count("*").alias("users"))
    )
    return (
        visit_counts.withColumn("age", explode_range(0, F.col("lasts") - 1))
        .groupBy(F.date_add("dt", "age").alias("dt"))
        .agg(
            *[
                total("users", where=F.col("age") < days).alias(name)
                for name, days in WINDOW_DAYS.items()
            ]
        )
        .filter("dau > 0")
        .withColumns(
            {
                "dau_wau": F.try_divide("dau", "wau"),
                "dau_mau": F.try_divide("dau", "mau"),
            }
        )
    )


def user_sketch() -> Column:
    """Aggregate `user_id` into a mergeable HyperLogLog sketch of bounded size."""
    return F.hll_sketch_agg("user_id", _SKETCH_BITS)


def build_daily_user_sketches(
    feed: DataFrame, by: Sequence[str] = ("os",)
) -> DataFrame:
    """Build one HyperLogLog sketch of user IDs per date and segment."""
    return feed.groupBy("dt", *by).agg(user_sketch().alias("sketch"))


def estimate_audience_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate DAU, WAU and MAU for each row from `build_daily_user_sketches`, without reading the log."""
    segment_columns = [
        name for name in sketches.columns if name not in ("dt", "sketch")
    ]
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(F.col("_age") < days, F.col("sketch")))
        ).alias(name)
        for name, days in WINDOW_DAYS.items()
    ]
    return (
        sketches.withColumn("_age", explode_range(0, _MAX_WINDOW_DAYS - 1))
        .groupBy(F.date_add("dt", "_age").alias("dt"), *segment_columns)
        .agg(F.min("_age").alias("_age"), *estimates)
        .filter("_age = 0")
        .drop("_age")
    )

"""Distribution summaries for user metrics: histograms, ranks, quantiles and normal Q-Q points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.functions.distributions import normal_quantile
from feedscope.functions.measures import (
    ZERO_TOLERANCE,
    count_likes,
    count_views,
    ctr,
    snap_to_zero,
)
from feedscope.operators.experiments.units import (
    filter_experiment_rows,
    aggregate_unit_metrics,
)
from feedscope.operators.joins import skew_aware_join
from feedscope.operators.ranking import with_row_number
from feedscope.operators.reshape import explode_range, explode_rows
from feedscope.session import materialize

BINS = 30

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def histogram(
    df: DataFrame,
    by: Sequence[str] = (),
    series: Sequence[str] = (),
    bins: int = BINS,
    limits: tuple[float, float] | None = None,
    count_name: str = "users",
) -> DataFrame:
    """Count non-null `value`s in equal-width bins, including empty bins. The last bin includes its upper edge.

    Each `by` group is one histogram whose `series` (e.g. the arms) share bin edges. The edges span `limits`, which
    must cover all values. Without `limits`, they span the group's min and max, which requires scanning the input twice.
    """
    df = df.filter(F.isnotnull("value"))
    if limits is None:
        ranges = df.groupBy(*by).agg(
            F.min("value").alias("_low"), F.max("value").alias("_high")
        )
        df, low, high = (
            skew_aware_join(df, ranges, by, match_nulls=True),
            F.col("_low"),
            F.col("_high"),
        )
        keys = [*by, *series, "_low", "_high"]
    else:
        low, high = (F.lit(float(limit)) for limit in limits)
        keys = [*by, *series]

    # Add a tolerance so floating-point error cannot push a value on a bin's lower edge into the previous bin.
    bin_index = F.floor(
        F.try_divide(bins * (F.col("value") - low), high - low) + ZERO_TOLERANCE
    )
    edges = [
        snap_to_zero(low + (F.col("bin") + offset) * (high - low) / bins)
        for offset in (0, 1)
    ]
    return (
        df.groupBy(
            *keys,
            F.least(F.zeroifnull(bin_index), F.lit(bins - 1)).cast("int").alias("bin"),
        )
        .count()
        .groupBy(*keys)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias(
                "_counts"
            )
        )
        .withColumn("bin", explode_range(0, bins - 1))
        .select(
            *by,
            *series,
            "bin",
            edges[0].alias("bin_low"),
            edges[1].alias("bin_high"),
            F.zeroifnull(F.try_element_at("_counts", "bin")).alias(count_name),
        )
    )


def qq_normal(df: DataFrame, by: Sequence[str], unit_col: str = "user_id") -> DataFrame:
    """Compute normal Q-Q points of `value` and a fitted line per group, using Filliben (1975) plotting positions.

    `unit_col` is a unique tiebreaker within each group, so a long run of equal values can be numbered in parallel.
    """
    position = F.col("position")
    size = F.col("group_size")
    max_prob = F.pow(0.5, 1 / size)
    prob = (
        F.when(position == size, max_prob)
        .when(position == 1, 1 - max_prob)
        .otherwise((position - 0.3175) / (size + 0.365))
    )
    points = materialize(
        with_row_number(
            df.filter(F.isnotnull("value")).select(*by, "value", unit_col),
            by,
            ["value", unit_col],
        )
        .withColumn("share", prob)
        .select(
            *by,
            "position",
            "value",
            normal_quantile(F.col("share")).alias("normal_quantile"),
        )
    )
    fit_columns = ("value", "normal_quantile")
    stddev_product = F.when(
        F.min("value") < F.max("value"),
        F.stddev_pop("value") * F.stddev_pop("normal_quantile"),
    )
    fits = points.groupBy(*by).agg(
        F.regr_slope(*fit_columns).alias("slope"),
        F.regr_intercept(*fit_columns).alias("intercept"),
        F.try_divide(F.covar_pop(*fit_columns), stddev_product).alias("r"),
    )
    numeric_columns = [
        snap_to_zero(F.col(name)).alias(name)
        for name in (*fit_columns, "slope", "intercept", "r")
    ]
    return skew_aware_join(points, fits, by, match_nulls=True).select(
        *by, "position", *numeric_columns
    )


def ctr_ranks(feed: DataFrame) -> DataFrame:
    """Return each viewer's exact position by CTR, with the size, average rank and percentile of their tie group."""
    rates = (
        feed.groupBy("user_id")
        .agg(count_likes(), count_views())
        .filter("views > 0")
        .select("user_id", ctr())
    )
    ranked_users = materialize(with_row_number(rates, [], ["ctr", "user_id"]))
    tie_stats = ranked_users.groupBy("ctr").agg(
        F.count("*").alias("tied_users"),
        ((F.min("position") + F.max("position")) / 2).alias("avg_rank"),
        (F.max("position") / F.max("group_size")).alias("share_at_most"),
    )
    return skew_aware_join(ranked_users.drop("group_size"), tie_stats, ["ctr"])


def daily_ctr_quantiles(
    feed: DataFrame, percents: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Compute approximate percentiles of user CTR per date and arm, using mergeable sketches."""
    quantiles = F.percentile_approx(
        "ctr", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    quantile_rows = [
        (percent, F.col("users"), F.col("rates")[index])
        for index, percent in enumerate(percents)
    ]
    return (
        aggregate_unit_metrics(filter_experiment_rows(feed), ["dt"])
        .filter("views > 0")
        .groupBy("dt", "exp_group")
        .agg(F.count("*").alias("users"), quantiles.alias("rates"))
        .select("dt", "exp_group", explode_rows(["pct", "users", "ctr"], quantile_rows))
    )

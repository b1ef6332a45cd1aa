"""Delta-method variance of an arm's pooled click-through rate (Deng, Knoblich and Lu, 2018).

Views from the same user are not independent, so the variance of total likes over total views must be estimated
at the user level. This takes a single aggregation over the units, whereas the bootstrap needs thousands of replicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.functions.distributions import normal_two_sided_p_value
from feedscope.functions.times import Period
from feedscope.operators.experiments.two_sample import SAMPLE_SIZE_COLUMNS
from feedscope.operators.experiments.units import (
    PAIR_COLUMNS,
    Pair,
    get_distinct_arms,
    experiment_units,
    join_arm_pairs,
    is_treat,
    create_pairs_df,
)
from feedscope.operators.joins import fill_missing_keys
from feedscope.operators.reshape import explode_rows


def delta_method_tests(
    feed: DataFrame, period: Period, pairs: Sequence[Pair], confidence: float = 0.95
) -> DataFrame:
    """Return the pooled CTR difference for each arm pair, with its standard error, confidence interval and p-value."""

    def arm_value(in_arm: Column, value: Column) -> Column:
        return F.max(F.when(in_arm, value))

    control, treat = ~is_treat(), is_treat()
    users = F.col("users")
    rate = F.col("pooled_ctr")
    sampling_variance = F.expr("pooled_variance / users")
    effect = F.col("effect")
    std_error = F.col("std_error")
    margin = NormalDist().inv_cdf((1 + confidence) / 2) * std_error
    effects = (
        join_arm_pairs(
            _compute_arm_rates(feed, period, get_distinct_arms(pairs)), pairs
        )
        .groupBy(*PAIR_COLUMNS)
        .agg(
            arm_value(control, users).alias("n_control"),
            arm_value(treat, users).alias("n_treat"),
            (arm_value(treat, rate) - arm_value(control, rate)).alias("effect"),
            F.nullifzero(
                F.sqrt(
                    arm_value(control, sampling_variance)
                    + arm_value(treat, sampling_variance)
                )
            ).alias("std_error"),
        )
    )
    return fill_missing_keys(
        effects, create_pairs_df(feed.sparkSession, pairs), zeros=SAMPLE_SIZE_COLUMNS
    ).withColumns(
        {
            "ci_low": effect - margin,
            "ci_high": effect + margin,
            "p_value": normal_two_sided_p_value(F.abs(effect) / std_error),
        }
    )


def detectable_effects(
    feed: DataFrame,
    period: Period,
    lift: float = 0.05,
    alpha: float = 0.05,
    power: float = 0.8,
) -> DataFrame:
    """Run a power analysis on each arm's mean and pooled CTR, for an experiment as long as `period`.

    `detectable_effect` is the minimum detectable absolute effect between two such arms at the given `power`.
    `users_needed` is the sample size per arm required to detect a relative `lift`.
    """
    z_multiplier = NormalDist().inv_cdf(1 - alpha / 2) + NormalDist().inv_cdf(power)
    metrics = [
        ("mean_ctr", F.col("users"), F.col("mean_ctr"), F.col("mean_variance")),
        ("pooled_ctr", F.col("users"), F.col("pooled_ctr"), F.col("pooled_variance")),
    ]
    mde_numerator = z_multiplier * F.sqrt(2 * F.nullifzero("variance"))
    return (
        _compute_arm_rates(feed, period, arms=None)
        .select(
            "exp_group", explode_rows(["metric", "users", "rate", "variance"], metrics)
        )
        .withColumn("detectable_effect", mde_numerator / F.sqrt("users"))
        .withColumn(
            "users_needed",
            F.ceil(F.try_divide(mde_numerator, lift * F.col("rate")) ** 2),
        )
        .drop("variance")
    )


def _compute_arm_rates(
    feed: DataFrame, period: Period, arms: Sequence[int] | None
) -> DataFrame:
    """Compute each arm's mean and pooled CTR and their user-level variances, over units with views."""
    rate = F.expr("sum(likes) / sum(views)")
    linearized_variance = (
        F.var_samp("likes")
        - 2 * rate * F.covar_samp("likes", "views")
        + rate**2 * F.var_samp("views")
    )
    # When all CTRs are equal the three terms cancel, so return exactly 0 to avoid floating-point error.
    pooled_variance = F.when(F.var_samp("ctr") == 0, 0.0).otherwise(
        linearized_variance / F.avg("views") ** 2
    )
    return (
        experiment_units(feed, period, arms)
        .filter("views > 0")
        .groupBy("exp_group")
        .agg(
            F.count("*").alias("users"),
            F.avg("ctr").alias("mean_ctr"),
            F.var_samp("ctr").alias("mean_variance"),
            rate.alias("pooled_ctr"),
            pooled_variance.alias("pooled_variance"),
        )
    )

"""Split an arm into two subgroups with different like rates by fitting a two-component binomial mixture.

Fitting uses expectation-maximisation (EM), with one Spark aggregation over all units per iteration. EM only
finds a local optimum and can take hundreds of iterations to converge, so the initial parameters are chosen
by a multi-start search on a coarse, bounded-size histogram of the units.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.operators.joins import skew_aware_join
from feedscope.operators.reshape import create_small_df
from feedscope.session import materialize

_PARAMETERS = ("rate_low", "rate_high", "weight_high")
_PARAMETERS_SCHEMA = (
    "exp_group int, rate_low double, rate_high double, weight_high double"
)
_FIT_SCHEMA = (
    "exp_group int, users bigint, pooled_rate double, "
    "rate_low double, rate_high double, weight_high double, mean_log_likelihood double"
)

# Rates and weights are clipped to [_EPSILON, 1 - _EPSILON] to keep logarithms finite.
_EPSILON = 1e-12

# Convergence threshold: stop when no arm's mean log-likelihood improves by more than this.
_TOLERANCE = 1e-5

# Stages of the multi-start search, as (EM iterations to run, top candidates to keep).
_SEARCH_SCHEDULE = ((20, 24), (100, 4), (500, 1))


def _to_binomial_trials(units: DataFrame) -> DataFrame:
    """Return units with views as binomial outcomes. Likes are capped at views, since a view can only be liked once."""
    return units.filter("views > 0").withColumn("likes", F.least("likes", "views"))


def fit_rate_mixture(units: DataFrame) -> DataFrame:
    """Fit the mixture per arm, returning both like rates, the high-rate weight and the mean log-likelihood."""
    spark = units.sparkSession
    outcome_counts = materialize(
        _to_binomial_trials(units)
        .groupBy("exp_group", "likes", "views")
        .agg(F.count("*").alias("users"))
    )
    params_by_arm = _find_initial_parameters(outcome_counts)
    prev_log_likelihood = dict.fromkeys(params_by_arm, -np.inf)
    while True:
        params_df = create_small_df(
            spark,
            [(arm, *params) for arm, params in params_by_arm.items()],
            _PARAMETERS_SCHEMA,
        )
        em_results = _em_step(
            skew_aware_join(
                outcome_counts, params_df, ["exp_group"], table_rows=len(params_by_arm)
            )
        ).collect()
        if all(
            row.mean_log_likelihood - prev_log_likelihood[row.exp_group] <= _TOLERANCE
            for row in em_results
        ):
            fits = [
                (
                    row.exp_group,
                    row.users,
                    row.pooled_rate,
                    *params_by_arm[row.exp_group],
                    row.mean_log_likelihood,
                )
                for row in em_results
            ]
            return create_small_df(spark, fits, _FIT_SCHEMA)
        prev_log_likelihood = {
            row.exp_group: row.mean_log_likelihood for row in em_results
        }
        params_by_arm = {
            row.exp_group: _in_order(*(row[name] for name in _PARAMETERS))
            for row in em_results
        }


def subgroup_probabilities(units: DataFrame, fits: DataFrame) -> DataFrame:
    """Return each unit's posterior probability of belonging to its arm's high-rate component."""
    scored = _with_posterior(
        skew_aware_join(
            _to_binomial_trials(units),
            fits.select("exp_group", *_PARAMETERS),
            ["exp_group"],
        )
    )
    return scored.select("exp_group", "user_id", "high_probability")


def _with_posterior(trials: DataFrame) -> DataFrame:
    """Add `log_likelihood` and `high_probability` to rows with likes, views and the mixture parameters."""
    log_joint_low = F.expr(
        "log1p(-weight_high) + likes * ln(rate_low) + (views - likes) * log1p(-rate_low)"
    )
    log_joint_high = F.expr(
        "ln(weight_high) + likes * ln(rate_high) + (views - likes) * log1p(-rate_high)"
    )
    likelihood_df = trials.withColumn(
        "log_likelihood",
        F.greatest(log_joint_low, log_joint_high)
        + F.log1p(F.exp(-F.abs(log_joint_low - log_joint_high))),
    )
    return likelihood_df.withColumn(
        "high_probability", F.exp(log_joint_high - F.col("log_likelihood"))
    )


def _em_step(outcome_counts: DataFrame) -> DataFrame:
    """Run one EM iteration, returning each arm's pre-update mean log-likelihood and its updated parameters."""
    pooled_rate = F.expr("sum(users * likes) / sum(users * views)")
    high_weights = F.col("users") * F.col("high_probability")
    rate_low, rate_high = (
        F.coalesce(
            F.try_divide(
                F.sum(weights * F.col("likes")), F.sum(weights * F.col("views"))
            ),
            pooled_rate,
        )
        for weights in (F.col("users") - high_weights, high_weights)
    )
    return (
        _with_posterior(outcome_counts)
        .groupBy("exp_group")
        .agg(
            F.sum("users").alias("users"),
            pooled_rate.alias("pooled_rate"),
            F.expr("sum(users * log_likelihood) / sum(users)").alias(
                "mean_log_likelihood"
            ),
            rate_low.alias("rate_low"),
            rate_high.alias("rate_high"),
            (F.sum(high_weights) / F.sum("users")).alias("weight_high"),
        )
    )


def _in_order(rate_low: float, rate_high: float, weight_high: float) -> list[float]:
    ordered = (
        (rate_low, rate_high, weight_high)
        if rate_low <= rate_high
        else (rate_high, rate_low, 1 - weight_high)
    )
    return np.clip(ordered, _EPSILON, 1 - _EPSILON).tolist()


def _find_initial_parameters(outcome_counts: DataFrame) -> dict[int, list[float]]:
    """Choose each arm's initial parameters by running multi-start EM on its histogram.

    Bins span 0.25 in log2(views) and half a standard error in like rate, with at most 805 rate bins per
    views bin. An arm therefore has a few thousand bins regardless of data volume, and never over 203,000.
    """
    views_bin = F.expr("floor(4 * log2(views))")
    rate_bin = F.round(
        F.expr("asin(sqrt(likes / views))")
        * F.least(4 * F.pow(2, views_bin / 8), F.lit(512))
    )
    means = [
        F.expr(f"sum(users * {name}) / sum(users)").alias(name)
        for name in ("likes", "views")
    ]
    bins = (
        outcome_counts.groupBy("exp_group", views_bin, rate_bin)
        .agg(F.sum("users").alias("users"), *means)
        .toArrow()
    )
    bins = bins.sort_by([("views", "ascending"), ("likes", "ascending")])
    arms, users, likes, views = (
        bins[name].to_numpy() for name in ("exp_group", "users", "likes", "views")
    )
    return {
        int(arm): _run_multistart_em(
            *(column[arms == arm] for column in (users, likes, views))
        )
        for arm in np.unique(arms)
    }


def _run_multistart_em(
    users: np.ndarray, likes: np.ndarray, views: np.ndarray
) -> list[float]:
    """Run vectorized multi-start EM on one histogram and return the parameters with the highest likelihood."""
    smoothed_rate = (likes + 0.25) / (views + 0.5)
    quantile_probs = np.linspace(0, 1, 9)
    # View-weighted quantiles include the rates of very active accounts, which tend to form their own component.
    initial_rates = np.unique(
        [
            np.quantile(smoothed_rate, quantile_probs, weights=w, method="inverted_cdf")
            for w in (users, users * views)
        ]
    )
    initial_params = [
        (low, high, weight)
        for low in initial_rates
        for high in initial_rates[initial_rates >= low]
        for weight in (0.03, 0.5, 0.97)
    ]
    candidates = np.array(initial_params).T
    for num_iterations, top_k in _SEARCH_SCHEDULE:
        for _ in range(num_iterations):
            low, high, weight = np.clip(candidates, _EPSILON, 1 - _EPSILON)[:, :, None]
            log_joint_low = (
                np.log1p(-weight)
                + likes * np.log(low)
                + (views - likes) * np.log1p(-low)
            )
            log_joint_high = (
                np.log(weight)
                + likes * np.log(high)
                + (views - likes) * np.log1p(-high)
            )
            log_likelihood = np.logaddexp(log_joint_low, log_joint_high)
            high_weights = users * np.exp(log_joint_high - log_likelihood)
            rates = [
                weights @ likes / (weights @ views + _EPSILON)
                for weights in (users - high_weights, high_weights)
            ]
            candidates = np.array([*rates, high_weights.sum(axis=1) / users.sum()])
        candidates = candidates[
            :, np.argsort(-(log_likelihood @ users), kind="stable")[:top_k]
        ]
    return _in_order(*candidates[:, 0])

"""Regression analysis of how the treatment effect on click-through rate varies with user attributes."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.functions.measures import count_likes, count_views, ctr
from feedscope.functions.times import Period
from feedscope.operators.experiments.units import Pair, filter_experiment_rows
from feedscope.operators.reshape import create_small_df

_MAX_TRAITS = 12


def default_traits() -> dict[str, Column]:
    return {
        "young": F.col("age").between(0, 24),
        "ios": F.col("os") == "iOS",
        "gender_1": F.col("gender") == 1,
        "ads": F.col("source") == "ads",
    }


def effect_regression(
    feed: DataFrame,
    period: Period,
    pair: Pair,
    traits: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Fit an OLS regression of unit CTR on treatment, traits and treatment-trait interactions, with standard errors.

    A unit has a trait if any of its rows meets the condition. Since all features are binary, Spark aggregates the
    units into at most 2^(traits + 1) cells, whose counts, means and variances are sufficient for an exact fit.
    Estimates are null if the design matrix is rank-deficient or there are no residual degrees of freedom.
    """
    traits = default_traits() if traits is None else traits
    if len(traits) > _MAX_TRAITS:
        raise ValueError(f"Give at most {_MAX_TRAITS} traits.")
    cell_stats = (
        filter_experiment_rows(feed, period, pair.arms)
        .groupBy("exp_group", "user_id")
        .agg(
            count_likes(),
            count_views(),
            *[
                (F.count_if(condition) > 0).alias(name)
                for name, condition in traits.items()
            ],
        )
        .filter("views > 0")
        .groupBy((F.col("exp_group") == pair.treat).alias("treated"), *traits)
        .agg(
            F.count("*").alias("units"),
            F.avg(ctr()).alias("mean"),
            F.var_pop(ctr()).alias("variance"),
        )
        .toArrow()
    )
    counts, means, variances, treated = (
        cell_stats[name].to_numpy() for name in ("units", "mean", "variance", "treated")
    )
    features = {"intercept": np.ones(len(counts)), "treated": treated}
    features |= {name: cell_stats[name].to_numpy() for name in traits}
    features |= {f"treated_{name}": treated & features[name] for name in traits}

    estimates = _fit_least_squares(
        np.column_stack(list(features.values())), counts, means, variances
    )
    rows = [
        (term, int(counts.sum()), *estimate)
        for term, estimate in zip(features, estimates, strict=True)
    ]
    return create_small_df(
        feed.sparkSession,
        rows,
        "term string, units bigint, coefficient double, std_error double",
    )


def _fit_least_squares(
    design_matrix: np.ndarray,
    counts: np.ndarray,
    means: np.ndarray,
    variances: np.ndarray,
) -> list:
    """Return each term's coefficient and classical standard error, given a design matrix with one row per cell."""
    num_terms = design_matrix.shape[1]
    dof = counts.sum() - num_terms
    if dof < 1 or np.linalg.matrix_rank(design_matrix) < num_terms:
        return [(None, None)] * num_terms
    weights = np.sqrt(counts)
    pseudoinverse = np.linalg.pinv(design_matrix * weights[:, None])
    coefficients = pseudoinverse @ (means * weights)
    residual_variance = (
        counts @ (variances + (means - design_matrix @ coefficients) ** 2) / dof
    )
    std_errors = np.sqrt(residual_variance * (pseudoinverse**2).sum(axis=1))
    return np.column_stack([coefficients, std_errors]).tolist()

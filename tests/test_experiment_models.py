"""Test treatment effect models against simulated effects and brute-force reference implementations."""

from datetime import date

import numpy as np
import pytest

from feedscope.functions.times import Period
from feedscope.jobs.experiments import fit_ctr_mixture
from feedscope.operators.experiments.mixture import fit_rate_mixture
from feedscope.operators.experiments.profiles import build_unit_profiles
from feedscope.operators.experiments.regression import effect_regression
from feedscope.operators.experiments.subgroups import discover_subgroups
from feedscope.operators.experiments.units import Pair
from feedscope.operators.reshape import create_small_df
from feedscope.sources.app_data import AppData
from tests.support import (
    collect_by_key,
    make_feed_df,
    message,
    make_messages_df,
    collect_sorted_tuples,
    unit,
    view,
    write_tables,
)

WEEK = Period(date(2022, 11, 2), date(2022, 11, 8))
PAIR = Pair(1, 2)


def mean_log_likelihood(
    counts: np.ndarray, rate_low, rate_high, weight_high
) -> np.ndarray:
    likes, views = np.minimum(*counts.T), counts[:, 1]
    rate_low, rate_high, weight_high = (
        np.asarray(parameter)[..., None]
        for parameter in (rate_low, rate_high, weight_high)
    )
    components = ((rate_low, 1 - weight_high), (rate_high, weight_high))
    log_probs = [
        np.log(weight) + likes * np.log(rate) + (views - likes) * np.log1p(-rate)
        for rate, weight in components
    ]
    return np.logaddexp(*log_probs).mean(axis=-1)


def grid_search_log_likelihood(counts: np.ndarray) -> float:
    observed_rates = np.minimum(*counts.T) / counts[:, 1]
    rates = np.clip(
        [*np.linspace(0, 1, 81), *observed_rates[counts[:, 1] > 500]], 1e-9, 1 - 1e-9
    )
    weights = np.array([0.003, 0.01, 0.02, *np.linspace(0.05, 0.5, 10)])[:, None]
    return max(
        mean_log_likelihood(counts, rate_low, rates, weights).max()
        for rate_low in rates
    )


def test_mixture_fit_maximizes_likelihood(spark):
    rng = np.random.default_rng(10)

    def simulate_users(num_users: int, rate: float) -> list:
        return [
            (int(rng.binomial(views, rate)), int(views))
            for views in rng.integers(1, 60, num_users)
        ]

    arms = [
        simulate_users(90, 0.1) + simulate_users(40, 0.4),
        simulate_users(120, 0.2),
        simulate_users(60, 0.17) + simulate_users(60, 0.25),
        simulate_users(60, 0.15) + simulate_users(60, 0.3) + [(500, 100_000)],
        simulate_users(100, 0.2) + [(20_000, 100_000), (21_000, 100_000)],
        simulate_users(40, 0.05) + simulate_users(40, 0.4) + simulate_users(30, 0.9),
        [(0, 5), (0, 9)],
        [(7, 3)],
        [(0, 4), (4, 4), (9, 4)],
    ]
    rows = [
        (group, *counts) for group, arm in enumerate(arms) for counts in [*arm, (2, 0)]
    ]
    fits = collect_by_key(
        fit_rate_mixture(
            create_small_df(spark, rows, "exp_group int, likes bigint, views bigint")
        ),
        "exp_group",
    )
    for group, arm in enumerate(arms):
        fit, counts = fits[group], np.array(arm)
        assert (
            fit.users == len(arm)
            and 0 <= fit.rate_low <= fit.rate_high <= 1
            and 0 <= fit.weight_high <= 1
        )
        assert fit.pooled_rate == pytest.approx(
            np.minimum(*counts.T).sum() / counts[:, 1].sum()
        )
        log_likelihood = mean_log_likelihood(
            counts, fit.rate_low, fit.rate_high, fit.weight_high
        )
        assert fit.mean_log_likelihood == pytest.approx(log_likelihood, rel=0, abs=1e-8)
        assert log_likelihood >= grid_search_log_likelihood(counts) - 1e-4
    assert (fits[0].rate_low, fits[0].rate_high, fits[0].weight_high) == pytest.approx(
        (0.1, 0.4, 40 / 130), abs=0.04
    )


def test_mixture_job_writes_subgroup_probability_per_user(spark, tmp_path):
    rows = [
        row
        for user_id in range(6)
        for row in unit(2, user_id, 18 if user_id < 2 else 1, 20)
    ]
    fit_ctr_mixture(
        AppData(spark, write_tables(tmp_path, feed_actions=rows)),
        str(tmp_path),
        WEEK,
        [1, 2],
    )
    stored_rows = collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "subgroup_probabilities"))
    )
    assert stored_rows == [
        (2, user_id, pytest.approx(float(user_id < 2), abs=1e-6))
        for user_id in range(6)
    ]


def test_regression_matches_unit_level_ols(spark):
    rng = np.random.default_rng(11)
    flags = rng.integers(0, 2, (150, 5))
    likes = rng.integers(0, 9, 150)
    rows = [*unit(1, 900, 2, 0), *unit(3, 901, 1, 1)]
    for user_id, (treated, young, ios, gender, ads) in enumerate(flags.tolist()):
        rows += unit(
            1 + treated,
            user_id,
            likes[user_id],
            8,
            age=None,
            os="ios",
            gender=None,
            source=None,
        )
        covariates = dict(
            age=(-1, 24)[young],
            os=("Android", "iOS")[ios],
            gender=gender,
            source=("Ads", "ads")[ads],
        )
        rows += [
            view(
                user_id, "2022-11-08", exp_group=1 + treated, action=None, **covariates
            )
        ]
        rows += [
            view(user_id, "2022-11-09", exp_group=1 + treated, age=20, source="ads")
        ]

    design_matrix = np.column_stack([np.ones(150), flags, flags[:, :1] * flags[:, 1:]])
    coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, likes / 8)
    std_errors = np.sqrt(
        rss / 140 * np.diag(np.linalg.inv(design_matrix.T @ design_matrix))
    )

    actual = collect_by_key(
        effect_regression(make_feed_df(spark, rows), WEEK, PAIR), "term"
    )
    covariates = ["young", "ios", "gender_1", "ads"]
    terms = [
        "intercept",
        "treated",
        *covariates,
        *(f"treated_{covariate}" for covariate in covariates),
    ]
    assert {term: tuple(row[1:]) for term, row in actual.items()} == {
        term: pytest.approx((150, coefficient, std_error))
        for term, coefficient, std_error in zip(terms, coefficients, std_errors)
    }


def test_rank_deficient_regression_returns_null_estimates(spark):
    feed = make_feed_df(
        spark,
        [
            row
            for user_id in range(30)
            for row in unit(1 + user_id % 2, user_id, user_id % 3, 4)
        ],
    )
    assert (
        collect_sorted_tuples(
            effect_regression(feed, WEEK, PAIR), "units", "coefficient", "std_error"
        )
        == [(30, None, None)] * 10
    )


def make_experiment_logs(spark, lift) -> tuple:
    """Simulate feed and message logs where treatment shifts a user's like rate by `lift(is_young, is_prior_sender)`."""
    rng = np.random.default_rng(12)
    feed_rows, message_rows = [], []
    for user_id in range(1600):
        treated = user_id % 2
        is_prior_sender = rng.random() < 0.5
        age = None if user_id % 50 == 0 else int(rng.integers(18, 44))
        rate = 0.3 + treated * lift(age is not None and age <= 30, is_prior_sender)
        feed_rows += unit(
            1 + treated,
            user_id,
            rng.binomial(20, rate),
            20,
            age=age,
            city=(None, "Alder", "Birch")[user_id % 3],
        )
        message_rows += [
            message(user_id, 5000, "2022-10-30" if is_prior_sender else "2022-11-03")
        ]
    return make_feed_df(spark, feed_rows), make_messages_df(spark, message_rows)


def test_subgroup_discovery_recovers_simulated_rule(spark):
    logs = make_experiment_logs(
        spark,
        lambda is_young, is_prior_sender: 0.3 * is_prior_sender if is_young else -0.15,
    )
    tree = collect_by_key(discover_subgroups(*logs, WEEK, PAIR), "rule")
    assert {rule: row.verdict for rule, row in tree.items() if row.is_leaf} == {
        "age > 30 or unknown": "hurt",
        "age <= 30; earlier_messages_sent <= 0": "unclear",
        "age <= 30; earlier_messages_sent > 0": "helped",
    }
    assert tree["age > 30 or unknown"].effect == pytest.approx(-0.15, abs=0.03)
    assert all(row.split_p_value < 1e-6 for row in tree.values() if row.parent_node)
    assert (
        sum(row.units for row in tree.values() if row.is_leaf)
        == tree["all users"].units
        == 1600
    )


def test_spurious_subgroups_are_not_significant(spark):
    tree_df = discover_subgroups(
        *make_experiment_logs(spark, lambda *_: 0), WEEK, PAIR, depth=2, split_alpha=1
    )
    assert collect_sorted_tuples(tree_df, "verdict") == [("unclear",)] * 7


def test_subgroup_discovery_does_not_split_on_noise_by_default(spark):
    assert collect_sorted_tuples(
        discover_subgroups(*make_experiment_logs(spark, lambda *_: 0), WEEK, PAIR),
        "rule",
    ) == [("all users",)]


def test_sample_experiment_has_leaf_with_positive_effect(spark, sample_data):
    data = AppData(spark, str(sample_data / "sf0.1"))
    assert ("helped",) in collect_sorted_tuples(
        discover_subgroups(data.feed, data.messages, WEEK, PAIR).filter("is_leaf"),
        "verdict",
    )


def test_profiles_support_ctr_above_one_and_long_lookback_periods(spark):
    rows = [*unit(1, 1, 0, 1), *unit(1, 1, 5, 1, "2022-10-30"), view(1, "2022-07-30")]
    profiles_df = build_unit_profiles(
        make_feed_df(spark, rows), make_messages_df(spark), WEEK, PAIR, earlier_days=100
    )
    assert collect_sorted_tuples(profiles_df, "earlier_ctr", "earlier_active_days") == [
        (3, 2)
    ]

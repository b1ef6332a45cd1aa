"""Check the two-sample tests and distribution summaries against worked examples and brute-force results."""

import random
from datetime import date
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedscope.functions.times import Period
from feedscope.operators.experiments import shapes, two_sample, units
from feedscope.operators.experiments.units import Pair
from feedscope.operators.reshape import create_small_df
from feedscope.plans.experiments import queries
from tests.awkward_tables import write_edge_case_tables
from tests.support import collect_by_key, make_feed_df, collect_sorted_tuples, unit

WEEK = Period(date(2022, 11, 2), date(2022, 11, 8))
CONTROL = [0.1, 0.2, 0.2, 0.4]
TREAT = [0.2, 0.5, 0.6, 0.7, 1.0]


def run(spark, test, **comparisons) -> dict:
    rows = [
        (name, is_treat, value)
        for name, arms in comparisons.items()
        for is_treat, values in zip((False, True), arms, strict=True)
        for value in values
    ]
    return collect_by_key(
        test(
            create_small_df(spark, rows, "name string, is_treat boolean, value double"),
            ["name"],
        ),
        "name",
    )


@pytest.mark.parametrize(
    ("test", "expected"),
    [
        (
            two_sample.student_test,
            {"statistic": -2.375955, "df": 7, "p_value": 0.049174},
        ),
        (
            two_sample.welch_test,
            {"statistic": -2.590317, "df": 5.669754, "p_value": 0.043387},
        ),
        (two_sample.mann_whitney, {"statistic": 2, "z": 1.868523, "p_value": 0.061689}),
        (
            two_sample.kolmogorov_smirnov,
            {"statistic": 0.8, "at_value": 0.4, "p_value": 0.116310},
        ),
    ],
)
def test_two_sample_tests_match_worked_example(spark, test, expected):
    actual = run(
        spark, test, example=([*CONTROL, None], TREAT), swapped=(TREAT, CONTROL)
    )
    assert {name: actual["example"][name] for name in expected} == pytest.approx(
        expected, abs=1e-6
    )
    assert (actual["example"].n_control, actual["example"].n_treat) == (4, 5)
    assert actual["swapped"].p_value == pytest.approx(actual["example"].p_value)


@pytest.mark.parametrize(
    ("test", "defined"),
    [
        (two_sample.student_test, {"single", "one_constant"}),
        (two_sample.welch_test, {"one_constant"}),
        (two_sample.mann_whitney, {"single", "one_constant", "both_constant"}),
        (
            two_sample.kolmogorov_smirnov,
            {"single", "one_constant", "both_constant", "all_tied"},
        ),
    ],
)
def test_p_value_is_null_when_test_is_undefined(spark, test, defined):
    actual = run(
        spark,
        test,
        empty_arm=([], TREAT),
        single=([0.3], TREAT),
        one_constant=([0.1] * 7, TREAT),
        both_constant=([0.1] * 7, [0.7] * 3),
        all_tied=([0.1], [0.1]),
    )
    assert {name for name, row in actual.items() if row.p_value is not None} == defined


def test_mann_whitney_u_matches_pairwise_count_across_partitions(spark, as_if_large):
    rng = random.Random(7)
    control, treat = (
        [max(0, rng.randrange(-15, upper_bound)) / 7 for _ in range(300)]
        for upper_bound in (30, 40)
    )
    expected_u = sum((a > b) + (a == b) / 2 for a in control for b in treat)
    assert (
        run(spark, two_sample.mann_whitney, tied=(control, treat))["tied"].statistic
        == expected_u
    )


def test_mann_whitney_does_not_overflow_with_millions_of_ties(spark):
    samples_df = spark.range(6_000_000).selectExpr(
        "id % 2 = 0 AS is_treat", "double(id < 10) AS value"
    )
    result = two_sample.mann_whitney(samples_df, []).first()
    assert (result.statistic, result.p_value) == (3e6 * 3e6 / 2, 1)


def test_compare_arms_defaults_to_mann_whitney_and_accepts_custom_test(spark):
    def compare_maxima(samples_df, by):
        control, treat = (
            F.when(F.col("is_treat") == is_treat, F.col("value"))
            for is_treat in (False, True)
        )
        sample_sizes = F.count(control).alias("n_control"), F.count(treat).alias(
            "n_treat"
        )
        return samples_df.groupBy(*by).agg(
            *sample_sizes, (F.max(treat) - F.max(control)).alias("statistic")
        )

    rows = (
        [(5, value) for value in CONTROL]
        + [(6, value) for value in TREAT]
        + [(7, 99.0)]
    )
    scores_df = create_small_df(spark, rows, "exp_group int, score double")
    assert collect_sorted_tuples(
        two_sample.compare_arms(scores_df, ["score"], [Pair(5, 6)]), "statistic"
    ) == [(2,)]
    custom_result_df = two_sample.compare_arms(
        scores_df, ["score"], [Pair(5, 6), Pair(8, 9)], compare_maxima
    )
    assert collect_sorted_tuples(custom_result_df) == [
        (5, 6, "score", 4, 5, 0.6),
        (8, 9, "score", 0, 0, None),
    ]


def test_fdr_control_flags_all_results_up_to_largest_passing_p_value(spark):
    results_df = create_small_df(
        spark,
        list(enumerate([0.012, 0.025, 0.029, 0.045, 0.9, None])),
        "id int, p_value double",
    )
    flagged_df = two_sample.control_false_discoveries(results_df, ["id"])
    assert collect_sorted_tuples(flagged_df, "id", "is_discovery") == list(
        enumerate([True, True, True, False, False])
    )


def test_linearization_uses_pooled_control_ctr(spark):
    feed_df = make_feed_df(
        spark,
        [*unit(1, 1, 1, 2), *unit(1, 2, 1, 8), *unit(2, 3, 3, 5), *unit(2, 4, 2, 0)],
    )
    actual = collect_sorted_tuples(
        units.linearized_units(feed_df, WEEK, [Pair(1, 2)]),
        "user_id",
        "ctr",
        "control_ctr",
        "linearize_likes",
    )
    assert actual == [
        (1, 0.5, 0.2, 0.6),
        (2, 0.125, 0.2, -0.6),
        (3, 0.6, 0.2, 2),
        (4, None, 0.2, 2),
    ]


def test_qq_normal_handles_single_and_constant_values(spark):
    rows = [
        ("single", 0, 3.0),
        *[("constant", user, 0.1) for user in range(3)],
        ("constant", 9, None),
    ]
    points_df = shapes.qq_normal(
        create_small_df(spark, rows, "name string, user_id int, value double"), ["name"]
    )
    fits = collect_sorted_tuples(
        points_df.filter("normal_quantile = 0"),
        "name",
        "position",
        "slope",
        "intercept",
        "r",
    )
    assert fits == [
        ("constant", 2, 0, pytest.approx(0.1), None),
        ("single", 1, None, None, None),
    ]


def test_qq_normal_matches_brute_force(spark, tmp_path, as_if_large):
    folder = write_edge_case_tables(tmp_path)
    points = queries.qq_normal(spark, folder).collect()
    users = queries.linearized_likes(spark, folder).collect()
    for arm in range(4):
        arm_users = [user for user in users if user.exp_group == arm]
        metrics = {
            "ctr": [user.likes / user.views for user in arm_users if user.views],
            "linearize_likes": [user.linearize_likes for user in arm_users],
        }
        for metric, values in metrics.items():
            values, n = sorted(values), len(values)
            plotting_positions = [
                1 - 0.5 ** (1 / n),
                *((i - 0.3175) / (n + 0.365) for i in range(2, n)),
                0.5 ** (1 / n),
            ]
            quantiles = [NormalDist().inv_cdf(p) for p in plotting_positions]
            fit = [
                *np.polyfit(quantiles, values, 1),
                np.corrcoef(quantiles, values)[0, 1],
            ]
            actual = sorted(point[2:] for point in points if point[:2] == (metric, arm))
            assert np.array(actual) == pytest.approx(
                np.array([[i + 1, values[i], quantiles[i], *fit] for i in range(n)])
            )


def test_histogram_puts_constant_values_in_first_bin(spark):
    result_df = shapes.histogram(
        create_small_df(spark, [(2.0,), (2.0,), (None,)], "value double"), bins=2
    )
    assert collect_sorted_tuples(result_df) == [(0, 2, 2, 2), (1, 2, 2, 0)]


def test_approximate_ctr_quantiles_are_within_rank_tolerance(spark):
    rng = random.Random(8)
    counts = [(rng.randrange(6), rng.randrange(1, 12)) for _ in range(6000)]
    rows = [
        row
        for user, user_counts in enumerate(counts)
        for row in unit(1, user, *user_counts)
    ]
    feed_df = make_feed_df(
        spark, [*rows, *unit(1, -1, 3, 0), *unit(None, -2, 1, 1), *unit(2, 0, 1, 4)]
    ).repartition(3)
    actual = collect_by_key(shapes.daily_ctr_quantiles(feed_df), "exp_group", "pct")
    ctrs = sorted(likes / views for likes, views in counts)
    assert len(actual) == 10
    for percent in (5, 25, 50, 75, 95):
        assert (
            actual[1, percent].users == 6000
            and actual[1, percent].ctr in ctrs[60 * percent - 10 : 60 * percent + 10]
        )
        assert actual[2, percent].ctr == 0.25

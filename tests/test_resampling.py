import random
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedscope.functions.times import Period
from feedscope.jobs.experiments import aa_test, resample_users
from feedscope.operators.experiments.pooled import delta_method_tests
from feedscope.operators.experiments.resampling import (
    UnitPool,
    bootstrap_ctr_interval,
    run_trial_tests,
)
from feedscope.operators.experiments.units import Pair
from feedscope.sources.app_data import AppData
from tests.support import (
    collect_by_key,
    make_feed_df,
    collect_sorted_tuples,
    unit,
    write_tables,
)

WEEK = Period(date(2022, 11, 2), date(2022, 11, 8))
PAIR = Pair(2, 3)
EXCLUDED_UNIT_ROWS = [
    *unit(2, 900, 3, 0),
    *unit(None, 901, 1, 1),
    *unit(2, 902, 1, 1, "2022-11-09"),
]


def make_random_counts(seed: int, num_users: int) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    return [(rng.randrange(5), rng.randrange(4, 14)) for _ in range(num_users)]


def arm(exp_group: int, counts: list[tuple[int, int]]) -> list[dict]:
    return [
        row
        for user, user_counts in enumerate(counts)
        for row in unit(exp_group, user, *user_counts)
    ]


def test_stored_draws_are_complete_uniform_and_match_summary(spark, tmp_path):
    rows = [*arm(2, make_random_counts(1, 40)), *arm(3, [(1, 2)]), *EXCLUDED_UNIT_ROWS]
    data = AppData(spark, write_tables(tmp_path, feed_actions=rows))
    summary = collect_by_key(
        resample_users(data, str(tmp_path), WEEK, [2, 3, 4], 20, 400),
        "exp_group",
        "user_id",
    )
    draws = collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "draws")), "trial", "exp_group", "user_id"
    )

    assert Counter(draw[:2] for draw in draws) == {
        (trial, group): 20 for trial in range(400) for group in (2, 3)
    }
    assert {key: row.times_drawn for key, row in summary.items()} == Counter(
        draw[1:] for draw in draws
    )
    assert {key: row.trials_drawn for key, row in summary.items()} == Counter(
        draw[1:] for draw in set(draws)
    )
    assert (
        15
        < sum((summary[2, user].times_drawn - 200) ** 2 / 200 for user in range(40))
        < 75
    )
    expected_with_replacement = 400 * (1 - (1 - 1 / 40) ** 20)
    assert np.mean(
        [summary[2, user].trials_drawn for user in range(40)]
    ) == pytest.approx(expected_with_replacement, rel=0.02)


def test_draw_counts_include_unsampled_units(spark):
    pool = UnitPool.of(make_feed_df(spark, arm(2, make_random_counts(1, 3))), WEEK, [2])
    assert collect_sorted_tuples(
        pool.draw_counts(pool.draw(1, 1)), "times_drawn", "trials_drawn"
    ) == [(0, 0), (0, 0), (1, 1)]


def test_draws_depend_on_seed_but_not_row_order_or_partitioning(spark, request):
    rows = [*arm(2, make_random_counts(1, 30)), *arm(3, make_random_counts(2, 25))]
    pool = UnitPool.of(make_feed_df(spark, rows), WEEK, PAIR.arms)
    draws, other_seed_draws = (
        collect_sorted_tuples(pool.draw(5, 20, seed)) for seed in (0, 1)
    )
    request.getfixturevalue("as_if_large")
    repartitioned_pool = UnitPool.of(
        make_feed_df(spark, rows[::-1]).repartition(7), WEEK, PAIR.arms
    )
    assert (
        collect_sorted_tuples(repartitioned_pool.draw(5, 20))
        == draws
        != other_seed_draws
    )


def test_trial_statistics_match_students_t_test(spark):
    pool = UnitPool.of(
        make_feed_df(
            spark,
            [*arm(2, make_random_counts(1, 30)), *arm(3, make_random_counts(2, 25))],
        ),
        WEEK,
        PAIR.arms,
    )
    draws_df = pool.draw(10, 15)
    samples = np.array(collect_sorted_tuples(draws_df, "trial", "exp_group", "ctr"))[
        :, 2
    ].reshape(15, 2, 10)
    expected = -np.diff(samples.mean(axis=2)).ravel() / np.sqrt(
        samples.var(axis=2, ddof=1).sum(axis=1) / 10
    )
    assert [
        statistic
        for _, statistic, _ in collect_sorted_tuples(run_trial_tests(draws_df, PAIR))
    ] == pytest.approx(expected)


@pytest.mark.parametrize(("extra_likes", "low", "high"), [(0, 3.5, 6.5), (1, 80, 100)])
def test_aa_test_passes_for_equal_arms_and_fails_for_unequal_arms(
    spark, tmp_path, extra_likes, low, high
):
    counts = make_random_counts(1, 60)
    rows = [
        *arm(2, counts),
        *arm(3, [(likes + extra_likes, views) for likes, views in counts]),
        *EXCLUDED_UNIT_ROWS,
    ]
    data = AppData(spark, write_tables(tmp_path, feed_actions=rows))
    summary = aa_test(
        data, str(tmp_path), WEEK, PAIR, sample_size=100, trials=3000
    ).first()
    assert (summary.n_a, summary.n_b, summary.trials) == (60, 60, 3000)
    assert summary.mean_a == pytest.approx(
        np.mean([likes / views for likes, views in counts])
    )
    assert low <= summary.significant_pct <= high

    p_values = [
        p
        for (p,) in collect_sorted_tuples(
            spark.read.parquet(str(tmp_path / "trials")), "p_value"
        )
    ]
    bin_counts = [
        count
        for _, count in collect_sorted_tuples(
            spark.read.parquet(str(tmp_path / "p_value_histogram")), "bin", "trials"
        )
    ]
    assert bin_counts == np.histogram(p_values, 10, (0, 1))[0].tolist()
    assert (max(bin_counts) < 370) == (extra_likes == 0)
    ctr_histogram_df = spark.read.parquet(str(tmp_path / "ctr_histogram"))
    assert collect_sorted_tuples(
        ctr_histogram_df.groupBy("exp_group").sum("users")
    ) == [(2, 60), (3, 60)]


def test_bootstrap_matches_numpy_resampling_with_outlier_user(spark):
    arms = {2: [*make_random_counts(3, 59), (10, 250)], 3: make_random_counts(4, 70)}
    rows = [
        row for group, counts in arms.items() for row in arm(group, counts)
    ] + EXCLUDED_UNIT_ROWS
    pairs = [PAIR, Pair(2, 9)]
    actual = collect_sorted_tuples(
        bootstrap_ctr_interval(make_feed_df(spark, rows), WEEK, pairs)
    )

    rng = np.random.default_rng(9)
    resampled_totals = {
        group: rng.choice(counts, (20_000, len(counts))).sum(axis=1).T
        for group, counts in arms.items()
    }
    expected_ci = np.quantile(
        np.divide(*resampled_totals[3]) - np.divide(*resampled_totals[2]),
        [0.025, 0.975],
    )
    expected_effect = np.divide(*np.sum(arms[3], axis=0)) - np.divide(
        *np.sum(arms[2], axis=0)
    )
    assert actual[0][:5] == (2, 3, 60, 70, pytest.approx(expected_effect))
    assert actual[0][5:] == pytest.approx(
        expected_ci, abs=0.04 * (expected_ci[1] - expected_ci[0])
    )
    assert actual[1] == (2, 9, 60, 0, None, None, None)
    assert (
        collect_sorted_tuples(
            bootstrap_ctr_interval(
                make_feed_df(spark, rows[::-1]).repartition(5), WEEK, pairs
            )
        )
        == actual
    )


def test_bootstrap_result_is_independent_of_parallelism(spark, monkeypatch):
    feed_df = make_feed_df(
        spark, [*arm(2, make_random_counts(7, 80)), *arm(3, make_random_counts(8, 80))]
    )
    partition_counts = []
    original_map_in_arrow = type(feed_df).mapInArrow

    def spy_map_in_arrow(df, *args):
        partition_counts.append(df.select(F.spark_partition_id()).distinct().count())
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(type(feed_df), "mapInArrow", spy_map_in_arrow)
    parallel_result = collect_sorted_tuples(
        bootstrap_ctr_interval(feed_df, WEEK, [PAIR])
    )
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    assert collect_sorted_tuples(
        bootstrap_ctr_interval(feed_df, WEEK, [PAIR])
    ) == parallel_result and partition_counts == [4, 1]


def test_delta_method_matches_bootstrap(spark):
    feed_df = make_feed_df(
        spark,
        [
            *arm(2, make_random_counts(5, 300)),
            *arm(3, make_random_counts(6, 200)),
            *EXCLUDED_UNIT_ROWS,
        ],
    )
    analytic, bootstrap = (
        method(feed_df, WEEK, [PAIR]).first()
        for method in (delta_method_tests, bootstrap_ctr_interval)
    )
    assert analytic.effect == pytest.approx(bootstrap.effect)
    tolerance = 0.15 * analytic.std_error
    assert (analytic.ci_low, analytic.ci_high) == pytest.approx(
        (bootstrap.ci_low, bootstrap.ci_high), abs=tolerance
    )

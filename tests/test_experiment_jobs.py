from datetime import date

import pytest

from feedscope.functions.times import Period
from feedscope.jobs import experiments
from feedscope.operators.experiments.units import Pair
from feedscope.sources.app_data import AppData
from tests.support import (
    make_arrow_table,
    append_table_file,
    list_data_files,
    collect_sorted_tuples,
    unit,
    write_tables,
)

WEEK = Period(date(2022, 11, 2), date(2022, 11, 8))
PAIR = Pair(1, 2)


@pytest.fixture
def data(spark, tmp_path):
    """Create an experiment with 40 users per arm and a higher treatment CTR, plus 10 per arm in the prior week."""
    rows = [
        row
        for user_id in range(80)
        for row in unit(1 + user_id % 2, user_id, user_id % 3 + 3 * (user_id % 2), 10)
    ]
    rows += [
        row
        for user_id in range(20)
        for row in unit(1 + user_id % 2, user_id, user_id % 3, 10, "2022-10-26")
    ]
    experiment_rows = [
        (experiment_id, WEEK.first, WEEK.last, 1, 2, 8) for experiment_id in (1, 2)
    ]
    return AppData(
        spark, write_tables(tmp_path, feed_actions=rows, experiments=experiment_rows)
    )


def test_ab_test_detects_lift_and_writes_histograms_for_both_weeks(
    spark, data, tmp_path
):
    results_df = experiments.ab_test(data, str(tmp_path), WEEK, PAIR, num_buckets=8)
    assert (
        collect_sorted_tuples(results_df.filter("p_value < 0.01"), "level", "n_control")
        == [("bucket", 8)] * 2 + [("user", 40)] * 2
    )
    histogram_totals_df = (
        spark.read.parquet(str(tmp_path / "histograms"))
        .groupBy("level", "period", "exp_group")
        .sum("units")
    )
    assert len(collect_sorted_tuples(histogram_totals_df)) == 8
    assert [
        row[-1]
        for row in collect_sorted_tuples(histogram_totals_df.filter("level = 'user'"))
    ] == [40, 40, 10, 10]


def test_linearization_test_writes_chart_data_for_both_metrics(spark, data, tmp_path):
    experiments.linearization_test(data, str(tmp_path), WEEK, [PAIR])
    expected = [
        (metric, group, 40) for metric in ("ctr", "linearize_likes") for group in (1, 2)
    ]
    histograms_df, qq_points_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("histograms", "qq_points")
    )
    assert (
        collect_sorted_tuples(histograms_df.groupBy("metric", "exp_group").sum("users"))
        == expected
    )
    assert (
        collect_sorted_tuples(qq_points_df.groupBy("metric", "exp_group").count())
        == expected
    )


def test_storing_users_from_custom_log_overwrites_only_that_experiment_partition(
    spark, data, tmp_path
):
    target = str(tmp_path / "users")
    experiments.store_registered_users(data, target)
    other_partition_files = list_data_files(f"{target}/experiment_id=2")
    append_table_file(
        tmp_path, "archive", make_arrow_table("feed_actions", unit(4, 7, 1, 2))
    )
    overwritten_df = experiments.store_experiment_users(
        data, target, 1, WEEK, [4], log_table="archive"
    )
    assert collect_sorted_tuples(overwritten_df) == [(1, 4, 7, 1, 2, 0.5)]
    assert (
        spark.read.parquet(target).count() == 81
        and list_data_files(f"{target}/experiment_id=2") == other_partition_files
    )


def test_scorecard_rerun_overwrites_only_selected_experiment(spark, data, tmp_path):
    target = str(tmp_path / "scorecard")
    experiments.store_scorecard(data, target)
    append_table_file(tmp_path, "feed_actions", unit(1, 500, 1, 2))
    experiments.store_scorecard(AppData(spark, data.root), target, [2])
    stored_df = spark.read.parquet(target).filter("metric = 'ctr'")
    assert collect_sorted_tuples(stored_df, "experiment_id", "n_control") == [
        (1, 40),
        (2, 41),
    ]

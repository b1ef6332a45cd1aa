"""Queries that validate the traffic split and analyze the two ranking experiments."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from feedscope.jobs import experiments as jobs
from feedscope.jobs.ad_hoc import run_sql
from feedscope.operators.experiments import (
    comparisons,
    pooled,
    regression,
    resampling,
    shapes,
    split_checks,
    subgroups,
    two_sample,
    units,
)
from feedscope.operators.reshape import by_metric
from feedscope.plans.study import (
    ARMS,
    RANKING_PAIRS,
    EXPERIMENT_WEEK,
    NEW_RANKING_PAIR,
    AA_TEST_PAIR,
    PRE_EXPERIMENT_WEEK,
)
from feedscope.session import new_work_dir
from feedscope.sources.app_data import AppData


def aa_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the false positive rate from 10,000 A/A trials on samples of two untreated arms."""
    return jobs.aa_test(
        AppData(spark, data_dir),
        new_work_dir(spark, "aa-test"),
        PRE_EXPERIMENT_WEEK,
        AA_TEST_PAIR,
    )


def aa_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each user in the untreated arms appears in 10,000 stored samples."""
    output_dir = new_work_dir(spark, "samples")
    return jobs.resample_users(
        AppData(spark, data_dir), output_dir, PRE_EXPERIMENT_WEEK, AA_TEST_PAIR.arms
    )


def aa_pvalue_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of p-values from 10,000 A/A tests."""
    pool = resampling.UnitPool.of(
        AppData(spark, data_dir).feed, PRE_EXPERIMENT_WEEK, AA_TEST_PAIR.arms
    )
    return resampling.p_value_histogram(
        resampling.run_trial_tests(pool.draw(), AA_TEST_PAIR)
    )


def student_ttest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run pairwise Student's t-tests between all arms for the pre-experiment week."""
    return split_checks.pairwise_arm_tests(
        AppData(spark, data_dir).feed, PRE_EXPERIMENT_WEEK
    )


def split_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the five arms for sample ratio mismatch against an equal split, overall and per segment."""
    return split_checks.split_balance(
        AppData(spark, data_dir).feed, PRE_EXPERIMENT_WEEK, ARMS
    )


def arm_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with events in more than one arm."""
    data = AppData(spark, data_dir)
    return split_checks.arm_contamination(data.feed, data.messages)


def ab_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Mann-Whitney and Welch tests for the new ranking at user and bucket level."""
    return jobs.ab_test(
        AppData(spark, data_dir),
        new_work_dir(spark, "ab-test"),
        EXPERIMENT_WEEK,
        NEW_RANKING_PAIR,
    )


def bucket_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median CTR across 500 buckets per arm for the experiment and pre-experiment weeks."""
    counts = units.get_units_with_pre_period(
        AppData(spark, data_dir).feed,
        EXPERIMENT_WEEK,
        PRE_EXPERIMENT_WEEK,
        NEW_RANKING_PAIR.arms,
    )
    return units.compute_bucket_medians(counts, by=["period"])


def linearization_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on CTR and linearized likes for both rankings."""
    output_dir = new_work_dir(spark, "linearization")
    return jobs.linearization_test(
        AppData(spark, data_dir), output_dir, EXPERIMENT_WEEK, RANKING_PAIRS
    )


def linearized_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's linearized likes: actual likes minus those predicted by the control arm's pooled CTR."""
    linearized = units.linearized_units(
        AppData(spark, data_dir).feed, EXPERIMENT_WEEK, RANKING_PAIRS
    )
    return linearized.select(
        "exp_group", "user_id", "likes", "views", "control_ctr", "linearize_likes"
    )


def metric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of CTR and linearized likes per arm, with bin edges shared across arms."""
    linearized = units.linearized_units(
        AppData(spark, data_dir).feed, EXPERIMENT_WEEK, [NEW_RANKING_PAIR]
    )
    metric_values = by_metric(linearized, ["exp_group"], comparisons.RATE_METRICS)
    return shapes.histogram(metric_values, by=["metric"], series=["exp_group"])


def qq_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal Q-Q points and fitted lines for CTR and linearized likes per arm."""
    linearized = units.linearized_units(
        AppData(spark, data_dir).feed, EXPERIMENT_WEEK, RANKING_PAIRS
    )
    metric_values = by_metric(
        linearized, ["exp_group", "user_id"], comparisons.RATE_METRICS
    )
    return shapes.qq_normal(metric_values, by=["metric", "exp_group"])


def ctr_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all feed users by CTR."""
    return shapes.ctr_ranks(AppData(spark, data_dir).feed)


def approx_ctr_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of user CTR per date and arm."""
    return shapes.daily_ctr_quantiles(AppData(spark, data_dir).feed)


def experiment_user_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-user likes, views and CTR for every registered experiment, partitioned by experiment."""
    return jobs.store_registered_users(
        AppData(spark, data_dir), new_work_dir(spark, "experiment-users")
    )


def experiment_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test every registered experiment on four metrics and write the scorecard."""
    return jobs.store_scorecard(
        AppData(spark, data_dir), new_work_dir(spark, "scorecard")
    )


def welch_ttest_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test for the new ranking within each gender, age, OS, source and city segment."""
    return comparisons.segment_tests(
        AppData(spark, data_dir).feed, EXPERIMENT_WEEK, NEW_RANKING_PAIR
    )


def segment_discoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the per-segment results that remain significant at a 5% false discovery rate."""
    segment_columns = ["dimension", "dimension_value"]
    results = welch_ttest_by_segment(spark, data_dir).select(
        *segment_columns, "statistic", "p_value"
    )
    return two_sample.control_false_discoveries(results, segment_columns)


def mann_whitney_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Mann-Whitney U test between control and treatment for each date in the log."""
    return comparisons.daily_rank_tests(AppData(spark, data_dir).feed, NEW_RANKING_PAIR)


def custom_distribution_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare arms using a custom test and metrics: Kolmogorov-Smirnov on likes, views and CTR."""
    counts = units.experiment_units(
        AppData(spark, data_dir).feed, EXPERIMENT_WEEK, NEW_RANKING_PAIR.arms
    )
    results = two_sample.compare_arms(
        counts,
        ["likes", "views", "ctr"],
        [NEW_RANKING_PAIR],
        two_sample.kolmogorov_smirnov,
    )
    return results.drop(*units.PAIR_COLUMNS)


def pre_period_adjusted_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test for both rankings after covariate adjustment using each user's pre-experiment week."""
    return comparisons.adjusted_tests(
        AppData(spark, data_dir).feed, EXPERIMENT_WEEK, RANKING_PAIRS
    )


def cumulative_ab_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test linearized likes on cumulative data through the end of each experiment day."""
    return comparisons.cumulative_tests(
        AppData(spark, data_dir).feed, EXPERIMENT_WEEK, RANKING_PAIRS
    )


def messenger_guardrail_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each ranking's effect on messaging activity as a guardrail metric."""
    data = AppData(spark, data_dir)
    return comparisons.messenger_guardrail_tests(
        data.feed, data.messages, EXPERIMENT_WEEK, RANKING_PAIRS
    )


def bootstrap_ctr_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each ranking's effect on pooled CTR."""
    return resampling.bootstrap_ctr_interval(
        AppData(spark, data_dir).feed, EXPERIMENT_WEEK, RANKING_PAIRS
    )


def delta_method_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ranking's effect on pooled CTR in one pass, with a delta-method confidence interval and p-value."""
    return pooled.delta_method_tests(
        AppData(spark, data_dir).feed, EXPERIMENT_WEEK, RANKING_PAIRS
    )


def experiment_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the minimum detectable effect of a one-week experiment and the sample size needed for a 5% lift."""
    return pooled.detectable_effects(AppData(spark, data_dir).feed, PRE_EXPERIMENT_WEEK)


def parameterized_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each arm's DAU and daily pooled CTR in SQL, passing dates and arms as bind parameters."""
    statement = """
        SELECT dt, exp_group, count(DISTINCT user_id) AS users,
               try_divide(count_if(action = 'like'), count_if(action = 'view')) AS ctr
        FROM {feed}
        WHERE dt BETWEEN :first AND :last AND exp_group IN (:control, :treat)
        GROUP BY dt, exp_group
    """
    return run_sql(
        AppData(spark, data_dir),
        statement,
        asdict(EXPERIMENT_WEEK) | asdict(NEW_RANKING_PAIR),
    )


def treatment_ctr_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a two-component CTR mixture model to the new ranking's arm, and to control for comparison."""
    output_dir = new_work_dir(spark, "mixture")
    return jobs.fit_ctr_mixture(
        AppData(spark, data_dir), output_dir, EXPERIMENT_WEEK, NEW_RANKING_PAIR.arms
    )


def treatment_effect_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression to find the user attributes associated with CTR gains or losses under the new ranking."""
    return regression.effect_regression(
        AppData(spark, data_dir).feed, EXPERIMENT_WEEK, NEW_RANKING_PAIR
    )


def treatment_subgroup_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find interpretable subgroups with positive or negative treatment effects, validated on held-out users."""
    data = AppData(spark, data_dir)
    return subgroups.discover_subgroups(
        data.feed, data.messages, EXPERIMENT_WEEK, NEW_RANKING_PAIR
    )

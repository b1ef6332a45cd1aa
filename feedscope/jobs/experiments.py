"""Experiment analysis jobs that save test results and chart data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.functions.times import Period
from feedscope.operators.experiments import comparisons, mixture, resampling, units
from feedscope.operators.experiments.resampling import SAMPLE_SIZE, TRIALS, UnitPool
from feedscope.operators.experiments.shapes import histogram, qq_normal
from feedscope.operators.experiments.units import NUM_BUCKETS, PAIR_COLUMNS, Pair
from feedscope.operators.reshape import by_metric
from feedscope.session import materialize
from feedscope.sources.app_data import FEED_TABLE, AppData
from feedscope.sources.results import save_table, save_tables
from feedscope.sources.tables import PartitionedTable


def aa_test(
    data: AppData,
    output: str,
    period: Period,
    pair: Pair,
    sample_size: int = SAMPLE_SIZE,
    trials: int = TRIALS,
    alpha: float = resampling.ALPHA,
    seed: int = 0,
) -> DataFrame:
    """Validate a split with an A/A test: measure how often samples of untreated arms differ significantly in CTR."""
    pool = UnitPool.of(data.feed, period, pair.arms)
    tests_df = save_table(
        resampling.run_trial_tests(pool.draw(sample_size, trials, seed), pair),
        output,
        "trials",
    )
    ctr_df = pool.units.withColumnRenamed("ctr", "value")
    return save_tables(
        data.spark,
        output,
        summary=lambda: resampling.summarize_aa_trials(
            pool, tests_df, pair, trials, alpha
        ),
        ctr_histogram=lambda: histogram(ctr_df, series=["exp_group"]),
        p_value_histogram=lambda: resampling.p_value_histogram(tests_df),
    )["summary"]


def resample_users(
    data: AppData,
    output: str,
    period: Period,
    arms: Sequence[int],
    sample_size: int = SAMPLE_SIZE,
    trials: int = TRIALS,
    seed: int = 0,
) -> DataFrame:
    """Save reproducible samples of each arm's users for repeated tests. Returns how often each user was sampled."""
    pool = UnitPool.of(data.feed, period, arms)
    samples_df = pool.draw(sample_size, trials, seed)
    save_table(samples_df, output, "draws")
    # Recomputing the samples gives the same rows already grouped by trial, which isn't guaranteed when reading back.
    return pool.draw_counts(samples_df)


def ab_test(
    data: AppData,
    output: str,
    period: Period,
    pair: Pair,
    num_buckets: int = NUM_BUCKETS,
    days_earlier: int = comparisons.PRE_PERIOD_DAYS,
) -> DataFrame:
    """Evaluate a treatment with Mann-Whitney and Welch tests on user-level and bucket-level CTR.

    The histograms also cover the pre-period (`period` shifted back by `days_earlier`) to check baseline balance.
    """
    units_df = materialize(
        units.get_units_with_pre_period(
            data.feed, period, period.earlier(days_earlier), pair.arms
        )
    )
    ctr_df = materialize(
        comparisons.compute_user_and_bucket_rates(units_df, num_buckets, ["period"])
    )
    return save_tables(
        data.spark,
        output,
        tests=lambda: comparisons.run_rank_and_mean_tests(
            ctr_df.filter(F.col("period") == units.EXPERIMENT), pair
        ),
        histograms=lambda: histogram(
            ctr_df, ["period", "level"], ["exp_group"], count_name="units"
        ),
    )["tests"]


def linearization_test(
    data: AppData, output: str, period: Period, pairs: Sequence[Pair]
) -> DataFrame:
    """Compare Welch's test results for user-level CTR and linearized likes, the more sensitive metric."""
    linearized_df = materialize(units.linearized_units(data.feed, period, pairs))
    metrics_df = by_metric(
        linearized_df, [*PAIR_COLUMNS, "exp_group", "user_id"], comparisons.RATE_METRICS
    )
    return save_tables(
        data.spark,
        output,
        tests=lambda: comparisons.run_linearization_tests(linearized_df, pairs),
        histograms=lambda: histogram(
            metrics_df, [*PAIR_COLUMNS, "metric"], ["exp_group"]
        ),
        qq_points=lambda: qq_normal(metrics_df, [*PAIR_COLUMNS, "metric", "exp_group"]),
    )["tests"]


def fit_ctr_mixture(
    data: AppData, output: str, period: Period, arms: Sequence[int]
) -> DataFrame:
    """Fit a two-component CTR mixture per arm and save each user's probability of being in the high-CTR subgroup."""
    units_df = materialize(units.experiment_units(data.feed, period, arms))
    fits_df = mixture.fit_rate_mixture(units_df)
    save_table(
        mixture.subgroup_probabilities(units_df, fits_df),
        output,
        "subgroup_probabilities",
    )
    return save_table(fits_df, output, "fits")


def store_experiment_users(
    data: AppData,
    target: str,
    experiment_id: int,
    period: Period,
    arms: Sequence[int],
    log_table: str = FEED_TABLE,
) -> DataFrame:
    """Overwrite an experiment's partition with per-user likes, views and CTR for the given period, arms and log."""
    units_df = units.experiment_units(data.feed_log(log_table), period, arms)
    output_df = units_df.select(
        F.lit(experiment_id).cast("long").alias("experiment_id"), "*"
    )
    return _overwrite_experiment_partitions(output_df, target, [experiment_id])


def store_registered_users(
    data: AppData,
    target: str,
    experiment_ids: Sequence[int] | None = None,
    log_table: str = FEED_TABLE,
) -> DataFrame:
    """Write the `store_experiment_users` output for selected or all registered experiments in a single log scan."""
    experiments, ids = _get_registered_experiments(data, experiment_ids)
    return _overwrite_experiment_partitions(
        units.get_registered_units(data.feed_log(log_table), experiments), target, ids
    )


def store_scorecard(
    data: AppData, target: str, experiment_ids: Sequence[int] | None = None
) -> DataFrame:
    """Test selected or all registered experiments on four metrics and overwrite their scorecard partitions."""
    experiments, ids = _get_registered_experiments(data, experiment_ids)
    return _overwrite_experiment_partitions(
        comparisons.scorecard(data.feed, experiments), target, ids
    )


def _get_registered_experiments(
    data: AppData, ids: Sequence[int] | None
) -> tuple[DataFrame, Sequence[int]]:
    if ids is None:
        return (
            data.experiments,
            data.experiments.agg(F.collect_set("experiment_id")).first()[0],
        )
    return data.experiments.filter(F.col("experiment_id").isin(list(ids))), ids


def _overwrite_experiment_partitions(
    df: DataFrame, target: str, ids: Sequence[int]
) -> DataFrame:
    table = PartitionedTable.like(df, target, "experiment_id")
    table.replace(df, ids)
    return table.read(ids)

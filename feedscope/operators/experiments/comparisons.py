"""Standard hypothesis tests for treatment effects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.functions.measures import (
    count_likes,
    count_views,
    ctr,
    is_like,
    is_view,
    total,
)
from feedscope.functions.times import Period
from feedscope.operators.experiments.two_sample import (
    SAMPLE_SIZE_COLUMNS,
    unpivot_to_samples,
    compare_arms,
    fill_missing_metrics,
    mann_whitney,
    welch_test,
)
from feedscope.operators.experiments.units import (
    NUM_BUCKETS,
    PAIR_COLUMNS,
    Pair,
    get_distinct_arms,
    compute_bucket_medians,
    filter_experiment_rows,
    join_arm_pairs,
    is_treat,
    linearize,
    create_pairs_df,
    get_registered_units,
    aggregate_unit_metrics,
)
from feedscope.operators.joins import fill_missing_keys, skew_aware_join
from feedscope.operators.loading.slices import delivered
from feedscope.operators.reshape import (
    unpivot_dimensions,
    explode_values,
    create_small_df,
    union_by_name,
)
from feedscope.session import materialize

RATE_METRICS = ("ctr", "linearize_likes")
SCORECARD_METRICS = ("views", *RATE_METRICS, "bucket_ctr")
PRE_PERIOD_DAYS = 7

_TEST_RESULT_COLUMNS = ("statistic", "p_value")


def compute_user_and_bucket_rates(
    units: DataFrame, num_buckets: int = NUM_BUCKETS, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return click-through rate (CTR) as `value` at each `level`: per 'user', and the median per 'bucket' of users.

    `units` is scanned twice.
    """
    rates_by_level = {
        "user": units.filter(F.isnotnull("ctr")),
        "bucket": compute_bucket_medians(units, num_buckets, group_cols),
    }
    return union_by_name(
        rates.select(
            *group_cols,
            F.lit(level).alias("level"),
            "exp_group",
            F.col("ctr").alias("value"),
        )
        for level, rates in rates_by_level.items()
    )


def run_rank_and_mean_tests(rates: DataFrame, pair: Pair) -> DataFrame:
    """Run Mann-Whitney and Welch tests per level of `compute_user_and_bucket_rates`. Both need two values per arm."""
    samples = join_arm_pairs(rates, [pair]).withColumn("is_treat", is_treat())
    tests = {"mann_whitney": mann_whitney, "welch": welch_test}
    is_defined = F.expr("n_control > 1 AND n_treat > 1 AND p_value IS NOT NULL")
    result_cols = [
        F.when(is_defined, F.col(name)).alias(name) for name in _TEST_RESULT_COLUMNS
    ]
    results = union_by_name(
        test_fn(samples, ["level"]).select(
            "level", F.lit(name).alias("test"), *SAMPLE_SIZE_COLUMNS, *result_cols
        )
        for name, test_fn in tests.items()
    )
    expected_keys = [(level, name) for level in ("user", "bucket") for name in tests]
    return fill_missing_keys(
        results,
        create_small_df(rates.sparkSession, expected_keys, "level string, test string"),
        zeros=SAMPLE_SIZE_COLUMNS,
    )


def run_linearization_tests(units: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    """Run Welch's test on both `RATE_METRICS` of the linearized units for each arm pair."""
    keys = [*PAIR_COLUMNS, "control_ctr"]
    result = welch_test(
        unpivot_to_samples(units, RATE_METRICS, keys), [*keys, "metric"]
    )
    return fill_missing_metrics(
        result, create_pairs_df(units.sparkSession, pairs), RATE_METRICS
    ).select(
        *PAIR_COLUMNS,
        "metric",
        "control_ctr",
        *SAMPLE_SIZE_COLUMNS,
        "effect",
        "statistic",
        "df",
        "p_value",
    )


def cumulative_tests(
    feed: DataFrame, period: Period, pairs: Sequence[Pair]
) -> DataFrame:
    """Run Welch's test on cumulative linearized likes through each date, with no sequential testing correction."""
    keys = [*PAIR_COLUMNS, "dt"]
    cumulative_metrics = (
        aggregate_unit_metrics(
            filter_experiment_rows(feed, period, get_distinct_arms(pairs)), ["dt"]
        )
        .withColumn("dt", F.explode(F.sequence("dt", F.lit(period.last))))
        .groupBy("dt", "exp_group", "user_id")
        .agg(total("likes"), total("views"))
    )
    # Until the control arm has views, fill nulls with zero so units are counted but the test stays undefined.
    samples = linearize(
        materialize(join_arm_pairs(cumulative_metrics, pairs)),
        keys,
        len(pairs) * period.days,
    ).withColumns({"is_treat": is_treat(), "value": F.zeroifnull("linearize_likes")})
    pair_dates = create_pairs_df(feed.sparkSession, pairs).withColumn(
        "dt", explode_values(period.dates())
    )
    result = fill_missing_keys(
        welch_test(samples, [*keys, "control_ctr", "treat_ctr"]),
        pair_dates,
        zeros=SAMPLE_SIZE_COLUMNS,
    )
    return result.select(
        *keys, *SAMPLE_SIZE_COLUMNS, "control_ctr", "treat_ctr", *_TEST_RESULT_COLUMNS
    )


def daily_rank_tests(feed: DataFrame, pair: Pair) -> DataFrame:
    """Run the Mann-Whitney test on daily CTR for each date with observations in both arms."""
    units = join_arm_pairs(
        aggregate_unit_metrics(filter_experiment_rows(feed, arms=pair.arms), ["dt"]),
        [pair],
    )
    return mann_whitney(unpivot_to_samples(units, ["ctr"], ["dt"]), ["dt"]).filter(
        "n_control > 0 AND n_treat > 0"
    )


def segment_tests(
    feed: DataFrame,
    period: Period,
    pair: Pair,
    dimensions: Sequence[str] = ("gender", "age", "os", "source", "city"),
) -> DataFrame:
    """Run Welch's test on CTR for each value of each dimension, using only the events with that value."""
    segment_keys = ["dimension", "dimension_value"]
    unit_keys = ["exp_group", "user_id"]
    event_counts = (
        filter_experiment_rows(feed, period, pair.arms)
        .groupBy(*unit_keys, *dimensions)
        .agg(count_likes(), count_views())
    )
    units = (
        unpivot_dimensions(
            event_counts, dimensions, [*unit_keys, "likes", "views"], keep_nulls=False
        )
        .groupBy(*segment_keys, *unit_keys)
        .agg(total("likes"), total("views"))
        .filter("views > 0")
        .select("*", ctr())
    )
    result = welch_test(
        unpivot_to_samples(join_arm_pairs(units, [pair]), ["ctr"], segment_keys),
        segment_keys,
    )
    return result.select(
        *segment_keys,
        *SAMPLE_SIZE_COLUMNS,
        "mean_control",
        "mean_treat",
        "statistic",
        "df",
        "p_value",
    )


def adjusted_tests(
    feed: DataFrame,
    period: Period,
    pairs: Sequence[Pair],
    pre_period_days: int = PRE_PERIOD_DAYS,
) -> DataFrame:
    """Run Welch's test on CUPED-adjusted CTR, using each unit's pre-experiment CTR as the covariate.

    CUPED is the variance reduction method of Deng, Xu, Kohavi and Walker (2013). `theta` is the regression slope
    of CTR on pre-experiment CTR over the `n_matched` units that have both; other units are not adjusted.
    """
    in_experiment = period.holds()
    experiment_ctr, pre_period_ctr = (
        F.try_divide(
            F.count_if(condition & is_like()), F.count_if(condition & is_view())
        )
        for condition in (in_experiment, ~in_experiment)
    )
    events = filter_experiment_rows(
        feed,
        Period.ending(period.last, period.days + pre_period_days),
        get_distinct_arms(pairs),
    )
    rates = events.groupBy("exp_group", "user_id").agg(
        experiment_ctr.alias("ctr"), pre_period_ctr.alias("before")
    )
    units = materialize(join_arm_pairs(rates.filter(F.isnotnull("ctr")), pairs))
    cuped_params = units.groupBy(*PAIR_COLUMNS).agg(
        F.count("before").alias("n_matched"),
        F.avg("before").alias("mean_before"),
        F.when(F.min("before") < F.max("before"), F.regr_slope("ctr", "before"))
        .otherwise(0.0)
        .alias("theta"),
    )
    samples = skew_aware_join(
        units, cuped_params, PAIR_COLUMNS, table_rows=len(pairs)
    ).withColumns(
        {
            "is_treat": is_treat(),
            "value": F.expr("ctr - theta * coalesce(before - mean_before, 0)"),
        }
    )
    result = welch_test(samples, [*PAIR_COLUMNS, "n_matched", "theta"])
    return fill_missing_keys(
        result,
        create_pairs_df(feed.sparkSession, pairs),
        zeros=[*SAMPLE_SIZE_COLUMNS, "n_matched", "theta"],
    ).select(
        *PAIR_COLUMNS,
        *SAMPLE_SIZE_COLUMNS,
        "n_matched",
        "theta",
        "effect",
        *_TEST_RESULT_COLUMNS,
    )


def messenger_guardrail_tests(
    feed: DataFrame, messages: DataFrame, period: Period, pairs: Sequence[Pair]
) -> DataFrame:
    """Run Welch's test for a feed experiment's effect on messages sent and distinct receivers per user."""
    metrics = ("messages_sent", "users_sent")
    sender_metrics = (
        delivered(messages)
        .filter(period.holds())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("messages_sent"),
            F.count_distinct("receiver_id").alias("users_sent"),
        )
    )
    units = (
        filter_experiment_rows(feed, period, get_distinct_arms(pairs))
        .select("exp_group", "user_id")
        .distinct()
    )
    result = compare_arms(
        units.join(sender_metrics, "user_id", "left").fillna(0, subset=metrics),
        metrics,
        pairs,
        welch_test,
    )
    return result.select(
        *PAIR_COLUMNS,
        "metric",
        *SAMPLE_SIZE_COLUMNS,
        "mean_control",
        "mean_treat",
        *_TEST_RESULT_COLUMNS,
    )


def scorecard(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Run Welch's test on the `SCORECARD_METRICS` for every registered experiment in a single scan of the log.

    Experiments with identical control and treatment arms or no buckets are skipped.
    """
    keys = ["experiment_id"]
    valid_experiments = experiments.filter(
        "control_group != treat_group AND num_buckets >= 1"
    )
    num_experiments = valid_experiments.count()
    settings = valid_experiments.select(*keys, *PAIR_COLUMNS, "num_buckets")
    units = materialize(
        skew_aware_join(
            get_registered_units(feed, valid_experiments),
            settings,
            keys,
            table_rows=num_experiments,
        )
    )
    buckets = compute_bucket_medians(
        units, F.col("num_buckets"), [*keys, *PAIR_COLUMNS]
    ).withColumnRenamed("ctr", "bucket_ctr")
    samples = union_by_name(
        [
            unpivot_to_samples(
                linearize(units, keys, num_experiments), ["views", *RATE_METRICS], keys
            ),
            unpivot_to_samples(buckets, ["bucket_ctr"], keys),
        ]
    )
    result = fill_missing_metrics(
        welch_test(samples, [*keys, "metric"]),
        valid_experiments.select(*keys),
        SCORECARD_METRICS,
    )
    return result.select(
        *keys, "metric", *SAMPLE_SIZE_COLUMNS, "effect", *_TEST_RESULT_COLUMNS
    )

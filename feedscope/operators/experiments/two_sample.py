"""Two-sided, two-sample tests, implemented as aggregations that run any number of comparisons at once.

Each test takes samples (rows with `is_treat` and `value`) and the grouping columns that identify a comparison.
It skips null values and returns one row per comparison with at least `n_control`, `n_treat`, `statistic`
and `p_value`. The last two are null where the test is undefined.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.functions.distributions import (
    kolmogorov_tail,
    normal_two_sided_p_value,
    t_two_sided,
)
from feedscope.functions.measures import snap_to_zero
from feedscope.operators.experiments.units import (
    PAIR_COLUMNS,
    Pair,
    join_arm_pairs,
    is_treat,
    create_pairs_df,
)
from feedscope.operators.joins import fill_missing_keys
from feedscope.operators.ranking import with_row_number, with_running_totals
from feedscope.operators.reshape import by_metric, explode_values
from feedscope.session import materialize

TwoSampleTest = Callable[[DataFrame, Sequence[str]], DataFrame]

SAMPLE_SIZE_COLUMNS = ("n_control", "n_treat")

# Values within this relative tolerance differ only by floating-point error, so their variance is treated as zero.
_EQUALITY_TOLERANCE = 1e-13


def unpivot_to_samples(
    units: DataFrame, metrics: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Unpivot the metric columns of units joined to arm pairs into samples, with `metric` as an additional key."""
    return by_metric(
        units.withColumn("is_treat", is_treat()), [*by, "is_treat"], metrics
    )


def moment_aggregates(value: Column, suffix: str) -> list[Column]:
    """Return `n_<suffix>`, `mean_<suffix>` and `var_<suffix>` aggregates. The variance of constant values is exactly 0."""
    low, high = F.min(value), F.max(value)
    variance = F.when(high - low <= _EQUALITY_TOLERANCE * F.abs(high), 0.0).otherwise(
        F.var_samp(value)
    )
    return [
        F.count(value).alias(f"n_{suffix}"),
        F.avg(value).alias(f"mean_{suffix}"),
        variance.alias(f"var_{suffix}"),
    ]


def compute_arm_moments(samples: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute `moment_aggregates` for both arms, and `effect` as the treatment mean minus the control mean."""
    control, treat = (
        F.when(in_arm, F.col("value"))
        for in_arm in (~F.col("is_treat"), F.col("is_treat"))
    )
    arm_moments = samples.groupBy(*by).agg(
        *moment_aggregates(control, "control"), *moment_aggregates(treat, "treat")
    )
    return arm_moments.withColumn("effect", F.expr("mean_treat - mean_control"))


def welch_test(samples: DataFrame, by: Sequence[str]) -> DataFrame:
    """Run Welch's t-test on control minus treatment. Requires at least two values per arm and nonzero total variance."""
    control_se_sq = F.expr("var_control / n_control")
    treat_se_sq = F.expr("var_treat / n_treat")
    dof_denominator = control_se_sq**2 / (
        F.col("n_control") - 1
    ) + treat_se_sq**2 / (F.col("n_treat") - 1)
    is_defined = F.expr("n_control > 1 AND n_treat > 1 AND var_control + var_treat > 0")
    return _t_test(
        compute_arm_moments(samples, by),
        is_defined,
        control_se_sq + treat_se_sq,
        F.when(is_defined, (control_se_sq + treat_se_sq) ** 2 / dof_denominator),
    )


def student_test(samples: DataFrame, by: Sequence[str]) -> DataFrame:
    """Run Student's t-test on control minus treatment. Requires values in both arms and nonzero pooled variance."""
    return student_test_from_moments(compute_arm_moments(samples, by))


def student_test_from_moments(arm_moments: DataFrame) -> DataFrame:
    """Run `student_test` on rows with precomputed `moment_aggregates` for both arms."""
    dof = F.expr("n_control + n_treat - 2")
    pooled_variance = (
        F.expr("(n_control - 1) * var_control + (n_treat - 1) * var_treat") / dof
    )
    return _t_test(
        arm_moments,
        F.expr("var_control + var_treat > 0"),
        pooled_variance * F.expr("1 / n_control + 1 / n_treat"),
        dof,
    )


def _t_test(
    arm_moments: DataFrame, is_defined: Column, sampling_variance: Column, dof: Column
) -> DataFrame:
    return (
        arm_moments.withColumns(
            {"std_error": F.when(is_defined, F.sqrt(sampling_variance)), "df": dof}
        )
        .withColumn(
            "statistic", snap_to_zero(F.expr("(mean_control - mean_treat) / std_error"))
        )
        .withColumn("p_value", t_two_sided(F.col("statistic"), F.col("df")))
    )


def mann_whitney(samples: DataFrame, by: Sequence[str]) -> DataFrame:
    """Run the Mann-Whitney test, returning control's U and a normal-approximation `z` with tie and continuity corrections."""
    # Multiply counts as doubles: cubing a tie count of just over two million users overflows a long.
    rank_stats = (
        _compute_cumulative_counts(samples, by)
        .groupBy(*by)
        .agg(
            *_sizes(),
            F.expr("sum(control * (treat_so_far - treat / 2))").alias("statistic"),
            F.expr("sum(pow(control + treat, 3) - (control + treat))").alias("ties"),
            F.count("*").alias("distinct_values"),
        )
    )
    num_pairs = F.expr("double(n_control) * n_treat")
    total_size = F.expr("double(n_control) + n_treat")
    variance = (
        num_pairs
        / 12
        * (total_size + 1 - F.col("ties") / (total_size * (total_size - 1)))
    )
    corrected_deviation = F.abs(F.col("statistic") - num_pairs / 2) - 0.5
    z = F.when(
        (num_pairs > 0) & (F.col("distinct_values") > 1),
        corrected_deviation / F.sqrt(variance),
    )
    results = rank_stats.select(
        *by,
        *SAMPLE_SIZE_COLUMNS,
        F.when(num_pairs > 0, F.col("statistic")).alias("statistic"),
        z.alias("z"),
    )
    return results.withColumn("p_value", normal_two_sided_p_value(F.col("z")))


def kolmogorov_smirnov(samples: DataFrame, by: Sequence[str]) -> DataFrame:
    """Run the KS test, returning the maximum distance between the arms' ECDFs and `at_value`, where it first occurs."""
    # Scale distances by both arm sizes so they are integers and compare exactly.
    scaled_distance = F.expr(
        "abs(CAST(control_so_far AS DECIMAL(19)) * treat_total - CAST(treat_so_far AS DECIMAL(19)) * control_total)"
    )
    max_distance = F.min(
        F.struct((-scaled_distance).alias("negated_gap"), "value")
    ).alias("widest")
    num_pairs = F.expr("nullif(double(n_control) * n_treat, 0)")
    return (
        _compute_cumulative_counts(samples, by)
        .groupBy(*by)
        .agg(*_sizes(), max_distance)
        .select(
            *by,
            *SAMPLE_SIZE_COLUMNS,
            (F.abs("widest.negated_gap") / num_pairs).alias("statistic"),
            F.when(num_pairs.isNotNull(), F.col("widest.value")).alias("at_value"),
        )
        .withColumn(
            "p_value",
            kolmogorov_tail(
                F.col("statistic") * F.sqrt(num_pairs / F.expr("n_control + n_treat"))
            ),
        )
    )


def _compute_cumulative_counts(samples: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count each arm's occurrences of every distinct value per comparison, with running totals."""
    counts = (
        samples.filter(F.isnotnull("value"))
        .groupBy(*by, "value")
        .agg(
            F.count_if(~F.col("is_treat")).alias("control"),
            F.count_if("is_treat").alias("treat"),
        )
    )
    return with_running_totals(counts, by, ["value"], ["control", "treat"])


def _sizes() -> list[Column]:
    return [F.zeroifnull(F.sum(arm)).alias(f"n_{arm}") for arm in ("control", "treat")]


def control_false_discoveries(
    results: DataFrame, by: Sequence[str], fdr: float = 0.05
) -> DataFrame:
    """Flag significant comparisons while controlling the false discovery rate at `fdr`.

    Uses the Benjamini-Hochberg (1995) procedure. Rows with a null p-value are dropped.
    """
    ranked = with_row_number(
        materialize(results).filter(F.isnotnull("p_value")), [], ["p_value", *by]
    )
    within_threshold = ranked.filter(
        F.col("p_value") <= fdr * F.col("position") / F.col("group_size")
    )
    is_discovery = F.col("position") <= F.zeroifnull(
        within_threshold.agg(F.max("position")).scalar()
    )
    return ranked.select(*results.columns, is_discovery.alias("is_discovery"))


def fill_missing_metrics(
    results: DataFrame, comparisons: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Ensure the test results have a row for every comparison and metric, including those with no values."""
    return fill_missing_keys(
        results,
        comparisons.withColumn("metric", explode_values(metrics)),
        zeros=SAMPLE_SIZE_COLUMNS,
    )


def compare_arms(
    units: DataFrame,
    metrics: Sequence[str],
    pairs: Sequence[Pair],
    test: TwoSampleTest = mann_whitney,
) -> DataFrame:
    """Run `test` on numeric metric columns of units with an `exp_group`, returning one row per arm pair and metric."""
    results = test(
        unpivot_to_samples(join_arm_pairs(units, pairs), metrics, PAIR_COLUMNS),
        [*PAIR_COLUMNS, "metric"],
    )
    return fill_missing_metrics(
        results, create_pairs_df(units.sparkSession, pairs), metrics
    )

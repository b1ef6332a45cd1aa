"""Experiment units and their metrics.

A unit is an (arm, user) combination, so a user logged in two arms counts as a unit in both.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.functions.hashing import hash_bucket
from feedscope.functions.measures import (
    count_likes,
    count_views,
    ctr,
    is_like,
    is_view,
    snap_to_zero,
    total,
)
from feedscope.functions.times import Period
from feedscope.operators.joins import skew_aware_join
from feedscope.operators.ranking import distribution, quantile
from feedscope.operators.reshape import explode_rows, create_small_df
from feedscope.session import materialize

# Columns that identify a control/treatment comparison.
PAIR_COLUMNS = ("control_group", "treat_group")

NUM_BUCKETS = 500
EXPERIMENT, PRE_PERIOD = "experiment", "pre"


@dataclass(frozen=True)
class Pair:
    """A control arm and the treatment arm that is compared with it."""

    control: int
    treat: int

    def __post_init__(self) -> None:
        if self.control == self.treat:
            raise ValueError(f"Arm {self.control} cannot be compared with itself.")

    @property
    def arms(self) -> tuple[int, int]:
        return self.control, self.treat


def get_distinct_arms(pairs: Sequence[Pair]) -> list[int]:
    return sorted({arm for pair in pairs for arm in pair.arms})


def create_pairs_df(spark: SparkSession, pairs: Sequence[Pair]) -> DataFrame:
    """Create a DataFrame of `PAIR_COLUMNS` with one row per distinct arm pair."""
    return create_small_df(
        spark, {pair.arms for pair in pairs}, "control_group int, treat_group int"
    )


def is_treat() -> Column:
    return F.col("exp_group") == F.col("treat_group")


def filter_experiment_rows(
    feed: DataFrame, period: Period | None = None, arms: Collection[int] | None = None
) -> DataFrame:
    """Filter the feed to the given period and arms, defaulting to all dates and all non-null arms."""
    arm_events = feed.filter(
        F.isnotnull("exp_group")
        if arms is None
        else F.col("exp_group").isin(list(arms))
    )
    return arm_events if period is None else arm_events.filter(period.holds())


def aggregate_unit_metrics(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate feed events into `likes`, `views` and `ctr`, grouped by unit and the `by` columns."""
    return (
        events.groupBy(*by, "exp_group", "user_id")
        .agg(count_likes(), count_views())
        .select("*", ctr())
    )


def experiment_units(
    feed: DataFrame, period: Period, arms: Sequence[int] | None = None
) -> DataFrame:
    """Compute likes, views and click-through rate per arm and user over a period."""
    return aggregate_unit_metrics(filter_experiment_rows(feed, period, arms))


def get_units_with_pre_period(
    feed: DataFrame, period: Period, pre_period: Period, arms: Collection[int]
) -> DataFrame:
    """Compute `experiment_units` for two possibly overlapping periods in a single scan.

    The output `period` column is 'experiment' or 'pre'.
    """
    labels = [
        F.when(period.holds(), EXPERIMENT),
        F.when(pre_period.holds(), PRE_PERIOD),
    ]
    events = filter_experiment_rows(feed, arms=arms).filter(
        period.holds() | pre_period.holds()
    )
    return aggregate_unit_metrics(
        events.withColumn("period", F.explode(F.array(*labels))).filter(
            F.isnotnull("period")
        ),
        ["period"],
    )


def get_registered_units(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Compute `experiment_units` for each registered experiment, using its own date range and arms."""
    grouped_counts = get_registered_partial_counts(feed, experiments).groupBy(
        "experiment_id", "exp_group", "user_id"
    )
    return grouped_counts.agg(total("likes"), total("views")).select("*", ctr())


def get_registered_partial_counts(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Return the partial `likes` and `views` counts that `get_registered_units` sums. `feed` may be streaming.

    Batch input is pre-aggregated by arm, user and date before the join to the experiments. A streaming query allows
    only one aggregation, which is left to the caller.
    """
    num_experiments, start_date, end_date = experiments.agg(
        F.count("*"), F.min("exp_dt_from"), F.max("exp_dt_to")
    ).first()
    arms = experiments.select(
        "experiment_id",
        "exp_dt_from",
        "exp_dt_to",
        F.explode(F.array_distinct(F.array(*PAIR_COLUMNS))).alias("exp_group"),
    )
    events = filter_experiment_rows(feed).filter(
        F.col("dt").between(start_date, end_date)
    )
    user_day_keys = ["exp_group", "user_id", "dt"]
    if feed.isStreaming:
        flags = {"likes": is_like(), "views": is_view()}
        counts = events.select(
            *user_day_keys,
            *[
                F.zeroifnull(flag.cast("long")).alias(name)
                for name, flag in flags.items()
            ],
        )
        # Key frequencies of a stream are not known up front, so treat all arms as equally hot keys.
        key_counts = arms.select("exp_group", F.lit(1).alias("count")).distinct()
    else:
        counts = events.groupBy(*user_day_keys).agg(count_likes(), count_views())
        key_counts = None
    joined = skew_aware_join(
        counts,
        arms,
        ["exp_group"],
        table_rows=2 * num_experiments,
        key_counts=key_counts,
    )
    in_period = joined.filter("dt BETWEEN exp_dt_from AND exp_dt_to")
    return in_period.select("experiment_id", "exp_group", "user_id", "likes", "views")


def join_arm_pairs(units: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    """Add `PAIR_COLUMNS`, returning one row per unit for each pair that includes its arm."""
    paired = units.select(
        "*", explode_rows(PAIR_COLUMNS, sorted({pair.arms for pair in pairs}))
    )
    return paired.filter("exp_group IN (control_group, treat_group)")


def materialize_paired_units(
    feed: DataFrame, period: Period, pairs: Sequence[Pair]
) -> DataFrame:
    """Join `experiment_units` to their arm pairs and materialize the result for reuse downstream."""
    return materialize(
        join_arm_pairs(experiment_units(feed, period, get_distinct_arms(pairs)), pairs)
    )


def compute_pooled_rates(
    units: DataFrame, by: Sequence[str] = PAIR_COLUMNS
) -> DataFrame:
    """Aggregate paired units per comparison into control totals and each arm's pooled CTR (total likes / total views)."""
    control_totals, treat_totals = (
        [total(name, where=arm_filter) for name in ("likes", "views")]
        for arm_filter in (~is_treat(), is_treat())
    )
    return units.groupBy(*by).agg(
        control_totals[0].cast("double").alias("control_likes"),
        control_totals[1].cast("double").alias("control_views"),
        F.try_divide(*control_totals).alias("control_ctr"),
        F.try_divide(*treat_totals).alias("treat_ctr"),
    )


def linearize(
    units: DataFrame, by: Sequence[str] = PAIR_COLUMNS, comparisons: int | None = None
) -> DataFrame:
    """Add the pooled CTRs and `linearize_likes`, defined as likes - control_ctr * views.

    The paired units are scanned twice. `comparisons` is an optional upper bound on the number of groups.
    """
    # Divide last so that mathematically equal fractions produce identical doubles.
    numerator = F.col("likes") * F.col("control_views") - F.col(
        "control_likes"
    ) * F.col("views")
    return (
        skew_aware_join(
            units, compute_pooled_rates(units, by), by, table_rows=comparisons
        )
        .withColumn(
            "linearize_likes", snap_to_zero(F.try_divide(numerator, "control_views"))
        )
        .drop("control_likes", "control_views")
    )


def linearized_units(
    feed: DataFrame, period: Period, pairs: Sequence[Pair]
) -> DataFrame:
    """Compute likes, views, click-through rate and linearized likes per pair, arm and user."""
    return linearize(
        materialize_paired_units(feed, period, pairs), comparisons=len(pairs)
    )


def compute_bucket_medians(
    units: DataFrame, num_buckets: Column | int = NUM_BUCKETS, by: Sequence[str] = ()
) -> DataFrame:
    """Hash units that have views into buckets and compute the user count and exact median `ctr` per arm and bucket."""
    if isinstance(num_buckets, int) and num_buckets < 1:
        raise ValueError("There must be at least one bucket.")
    keys = [*by, "exp_group", "bucket_id"]
    ctr_distribution = distribution(
        units.withColumn("bucket_id", hash_bucket("user_id", num_buckets)), keys, "ctr"
    )
    return ctr_distribution.groupBy(*keys).agg(
        F.sum("n").alias("users"), quantile("ctr", 0.5).alias("ctr")
    )

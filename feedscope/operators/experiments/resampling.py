"""User-level resampling for the A/A test and the bootstrap.

Every random draw is a deterministic function of the seed and the data. Results do not depend on
input order or partitioning, and a retried task produces the same draws.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.functions.measures import total
from feedscope.functions.times import Period
from feedscope.operators.experiments.shapes import histogram
from feedscope.operators.experiments.two_sample import SAMPLE_SIZE_COLUMNS, student_test
from feedscope.operators.experiments.units import (
    PAIR_COLUMNS,
    Pair,
    get_distinct_arms,
    experiment_units,
    join_arm_pairs,
    is_treat,
    create_pairs_df,
    compute_pooled_rates,
)
from feedscope.operators.joins import fill_missing_keys, skew_aware_join
from feedscope.operators.ranking import with_row_number
from feedscope.operators.reshape import explode_range, explode_rows, union_by_name
from feedscope.session import materialize

SAMPLE_SIZE = 500
TRIALS = 10_000
ALPHA = 0.05


@dataclass(frozen=True)
class UnitPool:
    """Units with a non-null CTR, numbered consecutively in arm order so they can be sampled by row number."""

    units: DataFrame
    arm_sizes: dict[int, int]

    @classmethod
    def of(cls, feed: DataFrame, period: Period, arms: Sequence[int]) -> UnitPool:
        units_with_ctr = (
            experiment_units(feed, period, arms)
            .filter(F.isnotnull("ctr"))
            .select("exp_group", "user_id", "ctr")
        )
        units = materialize(
            with_row_number(units_with_ctr, [], ["exp_group", "user_id"]).drop(
                "group_size"
            )
        )
        arms = sorted(set(arms))
        sizes = units.agg(
            *[F.count_if(F.col("exp_group") == arm) for arm in arms]
        ).first()
        return cls(units, dict(zip(arms, sizes, strict=True)))

    def draw(
        self, sample_size: int = SAMPLE_SIZE, trials: int = TRIALS, seed: int = 0
    ) -> DataFrame:
        """Sample `sample_size` units per `trial` from each non-empty arm, uniformly and with replacement."""
        if sample_size < 1 or trials < 1:
            raise ValueError(
                "The sample size and the number of trials must be at least 1."
            )
        arm_ranges, row_count = [], 0
        for arm, size in self.arm_sizes.items():
            arm_ranges.append((arm, row_count + 1, size))
            row_count += size
        draw_hash = F.xxhash64(F.lit(seed).cast("long"), "trial", "arm", "draw")
        sampled_positions = (
            self.units.sparkSession.range(trials)
            .select(
                F.col("id").alias("trial"),
                explode_rows(["arm", "first", "size"], arm_ranges),
            )
            .filter("size > 0")
            .withColumn("draw", explode_range(0, sample_size - 1))
            .select(
                "trial",
                "draw",
                (F.col("first") + F.pmod(draw_hash, "size")).alias("position"),
            )
        )
        return skew_aware_join(
            sampled_positions, self.units, ["position"], table_rows=row_count
        ).drop("position")

    def draw_counts(self, draws: DataFrame) -> DataFrame:
        """Count how many times each unit was drawn, and in how many trials."""
        unit_keys = ["exp_group", "user_id"]
        counts_per_trial = draws.groupBy("trial", *unit_keys).agg(
            F.count("*").alias("times_drawn")
        )
        return (
            union_by_name([self.units, counts_per_trial])
            .groupBy(*unit_keys)
            .agg(
                F.max("ctr").alias("ctr"),
                total("times_drawn"),
                F.count("trial").alias("trials_drawn"),
            )
        )


def run_trial_tests(draws: DataFrame, pair: Pair) -> DataFrame:
    """Run Student's t-test between the two arms' samples for each trial."""
    samples = draws.select(
        "trial",
        (F.col("exp_group") == pair.treat).alias("is_treat"),
        F.col("ctr").alias("value"),
    )
    return student_test(samples, ["trial"]).select("trial", "statistic", "p_value")


def p_value_histogram(test_results: DataFrame, bins: int = 10) -> DataFrame:
    """Count the trials in each p-value bin. Valid randomization gives a roughly uniform distribution."""
    return histogram(
        test_results.select(F.col("p_value").alias("value")),
        bins=bins,
        limits=(0, 1),
        count_name="trials",
    )


def summarize_aa_trials(
    pool: UnitPool,
    test_results: DataFrame,
    pair: Pair,
    trials: int,
    alpha: float = ALPHA,
) -> DataFrame:
    """Return a single row with each arm's size and mean CTR, and the percentage of significant trials."""
    aggregates = []
    for suffix, arm in zip("ab", pair.arms, strict=True):
        rate = F.when(F.col("exp_group") == arm, F.col("ctr"))
        # Sum as decimals so the result does not depend on summation order.
        mean = F.try_divide(
            F.sum(rate.cast("decimal(38, 20)")).cast("double"), F.count(rate)
        )
        aggregates += [F.count(rate).alias(f"n_{suffix}"), mean.alias(f"mean_{suffix}")]
    significant_count = test_results.agg(F.count_if(F.col("p_value") <= alpha)).scalar()
    summary_columns = {
        "trials": F.lit(trials),
        "significant_pct": significant_count * 100 / trials,
    }
    return pool.units.agg(*aggregates).withColumns(summary_columns)


def bootstrap_ctr_interval(
    feed: DataFrame,
    period: Period,
    pairs: Sequence[Pair],
    confidence: float = 0.95,
    replicates: int = TRIALS,
    seed: int = 0,
) -> DataFrame:
    """Return the pooled CTR difference for each arm pair, with a percentile interval from resampling users.

    Uses the Poisson bootstrap (Hanley and MacGibbon, 2006): each unit gets a Poisson(1) weight in each
    replicate. Units with identical likes and views share a single Poisson(users) draw,
    so the cost scales with the number of distinct combinations rather than the number of users.
    """
    cells = materialize(
        experiment_units(feed, period, get_distinct_arms(pairs))
        .filter("views > 0")
        .groupBy("exp_group", "likes", "views")
        .agg(F.count("*").alias("users"))
    )
    effect = F.expr("treat_ctr - control_ctr")
    tail_prob = (1 - confidence) / 2
    intervals = (
        compute_pooled_rates(
            join_arm_pairs(_compute_replicate_totals(cells, replicates, seed), pairs),
            [*PAIR_COLUMNS, "replicate"],
        )
        .groupBy(*PAIR_COLUMNS)
        .agg(
            F.percentile(effect, tail_prob).alias("ci_low"),
            F.percentile(effect, 1 - tail_prob).alias("ci_high"),
        )
    )
    treated = is_treat()
    rates = [
        F.try_divide(total("likes", where=in_arm), total("views", where=in_arm))
        for in_arm in (treated, ~treated)
    ]
    observed = (
        join_arm_pairs(cells, pairs)
        .withColumns(
            {name: F.col(name) * F.col("users") for name in ("likes", "views")}
        )
        .groupBy(*PAIR_COLUMNS)
        .agg(
            total("users", where=~treated).alias("n_control"),
            total("users", where=treated).alias("n_treat"),
            (rates[0] - rates[1]).alias("effect"),
        )
    )
    return fill_missing_keys(
        observed.join(intervals, list(PAIR_COLUMNS), "left"),
        create_pairs_df(feed.sparkSession, pairs),
        zeros=SAMPLE_SIZE_COLUMNS,
    )


def _compute_replicate_totals(
    cells: DataFrame, replicates: int, seed: int
) -> DataFrame:
    """Compute per-partition partial sums of likes and views for each arm and replicate."""

    def resample_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for arm, likes, views, users in zip(
                *batch.to_pydict().values(), strict=True
            ):
                rng = np.random.default_rng([seed % 2**64, arm % 2**32, likes, views])
                totals[arm] = totals.get(arm, 0) + np.outer(
                    [likes, views], rng.poisson(users, replicates)
                )
        for arm, (likes, views) in totals.items():
            keys = {
                "exp_group": np.full(replicates, arm, dtype=np.int32),
                "replicate": np.arange(replicates),
            }
            yield pa.record_batch({**keys, "likes": likes, "views": views})

    # Repartition explicitly: the input is small but expensive to resample, and AQE would coalesce it into one task.
    partition_keys = ["exp_group", "likes", "views"]
    repartitioned = cells.select(*partition_keys, "users").repartition(
        cells.sparkSession.sparkContext.defaultParallelism, *partition_keys
    )
    return repartitioned.mapInArrow(
        resample_partition,
        "exp_group int, replicate bigint, likes bigint, views bigint",
    )

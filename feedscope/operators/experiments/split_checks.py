"""Randomization checks on arm assignment, to run before trusting an experiment's results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedscope.functions.distributions import chi_square_tail
from feedscope.functions.measures import total
from feedscope.functions.times import Period
from feedscope.operators.experiments.two_sample import (
    moment_aggregates,
    student_test_from_moments,
)
from feedscope.operators.experiments.units import (
    filter_experiment_rows,
    experiment_units,
)
from feedscope.operators.ranking import with_row_number
from feedscope.operators.reshape import union_logs, unpivot_dimensions
from feedscope.session import materialize


def pairwise_arm_tests(feed: DataFrame, period: Period) -> DataFrame:
    """Run Student's t-test on user CTR for every pair of arms. The self-join uses only one row of moments per arm."""
    rates = experiment_units(feed, period).filter(F.isnotnull("ctr"))
    arm_moments = materialize(
        with_row_number(
            rates.groupBy("exp_group").agg(*moment_aggregates(F.col("ctr"), "arm")),
            [],
            ["exp_group"],
        )
    )

    def alias_arm_columns(group_alias: str, suffix: str) -> list[str]:
        return [
            f"exp_group AS {group_alias}",
            *(f"{stat}_arm AS {stat}_{suffix}" for stat in ("n", "mean", "var")),
        ]

    later_positions = "explode(sequence(position + 1, group_size)) AS position"
    left = arm_moments.filter("position < group_size").selectExpr(
        *alias_arm_columns("group_a", "control"), later_positions
    )
    right = arm_moments.selectExpr(*alias_arm_columns("group_b", "treat"), "position")
    return student_test_from_moments(left.join(right, "position")).selectExpr(
        "group_a",
        "group_b",
        "n_control AS n_a",
        "n_treat AS n_b",
        "mean_control AS mean_a",
        "mean_treat AS mean_b",
        "df",
        "statistic",
        "p_value",
    )


def split_balance(
    feed: DataFrame,
    period: Period,
    arms: Sequence[int],
    dimensions: Sequence[str] = ("gender", "os", "source"),
) -> DataFrame:
    """Check for sample ratio mismatch with a chi-square test of equal arm sizes, per segment and over 'all' users."""
    if len(set(arms)) != len(arms) or len(arms) < 2:
        raise ValueError("Name two or more different arms.")
    unit_keys = ["exp_group", "user_id"]
    profiles = (
        filter_experiment_rows(feed, period, arms)
        .select(*unit_keys, *dimensions)
        .distinct()
        .withColumn("all", F.lit("all"))
    )
    counts = [F.col("arm_users")[index] for index in range(len(arms))]
    expected = sum(counts) / len(arms)
    return (
        unpivot_dimensions(profiles, [*dimensions, "all"], unit_keys, keep_nulls=False)
        .distinct()
        .groupBy("dimension", "dimension_value")
        .agg(
            F.array(*[F.count_if(F.col("exp_group") == arm) for arm in arms]).alias(
                "arm_users"
            )
        )
        .withColumn(
            "chi_square", sum((count - expected) ** 2 for count in counts) / expected
        )
        .withColumn("p_value", chi_square_tail(F.col("chi_square"), len(arms) - 1))
    )


def arm_contamination(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Find users logged in multiple arms, with their arms, crossover time, multi-arm days and rows outside the first arm."""
    is_second_arm_of_day = (
        F.row_number().over(Window.partitionBy("user_id", "dt").orderBy("exp_group"))
        == 2
    )
    return (
        union_logs(feed, messages)
        .filter(F.isnotnull("exp_group"))
        .groupBy("user_id", "dt", "exp_group")
        .agg(F.min("time").alias("since"), F.count("*").alias("rows"))
        # Each user now has one row per date and arm. The window and both aggregations below reuse this shuffle.
        .repartition("user_id")
        .withColumn("mixes_day", is_second_arm_of_day)
        .groupBy("user_id", "exp_group")
        .agg(
            F.min("since").alias("since"),
            total("rows"),
            F.count_if("mixes_day").alias("mixed_days"),
        )
        .groupBy("user_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("since", "exp_group", "rows"))).alias(
                "joined"
            ),
            total("rows"),
            total("mixed_days"),
        )
        .filter(F.size("joined") > 1)
        .selectExpr(
            "user_id",
            "sort_array(joined.exp_group) AS arms",
            "joined[0].exp_group AS first_arm",
            "joined[1].since AS mixed_since",
            "mixed_days",
            "`rows` - joined[0].rows AS rows_outside_first",
        )
    )

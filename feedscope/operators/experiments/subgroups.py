"""Discovery of interpretable user subgroups with positive or negative treatment effects.

Implements an honest causal tree (Athey and Imbens, 2016). Splits are selected on a training half of the users and
subgroup effects are estimated on the held-out half, so the p-values are free of selection bias.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from feedscope.functions.distributions import normal_two_sided_p_value
from feedscope.functions.measures import ZERO_TOLERANCE
from feedscope.functions.times import Period
from feedscope.operators.experiments.profiles import (
    CATEGORICAL_FEATURES,
    PRE_PERIOD_COUNTS,
    NUMERIC_FEATURES,
    build_unit_profiles,
)
from feedscope.operators.experiments.two_sample import SAMPLE_SIZE_COLUMNS, welch_test
from feedscope.operators.experiments.units import Pair
from feedscope.operators.joins import skew_aware_join
from feedscope.operators.reshape import explode_rows, create_small_df
from feedscope.session import materialize

_CONDITION_COLUMNS = ("feature", "number", "category")

# Count, sum and sum of squares of CTR in each arm. These are additive and sufficient to derive means and variances.
_POWER_SUMS = ("n", "sum", "squares")
_ARM_SUM_COLUMNS = [
    f"{stat}_{arm}" for arm in ("control", "treat") for stat in _POWER_SUMS
]


@dataclass(frozen=True)
class _Subgroup:
    """A node of the tree. Node 1 is the root, and node n has children 2n and 2n + 1."""

    node: int
    holds: Column
    conditions: tuple[str, ...] = ()

    @property
    def parent(self) -> int | None:
        return self.node // 2 or None

    @property
    def rule(self) -> str:
        return "; ".join(self.conditions) or "all users"

    def split(self, best_split: Row) -> list[_Subgroup]:
        if best_split.category is None:
            predicate = F.col(best_split.feature) <= best_split.number
            null_suffix = (
                "" if best_split.feature in PRE_PERIOD_COUNTS else " or unknown"
            )
            labels = (
                f"{best_split.feature} <= {best_split.number:g}",
                f"{best_split.feature} > {best_split.number:g}{null_suffix}",
            )
        else:
            predicate = F.col(best_split.feature).cast("string") == best_split.category
            labels = (
                f"{best_split.feature} is {best_split.category!r}",
                f"{best_split.feature} is not {best_split.category!r}",
            )
        matches = predicate.eqNullSafe(True)
        return [
            _Subgroup(
                2 * self.node + branch,
                self.holds & in_branch,
                (*self.conditions, labels[branch]),
            )
            for branch, in_branch in enumerate((matches, ~matches))
        ]


def discover_subgroups(
    feed: DataFrame,
    messages: DataFrame,
    period: Period,
    pair: Pair,
    depth: int = 2,
    min_units: int = 5,
    min_share: float = 0.05,
    split_alpha: float = 0.05,
    alpha: float = 0.05,
    seed: int = 0,
) -> DataFrame:
    """Fit a causal tree and return one row per subgroup, from root to leaves, with its rule and held-out effect.

    Each node is split where its children's effects differ most significantly, provided each child has at least
    `min_units` per arm and `min_share` of the parent. To account for testing many candidates, the split's adjusted
    p-value (Šidák, 1967) must be at most `split_alpha`. `verdict` is 'helped' or 'hurt' if the held-out
    p-value is below `alpha` divided by the number of subgroups (Bonferroni correction), and 'unclear' otherwise.
    `split_p_value` tests for equal effects in a subgroup and its sibling, also on the held-out users.
    """
    if not 0 <= depth <= 6:
        raise ValueError("A readable tree has at most 6 levels.")
    is_train = F.pmod(F.xxhash64(F.lit(seed), "user_id"), 2) == 0
    profiles = materialize(build_unit_profiles(feed, messages, period, pair))

    tree = level = [_Subgroup(1, F.lit(True))]
    for _ in range(depth):
        candidates = _build_candidate_splits(
            _assign_subgroups(profiles.filter(is_train), level), len(level)
        )
        splits = _select_best_splits(candidates, min_units, min_share)
        adjusted_p_value = 1 - F.pow(
            1 - normal_two_sided_p_value(F.col("z")), "candidates"
        )
        splits_by_node = {
            row.node: row
            for row in splits.filter(adjusted_p_value <= split_alpha).collect()
        }
        level = [
            child
            for parent in level
            if parent.node in splits_by_node
            for child in parent.split(splits_by_node[parent.node])
        ]
        tree = [*tree, *level]
        if not level:
            break
    return _estimate_subgroup_effects(tree, profiles, ~is_train, alpha)


def _estimate_subgroup_effects(
    tree: Sequence[_Subgroup], profiles: DataFrame, is_held_out: Column, alpha: float
) -> DataFrame:
    """Return each subgroup's rule, its size across all units, and its effect estimated on the held-out units."""
    parents = {subgroup.parent for subgroup in tree}
    rules = create_small_df(
        profiles.sparkSession,
        [
            (
                subgroup.node,
                subgroup.parent,
                subgroup.node not in parents,
                subgroup.rule,
            )
            for subgroup in tree
        ],
        "node int, parent_node int, is_leaf boolean, rule string",
    )
    verdict = F.when(
        F.col("p_value") < alpha / len(tree),
        F.when(F.col("effect") > 0, "helped").otherwise("hurt"),
    )
    sibling_window = Window.partitionBy("parent_node")
    effect_diff = F.max("effect").over(sibling_window) - F.min("effect").over(
        sibling_window
    )
    diff_std_error = F.when(
        F.count("std_error").over(sibling_window) == 2,
        F.sqrt(F.sum(F.col("std_error") ** 2).over(sibling_window)),
    )
    return (
        rules.join(
            _assign_subgroups(profiles, tree)
            .groupBy("node")
            .agg(F.count("*").alias("units")),
            "node",
        )
        .join(
            welch_test(_assign_subgroups(profiles.filter(is_held_out), tree), ["node"]),
            "node",
            "left",
        )
        .fillna(0, subset=SAMPLE_SIZE_COLUMNS)
        .select(
            *rules.columns,
            "units",
            *SAMPLE_SIZE_COLUMNS,
            "mean_control",
            "mean_treat",
            "effect",
            "std_error",
            "p_value",
        )
        .withColumns(
            {
                "verdict": verdict.otherwise("unclear"),
                "split_z": effect_diff / diff_std_error,
            }
        )
        .withColumn("split_p_value", normal_two_sided_p_value(F.col("split_z")))
        .drop("split_z")
    )


def _assign_subgroups(profiles: DataFrame, subgroups: Sequence[_Subgroup]) -> DataFrame:
    nodes = F.array(*[F.when(subgroup.holds, subgroup.node) for subgroup in subgroups])
    return profiles.withColumn("node", F.explode(nodes)).filter(F.isnotnull("node"))


def _build_candidate_splits(node_units: DataFrame, num_nodes: int) -> DataFrame:
    """Compute `_ARM_SUM_COLUMNS` on both sides of each split, per node, feature and threshold `number` or `category`."""
    feature_rows = [
        (name, F.col(name).cast("double"), None) for name in NUMERIC_FEATURES
    ]
    feature_rows += [
        (name, None, F.col(name).cast("string")) for name in CATEGORICAL_FEATURES
    ]
    arm_filters = {"control": ~F.col("is_treat"), "treat": F.col("is_treat")}
    sums = [
        F.sum(F.when(in_arm, F.pow("value", power)).otherwise(0)).alias(f"{stat}_{arm}")
        for arm, in_arm in arm_filters.items()
        for power, stat in enumerate(_POWER_SUMS)
    ]
    cell_stats = (
        node_units.select(
            "node", "is_treat", "value", explode_rows(_CONDITION_COLUMNS, feature_rows)
        )
        .filter(F.isnotnull("number") | F.isnotnull("category"))
        .groupBy("node", *_CONDITION_COLUMNS)
        .agg(*sums)
    )
    node_totals = node_units.groupBy("node").agg(F.struct(*sums).alias("whole"))
    cumulative_window = Window.partitionBy("node", "feature", "category").orderBy(
        "number"
    )
    return (
        skew_aware_join(cell_stats, node_totals, ["node"], table_rows=num_nodes)
        .withColumn(
            "passing",
            F.struct(
                *[
                    F.sum(name).over(cumulative_window).alias(name)
                    for name in _ARM_SUM_COLUMNS
                ]
            ),
        )
        .withColumn(
            "rest",
            F.struct(
                *[
                    F.expr(f"whole.{name} - passing.{name} AS {name}")
                    for name in _ARM_SUM_COLUMNS
                ]
            ),
        )
    )


def _select_best_splits(
    candidates: DataFrame, min_units: int, min_share: float
) -> DataFrame:
    """Select each node's eligible split with the highest z-score, `z`, for the difference between its children's effects."""
    branch_arms = [
        (branch, arm) for branch in ("passing", "rest") for arm in ("control", "treat")
    ]
    sizes, sums, sums_of_squares = (
        [F.col(f"{branch}.{stat}_{arm}") for branch, arm in branch_arms]
        for stat in _POWER_SUMS
    )
    means = [
        F.try_divide(group_sum, size)
        for group_sum, size in zip(sums, sizes, strict=True)
    ]
    explained_ss = sum(
        group_sum * mean for group_sum, mean in zip(sums, means, strict=True)
    )
    variance = F.greatest(
        F.try_divide(
            sum(sums_of_squares) - explained_ss, sum(sizes) - len(branch_arms)
        ),
        F.lit(ZERO_TOLERANCE),
    )
    std_error = F.sqrt(sum(F.try_divide(variance, size) for size in sizes))
    contrast = (means[1] - means[0]) - (means[3] - means[2])
    smaller_child_size = F.least(sizes[0] + sizes[1], sizes[2] + sizes[3])
    return (
        candidates.filter(
            (F.least(*sizes) >= max(min_units, 2))
            & (smaller_child_size >= min_share * sum(sizes))
        )
        # Round so that floating-point summation order cannot break ties between equally good splits.
        .withColumn("z", F.round(F.abs(contrast) / std_error, 6))
        .groupBy("node")
        .agg(
            F.max(F.struct("z", *_CONDITION_COLUMNS)).alias("best"),
            F.count("*").alias("candidates"),
        )
        .select("node", "best.*", "candidates")
    )

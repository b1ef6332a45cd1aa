"""Exact row numbers, running totals and quantiles for groups of any size.

A plain window would sort each group in a single task. Instead, rows are range-partitioned by their sort key so
that a large group spans many tasks, and each range is then offset by the group's totals from the preceding ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from feedscope.functions.measures import total
from feedscope.operators.joins import skew_aware_join
from feedscope.session import materialize, get_shuffle_partitions

_SAMPLES_PER_RANGE = 32


def with_running_totals(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[str], counters: Sequence[str]
) -> DataFrame:
    """Add a running total `<counter>_so_far` (including the current row) and `<counter>_total` within each group.

    `order_by` must be unique within a group. If `by` is empty, all rows form one group.
    """
    group_keys, keyed_rows = (
        (list(by), rows) if by else (["_group"], rows.withColumn("_group", F.lit(0)))
    )
    keyed_rows = materialize(keyed_rows)
    bounds = _sample_range_bounds(keyed_rows, [*group_keys, *order_by])
    rows_with_range = _with_range_id(keyed_rows, [*group_keys, *order_by], bounds)
    range_window = Window.partitionBy("_range", *group_keys).orderBy(*order_by)
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # No bounds means the input is very small or already in a single partition.
    totals = (
        rows_with_range.repartitionById(len(bounds) + 1, "_range")
        if bounds
        else rows_with_range.coalesce(1)
    ).select(
        "*",
        *[
            F.sum(name).over(running_window).alias(f"{name}_so_far")
            for name in counters
        ],
        *[F.sum(name).over(total_window).alias(f"{name}_total") for name in counters],
    )
    added_columns = [
        f"{name}_{suffix}" for suffix in ("so_far", "total") for name in counters
    ]
    if bounds:
        # Each bound splits at most one group, so there are at most two offset rows per bound.
        offsets = _compute_range_offsets(rows_with_range, group_keys, counters)
        totals = skew_aware_join(
            totals,
            offsets,
            [*group_keys, "_range"],
            how="left",
            match_nulls=True,
            table_rows=2 * len(bounds),
        )
        totals = totals.withColumns(
            {
                name: F.col(name) + F.zeroifnull(f"{name}_elsewhere")
                for name in added_columns
            }
        )
    return totals.select(*rows.columns, *added_columns)


def with_row_number(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add the 1-based row number `position` and `group_size` per group. `order_by` must be unique within a group."""
    numbered = with_running_totals(
        rows.withColumn("_rows", F.lit(1)), by, order_by, ["_rows"]
    ).drop("_rows")
    return numbered.withColumnsRenamed(
        {"_rows_so_far": "position", "_rows_total": "group_size"}
    )


def distribution(rows: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Compute the count `n`, cumulative count `n_so_far` and group total `n_total` per group and non-null value."""
    return with_running_totals(_count_values(rows, by, value), by, [value], ["n"])


def count_distribution(rows: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Compute `distribution` in a single lazy plan, for a `value` that is a count of log rows.

    A plain window is safe here: k distinct counts require about k^2/2 log rows, so even a trillion rows in one
    group yield fewer than 1.5 million distinct values.
    """
    group_window = Window.partitionBy(*by)
    return _count_values(rows, by, value).withColumns(
        {
            "n_so_far": F.sum("n").over(group_window.orderBy(value)),
            "n_total": F.sum("n").over(group_window),
        }
    )


def quantile(value: str, probability: float) -> Column:
    """Aggregate a group's `distribution` to its exact quantile, interpolated at 0-based position probability * (n - 1)."""
    position = (F.col("n_total") - 1) * probability
    lower, upper = (
        F.min(F.when(F.col("n_so_far") > index, F.col(value).cast("double")))
        for index in (F.floor(position), F.ceil(position))
    )
    weight = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(
        (1 - weight) * lower + weight * upper
    )


def _sample_range_bounds(rows: DataFrame, sort_columns: Sequence[str]) -> list[str]:
    """Sample JSON-encoded bounds that split the rows into roughly equal ranges, at most one per shuffle partition."""
    if rows.rdd.getNumPartitions() <= 1:
        return []
    keys = rows.select(F.struct(*sort_columns).alias("key"))
    sample = keys.orderBy(F.xxhash64("key")).limit(
        _SAMPLES_PER_RANGE * get_shuffle_partitions(rows.sparkSession)
    )
    sorted_sample = sample.agg(
        F.sort_array(F.collect_list("key")).alias("keys")
    ).select(F.posexplode("keys"))
    bounds = sorted_sample.filter(
        (F.col("pos") > 0) & (F.col("pos") % _SAMPLES_PER_RANGE == 0)
    )
    return [bound for (bound,) in bounds.select(F.to_json("col")).collect()]


def _with_range_id(
    rows: DataFrame, sort_columns: Sequence[str], bounds: Sequence[str]
) -> DataFrame:
    """Add `_range`, the number of bounds at or below the row's sort key, using a codegen-compatible binary search."""
    sorted_bounds = F.sort_array(
        F.from_json(
            F.lit(f"[{','.join(bounds)}]"), ArrayType(rows.select(*sort_columns).schema)
        )
    )
    rows = rows.withColumn("_range", F.lit(0))
    for power in reversed(range(len(bounds).bit_length())):
        at_or_above_bound = F.get(
            sorted_bounds, F.col("_range") + (2**power - 1)
        ) <= F.struct(*sort_columns)
        rows = rows.withColumn(
            "_range", F.col("_range") + F.when(at_or_above_bound, 2**power).otherwise(0)
        )
    return rows


def _compute_range_offsets(
    rows_with_range: DataFrame, group_keys: Sequence[str], counters: Sequence[str]
) -> DataFrame:
    """Compute the offsets to add to each range's running totals and group totals, for groups spanning multiple ranges."""
    group_window = Window.partitionBy(*group_keys)
    windows = {"so_far": group_window.orderBy("_range"), "total": group_window}
    offset_columns = [
        (F.sum(name).over(window) - F.col(name)).alias(f"{name}_{suffix}_elsewhere")
        for suffix, window in windows.items()
        for name in counters
    ]
    range_totals = rows_with_range.groupBy(*group_keys, "_range").agg(
        *map(total, counters)
    )
    offsets = range_totals.select(
        *group_keys,
        "_range",
        *offset_columns,
        F.count("*").over(group_window).alias("_ranges"),
    )
    return offsets.filter("_ranges > 1").drop("_ranges")


def _count_values(rows: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    return (
        rows.filter(F.isnotnull(value)).groupBy(*by, value).agg(F.count("*").alias("n"))
    )

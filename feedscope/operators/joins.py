"""Join helpers that handle skewed keys by broadcasting or salting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.operators.reshape import explode_range
from feedscope.session import materialize

# Session config key for the maximum row count of a broadcast lookup table.
MAX_BROADCAST_ROWS_KEY = "spark.feedscope.maxBroadcastRows"
_MAX_BROADCAST_ROWS = 500_000

# A key is hot if it holds more than 1 / _SALTING_SPLITS of the rows. Fewer than _SALTING_SPLITS keys can do so,
# which bounds both the number of hot keys and the replication of their lookup rows.
_SALTING_SPLITS = 10_000


def _can_broadcast(lookup_df: DataFrame, table_rows: int) -> bool:
    """Return whether a narrow table with a known row count is within the broadcast threshold."""
    return table_rows <= int(
        lookup_df.sparkSession.conf.get(
            MAX_BROADCAST_ROWS_KEY, str(_MAX_BROADCAST_ROWS)
        )
    )


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    *,
    how: str = "inner",
    match_nulls: bool = False,
    table_rows: int | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join `df`, whose join keys may be heavily skewed, to a narrow `lookup_df` with few rows per key.

    The lookup table is counted, unless `table_rows` gives an upper bound, and broadcast if it is small. Otherwise
    a shuffle join is used, and each hot key is salted in proportion to its share of the rows.
    Passing `key_counts` (the join keys and `count`) skips the scan that finds hot keys. `how` is 'inner' or 'left'.
    """
    if not join_keys:
        return _cross_join_single_row(df, lookup_df)
    if table_rows is None:
        lookup_df = materialize(lookup_df)
        table_rows = lookup_df.count()
    if _can_broadcast(lookup_df, table_rows):
        return _join(df, F.broadcast(lookup_df), join_keys, how, match_nulls)

    hot_keys = F.broadcast(
        _find_hot_keys(
            df.groupBy(*join_keys).count() if key_counts is None else key_counts,
            join_keys,
        )
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted = _join(df, hot_keys, join_keys, "left", match_nulls).withColumn(
        "_salt", F.pmod(_salt_hash(df), num_salts)
    )
    replicated = _join(lookup_df, hot_keys, join_keys, "left", match_nulls).withColumn(
        "_salt", explode_range(0, num_salts - 1)
    )
    return _join(
        salted.drop("_salts"),
        replicated.drop("_salts"),
        [*join_keys, "_salt"],
        how,
        match_nulls,
    ).drop("_salt")


def fill_missing_keys(
    df: DataFrame, keys_df: DataFrame, zeros: Sequence[str] = ()
) -> DataFrame:
    """Left join `keys_df` to `df` so every key is present, filling nulls with 0 in the `zeros` columns only."""
    return _join(keys_df, df, keys_df.columns, "left", match_nulls=True).fillna(
        0, subset=list(zeros)
    )


def _salt_hash(df: DataFrame) -> Column:
    """Build a row hash for salting. It includes the partition ID to spread duplicates from different partitions."""
    return F.hash(
        F.spark_partition_id(),
        *[name for name, dtype in df.dtypes if dtype.isalpha() and dtype != "variant"],
    )


def _find_hot_keys(key_counts: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    key_counts = materialize(key_counts)
    splits_per_key = (
        F.try_divide("count", key_counts.agg(F.sum("count")).scalar()) * _SALTING_SPLITS
    )
    return materialize(
        key_counts.select(
            *join_keys, F.ceil(splits_per_key).cast("int").alias("_salts")
        ).filter("_salts > 1")
    )


def _cross_join_single_row(df: DataFrame, single_row_df: DataFrame) -> DataFrame:
    return df.withColumn("_row", single_row_df.select(F.struct("*")).scalar()).select(
        *df.columns, "_row.*"
    )


def _join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str,
    match_nulls: bool,
) -> DataFrame:
    right_key_names = {key: f"_right_{key}" for key in join_keys}
    keys_equal = F.equal_null if match_nulls else lambda a, b: F.col(a) == F.col(b)
    conditions = [
        keys_equal(key, right_key) for key, right_key in right_key_names.items()
    ]
    return left.join(right.withColumnsRenamed(right_key_names), conditions, how).drop(
        *right_key_names.values()
    )

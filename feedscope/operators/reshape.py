"""Union, unpivot and explode helpers for combining multiple aggregations into one."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FEED, MESSAGE = "feed", "message"


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_logs(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Union feed and message rows, tagging each with its source in `log_name`.

    Aggregating the result is equivalent to a null-safe full outer join of two aggregates, but needs only one shuffle.
    """
    return union_by_name(
        [
            feed.withColumn("log_name", F.lit(FEED)),
            messages.withColumn("log_name", F.lit(MESSAGE)),
        ]
    )


def is_feed_row() -> Column:
    """Return a predicate that matches feed rows in the output of `union_logs`."""
    return F.col("log_name") == FEED


def unpivot_dimensions(
    df: DataFrame,
    dimensions: Sequence[str],
    id_columns: Sequence[str],
    value_name: str = "dimension_value",
    keep_nulls: bool = True,
) -> DataFrame:
    """Unpivot `dimensions` to long format: `id_columns`, `dimension` and the value cast to string."""
    if not dimensions:
        raise ValueError("Name at least one dimension.")
    values = [F.col(name).cast("string").alias(name) for name in dimensions]
    unpivoted = df.unpivot(list(id_columns), values, "dimension", value_name)
    return unpivoted if keep_nulls else unpivoted.filter(F.isnotnull(value_name))


def by_metric(
    df: DataFrame, keys: Sequence[str], metrics: Sequence[str] | None = None
) -> DataFrame:
    """Unpivot `metrics` (all non-key columns by default) to long format: `keys`, `metric` and `value`."""
    names = (
        [name for name in df.columns if name not in keys]
        if metrics is None
        else metrics
    )
    if not names:
        raise ValueError("There is no metric column.")
    return df.unpivot(
        list(keys),
        [F.col(name).cast("double").alias(name) for name in names],
        "metric",
        "value",
    )


def explode_values(values: Iterable) -> Column:
    """Explode a small collection of literals into one row per value."""
    return F.explode(F.lit(list(values)))


def explode_range(start: Column | int, end: Column | int) -> Column:
    """Explode into one row per integer from `start` to `end`, inclusive. Requires `start <= end`."""
    return F.explode(F.sequence(F.lit(start), F.lit(end)))


def explode_rows(names: Sequence[str], rows: Iterable[Sequence]) -> Column:
    """Explode tuples of literals or columns into one row per tuple, using `names` as the column names."""
    structs = [
        F.struct(
            *[F.lit(value).alias(name) for name, value in zip(names, row, strict=True)]
        )
        for row in rows
    ]
    return F.inline(F.array(*structs))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python tuples, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)

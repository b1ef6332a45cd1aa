"""Writers that save each result by name in a run's output directory. Reruns overwrite previous results."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.session import run_concurrently

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def save_table(
    df: DataFrame, folder: str, name: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` as Parquet and read it back. If given, `order_by` sorts both the files and the returned rows."""
    path = f"{folder}/{name}"
    _sort_if_requested(df, order_by).write.mode("overwrite").parquet(path)
    return _read_in_order(
        df.sparkSession.read.schema(df.schema).parquet(path), order_by
    )


def save_tables(
    spark: SparkSession, folder: str, **builders: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Build independent results concurrently, write each with `save_table`, and return them keyed by name."""

    def save(name: str) -> DataFrame:
        return save_table(builders[name](), folder, name)

    return dict(
        zip(
            builders,
            run_concurrently(spark, *[partial(save, name) for name in builders]),
            strict=True,
        )
    )


def save_csv(
    df: DataFrame, folder: str, name: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` as CSV with a header and read it back with the original schema."""
    path = f"{folder}/{name}"
    _sort_if_requested(df, order_by).write.mode("overwrite").options(
        **_CSV_OPTIONS
    ).csv(path)
    # Unquoted empty fields are always read as null. A custom `nullValue` preserves quoted empty strings.
    reader = df.sparkSession.read.options(
        multiLine=True, mode="FAILFAST", nullValue="\0", **_CSV_OPTIONS
    )
    return _read_in_order(reader.schema(df.schema).csv(path), order_by)


def save_text(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a string column, such as a digest, as plain text and read it back as one `text` row per file."""
    path = f"{folder}/{name}"
    df.hint("rebalance").write.mode("overwrite").text(path)
    return df.sparkSession.read.text(path, wholetext=True).select(
        F.rtrim("value", F.lit("\n")).alias("text")
    )


def _sort_if_requested(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    return df.orderBy(*order_by) if order_by else df


def _read_in_order(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Re-sort multi-file input, since Spark orders files by size. A single file keeps its written order."""
    return df.orderBy(*order_by) if order_by and len(df.inputFiles()) > 1 else df

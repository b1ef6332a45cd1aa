"""Helpers for reading corpus tables and passing input rows through operators without column name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.operators.joins import skew_aware_join
from feedscope.session import materialize, get_unset_defaults
from feedscope.sources import folders

# Join key between documents and their verdicts. IDs may be null or duplicated, so it includes a hash of the full row.
ROW_KEY = ("doc_id", "row_hash")

# Text processing uses many times the input size in memory, and a Python worker retains the memory of its largest batch.
_BATCH_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "7m"}

_SMALL_FILE_BYTES = 64 << 20
_BYTES_PER_TASK = 1 << 20


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read `<folder>/<table_name>.parquet`.

    A single small file is repartitioned across the available cores because text processing is CPU-intensive.
    """
    path = f"{folder}/{table_name}.parquet"
    df = spark.read.parquet(path)
    size_bytes = (
        folders.get_size_bytes(spark, path) if folders.is_file(spark, path) else 0
    )
    n_partitions = min(
        size_bytes // _BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and size_bytes < _SMALL_FILE_BYTES
        else df
    )


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes for the rest of the session, unless a limit is already configured."""
    for key, value in get_unset_defaults(spark, _BATCH_DEFAULTS).items():
        spark.conf.set(key, value)


def pack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in a `row` struct to avoid name collisions with operator columns, and add `columns`."""
    return rows.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in columns.items()],
    )


def unpack_rows(rows: DataFrame, *added_columns: str) -> DataFrame:
    """Restore the columns nested by `pack_rows` and append `added_columns`, which replace any with the same name."""
    original_columns = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in added_columns
    ]
    return rows.select(
        *[F.col("row")[name].alias(name) for name in original_columns], *added_columns
    )


def row_key() -> dict[str, Column]:
    """Return the `ROW_KEY` column expressions for a documents DataFrame."""
    return {
        "doc_id": F.col("doc_id"),
        "row_hash": F.xxhash64(F.struct("*").cast("string")),
    }


def apply_copy_counts(
    docs_df: DataFrame, verdicts_df: DataFrame, copies: Column
) -> DataFrame:
    """Emit each document `copies` times: 0 drops it, and more than 1 duplicates it.

    `verdicts_df` must contain the `ROW_KEY` of each row in `docs_df`. Identical rows are interchangeable, so their copy
    counts are summed. Only keys whose row count changes are joined to the documents.
    """
    totals_df = verdicts_df.groupBy(*ROW_KEY).agg(
        F.count("*").alias("count"), F.sum(copies.cast("int")).alias("copies")
    )
    changes_df = materialize(totals_df.filter("copies != count"))
    n_changed, n_with_remainder = changes_df.agg(
        F.count("*"), F.count_if(F.expr("copies % count > 0"))
    ).first()
    counts_df = changes_df.drop("copies")
    keyed_df = pack_rows(docs_df, **row_key())
    joined_df = skew_aware_join(
        keyed_df,
        changes_df,
        ROW_KEY,
        how="left",
        match_nulls=True,
        table_rows=n_changed,
        key_counts=counts_df,
    )
    result_df = _repeat_rows(joined_df, "coalesce(copies div count, 1)")
    if n_with_remainder:
        result_df = result_df.union(
            _repeat_rows(
                joined_df.filter("copies % count > 0").dropDuplicates(ROW_KEY),
                "copies % count",
            )
        )
    return unpack_rows(result_df)


def _repeat_rows(rows: DataFrame, count_expr: str) -> DataFrame:
    return rows.select(
        "row", F.explode(F.array_repeat(F.lit(True), F.expr(count_expr).cast("int")))
    ).select("row")

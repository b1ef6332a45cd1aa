"""Helpers for starting a streaming query that keeps one table up to date.

A job's folder contains the output `table` and the query's `checkpoint`. A job restarted with the same folder
resumes from that checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedscope.operators.reshape import create_small_df, union_by_name
from feedscope.session import (
    cached,
    settings_applied,
    get_local_mode_defaults,
    get_unset_defaults,
)
from feedscope.sources.tables import PartitionedTable

# State has one key per user, so use RocksDB to store it on disk.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and its output table."""

    query: StreamingQuery
    table: PartitionedTable

    def wait(self) -> DataFrame:
        """Await termination and return the table. Without a trigger interval, the query stops once caught up."""
        await_termination(self.query)
        return self.table.read()


class LateDeliveryError(RuntimeError):
    """Raised when rows that were loaded on time reach the stream after their slot has closed."""


def await_termination(query: StreamingQuery) -> None:
    """Wait for the query to terminate. Stop it and raise `LateDeliveryError` as soon as the watermark drops rows."""
    terminated = False
    while not terminated:
        terminated = query.awaitTermination(1)
        for progress in query.recentProgress:
            if any(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            ):
                query.stop()
                raise LateDeliveryError(
                    f"Batch {progress.batchId} held rows of slots that had closed. Deliver the logs in loaded_at "
                    "order, and send a heartbeat only after the rows that it speaks for."
                )


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    folder: str,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `write_batch` with each micro-batch and its batch ID.

    `every` is the trigger interval, such as '1 minute'. If None, the query processes all available data and stops.
    """

    def write_batch_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables AQE for stateful queries, but the stateful operators have already been planned by now.
        with settings_applied(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            write_batch(batch_df, batch_id)

    spark = stream_df.sparkSession
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch_with_aqe)
        .trigger(**trigger)
    )
    # A query copies the session config when it starts, so the original settings can be restored afterwards.
    with settings_applied(
        spark,
        get_unset_defaults(
            spark, _STATE_STORE_DEFAULTS | get_local_mode_defaults(spark)
        ),
    ):
        return writer.start(checkpointLocation=f"{folder}/checkpoint")


def open_batch_table(
    spark: SparkSession, path: str, columns_ddl: str, summaries: bool = True
) -> PartitionedTable:
    """Open a table partitioned by date and batch ID, so a replayed batch overwrites only its own partitions."""
    schema = StructType.fromDDL(f"{columns_ddl}, dt date, batch bigint")
    return PartitionedTable(spark, path, schema, ("dt", "batch"), summaries)


def batch_partition_columns(time_column: str, batch_id: int) -> dict[str, Column]:
    """Return the partition column expressions for a table opened with `open_batch_table`."""
    return {
        "dt": F.col(time_column).cast("date"),
        "batch": F.lit(batch_id).cast("long"),
    }


def start_upsert_sink(
    state_df: DataFrame,
    folder: str,
    keys: Sequence[str],
    every: str | None,
    summarize: Callable[[DataFrame], DataFrame] = lambda df: df,
    compute_deltas: Callable[[DataFrame, int | None], DataFrame] | None = None,
) -> LiveTable:
    """Incrementally upsert a streaming aggregation and maintain a table that summarizes the stored aggregates.

    Each micro-batch emits only the changed rows of `state_df`. By default, they replace the stored aggregates. If
    given, `compute_deltas` converts them and the batch ID into deltas to add instead. `keys` identify an aggregate
    row. The first key is the partition column and must also be the summary's first column. Only the partitions
    affected by a batch are read and written.
    """
    spark = state_df.sparkSession
    empty_df = create_small_df(
        state_df.sparkSession, [], state_df.schema.toNullable().toDDL()
    )
    template_df = empty_df if compute_deltas is None else compute_deltas(empty_df, None)
    versioned_df = template_df.withColumns(
        {"batch": F.lit(0).cast("long"), "copy": F.lit(0)}
    )
    aggregates_table = PartitionedTable.like(
        versioned_df, f"{folder}/cells", keys[0], "copy", summaries=True
    )
    summary_schema = summarize(template_df).schema
    table = PartitionedTable(
        spark,
        f"{folder}/table",
        summary_schema,
        summary_schema.names[:1],
        summaries=True,
    )
    table.create()

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df), cached(
            batch_df if compute_deltas is None else compute_deltas(batch_df, batch_id)
        ) as updates_df:
            if affected_partitions := updates_df.agg(F.collect_set(keys[0])).first()[0]:
                aggregates_table.overwrite(
                    _merge_batch_updates(
                        aggregates_table.read(affected_partitions),
                        updates_df,
                        keys,
                        batch_id,
                        adding=compute_deltas is not None,
                    )
                )
                current_df = (
                    aggregates_table.read(affected_partitions)
                    .filter(F.col("batch") == batch_id)
                    .select(*template_df.columns)
                )
                table.replace(summarize(current_df), affected_partitions)

    return LiveTable(start(state_df, upsert_batch, folder, every, "update"), table)


def _merge_batch_updates(
    stored_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    batch_id: int,
    adding: bool,
) -> DataFrame:
    """Merge a batch into the stored aggregates, assigning the result to each partition's inactive copy.

    Partitions are double-buffered, so the copy from before the batch stays intact. This makes the merge idempotent:
    a batch that is replayed or interrupted mid-write starts from the same rows and neither duplicates nor loses data.
    """
    partition_window = Window.partitionBy(keys[0])
    previous_df = stored_df.filter(F.col("batch") < batch_id).withColumn(
        "newest", F.max("batch").over(partition_window)
    )
    agg_exprs = [
        (F.sum(name) if adding else F.max_by(name, "batch")).alias(name)
        for name in updates_df.drop(*keys).columns
    ]
    return (
        union_by_name(
            [
                updates_df.withColumn("batch", F.lit(batch_id)),
                previous_df.filter("batch = newest"),
            ]
        )
        .repartition(keys[0])
        .groupBy(*keys)
        .agg(*agg_exprs, F.max("copy").alias("copy"))
        .withColumns(
            {
                "batch": F.lit(batch_id).cast("long"),
                "copy": F.coalesce(1 - F.max("copy").over(partition_window), F.lit(0)),
            }
        )
    )

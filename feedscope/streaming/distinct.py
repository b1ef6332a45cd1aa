"""Pre-aggregate rows within each micro-batch, ahead of stateful operators.

Spark's streaming operators shuffle every row to its key's partition. Pre-aggregation reduces skew: a hot key,
such as a very active user, is shuffled once per Arrow batch instead of once per event.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def pre_aggregate_in_partitions(
    df: DataFrame, aggregates: Mapping[str, str] | None = None
) -> DataFrame:
    """Partially aggregate rows by key within each task, without state or a shuffle. Duplicate keys may remain.

    `aggregates` maps columns to 'sum', 'min' or 'max'; all other columns form the grouping key.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _merge_arrow_batches([batch], aggregates or {}).to_batches()

    return df.mapInArrow(aggregate_batches, df.schema.toNullable())


def aggregate_per_batch(df: DataFrame, aggregates: Mapping[str, str]) -> DataFrame:
    """Aggregate like `pre_aggregate_in_partitions`, but to exactly one row per key and micro-batch.

    The added `batch` column lets stateful operators identify what their latest batch contributed.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if partition := list(batches):
            aggregated = _merge_arrow_batches(partition, aggregates)
            batch_id = TaskContext.get().getLocalProperty("streaming.sql.batchId")
            yield from aggregated.append_column(
                "batch", [np.full(len(aggregated), int(batch_id))]
            ).to_batches()

    partitioned_df = pre_aggregate_in_partitions(df, aggregates).repartition(
        *df.drop(*aggregates).columns
    )
    return partitioned_df.mapInArrow(
        aggregate_partition, StructType([*partitioned_df.schema]).add("batch", "long")
    )


def _merge_arrow_batches(
    batches: Sequence[pa.RecordBatch], aggregates: Mapping[str, str]
) -> pa.Table:
    columns = batches[0].schema.names
    grouped = pa.Table.from_batches(batches).group_by(
        [c for c in columns if c not in aggregates], use_threads=False
    )
    aggregated = grouped.aggregate(list(aggregates.items()))
    return aggregated.rename_columns(
        {f"{name}_{func}": name for name, func in aggregates.items()}
    ).select(columns)

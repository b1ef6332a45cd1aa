"""Partitioned output tables with idempotent writes.

New data is written as new partitions. Spark's append mode is avoided because it also commits any files
left in the table by a previously killed job.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedscope.sources import folders

PartitionValue = date | int | str


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table whose partitions, such as dates, can be read and overwritten independently.

    Partition arguments are values of the first partition column. Set `summaries` when partition size does not
    depend on the number of users, so that each partition is written as a single file. Files are sorted by the
    `sorted_by` columns to let readers skip row groups.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str]
    summaries: bool = False
    sorted_by: Sequence[str] = ()

    @classmethod
    def like(
        cls, rows: DataFrame, path: str, *partition_by: str, **layout_options
    ) -> PartitionedTable:
        """Return a table at `path` with the same schema as `rows`."""
        return cls(rows.sparkSession, path, rows.schema, partition_by, **layout_options)

    def create(self) -> None:
        """Create the table directory if it does not exist."""
        folders.make_dir(self.spark, self.path)

    def parts(self) -> set[str]:
        """Return the existing top-level partition values as strings. Some partitions may be empty."""
        prefix = f"{self.partition_by[0]}="
        names = folders.list_dir(self.spark, self.path)
        return {name.removeprefix(prefix) for name in names if name.startswith(prefix)}

    def read(self, partitions: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Read the table, listing files only in `partitions` if given. A missing table reads as empty."""
        existing = (
            self.parts()
            if partitions is None
            else self.parts().intersection(map(str, partitions))
        )
        return self._open(
            [self.path]
            if existing and partitions is None
            else list(map(self._path_of, sorted(existing)))
        )

    def read_since(
        self, partitions: Iterable[PartitionValue], start_date: date
    ) -> DataFrame:
        """Read `partitions`, pruning on the second partition column to dates on or after `start_date`."""
        partition_paths = map(
            self._path_of, sorted(self.parts().intersection(map(str, partitions)))
        )
        date_dirs = [
            (path, name)
            for path in partition_paths
            for name in folders.list_dir(self.spark, path)
        ]
        return self._open(
            [
                f"{path}/{name}"
                for path, name in date_dirs
                if name.partition("=")[2] >= str(start_date)
            ]
        )

    def overwrite(self, rows: DataFrame) -> None:
        """Dynamically overwrite the partitions present in `rows`. Nothing changes until all new files are written."""
        writer = self._writer(rows, self.partition_by).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(self.path)

    def replace_part(self, rows: DataFrame, partition: PartitionValue) -> None:
        """Overwrite a single partition with `rows`, even if `rows` is empty."""
        writer = self._writer(rows, self.partition_by[1:]).option(
            "partitionOverwriteMode", "static"
        )
        writer.mode("overwrite").parquet(self._path_of(partition))

    def replace(self, rows: DataFrame, partitions: Collection[PartitionValue]) -> None:
        """Overwrite the given partitions with their matching rows, truncating those that have none."""
        (partition_column,) = self.partition_by
        previous_files = {
            partition: self._files_of(partition)
            for partition in self.parts().intersection(map(str, partitions))
        }
        self.overwrite(rows.filter(F.col(partition_column).isin(list(partitions))))
        # Spark's file names are unique to each write job, so a partition with unchanged files received no rows.
        for partition, files in previous_files.items():
            if self._files_of(partition) == files:
                self.replace_part(rows.limit(0), partition)

    def _open(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self.spark.range(0).select(
                *[F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema]
            )
        rows = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        return rows.select(*self.schema.names)

    def _files_of(self, partition: PartitionValue) -> set[str]:
        return folders.list_dir(self.spark, self._path_of(partition))

    def _path_of(self, partition: PartitionValue) -> str:
        return f"{self.path}/{self.partition_by[0]}={partition}"

    def _writer(self, rows: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
        static_partition_columns = set(self.partition_by).difference(partition_by)
        rows = rows.select(
            *[
                name
                for name in self.schema.names
                if name not in static_partition_columns
            ]
        )
        if self.summaries and partition_by:
            rows = rows.repartition(
                self.spark.sparkContext.defaultParallelism, *partition_by
            )
        elif rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
            # Rebalancing writes one file per small partition, but needs AQE to split large partitions across tasks.
            rows = rows.hint("rebalance", *partition_by)
        if self.sorted_by:
            rows = rows.sortWithinPartitions(*partition_by, *self.sorted_by)
        return rows.write.partitionBy(*partition_by)

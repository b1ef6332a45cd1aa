"""A log of completed runs that lets incremental jobs resume from their last high-water mark."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedscope.functions.times import timestamp_ntz_literal
from feedscope.sources.tables import PartitionedTable

_RUN_LOG_SCHEMA = "run_no int, loaded_until timestamp_ntz"


@dataclass(frozen=True)
class Run:
    """An incremental run and its `loaded_at` high-water mark. Run 0 is the initial state before any run."""

    run_no: int = 0
    loaded_until: datetime | None = None

    def covers(self, loaded_until: datetime) -> bool:
        """Return whether `loaded_until` is at or before this run's high-water mark."""
        return self.loaded_until is not None and loaded_until <= self.loaded_until

    def arrived_since(self) -> Column:
        """Return a predicate for rows loaded after the high-water mark. The date filter enables data skipping."""
        if self.loaded_until is None:
            return F.lit(True)
        date_filter = F.isnull("loaded_on") | (
            F.col("loaded_on") >= self.loaded_until.date()
        )
        return date_filter & (
            F.col("loaded_at") > timestamp_ntz_literal(self.loaded_until)
        )

    def arrived_by(self) -> Column:
        """Return a predicate for rows loaded at or before the high-water mark. Not valid for run 0."""
        date_filter = F.isnull("loaded_on") | (
            F.col("loaded_on") <= self.loaded_until.date()
        )
        return date_filter & (
            F.col("loaded_at") <= timestamp_ntz_literal(self.loaded_until)
        )

    def followed_by(self, loaded_until: datetime) -> Run:
        return Run(self.run_no + 1, loaded_until)


class RunLog:
    """A table with one row per completed run. Jobs record the run as their final step, so interrupted runs are redone."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = PartitionedTable(
            spark, path, StructType.fromDDL(_RUN_LOG_SCHEMA), ["run_no"]
        )

    def last(self) -> Run:
        # Read the last two partitions, because the latest is empty if its write was interrupted.
        recent_run_nos = sorted(map(int, self._table.parts()))[-2:]
        latest_row = (
            self._table.read(recent_run_nos).orderBy(F.desc("run_no")).first()
            if recent_run_nos
            else None
        )
        return Run(*latest_row) if latest_row else Run()

    def record(self, run: Run) -> None:
        run_df = self._table.spark.range(1, numPartitions=1).select(
            timestamp_ntz_literal(run.loaded_until).alias("loaded_until")
        )
        self._table.replace_part(run_df, run.run_no)

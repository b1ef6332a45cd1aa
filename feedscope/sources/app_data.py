"""Batch and streaming readers for the app's tables, with schema validation.

Both logs include the `INDEX_COLUMNS` that operators filter on. Raw logs derive them from their timestamps. Stored logs
persist them, so that Spark can prune partitions by date and skip row groups by slot and load date,
which it cannot do with `timestamp_ntz` filters.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedscope.functions.times import slot_of_day
from feedscope.sources import folders, schemas

CATALOG_PREFIX = "table:"
FEED_TABLE = "feed_actions"
MESSAGE_TABLE = "message_actions"

# Names of the `AppData` properties that return tables.
TABLE_PROPERTIES = (
    "feed",
    "messages",
    "export_lines",
    "stored_slices",
    "experiments",
    "alert_rules",
    "campaigns",
)

# The receiver column is misspelled in the upstream messenger data.
SOURCE_RECEIVER_COLUMN = "reciever_id"

# The date of `time`, the date of `loaded_at`, and the 15-minute slot of `time` within its day. Stored logs are
# partitioned by the first column and sorted by the other two.
INDEX_COLUMNS = {"dt": "date", "loaded_on": "date", "slot_no": "int"}
LOG_SORT_COLUMNS = ("loaded_on", "slot_no")


def as_feed(rows: DataFrame) -> DataFrame:
    """Validate a DataFrame against the feed schema and normalize it to the columns that operators expect."""
    return _normalize_log(rows, schemas.FEED, "The feed log")


def as_messages(rows: DataFrame) -> DataFrame:
    """Validate and normalize a message log, accepting either spelling of the receiver column."""
    if "receiver_id" not in rows.columns:
        rows = rows.withColumnRenamed(SOURCE_RECEIVER_COLUMN, "receiver_id")
    elif SOURCE_RECEIVER_COLUMN in rows.columns:
        rows = rows.withColumn(
            "receiver_id", F.coalesce("receiver_id", SOURCE_RECEIVER_COLUMN)
        )
    return _normalize_log(rows, schemas.MESSAGES, "The message log")


def _normalize_log(rows: DataFrame, schema: StructType, label: str) -> DataFrame:
    schemas.check_schema(rows, schema, label)
    derived = {
        "dt": F.col("time").cast("date"),
        "loaded_on": F.col("loaded_at").cast("date"),
        "slot_no": slot_of_day(),
    }
    missing = {
        name: derived[name]
        for name, dtype in INDEX_COLUMNS.items()
        if (name, dtype) not in rows.dtypes
    }
    return rows.withColumns(missing).select(*schema.names, *INDEX_COLUMNS)


@dataclass(frozen=True)
class AppData:
    """Access to the app's source tables, each loaded lazily on first use.

    `root` is a directory containing `<table>.parquet`, or `table:<database>` for a database in one of the
    session's catalogs, including JDBC catalogs. `locations` overrides the location of individual tables
    with a path or `table:<name>`.
    """

    spark: SparkSession
    root: str
    locations: Mapping[str, str] = field(default_factory=dict)

    @cached_property
    def feed(self) -> DataFrame:
        """One row per view or like."""
        return self.feed_log(FEED_TABLE)

    @cached_property
    def messages(self) -> DataFrame:
        """One row per message, with the sender's attributes."""
        return as_messages(self._open(MESSAGE_TABLE))

    @cached_property
    def export_lines(self) -> DataFrame:
        """Unparsed lines from text exports of both logs."""
        return self._checked("export_lines", schemas.EXPORT_LINES)

    @cached_property
    def stored_slices(self) -> DataFrame:
        """Previously loaded daily activity by gender, age and OS."""
        return self._checked("stored_slices", schemas.SLICES)

    @cached_property
    def experiments(self) -> DataFrame:
        """Dates, arms and bucket count for each registered experiment."""
        return self._checked("experiments", schemas.EXPERIMENTS)

    @cached_property
    def alert_rules(self) -> DataFrame:
        """Anomaly detection rules."""
        return self._checked("alert_rules", schemas.ALERT_RULES)

    @cached_property
    def campaigns(self) -> DataFrame:
        """Advertising campaigns and their launch dates."""
        return self._checked("campaigns", schemas.CAMPAIGNS)

    def feed_log(self, table_name: str) -> DataFrame:
        """Read any table with the feed schema, such as an archive, by name."""
        return as_feed(self._open(table_name))

    def feed_stream(self, max_files: int | None = None) -> DataFrame:
        """Stream the feed log, reading at most `max_files` new files per micro-batch, oldest first."""
        return self._open_stream(FEED_TABLE, schemas.FEED, as_feed, max_files)

    def message_stream(self, max_files: int | None = None) -> DataFrame:
        """Stream the message log, reading at most `max_files` new files per micro-batch, oldest first."""
        read_schema = StructType([*schemas.MESSAGES]).add(
            SOURCE_RECEIVER_COLUMN, schemas.LONG
        )
        return self._open_stream(MESSAGE_TABLE, read_schema, as_messages, max_files)

    def _locate(self, name: str) -> str:
        default = (
            f"{self.root}.{name}"
            if self.root.startswith(CATALOG_PREFIX)
            else f"{self.root}/{name}.parquet"
        )
        return self.locations.get(name, default)

    def _open(self, name: str) -> DataFrame:
        location = self._locate(name)
        if location.startswith(CATALOG_PREFIX):
            return self.spark.table(location.removeprefix(CATALOG_PREFIX))
        return self.spark.read.parquet(location)

    def _checked(self, name: str, schema: StructType) -> DataFrame:
        rows = self._open(name)
        schemas.check_schema(rows, schema, f"The table {name}")
        return rows.select(*schema.names)

    def _open_stream(
        self,
        name: str,
        schema: StructType,
        normalize: Callable[[DataFrame], DataFrame],
        max_files: int | None,
    ) -> DataFrame:
        location = self._locate(name)
        reader = self.spark.readStream
        if max_files is not None:
            reader = reader.option("maxFilesPerTrigger", max_files)
        if location.startswith(CATALOG_PREFIX):
            return normalize(reader.table(location.removeprefix(CATALOG_PREFIX)))
        # With an explicit schema, Spark reads missing columns as null, so validate any existing files first.
        if any(
            not child.startswith(("_", "."))
            for child in folders.list_dir(self.spark, location)
        ):
            normalize(self._open(name))
        # File streams require a directory or glob, so pass a single file as a glob that matches only that file.
        if folders.is_file(self.spark, location):
            location = f"{location[:-1]}[{location[-1]}]"
        return normalize(reader.schema(schema).parquet(location))

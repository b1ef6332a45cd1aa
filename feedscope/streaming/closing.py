"""Close 15-minute slots using ingestion-time watermarks.

A slot closes a fixed delay after its start, measured in ingestion time (`loaded_at`) rather than wall-clock
time, so replays reproduce the live results. Logs must be delivered in `loaded_at` order. An idle log stalls
its watermark, and after a restart no more slots close until every log has delivered new data. A heartbeat
advances the watermarks of all logs, but is deferred until the files delivered before it have been read.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import datetime, timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedscope.functions.measures import count_likes, count_views
from feedscope.functions.times import (
    EPOCH,
    SLOT,
    last_complete_slot,
    timestamp_ntz_literal,
    slot_window,
)
from feedscope.operators.reshape import union_by_name
from feedscope.sources import folders
from feedscope.streaming.live_table import await_termination, start

END_OF_LOGS = datetime(9999, 12, 31)

_POLL_INTERVAL_SECONDS = 1


def send_heartbeat(
    spark: SparkSession, folder: str, complete_until: datetime = END_OF_LOGS
) -> None:
    """Notify the job in `folder` that all rows loaded up to `complete_until` (default: end of input) are delivered."""
    if complete_until.tzinfo is not None:
        raise ValueError(
            f"The logs carry no time zone, so {complete_until} must not have one either."
        )
    name = uuid.uuid4().hex
    folders.write_file(
        spark,
        f"{_pending_heartbeat_path(folder)}/_{name}",
        complete_until.isoformat().encode(),
    )
    folders.move_file(
        spark,
        f"{_pending_heartbeat_path(folder)}/_{name}",
        f"{_pending_heartbeat_path(folder)}/{name}",
    )


def start_closed_slot_query(
    counts: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    every: str | None,
    max_files: int | None,
) -> StreamingQuery:
    """Start a query on `aggregate_closed_slots` output. Heartbeats are never processed ahead of earlier files.

    Without `max_files`, the micro-batch that reads a heartbeat also reads all files delivered before it. With a limit,
    the job drains its backlog first, and this call blocks until then if a heartbeat is already pending.
    """
    spark = counts.sparkSession

    def forward_heartbeats(drain_backlog: Callable[[], bool]) -> None:
        pending = [
            name
            for name in folders.list_dir(spark, _pending_heartbeat_path(folder))
            if not name.startswith("_")
        ]
        if pending and (max_files is None or drain_backlog()):
            for name in pending:
                folders.move_file(
                    spark,
                    f"{_pending_heartbeat_path(folder)}/{name}",
                    f"{_heartbeat_path(folder)}/{name}",
                )

    def run_once() -> bool:
        await_termination(start(counts, process_batch, folder, every=None))
        return True

    def wait_until_idle() -> bool:
        query.processAllAvailable()
        return query.isActive

    def poll_heartbeats() -> None:
        # Query failures are raised to the caller awaiting termination, so they can be suppressed here.
        with suppress(StreamingQueryException):
            while not query.awaitTermination(_POLL_INTERVAL_SECONDS):
                forward_heartbeats(wait_until_idle)

    forward_heartbeats(run_once)
    query = start(counts, process_batch, folder, every)
    if every is not None:
        threading.Thread(target=poll_heartbeats, daemon=True).start()
    return query


def aggregate_closed_slots(
    df: DataFrame,
    slot_column: str,
    close_delay: timedelta,
    logs: Sequence[DataFrame],
    folder: str,
) -> DataFrame:
    """Count `rows`, `views` and `likes` by all columns except `action`, emitting each group when its slot closes.

    A slot closes, and its state is evicted, once all `logs` have advanced more than `close_delay` past its start.
    Spark uses the minimum of a query's watermarks, so adding one on each log's `loaded_at` prevents
    future-dated rows from closing slots early.
    """
    spark = df.sparkSession
    folders.make_dir(spark, _heartbeat_path(folder))
    heartbeats = _select_load_timestamps(
        spark.readStream.schema("loaded_at timestamp_ntz").csv(_heartbeat_path(folder))
    )
    watermark_delay = f"{int((close_delay - SLOT).total_seconds()) + 1} seconds"
    # Drop rows that only advance the watermark. Filtering on the watermark column prevents predicate pushdown past it.
    watermark_streams = [
        _select_load_timestamps(log)
        .union(heartbeats)
        .withWatermark("_instant", watermark_delay)
        .filter(F.isnull("_instant"))
        for log in logs
    ]
    watermarked_events = (
        union_by_name([df.withColumn("_instant", _instant(slot_column)), heartbeats])
        .withWatermark("_instant", "0 seconds")
        .filter(F.when(F.isnotnull(slot_column), F.col("_instant")).isNotNull())
    )
    return (
        union_by_name([watermarked_events, *watermark_streams])
        .groupBy(slot_window("_instant"), *df.drop("action").columns)
        .agg(F.count("*").alias("rows"), count_views(), count_likes())
        .drop("window")
    )


def get_last_closed_slot(spark: SparkSession, folder: str, batch_id: int) -> datetime:
    """Return the latest closed slot as of a micro-batch of `aggregate_closed_slots`, even if the slot is empty.

    Spark does not expose the watermark to sinks, so it is read from the checkpoint's offset log. That entry is written
    before the batch runs and is reused on replay.
    """
    if batch_id < 0:
        return last_complete_slot(EPOCH)
    metadata = folders.read_file(
        spark, f"{folder}/checkpoint/offsets/{batch_id}"
    ).splitlines()[1]
    return last_complete_slot(
        EPOCH + timedelta(milliseconds=json.loads(metadata)["batchWatermarkMs"])
    )


def _pending_heartbeat_path(folder: str) -> str:
    return f"{folder}/held_heartbeats"


def _heartbeat_path(folder: str) -> str:
    return f"{folder}/heartbeats"


def _select_load_timestamps(log: DataFrame) -> DataFrame:
    return log.select(_instant("loaded_at").alias("_instant"))


def _instant(ntz_column: str) -> Column:
    """Convert a `timestamp_ntz` column to the zoned timestamp that watermarks require, rounded up to the second.

    Unlike a cast, converting through epoch seconds is independent of the session time zone.
    """
    round_up_offset = timedelta(seconds=1) - timedelta.resolution
    return F.timestamp_seconds(
        (F.col(ntz_column) - timestamp_ntz_literal(EPOCH - round_up_offset)).cast(
            "long"
        )
    )

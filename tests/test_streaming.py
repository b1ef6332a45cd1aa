"""Tests for streaming jobs across multiple micro-batches, restarts and replays."""

import time
from datetime import datetime, timedelta

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from feedscope.jobs.logs import load_feed_log
from feedscope.sources.app_data import AppData
from feedscope.sources.tables import PartitionedTable
from feedscope.streaming.alerts import stream_alerts
from feedscope.streaming.closing import send_heartbeat
from feedscope.streaming.daily import stream_daily_slices, stream_dau_by_product
from feedscope.streaming.live_table import LateDeliveryError
from feedscope.streaming.outages import stream_slot_outages
from feedscope.streaming.slots import (
    stream_approx_users,
    stream_feed_slots,
    stream_message_slots,
)
from feedscope.streaming.users import stream_experiment_monitor, stream_new_users
from tests.awkward_tables import EXPERIMENTS, write_edge_case_tables
from tests.support import (
    assert_matches_sql,
    to_datetime,
    append_table_file,
    connect_duckdb,
    list_data_files,
    like,
    message,
    inject_failure,
    collect_sorted_tuples,
    view,
    write_tables,
)

DELIVERY_CUTOFFS = [
    datetime(2022, 1, 1),
    to_datetime("2022-11-01 19:20"),
    to_datetime("2022-11-14 00:00"),
    datetime(2024, 1, 1),
]


@pytest.fixture
def catch_up(spark, tmp_path):
    """Return a function that runs a job on all available input in tmp_path and returns its output table."""
    write_tables(tmp_path, experiments=EXPERIMENTS)
    return lambda job, **options: job(
        AppData(spark, str(tmp_path)), str(tmp_path / "job"), **options
    ).wait()


@pytest.fixture
def opened(monkeypatch, tmp_path) -> list[str]:
    """Record the partition paths that are read, relative to the job directory."""
    read_paths = []
    original_open = PartitionedTable._open

    def spy_open(table, paths):
        read_paths.extend(
            path.removeprefix(f"{tmp_path}/job/")
            for path in paths
            if not path.endswith("/table")
        )
        return original_open(table, paths)

    monkeypatch.setattr(PartitionedTable, "_open", spy_open)
    return read_paths


def append_log_batch(tmp_path, source_dir, batch_index: int) -> None:
    in_batch = (pc.field("loaded_at") > DELIVERY_CUTOFFS[batch_index]) & (
        pc.field("loaded_at") <= DELIVERY_CUTOFFS[batch_index + 1]
    )
    for log in ("feed_actions", "message_actions"):
        append_table_file(
            tmp_path, log, pq.read_table(f"{source_dir}/{log}.parquet").filter(in_batch)
        )


def run_in_three_batches(spark, tmp_path, catch_up, job):
    """Append edge-case logs in arrival order, restarting the job per batch and injecting one post-write failure."""
    source_dir = write_edge_case_tables(tmp_path / "whole", seed=2)
    for batch_index in range(3):
        append_log_batch(tmp_path, source_dir, batch_index)
        if batch_index == 1:
            failure = inject_failure(PartitionedTable, "overwrite", after=True)
            with failure, pytest.raises(StreamingQueryException, match="Stopped"):
                catch_up(job)
            continue
        if batch_index == 2:
            send_heartbeat(spark, str(tmp_path / "job"))
        result_df = catch_up(job)
    return result_df, source_dir


@pytest.mark.parametrize(
    ("job", "bookkeeping"),
    [
        (stream_feed_slots, ["dt", "batch"]),
        (stream_message_slots, ["dt"]),
        (stream_alerts, ["message", "dt", "batch"]),
        (stream_daily_slices, []),
        (stream_dau_by_product, []),
        (stream_new_users, ["dt"]),
        (stream_experiment_monitor, []),
    ],
)
def test_output_matches_sql_after_restarts_and_replays(
    spark, tmp_path, catch_up, job, bookkeeping
):
    result_df, source_dir = run_in_three_batches(spark, tmp_path, catch_up, job)
    assert_matches_sql(result_df.drop(*bookkeeping), job.__name__, source_dir)


def test_approx_users_match_exact_counts_after_restarts_and_replays(
    spark, tmp_path, catch_up
):
    result_df, source_dir = run_in_three_batches(
        spark, tmp_path, catch_up, stream_approx_users
    )
    exact_counts = connect_duckdb(source_dir).sql("""
        SELECT grain, time_bucket(width, time), count(*), count(DISTINCT user_id)
        FROM (FROM feed_actions UNION ALL BY NAME FROM message_actions),
             (VALUES ('slot', INTERVAL 15 MINUTE), ('day', INTERVAL 1 DAY)) AS grains(grain, width)
        GROUP BY ALL ORDER BY ALL
    """)
    assert collect_sorted_tuples(result_df.drop("dt")) == exact_counts.fetchall()


def test_slot_is_published_once_after_arrival_time_passes_its_deadline(
    spark, tmp_path, catch_up
):
    def append_and_run(*rows):
        append_table_file(tmp_path, "feed_actions", rows)
        return collect_sorted_tuples(
            catch_up(stream_feed_slots, dimensions=["os"]), "ts", "feed_au"
        )

    deadline = "2022-11-01 11:15"
    future_event = view(9, "2022-11-03 08:00", loaded_at="2022-11-01 10:00")
    assert (
        append_and_run(future_event, view(1, "2022-11-01 10:00", loaded_at=deadline))
        == []
    )
    assert append_and_run(
        view(2, "2022-11-01 10:01", loaded_at=deadline), view(1, "2022-11-01 11:16")
    ) == [(to_datetime("2022-11-01 10:00"), 2)]
    files_before = list_data_files(tmp_path / "job/table")
    send_heartbeat(spark, str(tmp_path / "job"), to_datetime("2022-11-02"))
    assert append_and_run(
        view(3, "2022-11-01 10:02", loaded_at="2022-11-01 11:17")
    ) == [
        (to_datetime("2022-11-01 10:00"), 2),
        (to_datetime("2022-11-01 11:15"), 1),
    ]
    assert files_before < list_data_files(tmp_path / "job/table")


def test_alert_checks_wait_for_lagging_source(tmp_path, catch_up):
    messages = [
        message(1, 2, datetime(2022, 11, day, 12)) for day in (1, 2, 3, 4, 5, 5, 5)
    ]
    append_table_file(tmp_path, "feed_actions", [view(1, "2022-11-09")])
    append_table_file(tmp_path, "message_actions", messages[:-1])
    assert catch_up(stream_alerts, dimensions=["os"]).count() == 0
    append_table_file(tmp_path, "feed_actions", [view(1, "2022-11-10")])
    append_table_file(
        tmp_path, "message_actions", [messages[-1], message(1, 2, "2022-11-05 12:21")]
    )
    alerts_df = catch_up(stream_alerts, dimensions=["os"])
    assert collect_sorted_tuples(alerts_df, "ts", "metric", "value", "median") == [
        (to_datetime("2022-11-05 12:00"), "num_messages", 3, 1)
    ]


def test_late_row_retracts_new_user_without_rewriting_other_partitions(
    tmp_path, catch_up
):
    append_table_file(
        tmp_path,
        "feed_actions",
        [view(1, "2022-11-05 10:30"), view(2, "2022-11-06 10:30")],
    )
    catch_up(stream_new_users)
    files_before = list_data_files(tmp_path / "job/table/dt=2022-11-06")
    append_table_file(
        tmp_path,
        "feed_actions",
        [view(1, "2022-11-01 08:59", loaded_at="2022-11-07", source="ads")],
    )
    assert collect_sorted_tuples(catch_up(stream_new_users).drop("dt")) == [
        (to_datetime("2022-11-01 08:00"), "ads", 1),
        (to_datetime("2022-11-06 10:00"), "organic", 1),
    ]
    assert list_data_files(tmp_path / "job/table/dt=2022-11-06") == files_before


@pytest.mark.parametrize("job", [stream_feed_slots, stream_alerts])
@pytest.mark.parametrize("heartbeat_first", [True, False])
def test_heartbeat_is_applied_after_backlog_is_processed(
    spark, tmp_path, catch_up, job, heartbeat_first
):
    source_dir = write_edge_case_tables(tmp_path / "whole", seed=3)
    for batch_index in range(3):
        append_log_batch(tmp_path, source_dir, batch_index)
    if not heartbeat_first:
        catch_up(job, max_files=1)
    send_heartbeat(spark, str(tmp_path / "job"))
    assert_matches_sql(
        catch_up(job, max_files=1).drop("message", "dt", "batch"),
        job.__name__,
        source_dir,
    )


def test_running_job_defers_heartbeat_until_caught_up(spark, tmp_path):
    data = AppData(spark, write_tables(tmp_path))
    job_dir = str(tmp_path / "job")
    stream = stream_feed_slots(
        data, job_dir, ["os"], every="100 milliseconds", max_files=1
    )
    try:
        for day in range(1, 5):
            append_table_file(
                tmp_path, "feed_actions", [view(1, datetime(2022, 11, day))]
            )
            time.sleep(0.02)
        send_heartbeat(spark, job_dir)
        deadline = time.monotonic() + 120
        while len(stream.table.parts()) < 4 and time.monotonic() < deadline:
            stream.query.processAllAvailable()
        stream.query.processAllAvailable()
        assert collect_sorted_tuples(stream.table.read(), "views") == [(1,)] * 4
    finally:
        stream.query.stop()


def test_on_time_row_delivered_after_slot_closes_raises(spark, tmp_path, catch_up):
    send_heartbeat(spark, str(tmp_path / "job"), to_datetime("2022-11-02"))
    catch_up(stream_feed_slots)
    append_table_file(tmp_path, "feed_actions", [view(1, "2022-11-01 10:00")])
    with pytest.raises(LateDeliveryError):
        catch_up(stream_feed_slots)


@pytest.mark.parametrize(
    ("job", "counter"),
    [
        (stream_dau_by_product, "feed_message"),
        (stream_daily_slices, "messages_sent"),
        (stream_message_slots, "num_messages"),
        (stream_approx_users, "active_users"),
        (stream_new_users, "new_users"),
    ],
)
def test_row_60_days_late_is_counted_and_touches_only_its_partition(
    tmp_path, catch_up, opened, job, counter
):
    def append_and_run(
        visits: dict[int, str], loaded_at: str | None = None
    ) -> set[tuple]:
        append_table_file(
            tmp_path,
            "feed_actions",
            [view(user, day, loaded_at=loaded_at) for user, day in visits.items()],
        )
        append_table_file(
            tmp_path,
            "message_actions",
            [
                message(user, 9, day, loaded_at=loaded_at)
                for user, day in visits.items()
            ],
        )
        result_df = catch_up(job)
        return {
            (str(day), count)
            for day, count in collect_sorted_tuples(
                result_df, result_df.columns[0], counter
            )
        }

    assert append_and_run({1: "2022-11-01", 2: "2022-12-30"}) == {
        ("2022-11-01", 1),
        ("2022-12-30", 1),
    }
    files_before = list_data_files(tmp_path / "job")
    opened.clear()
    assert append_and_run({3: "2022-11-01"}, loaded_at="2022-12-31") == {
        ("2022-11-01", 2),
        ("2022-12-30", 1),
    }
    assert set(opened) == {"cells/dt=2022-11-01"}
    assert all(
        "=2022-11-01/" in name
        for name in list_data_files(tmp_path / "job") ^ files_before
    )


def test_experiment_monitor_retracts_old_ctr_and_updates_only_changed_user(
    spark, tmp_path
):
    experiment = (
        1,
        to_datetime("2022-11-02").date(),
        to_datetime("2022-11-08").date(),
        1,
        2,
        10,
    )
    rows = [view(user, "2022-11-03") for user in range(4)] + [like(0, "2022-11-03")]
    data = AppData(
        spark, write_tables(tmp_path, feed_actions=rows, experiments=[experiment])
    )
    stream_experiment_monitor(data, str(tmp_path / "job")).wait()
    append_table_file(tmp_path, "feed_actions", [view(0, "2022-11-04")])
    stream = stream_experiment_monitor(data, str(tmp_path / "job"))
    # The per-user CTRs are now 0.5, 0, 0 and 0.
    assert collect_sorted_tuples(stream.wait()) == [
        (1, 1, 4, 1, 5, 0.2, 4, 0.125, 0.0625)
    ]
    assert [
        operator.numRowsUpdated for operator in stream.query.lastProgress.stateOperators
    ] == [1]


def test_alert_check_reads_only_recent_partitions_for_its_slot(
    spark, tmp_path, catch_up, opened
):
    def run_check_and_get_read_paths(slot: str, *late_rows: dict) -> list[str]:
        append_table_file(tmp_path, "feed_actions", [*late_rows, view(1, slot)])
        send_heartbeat(
            spark, str(tmp_path / "job"), to_datetime(slot) + timedelta(minutes=25)
        )
        opened.clear()
        catch_up(stream_alerts, dimensions=["os"])
        return sorted(opened)

    assert (
        run_check_and_get_read_paths("2022-09-01 12:00")
        == run_check_and_get_read_paths("2022-11-01 12:00")
        == []
    )
    assert run_check_and_get_read_paths("2022-11-02 09:00") == []
    assert run_check_and_get_read_paths("2022-11-02 12:00") == [
        "history/slot=48/until=2022-11-01"
    ]
    assert run_check_and_get_read_paths(
        "2022-11-03 12:00", view(2, "2022-11-02 12:01", loaded_at="2022-11-03 11:00")
    ) == [
        "history/slot=48/until=2022-11-01",
        "history/slot=48/until=2022-11-02",
        "visitors/slot=48/until=2022-11-02",
    ]


def test_single_source_outage_is_reported_and_not_retracted_by_late_row(
    tmp_path, catch_up
):
    append_table_file(
        tmp_path,
        "message_actions",
        [message(1, 2, datetime(2022, 11, day, 12)) for day in (1, 2, 3, 4, 5, 5, 5)],
    )
    append_table_file(tmp_path, "feed_actions", [view(1, "2022-11-06 12:20")])
    assert catch_up(stream_slot_outages).count() == 0
    append_table_file(tmp_path, "feed_actions", [view(1, "2022-11-06 12:20:00.000001")])
    with inject_failure(PartitionedTable, "overwrite", after=True), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        catch_up(stream_slot_outages)
    expected = [("message", "iOS", to_datetime("2022-11-06 12:00"), 5, 1.0, True)]
    assert (
        collect_sorted_tuples(catch_up(stream_slot_outages).drop("dt", "batch"))
        == expected
    )
    append_table_file(
        tmp_path,
        "message_actions",
        [message(1, 2, "2022-11-06 12:00", loaded_at="2022-11-06 13:00")],
    )
    assert (
        collect_sorted_tuples(catch_up(stream_slot_outages).drop("dt", "batch"))
        == expected
    )


def test_late_row_counts_in_outage_baseline_from_arrival_until_one_week_after_its_slot(
    tmp_path, catch_up
):
    baseline_rows = [view(1, datetime(2022, 11, day, 12)) for day in range(1, 6)]
    arrivals = [
        "2022-11-06 12:20",
        "2022-11-06 12:20:00.000001",
        "2022-11-08 12:20",
        "2022-11-08 12:20:00.000001",
    ]
    late_rows = [view(2, "2022-11-01 12:14", loaded_at=arrival) for arrival in arrivals]
    append_table_file(
        tmp_path,
        "feed_actions",
        [
            *baseline_rows,
            *late_rows,
            view(3, "2022-11-07 12:00", os=None),
            view(1, "2022-12-01"),
        ],
    )
    outages_df = catch_up(stream_slot_outages, min_busy_days=0).filter("hour(ts) = 12")
    expected = [
        (6, 5, 6),
        (7, 5, 7),
        (8, 5, 8),
        (9, 4, 4),
        (10, 3, 3),
        (11, 2, 2),
        (12, 1, 1),
    ]
    assert collect_sorted_tuples(
        outages_df, "ts", "busy_days", "usual_rows", "whole_log"
    ) == [
        (datetime(2022, 11, day, 12), busy_days, row_count / 7, day != 7)
        for day, busy_days, row_count in expected
    ]


@pytest.mark.parametrize("own_time", [None, to_datetime("2022-01-01")])
def test_null_or_stale_event_time_advances_outage_checks_without_failing(
    tmp_path, catch_up, own_time
):
    # These synthetic rows have deliberately invalid timestamps.
    invalid_time_rows = [
        view(1, arrival) | {"time": own_time}
        for arrival in ("2022-11-06 12:21", "2022-11-02")
    ]
    null_loaded_at_row = view(1, "2022-11-06 12:00") | {"loaded_at": None}
    baseline_rows = [view(1, datetime(2022, 11, day, 12)) for day in range(1, 6)]
    for rows in (
        [*baseline_rows, null_loaded_at_row, invalid_time_rows[0]],
        [invalid_time_rows[1]],
    ):
        append_table_file(tmp_path, "feed_actions", rows)
        assert collect_sorted_tuples(
            catch_up(stream_slot_outages), "ts", "busy_days"
        ) == [(to_datetime("2022-11-06 12:00"), 5)]


@pytest.mark.parametrize(("dimension", "value"), [("os", ""), ("gender", 0)])
def test_outages_include_falsy_dimension_values_and_exclude_nulls(
    tmp_path, catch_up, dimension, value
):
    baseline_rows = [
        view(1, datetime(2022, 11, day, 12), **{dimension: row_value})
        for day in range(1, 6)
        for row_value in (value, None)
    ]
    later_rows = [
        view(1, "2022-11-06 12:00", **{dimension: None}),
        view(1, "2022-11-07 13:00"),
    ]
    append_table_file(tmp_path, "feed_actions", baseline_rows + later_rows)
    assert collect_sorted_tuples(
        catch_up(stream_slot_outages, dimension=dimension), dimension, "ts", "whole_log"
    ) == [
        (value, to_datetime("2022-11-06 12:00"), False),
        (value, to_datetime("2022-11-07 12:00"), True),
    ]


def test_outage_checks_aggregate_rows_before_fan_out(
    tmp_path, catch_up, finished_tasks
):
    rows = [
        view(user, datetime(2022, 11, day, 12))
        for day in range(1, 6)
        for user in range(700)
    ]
    append_table_file(tmp_path, "feed_actions", [*rows, view(1, "2022-11-06 13:00")])
    assert collect_sorted_tuples(catch_up(stream_slot_outages), "ts", "usual_rows") == [
        (to_datetime("2022-11-06 12:00"), 500.0)
    ]
    metrics = [
        metric
        for task in finished_tasks()
        for metric in task["Task Info"]["Accumulables"]
    ]
    assert max(
        int(metric["Update"])
        for metric in metrics
        if metric["Name"] == "number of output rows"
    ) < 2 * len(rows)


def test_outage_check_reads_only_one_week_of_history_and_replay_is_idempotent(
    tmp_path, catch_up, opened
):
    append_table_file(
        tmp_path,
        "feed_actions",
        [view(1, datetime(2022, 11, day, 12)) for day in range(1, 21)],
    )
    assert catch_up(stream_slot_outages).count() == 0
    append_table_file(tmp_path, "feed_actions", [view(1, "2022-11-21 13:00")])
    opened.clear()
    expected = [(to_datetime("2022-11-21 12:00"), 7, 1.0)]
    assert (
        collect_sorted_tuples(
            catch_up(stream_slot_outages), "ts", "busy_days", "usual_rows"
        )
        == expected
    )
    assert opened == [f"history/dt=2022-11-{day}" for day in range(13, 21)]
    # Delete the last checkpoint commit to force a replay of that batch.
    commits_dir = tmp_path / "job/checkpoint/commits"
    last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()
    assert (
        collect_sorted_tuples(
            catch_up(stream_slot_outages), "ts", "busy_days", "usual_rows"
        )
        == expected
    )


def test_outages_are_independent_of_max_files(sample_data, tmp_path, catch_up):
    for batch_index in range(3):
        append_log_batch(tmp_path, sample_data / "sf0.01", batch_index)
    outages_df = catch_up(stream_slot_outages, max_files=1).drop("dt", "batch")
    assert outages_df.count() > 0
    assert_matches_sql(outages_df, "stream_slot_outages", sample_data / "sf0.01")


def test_date_partitioned_log_streams_one_file_per_batch(spark, tmp_path):
    rows = [
        view(user, datetime(2022, 11, day)) for day in (1, 2, 3) for user in range(day)
    ]
    load_feed_log(
        AppData(spark, write_tables(tmp_path, feed_actions=rows)),
        str(tmp_path / "by_date"),
    )
    data = AppData(spark, str(tmp_path), {"feed_actions": str(tmp_path / "by_date")})
    stream = stream_dau_by_product(data, str(tmp_path / "job"), max_files=1)
    assert collect_sorted_tuples(stream.wait(), "only_feed") == [(1,), (2,), (3,)]
    assert stream.query.lastProgress.batchId == 2


def test_running_job_reclassifies_user_as_active_in_both_products(spark, tmp_path):
    data = AppData(spark, write_tables(tmp_path, feed_actions=[view(0, "2022-11-05")]))
    stream = stream_dau_by_product(
        data, str(tmp_path / "job"), every="100 milliseconds", max_files=1
    )
    try:
        stream.query.processAllAvailable()
        assert collect_sorted_tuples(stream.table.read().drop("dt")) == [(1, 0, 0)]
        append_table_file(tmp_path, "message_actions", [message(0, None, "2022-11-05")])
        stream.query.processAllAvailable()
        assert collect_sorted_tuples(stream.table.read().drop("dt")) == [(0, 0, 1)]
    finally:
        stream.query.stop()


def test_job_started_on_empty_source_reads_receiver_column(spark, tmp_path):
    for log in ("feed_actions", "message_actions"):
        (tmp_path / f"{log}.parquet").mkdir()
    stream = stream_daily_slices(
        AppData(spark, str(tmp_path)),
        str(tmp_path / "job"),
        ["os"],
        every="100 milliseconds",
    )
    try:
        append_table_file(tmp_path, "message_actions", [message(1, 2, "2022-11-05")])
        stream.query.processAllAvailable()
        assert collect_sorted_tuples(stream.table.read(), "messages_sent") == [(1,)]
    finally:
        stream.query.stop()

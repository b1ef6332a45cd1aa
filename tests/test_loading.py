import shutil
from datetime import date, timedelta

import pytest

from feedscope.functions.times import Period
from feedscope.jobs import logs
from feedscope.jobs.slices import (
    adopt_slices,
    backfill_slices,
    load_slices,
    refresh_slices,
    store_user_activity,
)
from feedscope.operators.loading import quality, slices
from feedscope.sources.app_data import AppData
from feedscope.sources.run_log import RunLog
from feedscope.sources.schemas import SchemaError
from feedscope.sources.tables import PartitionedTable
from tests.awkward_tables import write_edge_case_tables
from tests.support import (
    Stopped,
    make_arrow_table,
    to_datetime,
    collect_by_key,
    append_table_file,
    make_feed_df,
    list_data_files,
    like,
    message,
    make_messages_df,
    inject_failure,
    collect_sorted_tuples,
    view,
    write_tables,
)

MONDAY, TUESDAY, WEDNESDAY = (date(2022, 11, day) for day in (7, 8, 9))
STALE_SLICE_ROWS = [
    (day, "os", "stale", 9, 9, 9, 9, 9, 9) for day in (MONDAY, WEDNESDAY, WEDNESDAY)
]


@pytest.fixture
def app(spark, tmp_path):
    """Write small source tables and return an AppData factory that reads their current state."""
    write_tables(
        tmp_path,
        feed_actions=[
            view(1, "2022-11-07 10:00"),
            like(1, "2022-11-07 10:00"),
            view(2, "2022-11-08 10:00"),
        ],
        message_actions=[message(1, 2, "2022-11-07 11:00")] * 2
        + [message(2, None, "2022-11-08 11:00", os="Android")],
        stored_slices=STALE_SLICE_ROWS,
    )
    return lambda: AppData(spark, str(tmp_path))


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


def collect_os_slices(df) -> list[tuple]:
    return collect_sorted_tuples(
        df.filter("dimension = 'os'"),
        "event_date",
        "dimension_value",
        "views",
        "messages_sent",
    )


def test_received_messages_are_grouped_by_sender_attributes_by_default(spark):
    feed = make_feed_df(
        spark, [view(2, "2022-11-01", os="Android"), view(2, "2022-11-08", os="later")]
    )
    messages = make_messages_df(spark, [message(1, 2, "2022-11-07", os="iOS")] * 2)
    by_sender_df = slices.compute_daily_slices(feed, messages).filter(
        "dimension = 'os' AND event_date = '2022-11-07'"
    )
    assert collect_sorted_tuples(
        by_sender_df,
        "dimension_value",
        "messages_sent",
        "messages_received",
        "users_sent",
    ) == [("iOS", 2, 2, 1)]
    by_receiver_df = slices.received_by_receiver(feed, messages).filter(
        "dimension = 'os'"
    )
    assert collect_sorted_tuples(
        by_receiver_df, "dimension_value", "messages_received", "users_received"
    ) == [("Android", 2, 1)]


def test_daily_slices_match_aggregated_user_activity(spark, tmp_path):
    data = AppData(spark, write_edge_case_tables(tmp_path, seed=1))
    expected_df = slices.sum_by_dimension(
        slices.user_daily_activity(data.feed, data.messages)
    )
    assert collect_sorted_tuples(
        slices.compute_daily_slices(data.feed, data.messages)
    ) == collect_sorted_tuples(expected_df)


def test_daily_load_creates_table_and_is_idempotent(app, target):
    first_run_rows = collect_sorted_tuples(load_slices(app(), target, MONDAY))
    assert (
        len(first_run_rows) == 3
        and collect_sorted_tuples(load_slices(app(), target, MONDAY)) == first_run_rows
    )


def test_partition_without_source_rows_is_cleared_and_not_reimported(app, target):
    adopt_slices(app(), target)
    assert collect_os_slices(load_slices(app(), target, WEDNESDAY)) == [
        (MONDAY, "stale", 9, 9)
    ]
    adopt_slices(app(), target)
    assert collect_os_slices(load_slices(app(), target, MONDAY)) == [
        (MONDAY, "iOS", 1, 2)
    ]


def test_backfill_matches_daily_loads_and_reconciles(app, target, tmp_path):
    data = app()
    daily_target = str(tmp_path / "one_by_one")
    for path in (target, daily_target):
        adopt_slices(data, path)
    daily_df = [
        load_slices(data, daily_target, day) for day in (TUESDAY, WEDNESDAY, MONDAY)
    ][-1]
    backfill_df = backfill_slices(data, target, MONDAY, WEDNESDAY)
    assert collect_sorted_tuples(backfill_df) == collect_sorted_tuples(daily_df)
    assert set(
        collect_sorted_tuples(
            slices.reconcile_slices(backfill_df, data.feed, data.messages), "status"
        )
    ) == {("equal",)}


def test_refresh_overwrites_only_partitions_with_new_rows(app, target, tmp_path):
    run_log_path = str(tmp_path / "runs")
    assert collect_os_slices(
        refresh_slices(app(), target, run_log_path, to_datetime("2022-11-07 11:00"))
    ) == [(TUESDAY, "iOS", 1, 0)]
    first_run_files = list_data_files(target)
    assert refresh_slices(app(), target, run_log_path).count() == 0
    assert list_data_files(target) == first_run_files

    append_table_file(
        tmp_path, "feed_actions", [view(3, "2022-11-07 09:00", loaded_at="2022-11-10")]
    )
    with inject_failure(PartitionedTable, "overwrite"), pytest.raises(Stopped):
        refresh_slices(app(), target, run_log_path)
    assert collect_os_slices(refresh_slices(app(), target, run_log_path)) == [
        (MONDAY, "iOS", 2, 2)
    ]
    assert first_run_files < list_data_files(target)


def test_store_user_activity_overwrites_only_selected_dates(app, target, tmp_path):
    store_user_activity(app(), target)
    append_table_file(
        tmp_path, "feed_actions", [view(8, "2022-11-07"), view(9, "2022-11-08")]
    )
    stored_df = store_user_activity(app(), target, Period(TUESDAY, TUESDAY))
    assert collect_sorted_tuples(stored_df, "dt", "user_id") == [
        (MONDAY, 1),
        (MONDAY, 2),
        (TUESDAY, 2),
        (TUESDAY, 9),
    ]


def test_feed_log_load_preserves_rows_and_is_idempotent(spark, tmp_path, target):
    data = AppData(spark, write_edge_case_tables(tmp_path, rows=300))
    logs.load_feed_log(data, target)
    logs.load_feed_log(data, target)
    assert collect_sorted_tuples(
        AppData(spark, "", {"feed_actions": target}).feed
    ) == collect_sorted_tuples(data.feed)


def test_feed_log_with_invalid_schema_fails_before_writing(spark, tmp_path):
    append_table_file(
        tmp_path,
        "feed_actions",
        make_arrow_table("feed_actions", [view(1, "2022-11-07")]).drop_columns(
            "action"
        ),
    )
    with pytest.raises(SchemaError):
        logs.load_feed_log(AppData(spark, str(tmp_path)), str(tmp_path / "target"))
    assert not (tmp_path / "target").exists()


def test_incremental_append_resumes_from_watermark(app, target, tmp_path):
    logs.append_messages(app(), target, to_datetime("2022-11-07 11:00"))
    first_run_files = list_data_files(target)
    append_table_file(
        tmp_path,
        "message_actions",
        [message(3, 1, "2022-11-07 08:00", loaded_at="2022-11-09")],
    )
    with inject_failure(RunLog, "record"), pytest.raises(Stopped):
        logs.append_messages(app(), target)
    logs.append_messages(app(), target)
    files_after_retry = list_data_files(target)
    logs.append_messages(app(), target)
    logs.append_messages(app(), target, to_datetime("2022-11-07 11:00"))

    assert first_run_files < files_after_retry == list_data_files(target)
    stored_rows = collect_sorted_tuples(
        logs.stored_messages(app(), target), "run_no", "dt", "user_id", "receiver_id"
    )
    assert stored_rows == [
        (1, MONDAY, 1, 2),
        (1, MONDAY, 1, 2),
        (2, MONDAY, 3, 1),
        (2, TUESDAY, 2, None),
    ]


def test_upsert_retry_is_idempotent_and_late_rows_do_not_overwrite_newer_attributes(
    app, target, tmp_path
):
    logs.upsert_users(app(), target)
    append_table_file(
        tmp_path,
        "feed_actions",
        [view(1, "2022-11-01", loaded_at="2022-11-09", os="older")],
    )
    with inject_failure(RunLog, "record"), pytest.raises(Stopped):
        logs.upsert_users(app(), target)
    logs.upsert_users(app(), target)
    user = collect_by_key(logs.upsert_users(app(), target), "user_id")[1]
    assert (user.first_time, user.os, user.feed_rows, user.message_rows) == (
        to_datetime("2022-11-01"),
        "iOS",
        3,
        2,
    )


def test_upsert_does_not_require_source_rows_from_earlier_batches(
    spark, app, target, tmp_path
):
    logs.upsert_users(app(), target)
    incremental_data = AppData(
        spark,
        write_tables(tmp_path / "new", feed_actions=[view(2, "2022-11-09", os=None)]),
    )
    assert collect_sorted_tuples(
        logs.upsert_users(incremental_data, target), "user_id", "os", "feed_rows"
    ) == [(1, "iOS", 2), (2, None, 2)]


def test_ingest_appends_exports_and_deduplicates_by_line_id(spark, tmp_path, target):
    # Synthetic lines; the second is intentionally truncated.
    valid_line = "1\t2\tview\t2022-11-07 10:00:00\t1\t30\tiOS\t\\N"
    truncated_line = "1\t2\tvi"
    first_batch = AppData(
        spark,
        write_tables(
            tmp_path / "first",
            export_lines=[(1, "feed", valid_line), (2, "feed", truncated_line)],
        ),
    )
    second_batch = AppData(
        spark,
        write_tables(
            tmp_path / "second",
            export_lines=[(2, "feed", truncated_line), (3, "feed", valid_line)],
        ),
    )
    logs.ingest_exports(first_batch, target)
    logs.ingest_exports(second_batch, target)
    assert collect_sorted_tuples(
        logs.ingest_exports(first_batch, target), "line_id", "status"
    ) == [(1, "ok"), (2, "bad_shape"), (3, "ok")]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{target}/quarantine"), "raw_line"
    ) == [(truncated_line,)]
    assert (
        collect_sorted_tuples(
            spark.read.parquet(f"{target}/feed/dt={MONDAY}"), "post_id", "exp_group"
        )
        == [(2, None)] * 2
    )


def test_ingest_ignores_uncommitted_files_from_killed_run(spark, tmp_path, target):
    line = "1\t2\tview\t2022-11-07 10:00:00\t1\t30\tiOS\t2"
    data = AppData(spark, write_tables(tmp_path, export_lines=[(1, "feed", line)]))
    logs.ingest_exports(data, str(tmp_path / "killed"))
    # The output committer stages completed task output here until the job commits.
    shutil.copytree(
        tmp_path / "killed/feed", f"{target}/feed/_temporary/0/task_0_0000_m_000000"
    )
    assert collect_sorted_tuples(logs.ingest_exports(data, target), "line_id") == [(1,)]


@pytest.mark.parametrize("rows_per_task", [2, 1_000])
def test_audit_counts_all_duplicates_using_null_safe_exact_comparison(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(quality, "_ROWS_PER_TASK", rows_per_task)
    # Synthetic rows with intentional data quality issues.
    noon = "2022-11-07 12:00"
    null_columns = dict.fromkeys(
        ["post_id", "action", "gender", "age", "os", "exp_group", "source", "city"]
    )
    load_times = [
        "2022-11-07 11:59",
        noon,
        "2022-11-08 03:00",
        "2022-11-08 03:00:00.000001",
    ]
    feed_rows = [
        *[view(1, noon, loaded_at=load_time) for load_time in load_times],
        *[view(2, noon, city=city) for city in (None, "", "Alder", "alder", "Alder ")],
        *[view(3, noon, **null_columns)] * 2,
        view(4, noon, gender=None, age=1),
        view(4, "2022-11-07 23:59", gender=1, age=None),
        view(4, "2022-11-08 00:00", action="View"),
    ]
    message_rows = [message(1, 1, noon, os=""), *[message(1, None, noon, os="")] * 3]
    assert collect_sorted_tuples(
        quality.audit_logs(
            make_feed_df(spark, feed_rows), make_messages_df(spark, message_rows)
        )
    ) == [
        ("feed", MONDAY, 13, 4, 1, 1, 4, 2, 2, 1),
        ("feed", TUESDAY, 1, 0, 0, 0, 0, 0, 1, 0),
        ("message", MONDAY, 4, 2, 0, 0, 0, 3, 0, 0),
    ]
    assert quality.audit_logs(make_feed_df(spark), make_messages_df(spark)).isEmpty()


@pytest.mark.parametrize("copies", [0, 5_000])
def test_audit_limits_rows_per_task_for_skewed_user(
    spark, tmp_path, monkeypatch, finished_tasks, copies
):
    monkeypatch.setattr(quality, "_ROWS_PER_TASK", 500)
    rows = [
        view(1, to_datetime("2022-11-07") + timedelta(minutes=minute))
        for minute in range(10_000)
    ]
    data = AppData(spark, write_tables(tmp_path, feed_actions=rows + rows[:1] * copies))
    daily_counts = collect_sorted_tuples(
        quality.audit_logs(data.feed, data.messages), "n_rows", "repeated_rows"
    )
    assert [sum(column) for column in zip(*daily_counts)] == [
        len(rows) + copies,
        copies,
    ]
    assert (
        max(
            task["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
            for task in finished_tasks()
        )
        < 1_000
    )


def test_audit_scans_each_log_once_without_map_side_aggregation(spark, tmp_path):
    data = AppData(spark, write_tables(tmp_path, feed_actions=[view(1, "2022-11-07")]))
    plan = (
        quality.audit_logs(data.feed, data.messages)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("FileScan") == 2
    assert "Aggregate" not in plan.rpartition("Exchange")[2]

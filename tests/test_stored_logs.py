"""Check that jobs reading a stored log scan only the Parquet row groups they need."""

from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.jobs.logs import append_messages, load_feed_log, upsert_users
from feedscope.jobs.slices import refresh_slices
from feedscope.operators.anomalies.alerts import (
    anomaly_sweep,
    rule_sweep,
    slot_contributors,
)
from feedscope.session import settings_applied
from feedscope.sources.app_data import AppData
from tests.support import (
    to_datetime,
    make_feed_df,
    message,
    make_messages_df,
    collect_sorted_tuples,
    view,
    write_tables,
)

NOW = to_datetime("2022-11-21 19:20")
LAST_NIGHTLY_LOAD = to_datetime("2022-11-21 03:00")

# Each log has one row every 8 seconds for 31 days, plus one row that arrives 20 days late.
ROWS_PER_DAY = 10_800
TOTAL_ROWS = 2 * 31 * ROWS_PER_DAY


@pytest.fixture(scope="module")
def logs(spark, tmp_path_factory) -> tuple[AppData, AppData]:
    """Return the raw logs and their stored copies, which have several row groups per date."""
    folder = tmp_path_factory.mktemp("logs")
    raw_data = AppData(
        spark, write_tables(folder, alert_rules=[(1, "feed", ["os"], 1.5, False)])
    )

    def write_synthetic_log(late_row_df: DataFrame, table_name: str) -> None:
        event_time = F.expr("TIMESTAMP_NTZ '2022-10-22' + n * INTERVAL 8 SECONDS")
        numbered_df = late_row_df.withColumn(
            "n", F.explode(F.sequence(F.lit(0), F.lit(31 * ROWS_PER_DAY - 1)))
        )
        df = numbered_df.withColumns(
            {"time": event_time, "loaded_at": event_time, "user_id": F.hash("n") % 500}
        ).orderBy(F.hash("n"))
        df = df.drop("n").union(late_row_df).drop("dt", "loaded_on", "slot_no")
        df.withColumnRenamed("receiver_id", "reciever_id").write.mode("append").parquet(
            f"{folder}/{table_name}.parquet"
        )

    late_timestamps = {"time": "2022-11-01 19:05", "loaded_at": "2022-11-21 12:00"}
    write_synthetic_log(
        make_feed_df(spark, [view(1, **late_timestamps)]), "feed_actions"
    )
    write_synthetic_log(
        make_messages_df(spark, [message(1, 2, **late_timestamps)]), "message_actions"
    )
    with settings_applied(spark, {"parquet.block.row.count.limit": "600"}):
        load_feed_log(raw_data, f"{folder}/feed")
        append_messages(raw_data, str(folder))
    return raw_data, AppData(
        spark,
        str(folder),
        {"feed_actions": f"{folder}/feed", "message_actions": f"{folder}/messages"},
    )


@pytest.fixture
def rows_read(spark, request):
    """Yield a function that counts the input records read by the test's jobs since its previous call."""
    context = spark.sparkContext
    counted_stage_ids = set()
    context.setJobGroup(request.node.name, "")

    def count_new_input_records() -> int:
        context._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = context.statusTracker()
        store = context._jsc.sc().statusStore()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(request.node.name))
        new_stage_ids = {
            stage_id for job in jobs for stage_id in job.stageIds
        } - counted_stage_ids
        counted_stage_ids.update(new_stage_ids)
        return sum(
            store.lastStageAttempt(stage_id).inputRecords()
            for stage_id in new_stage_ids
        )

    yield count_new_input_records
    context.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.parametrize(
    "check",
    [
        lambda data: anomaly_sweep(data.feed, data.messages, NOW),
        lambda data: rule_sweep(data.feed, data.messages, data.alert_rules, NOW),
        lambda data: slot_contributors(data.feed, data.messages, NOW),
    ],
    ids=["anomaly_sweep", "rule_sweep", "slot_contributors"],
)
def test_alert_run_scans_less_than_ten_percent_of_rows(logs, rows_read, check):
    raw_data, stored_data = logs
    actual = collect_sorted_tuples(check(stored_data))
    assert 0 < rows_read() < TOTAL_ROWS / 10
    assert actual == collect_sorted_tuples(check(raw_data)) != []


def test_incremental_upsert_scans_only_rows_loaded_on_last_day(
    logs, rows_read, tmp_path
):
    raw_data, stored_data = logs
    upsert_users(stored_data, str(tmp_path / "users"), LAST_NIGHTLY_LOAD)
    assert rows_read() > 0.9 * TOTAL_ROWS
    users_df = upsert_users(stored_data, str(tmp_path / "users"))
    # The last day of each log is scanned twice: once to find the latest load timestamp and once to merge.
    assert rows_read() < 4.3 * ROWS_PER_DAY
    assert collect_sorted_tuples(users_df) == collect_sorted_tuples(
        upsert_users(raw_data, str(tmp_path / "at_once"))
    )


def test_refresh_scans_only_newly_loaded_rows_and_affected_dates(
    logs, rows_read, tmp_path
):
    refreshed_df = refresh_slices(
        logs[1], str(tmp_path / "slices"), str(tmp_path / "runs"), LAST_NIGHTLY_LOAD
    )
    assert rows_read() < 6.3 * ROWS_PER_DAY
    assert set(collect_sorted_tuples(refreshed_df, "event_date")) == {
        (date(2022, 11, 1),),
        (date(2022, 11, 21),),
    }
    assert (
        refresh_slices(
            logs[1], str(tmp_path / "slices"), str(tmp_path / "runs")
        ).count()
        == 0
    )
    assert rows_read() < 2.3 * ROWS_PER_DAY

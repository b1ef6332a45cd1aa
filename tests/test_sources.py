from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from feedscope.functions.times import Period
from feedscope.jobs.ad_hoc import run_sql
from feedscope.jobs.logs import load_feed_log
from feedscope.operators.experiments.units import experiment_units
from feedscope.operators.reshape import create_small_df
from feedscope.session import (
    CHECKPOINT_DIR_KEY,
    new_work_dir,
    get_shared_dir,
    run_concurrently,
)
from feedscope.sources.app_data import AppData, as_feed, as_messages
from feedscope.sources.results import save_csv
from feedscope.sources.schemas import SchemaError
from feedscope.sources.tables import PartitionedTable
from tests.support import (
    make_arrow_table,
    to_datetime,
    append_table_file,
    make_feed_df,
    list_data_files,
    message,
    make_messages_df,
    collect_sorted_tuples,
    view,
    write_tables,
)

MONDAY, TUESDAY, WEDNESDAY = (date(2022, 11, day) for day in (7, 8, 9))


def capture_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def make_fake_session(master: str, checkpoint_dirs: list) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_work_dirs_are_unique_and_under_shared_dir(spark):
    assert new_work_dir(spark, "job").startswith(spark.conf.get(CHECKPOINT_DIR_KEY))
    assert new_work_dir(spark, "job") != new_work_dir(spark, "job")


def test_shared_dir_must_be_configured_outside_local_mode():
    checkpoint_dirs = []
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(make_fake_session("yarn", checkpoint_dirs))
    assert [
        get_shared_dir(make_fake_session("local[2]", checkpoint_dirs))
    ] == checkpoint_dirs


def test_run_concurrently_inherits_job_group_and_propagates_exceptions(spark):
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert run_concurrently(
            spark, lambda: context.getLocalProperty("spark.jobGroup.id"), lambda: 2
        ) == ["nightly", 2]
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_schema_error_lists_all_mismatches(spark):
    invalid_df = (
        make_feed_df(spark).drop("city").withColumn("age", F.col("age").cast("string"))
    )
    with pytest.raises(SchemaError, match="age is string, not int; city is missing"):
        as_feed(invalid_df)


def test_stream_with_missing_column_fails_instead_of_reading_nulls(spark, tmp_path):
    append_table_file(
        tmp_path,
        "feed_actions",
        make_arrow_table("feed_actions", [view(1, "2022-11-07")]).drop_columns("os"),
    )
    with pytest.raises(SchemaError, match="os is missing"):
        AppData(spark, str(tmp_path)).feed_stream()


@pytest.mark.parametrize("spelling", ["reciever_id", "receiver_id"])
def test_as_messages_accepts_both_receiver_id_spellings(spark, spelling):
    raw_df = make_messages_df(spark, [message(1, 2, "2022-11-07")]).withColumnRenamed(
        "receiver_id", spelling
    )
    assert collect_sorted_tuples(as_messages(raw_df), "receiver_id") == [(2,)]


def test_app_data_reads_catalog_tables(spark):
    make_feed_df(spark, [view(5, "2022-11-07")]).write.partitionBy("dt").saveAsTable(
        "feed_actions"
    )
    try:
        assert collect_sorted_tuples(
            AppData(spark, "table:default").feed, "user_id", "dt"
        ) == [(5, MONDAY)]
        assert (
            AppData(spark, "elsewhere", {"feed_actions": "table:feed_actions"})
            .feed_stream()
            .isStreaming
        )
    finally:
        spark.sql("DROP TABLE feed_actions")


def test_experiment_units_uses_predicate_pushdown_and_partition_pruning(
    spark, tmp_path, capsys
):
    raw_data = AppData(
        spark,
        write_tables(
            tmp_path, feed_actions=[view(1, "2022-11-07"), view(2, "2022-11-08")]
        ),
    )
    period = Period(MONDAY, MONDAY)
    plan = capture_plan(experiment_units(raw_data.feed, period, [1, 2]), capsys)
    assert (
        "GreaterThanOrEqual(time,2022-11-07T00:00)" in plan
        and "In(exp_group, [1,2])" in plan
    )
    assert (
        "ReadSchema: struct<user_id:bigint,action:string,time:timestamp_ntz,exp_group:int>"
        in plan
    )

    load_feed_log(raw_data, str(tmp_path / "by_date"))
    partitioned_data = AppData(
        spark, raw_data.root, {"feed_actions": str(tmp_path / "by_date")}
    )
    units_df = experiment_units(partitioned_data.feed, period, [1, 2])
    plan = capture_plan(units_df, capsys)
    assert "2022-11-07" in plan.split("PartitionFilters")[1].splitlines()[0]
    assert "ReadSchema: struct<user_id:bigint,action:string,exp_group:int>" in plan
    assert collect_sorted_tuples(units_df, "user_id") == [(1,)]


def test_run_sql_binds_parameters_to_prevent_injection(spark, tmp_path):
    injection_payload = "x' OR '1' = '1"
    rows = [view(1, "2022-11-07", city=injection_payload), view(2, "2022-11-07")]
    data = AppData(spark, write_tables(tmp_path, feed_actions=rows))
    statement = "SELECT user_id FROM {feed} WHERE dt = :day AND city = :city"
    assert collect_sorted_tuples(
        run_sql(data, statement, {"day": MONDAY, "city": injection_payload})
    ) == [(1,)]
    with pytest.raises(ValueError, match="Unknown tables"):
        run_sql(data, "SELECT * FROM {spark}")


def test_run_sql_ignores_braces_in_string_literals_and_comments(spark, tmp_path):
    data = AppData(
        spark,
        write_tables(
            tmp_path,
            feed_actions=[view(1, "2022-11-07", city="AB"), view(2, "2022-11-07")],
        ),
    )
    statement = "SELECT user_id, '{feed}' /* } */ FROM {feed} WHERE city rlike '^[A-Z]{2}' -- {it's"
    assert collect_sorted_tuples(run_sql(data, statement)) == [(1, "{feed}")]
    assert collect_sorted_tuples(run_sql(data, "SELECT '{2}'")) == [("{2}",)]


@pytest.fixture
def table(spark, tmp_path):
    df = create_small_df(
        spark, [(MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3)], "dt date, n int"
    )
    partitioned_table = PartitionedTable.like(df, str(tmp_path / "table"), "dt")
    assert partitioned_table.read().count() == 0
    partitioned_table.overwrite(df)
    return partitioned_table


def test_replace_overwrites_or_clears_only_requested_partitions(spark, table):
    files_before = list_data_files(f"{table.path}/dt={WEDNESDAY}")
    table.replace(
        create_small_df(spark, [(MONDAY, 10), (WEDNESDAY, 30)], "dt date, n int"),
        [MONDAY, TUESDAY],
    )
    assert collect_sorted_tuples(table.read()) == [(MONDAY, 10), (WEDNESDAY, 3)]
    assert collect_sorted_tuples(table.read([TUESDAY, WEDNESDAY, date.max])) == [
        (WEDNESDAY, 3)
    ]
    assert list_data_files(f"{table.path}/dt={WEDNESDAY}") == files_before


def test_failed_overwrite_leaves_table_unchanged(spark, table):
    rows_before = collect_sorted_tuples(table.read())
    failing_df = spark.range(8).select(
        F.lit(MONDAY).alias("dt"),
        F.when(F.col("id") == 7, F.raise_error("lost")).otherwise(0).alias("n"),
    )
    with pytest.raises(SparkRuntimeException):
        table.overwrite(failing_df)
    assert collect_sorted_tuples(table.read()) == rows_before


def test_csv_round_trip_preserves_edge_case_values(spark, tmp_path):
    texts = [
        None,
        "",
        " padded ",
        'a "quoted", text',
        "two\nlines",
        "back\\slash",
        "😀",
    ]
    rows = [
        (n, text, n / 7, to_datetime("2022-11-07 00:00:00.000001"))
        for n, text in enumerate(texts)
    ]
    df = create_small_df(
        spark, rows, "n int, text string, share double, time timestamp_ntz"
    )
    assert collect_sorted_tuples(save_csv(df, str(tmp_path), "export", ["n"])) == rows

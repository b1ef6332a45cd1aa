import inspect
import re

import pytest
from pyspark.sql import DataFrame

from feedscope import cli
from feedscope.sources.app_data import TABLE_PROPERTIES
from tests.support import collect_sorted_tuples, unit, write_tables


@pytest.fixture
def run(spark, tmp_path):
    rows = [*unit(1, 1, 1, 4), *unit(2, 2, 3, 4)]
    data_dir = write_tables(tmp_path / "data", feed_actions=rows)
    return lambda *args: cli.main([*map(str, args), "--data", data_dir])


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_required_parameters_map_to_tables_or_cli_options(name, capsys):
    with pytest.raises(SystemExit):
        cli.main([name, "--help"])
    usage = capsys.readouterr().out
    for parameter in inspect.signature(
        cli.COMMANDS[name], eval_str=True
    ).parameters.values():
        if parameter.annotation is DataFrame:
            assert parameter.name in TABLE_PROPERTIES
        elif parameter.default is parameter.empty and parameter.name != "spark":
            assert f"--{parameter.name.replace('_', '-')} " in usage


def test_job_writes_to_target_path(spark, run, tmp_path):
    run("load-slices", "--target", tmp_path / "slices", "--day", "2022-11-03")
    assert (
        collect_sorted_tuples(
            spark.read.parquet(str(tmp_path / "slices")), "views", "likes"
        )
        == [(8, 4)] * 3
    )


def test_analysis_is_saved_as_csv(spark, run, tmp_path):
    run(
        "linearized-units",
        "--period",
        "2022-11-02..2022-11-08",
        "--pairs",
        "1:2",
        "--save",
        tmp_path,
        "--csv",
    )
    saved_df = spark.read.csv(str(tmp_path / "linearized_units"), header=True)
    assert collect_sorted_tuples(saved_df, "user_id", "linearize_likes") == [
        ("1", "0.0"),
        ("2", "2.0"),
    ]


def test_stream_processes_available_data_and_shows_result(run, tmp_path, capsys):
    run("stream-new-users", "--folder", tmp_path / "job", "--show")
    assert "2022-11-03 12:00:00|organic|        2|" in capsys.readouterr().out


def test_run_sql_binds_named_parameters(run, capsys):
    statement = "SELECT count(*) AS n FROM {feed} WHERE exp_group = :arm AND dt = :day"
    run(
        "run-sql",
        "--statement",
        statement,
        "--values",
        "arm=2",
        "day=2022-11-03",
        "--show",
    )
    assert "|  7|" in capsys.readouterr().out


def test_malformed_option_exits_with_usage_error(run, capsys):
    with pytest.raises(SystemExit):
        run("daily-rank-tests", "--pair", "1:1")
    assert "invalid pair value" in capsys.readouterr().err


def test_time_series_is_shown_and_exported_in_date_order(spark, tmp_path, capsys):
    days = [f"2022-11-{day}" for day in range(10, 25)]
    data_dir = write_tables(
        tmp_path,
        feed_actions=[row for day in reversed(days) for row in unit(1, 1, 1, 2, day)],
    )
    cli.main(["feed-kpis", "--data", data_dir, "--show"])
    assert re.findall(r"2022-11-\d+", capsys.readouterr().out) == days
    cli.main(["feed-kpis", "--data", data_dir, "--save", str(tmp_path), "--csv"])
    csv_text = "".join(
        path.read_text() for path in sorted(tmp_path.glob("feed_kpis/part-*"))
    )
    assert re.findall(r"2022-11-\d+", csv_text) == days

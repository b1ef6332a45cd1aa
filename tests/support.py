"""Test helpers for building small event logs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from feedscope.operators.joins import MAX_BROADCAST_ROWS_KEY
from feedscope.plans.sql import load_sql_statements
from feedscope.sources import schemas
from feedscope.sources.app_data import SOURCE_RECEIVER_COLUMN, as_feed, as_messages

TABLE_SCHEMAS = {
    "feed_actions": schemas.FEED,
    "message_actions": schemas.MESSAGES,
    "export_lines": schemas.EXPORT_LINES,
    "stored_slices": schemas.SLICES,
    "experiments": schemas.EXPERIMENTS,
    "alert_rules": schemas.ALERT_RULES,
    "campaigns": schemas.CAMPAIGNS,
}

# Exercise the large-data code paths on small inputs: disable broadcast joins and spread groups across several tasks.
LARGE_DATA_SETTINGS = {
    MAX_BROADCAST_ROWS_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

DEFAULT_ATTRIBUTES = {
    "gender": 1,
    "age": 30,
    "os": "iOS",
    "exp_group": 1,
    "source": "organic",
    "city": "Alder",
}


def to_datetime(value: str | datetime) -> datetime:
    return value if isinstance(value, datetime) else datetime.fromisoformat(value)


def make_event(
    user_id: int,
    time: str | datetime,
    loaded_at: str | datetime | None = None,
    **columns,
) -> dict:
    """Build an event row with default attributes. `loaded_at` defaults to the event time."""
    return {
        "user_id": user_id,
        "time": to_datetime(time),
        "loaded_at": to_datetime(loaded_at or time),
        **DEFAULT_ATTRIBUTES,
        **columns,
    }


def view(user_id: int, time: str | datetime, **columns) -> dict:
    return make_event(user_id, time, **{"post_id": 1, "action": "view", **columns})


def like(user_id: int, time: str | datetime, **columns) -> dict:
    return view(user_id, time, action="like", **columns)


def message(
    user_id: int, receiver_id: int | None, time: str | datetime, **columns
) -> dict:
    return make_event(user_id, time, receiver_id=receiver_id, **columns)


def unit(
    exp_group: int,
    user_id: int,
    likes: int,
    views: int,
    time: str = "2022-11-03 12:00",
    **columns,
) -> list[dict]:
    """Build the given number of like and view events for a user in an experiment group."""
    columns["exp_group"] = exp_group
    return [like(user_id, time, **columns)] * likes + [
        view(user_id, time, **columns)
    ] * views


def make_arrow_table(table_name: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table with the named app table's schema, using the source system's receiver column name."""
    schema = to_arrow_schema(TABLE_SCHEMAS[table_name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    table = pa.Table.from_pylist(records, schema)
    return table.rename_columns(
        [
            SOURCE_RECEIVER_COLUMN if name == "receiver_id" else name
            for name in schema.names
        ]
    )


def make_feed_df(spark: SparkSession, rows: Iterable[dict] = ()) -> DataFrame:
    return as_feed(
        spark.createDataFrame(make_arrow_table("feed_actions", rows), schemas.FEED)
    )


def make_messages_df(spark: SparkSession, rows: Iterable[dict] = ()) -> DataFrame:
    table = make_arrow_table("message_actions", rows).rename_columns(
        schemas.MESSAGES.names
    )
    return as_messages(spark.createDataFrame(table, schemas.MESSAGES))


def append_table_file(
    folder: Path, table_name: str, rows: Iterable[dict | tuple] | pa.Table
) -> None:
    """Append one Parquet file to the named table in `folder`."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows if isinstance(rows, pa.Table) else make_arrow_table(table_name, rows)
    )
    # Spark ignores hidden files, so a running stream never reads a partially written file.
    pq.write_table(arrow_table, table_dir / ".incoming")
    (table_dir / ".incoming").rename(
        table_dir / f"{len(list(table_dir.iterdir())):04}.parquet"
    )


def write_tables(folder: Path, **rows_by_table: Iterable[dict | tuple]) -> str:
    """Write all app tables to `folder`. Tables that are not provided are written empty."""
    for table_name in TABLE_SCHEMAS:
        append_table_file(folder, table_name, rows_by_table.get(table_name, ()))
    return str(folder)


def list_data_files(folder: Path | str) -> set[str]:
    """Return the data files under `folder`. Spark never reuses file names, so equal sets mean nothing was rewritten."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("part-*")}


class Stopped(Exception):
    """Raised to simulate a job crash."""


def inject_failure(target_class: type, method_name: str, after: bool = False):
    """Return a context manager that patches the method to raise `Stopped`, running it first if `after` is set."""
    original = getattr(target_class, method_name)

    def simulate_crash(*args):
        if after:
            original(*args)
        raise Stopped

    return mock.patch.object(target_class, method_name, simulate_crash)


def connect_duckdb(folder: Path | str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        table_path = Path(folder, f"{table_name}.parquet")
        connection.read_parquet(
            str(table_path / "*.parquet" if table_path.is_dir() else table_path)
        ).create_view(table_name)
    return connection


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples (nulls first), optionally selecting only `columns`."""
    return sorted(
        (tuple(row) for row in (df.select(*columns) if columns else df).collect()),
        key=_nulls_first_key,
    )


def collect_by_key(df: DataFrame, *key_columns: str) -> dict:
    """Collect rows into a dict keyed by one column, or by a tuple for a composite key. Keys must be unique."""
    rows = df.collect()
    rows_by_key = {
        (
            tuple(row[name] for name in key_columns)
            if len(key_columns) > 1
            else row[key_columns[0]]
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_columns} is not unique"
    return rows_by_key


def assert_matches_sql(
    actual_df: DataFrame, query_name: str, folder: Path | str
) -> None:
    """Assert that `actual_df` matches the result of the named DuckDB query on the tables in `folder`."""
    assert_same_rows(
        actual_df.toArrow(),
        connect_duckdb(folder).sql(load_sql_statements()[query_name]).to_arrow_table(),
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order and floating-point rounding."""
    assert (
        actual.schema.names == expected.schema.names
    ), f"columns {actual.schema.names}, not {expected.schema.names}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"
    sort_columns = sorted(
        actual.schema.names,
        key=lambda name: pa.types.is_floating(actual.schema.field(name).type),
    )
    actual_rows, expected_rows = (
        sorted(
            zip(*table.select(sort_columns).to_pydict().values()), key=_nulls_first_key
        )
        for table in (actual, expected)
    )
    for got, wanted in zip(actual_rows, expected_rows, strict=True):
        assert _values_match(
            got, wanted
        ), f"{dict(zip(sort_columns, got))}, not {dict(zip(sort_columns, wanted))}"


def _nulls_first_key(value) -> tuple:
    if isinstance(value, dict | list | tuple):
        return 1, [
            _nulls_first_key(item)
            for item in (value.values() if isinstance(value, dict) else value)
        ]
    return (0,) if value is None else (1, value)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-11)
    if isinstance(got, dict) and isinstance(wanted, dict):
        return _values_match(list(got.items()), list(wanted.items()))
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    return type(got) is type(wanted) and got == wanted

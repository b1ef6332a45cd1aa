"""Strict parsing of tab-separated log exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.operators.reshape import FEED, MESSAGE
from feedscope.sources import schemas

STATUS_OK = "ok"

# Field order of each log's export, and the marker that represents null.
FIELDS_BY_LOG = {
    FEED: ("user_id", "post_id", "action", "time", "gender", "age", "os", "exp_group"),
    MESSAGE: ("user_id", "receiver_id", "time", "gender", "age", "os", "exp_group"),
}
NULL_MARKER = r"\N"

FIELDS = (
    "user_id",
    "post_id",
    "receiver_id",
    "action",
    "time",
    "gender",
    "age",
    "os",
    "exp_group",
)

_FIELD_TYPES = {
    field.name: field.dataType for field in (*schemas.FEED, *schemas.MESSAGES)
}

# Casts accept padding, plus signs and partial timestamps, so fields must also match these patterns exactly.
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"
)


def parse_export_lines(export_lines: DataFrame) -> DataFrame:
    """Parse each line into the typed `FIELDS` and a `status`. Malformed lines never raise an error.

    `status` is the first match among 'unknown_log', 'bad_shape', 'bad_value', 'missing_key' and 'ok'.
    Parsed fields are null unless the status is 'ok'.
    """
    expected_field_count = _lookup_by_log_name(
        {log: len(fields) for log, fields in FIELDS_BY_LOG.items()}
    )
    parse_failures = [F.isnotnull(f"_{name}") & F.isnull(name) for name in FIELDS]
    status = (
        F.when(expected_field_count.isNull(), "unknown_log")
        .when(
            F.isnull("raw_line") | (F.size("_fields") != expected_field_count),
            "bad_shape",
        )
        .when(F.greatest(*parse_failures), "bad_value")
        .when(F.isnull("user_id") | F.isnull("time"), "missing_key")
        .otherwise(STATUS_OK)
    )
    return (
        export_lines.withColumn("_fields", F.split("raw_line", "\t", -1))
        .withColumns({f"_{name}": _extract_raw_field(name) for name in FIELDS})
        .withColumns(
            {name: _try_cast_field(name, F.col(f"_{name}")) for name in FIELDS}
        )
        .withColumn("status", status)
        .select(
            *export_lines.columns,
            "status",
            *[
                F.when(F.col("status") == STATUS_OK, F.col(name)).alias(name)
                for name in FIELDS
            ],
        )
    )


def _lookup_by_log_name(values_by_log: dict[str, int]) -> Column:
    return F.try_element_at(
        F.create_map(
            *[F.lit(item) for entry in values_by_log.items() for item in entry]
        ),
        "log_name",
    )


def _extract_raw_field(name: str) -> Column:
    index = _lookup_by_log_name(
        {
            log: fields.index(name)
            for log, fields in FIELDS_BY_LOG.items()
            if name in fields
        }
    )
    return F.nullif(F.get("_fields", index), F.lit(NULL_MARKER))


def _try_cast_field(name: str, raw_value: Column) -> Column:
    dtype = _FIELD_TYPES[name]
    if dtype == schemas.TEXT:
        return raw_value
    return F.when(
        raw_value.rlike(
            _TIMESTAMP_PATTERN if dtype == schemas.TIME else _INTEGER_PATTERN
        ),
        raw_value.try_cast(dtype),
    )

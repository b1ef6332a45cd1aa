"""Schema definitions and validation for the app's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


_EVENT_FIELDS = dict(
    time=TIME,
    gender=INT,
    age=INT,
    os=TEXT,
    exp_group=INT,
    source=TEXT,
    city=TEXT,
    loaded_at=TIME,
)

SLICE_COUNTERS = (
    "views",
    "likes",
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)

FEED = _build_schema(user_id=LONG, post_id=LONG, action=TEXT, **_EVENT_FIELDS)
MESSAGES = _build_schema(user_id=LONG, receiver_id=LONG, **_EVENT_FIELDS)
EXPORT_LINES = _build_schema(line_id=LONG, log_name=TEXT, raw_line=TEXT)
SLICES = _build_schema(
    event_date=DATE,
    dimension=TEXT,
    dimension_value=TEXT,
    **dict.fromkeys(SLICE_COUNTERS, LONG),
)
EXPERIMENTS = _build_schema(
    experiment_id=LONG,
    exp_dt_from=DATE,
    exp_dt_to=DATE,
    control_group=INT,
    treat_group=INT,
    num_buckets=INT,
)
ALERT_RULES = _build_schema(
    rule_id=LONG,
    log_name=TEXT,
    slice_columns=ArrayType(TEXT),
    iqr_factor=DoubleType(),
    same_weekday=BooleanType(),
)
CAMPAIGNS = _build_schema(campaign_id=LONG, launch_date=DATE, baseline_days=INT)


def check_schema(df: DataFrame, schema: StructType, label: str) -> None:
    """Validate `df` against `schema`, raising a `SchemaError` that lists all missing columns and type mismatches."""
    actual_types = dict(df.dtypes)
    errors = []
    for field in schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{label} does not match its schema: {'; '.join(errors)}.")

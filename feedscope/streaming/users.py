"""Streaming metrics where a late row can change the contribution of a user who was already counted.

The state stores a few values per user. Each micro-batch retracts the previous contribution and adds the current one,
only for the users in that batch.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.functions.measures import CHANNELS, channel, total
from feedscope.functions.times import EPOCH, micros_between, timestamp_ntz_literal
from feedscope.operators.experiments.units import get_registered_partial_counts
from feedscope.operators.reshape import explode_rows, union_by_name
from feedscope.sources.app_data import AppData
from feedscope.sources.tables import PartitionedTable
from feedscope.streaming.distinct import aggregate_per_batch
from feedscope.streaming.live_table import (
    LiveTable,
    open_batch_table,
    batch_partition_columns,
    start_upsert_sink,
)

_HOUR_KEYS = ["dt", "hour_start", "channel"]
_ARM_KEYS = ["experiment_id", "exp_group"]
_ARM_SUM_COLUMNS = ["users", "likes", "views", "viewers", "rates", "squared_rates"]

# Decimal sums are exact, so retracting a rate leaves no rounding error.
_DECIMAL_TYPE = "decimal(38, 18)"


def stream_new_users(
    data: AppData, folder: str, every: str | None = None, max_files: int | None = None
) -> LiveTable:
    """Count new users per hour and channel. A late row with an earlier event time reassigns its user to that hour."""
    # Encode time and channel in a single sort key that orders visits by time, then by channel.
    epoch_micros = micros_between(timestamp_ntz_literal(EPOCH), F.col("time"))
    sort_key = (
        epoch_micros * len(CHANNELS)
        + F.array_position(F.lit(list(CHANNELS)), channel())
        - 1
    )
    visits_df = data.feed_stream(max_files).select(
        "user_id", sort_key.alias("first"), "time", F.col("dt").alias("last_dt")
    )
    users_df = (
        aggregate_per_batch(
            visits_df, {"first": "min", "time": "min", "last_dt": "max"}
        )
        .groupBy("user_id")
        .agg(
            F.min("time").alias("time"),
            F.lit(list(CHANNELS))[F.pmod(F.min("first"), len(CHANNELS))].alias(
                "channel"
            ),
            F.max("last_dt").alias("last_dt"),
            (F.count("*") > 1).alias("is_known"),
            (F.min_by("batch", "first") == F.max("batch")).alias("is_changed"),
        )
    )
    columns_ddl = "user_id bigint, hour_start timestamp_ntz, channel string"
    arrivals = open_batch_table(
        data.spark, f"{folder}/arrivals", columns_ddl, summaries=False
    )
    compute_deltas = partial(_compute_hourly_deltas, arrivals)
    return start_upsert_sink(
        users_df,
        folder,
        _HOUR_KEYS,
        every,
        lambda df: df.filter("new_users > 0"),
        compute_deltas,
    )


def stream_experiment_monitor(
    data: AppData, folder: str, every: str | None = None, max_files: int | None = None
) -> LiveTable:
    """Maintain the per-arm statistics needed for a t-test, for the experiments registered at startup."""
    counts_df = get_registered_partial_counts(
        data.feed_stream(max_files), data.experiments
    )
    previous_totals = [
        (F.sum(name) - F.max_by(name, "batch")).alias(f"{name}_before")
        for name in ("likes", "views")
    ]
    user_totals_df = (
        aggregate_per_batch(counts_df, {"likes": "sum", "views": "sum"})
        .groupBy(*_ARM_KEYS, "user_id")
        .agg(
            total("likes"),
            total("views"),
            *previous_totals,
            (F.count("*") > 1).alias("is_known"),
        )
    )
    return start_upsert_sink(
        user_totals_df,
        folder,
        _ARM_KEYS,
        every,
        _compute_arm_metrics,
        lambda updated, _: _compute_arm_deltas(updated),
    )


def _compute_hourly_deltas(
    arrivals: PartitionedTable, updated: DataFrame, batch: int | None
) -> DataFrame:
    """Return hourly new-user deltas, recording each user's assigned hour in `arrivals` for later retraction.

    A user's previous assignment lies between their new first date and their last date, so a late row reads only the
    date partitions in that range.
    """
    assigned_df = updated.filter("is_changed").withColumn(
        "hour_start", F.window("time", "1 hour")["start"]
    )
    assigned_df = assigned_df.withColumns(batch_partition_columns("time", batch))
    delta_dfs = [assigned_df.withColumn("new_users", F.lit(1))]
    if batch is not None:
        reassigned_df = assigned_df.filter("is_known")
        min_date, max_date = reassigned_df.agg(F.min("dt"), F.max("last_dt")).first()
        if min_date is not None:
            history_df = arrivals.read(
                day for day in arrivals.parts() if str(min_date) <= day <= str(max_date)
            )
            previous_df = history_df.filter(F.col("batch") < batch).join(
                reassigned_df, "user_id", "left_semi"
            )
            retractions_df = previous_df.groupBy("user_id").agg(
                F.max_by(F.struct(*_HOUR_KEYS), "batch").alias("hour")
            )
            delta_dfs.append(
                retractions_df.select("hour.*", F.lit(-1).alias("new_users"))
            )
        arrivals.overwrite(assigned_df)
    return union_by_name(delta_dfs).groupBy(*_HOUR_KEYS).agg(total("new_users"))


def _compute_arm_deltas(updated: DataFrame) -> DataFrame:
    def build_signed_terms(
        sign: Column, likes_column: str, views_column: str
    ) -> list[Column]:
        rate = F.zeroifnull(F.try_divide(likes_column, views_column))
        counts = [
            F.lit(1),
            F.col(likes_column),
            F.col(views_column),
            (F.col(views_column) > 0).cast("int"),
        ]
        return [
            *[sign * count for count in counts],
            *[(sign * term).cast(_DECIMAL_TYPE) for term in (rate, rate * rate)],
        ]

    retraction_terms = build_signed_terms(
        -F.col("is_known").cast("int"), "likes_before", "views_before"
    )
    deltas_df = updated.select(
        *_ARM_KEYS,
        explode_rows(
            _ARM_SUM_COLUMNS,
            [build_signed_terms(F.lit(1), "likes", "views"), retraction_terms],
        ),
    )
    return deltas_df.groupBy(*_ARM_KEYS).agg(
        *[F.sum(name).alias(name) for name in _ARM_SUM_COLUMNS]
    )


def _compute_arm_metrics(sums: DataFrame) -> DataFrame:
    viewers = F.col("viewers")
    rate_sum = F.col("rates").cast("double")
    squared_rate_sum = F.col("squared_rates").cast("double")
    variance = F.when(
        viewers > 1,
        F.greatest(squared_rate_sum - rate_sum * rate_sum / viewers, F.lit(0.0))
        / (viewers - 1),
    )
    return sums.select(
        *_ARM_KEYS,
        "users",
        "likes",
        "views",
        F.try_divide("likes", "views").alias("pooled_ctr"),
        "viewers",
        F.try_divide(rate_sum, viewers).alias("mean_ctr"),
        variance.alias("var_ctr"),
    )

"""Queries that run each streaming job over static logs until all available data is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedscope.session import new_work_dir
from feedscope.sources.app_data import AppData
from feedscope.streaming import alerts, daily, outages, slots, users
from feedscope.streaming.closing import send_heartbeat


def stream_feed_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feed metrics per OS and gender for finalized 15-minute slots."""
    work_dir = new_work_dir(spark, "feed-slots")
    send_heartbeat(spark, work_dir)
    return (
        slots.stream_feed_slots(AppData(spark, data_dir), work_dir)
        .wait()
        .drop("dt", "batch")
    )


def stream_message_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 15-minute messenger metrics per OS and gender, including late-arriving events."""
    work_dir = new_work_dir(spark, "message-slots")
    return (
        slots.stream_message_slots(AppData(spark, data_dir), work_dir).wait().drop("dt")
    )


def stream_approx_slot_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the app's active users per 15-minute slot and per day."""
    return (
        slots.stream_approx_users(
            AppData(spark, data_dir), new_work_dir(spark, "approx-users")
        )
        .wait()
        .drop("dt")
    )


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise alerts by checking each slot once, using the data available at check time."""
    work_dir = new_work_dir(spark, "live-alerts")
    send_heartbeat(spark, work_dir)
    return (
        alerts.stream_alerts(AppData(spark, data_dir), work_dir)
        .wait()
        .drop("message", "dt", "batch")
    )


def stream_slot_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find slots in which a normally busy platform had logged no events as of check time."""
    stream = outages.stream_slot_outages(
        AppData(spark, data_dir), new_work_dir(spark, "live-outages")
    )
    return stream.wait().drop("dt", "batch")


def stream_daily_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the table of daily activity by gender, age and OS from both logs."""
    return daily.stream_daily_slices(
        AppData(spark, data_dir), new_work_dir(spark, "live-slices")
    ).wait()


def stream_dau_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active users of the feed only, the messenger only and both."""
    return daily.stream_dau_by_product(
        AppData(spark, data_dir), new_work_dir(spark, "live-audience")
    ).wait()


def stream_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new users per hour and acquisition channel."""
    return (
        users.stream_new_users(
            AppData(spark, data_dir), new_work_dir(spark, "new-users")
        )
        .wait()
        .drop("dt")
    )


def stream_experiment_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-arm metrics for all registered experiments."""
    return users.stream_experiment_monitor(
        AppData(spark, data_dir), new_work_dir(spark, "monitor")
    ).wait()

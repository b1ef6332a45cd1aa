"""Anomaly detection queries: single runs, historical backtests and related analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.functions.measures import is_like
from feedscope.functions.times import SLOT, Period
from feedscope.jobs import alerts as alert_jobs
from feedscope.operators.anomalies import alerts, detector, forecast, history
from feedscope.operators.anomalies.slots import HISTORY_DAYS, SLICE_COLUMNS
from feedscope.operators.reshape import FEED
from feedscope.plans import study
from feedscope.session import new_work_dir
from feedscope.sources.app_data import AppData

_DETECTION_COLUMNS = (
    "value",
    "is_current",
    *detector.QUARTILES,
    "is_anomaly",
    "deviation",
)


def anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the evening anomaly check and return the stored alerts."""
    return alert_jobs.raise_alerts(
        AppData(spark, data_dir),
        new_work_dir(spark, "alerts"),
        study.EVENING_CHECK_TIME,
    )


def anomaly_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every slice and metric for anomalies as of the run just after midnight."""
    data = AppData(spark, data_dir)
    results = alerts.anomaly_sweep(data.feed, data.messages, study.MIDNIGHT_CHECK_TIME)
    return results.select(
        *SLICE_COLUMNS, "metric", "n_points", "ts", *_DETECTION_COLUMNS
    )


def alert_rule_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all configured alert rules in a single run."""
    data = AppData(spark, data_dir)
    results = alerts.rule_sweep(
        data.feed, data.messages, data.alert_rules, study.EVENING_CHECK_TIME
    )
    return results.drop("deviation", "history")


def rule_alert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored alerts for all rules after three evening runs and a retry, adding a `posts_seen` metric."""
    data = AppData(spark, data_dir)
    output_dir = new_work_dir(spark, "rule-alerts")
    custom_metrics = {FEED: [F.count_distinct("post_id").alias("posts_seen")]}
    for slot_offset in (-1, 0, 1, 0):
        check_time = study.EVENING_CHECK_TIME + slot_offset * SLOT
        stored_alerts = alert_jobs.raise_rule_alerts(
            data, data.alert_rules, output_dir, check_time, custom_metrics
        )
    return stored_alerts


def slot_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the segments and accounts that contributed to the change flagged by the evening run."""
    data = AppData(spark, data_dir)
    return alerts.slot_contributors(data.feed, data.messages, study.EVENING_CHECK_TIME)


def custom_metric_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies in three custom daily engagement metrics per city."""
    day = study.AUDIENCE_DROP_DATE
    feed = AppData(spark, data_dir).feed.filter(
        Period.ending(day, HISTORY_DAYS + 1).holds() & F.isnotnull("city")
    )
    user_count = F.count_distinct("user_id")
    metrics = [
        (F.count("*") / user_count).alias("actions_per_user"),
        F.count_distinct("post_id").alias("posts_seen"),
        (F.count_distinct(F.when(is_like(), F.col("user_id"))) / user_count).alias(
            "liker_share"
        ),
    ]
    results = detector.detect_metric_anomalies(feed, metrics, by=["city"]).withColumn(
        "is_current", F.col("dt") == day
    )
    return results.select("city", "metric", "dt", *_DETECTION_COLUMNS)


def slot_metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 15-minute metrics for both logs per OS and gender combination, partitioned by date."""
    return alert_jobs.store_slot_history(
        AppData(spark, data_dir), new_work_dir(spark, "slot-history")
    )


def anomaly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest alerts over the full history with three IQR fence widths."""
    data = AppData(spark, data_dir)
    return history.backtest(data.feed, data.messages)


def anomaly_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sustained spikes and dips in active users per log and OS."""
    data = AppData(spark, data_dir)
    return history.incidents(data.feed, data.messages)


def slot_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find time slots in which a normally busy platform logged no events."""
    data = AppData(spark, data_dir)
    return history.outages(data.feed, data.messages)


def user_activity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with unusually high daily feed activity relative to other users."""
    return history.activity_outliers(AppData(spark, data_dir).feed)


def slot_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next day's active users per 15-minute slot and OS."""
    return forecast.slot_forecast(AppData(spark, data_dir).feed, study.LOAD_DATE)

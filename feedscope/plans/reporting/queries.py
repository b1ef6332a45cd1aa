"""Queries for reports, dashboards and their underlying KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.jobs import reports
from feedscope.operators.reporting import (
    dashboards,
    digests,
    funnel,
    kpis,
    posts,
    stickiness,
)
from feedscope.plans import study
from feedscope.session import new_work_dir
from feedscope.sources.app_data import AppData


def feed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the morning feed report: seven days of KPIs, with a digest for the latest day."""
    return reports.feed_report(
        AppData(spark, data_dir), new_work_dir(spark, "reports"), study.REPORT_DATE
    )


def full_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the morning app report: ten days of DAU, CTR, activity and stickiness."""
    return reports.full_report(
        AppData(spark, data_dir), new_work_dir(spark, "reports"), study.REPORT_DATE
    )


def top_posts_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the app report's 15 most viewed posts to CSV and read them back."""
    return reports.export_top_posts(
        AppData(spark, data_dir), new_work_dir(spark, "reports"), study.REPORT_DATE
    )


def top_posts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most viewed posts for every past report date."""
    return posts.top_posts_history(AppData(spark, data_dir).feed)


def approx_top_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts with at least 0.5% of a date's views, using a frequent-items sketch."""
    return posts.frequent_posts(AppData(spark, data_dir).feed)


def post_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime views, likes, reach and first-day views per post."""
    return posts.post_performance(AppData(spark, data_dir).feed)


def feed_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily feed metrics for every combination of the gender, OS and source filters."""
    return reports.store_feed_dashboard(
        AppData(spark, data_dir), new_work_dir(spark, "dashboard")
    )


def feed_today_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare today's 15-minute feed metrics with those from yesterday and a week ago."""
    return dashboards.feed_today(
        AppData(spark, data_dir).feed, study.EVENING_CHECK_TIME
    )


def active_users_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, weekly and monthly active users of the feed only, the messenger only and both."""
    data = AppData(spark, data_dir)
    return kpis.active_users_by_product(data.feed, data.messages)


def ctr_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily CTR for feed users, segmented by whether they sent a message that day."""
    data = AppData(spark, data_dir)
    return kpis.ctr_by_segment(data.feed, data.messages)


def activity_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily feed actions and messages per active user, with exact quantiles."""
    data = AppData(spark, data_dir)
    return kpis.activity_per_user(data.feed, data.messages)


def rolling_stickiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute DAU/WAU and DAU/MAU for each date over trailing windows."""
    return stickiness.rolling_stickiness(AppData(spark, data_dir).feed)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feed DAU, WAU and MAU per OS from stored daily sketches."""
    return reports.estimate_audience(
        AppData(spark, data_dir), new_work_dir(spark, "sketches")
    )


def segment_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's latest feed metrics with day-over-day and week-over-week changes."""
    feed = AppData(spark, data_dir).feed.filter(
        (F.col("dt") < study.REPORT_DATE) & F.isnotnull("city")
    )
    return digests.compute_series_digest(
        kpis.feed_kpis(feed, by=["city"]), keys=["city"]
    )


def series_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily messenger conversations report, with digests in decimal comma and decimal point formats."""
    data = AppData(spark, data_dir)
    comma_df = reports.conversation_report(
        data, new_work_dir(spark, "reports"), study.REPORT_DATE
    )
    series = comma_df.drop("position", "digest")
    point_df = reports.publish_series(
        series, "Conversations", new_work_dir(spark, "reports"), study.REPORT_DATE, "."
    )
    point_digests = point_df.select("position", F.col("digest").alias("digest_point"))
    return (
        comma_df.withColumnRenamed("digest", "digest_comma")
        .join(point_digests, "position")
        .orderBy("position")
    )


def view_like_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute view-to-like conversion, time to like and the number of likes without a matching view."""
    return funnel.view_like_funnel(AppData(spark, data_dir).feed)

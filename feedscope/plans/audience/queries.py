"""Queries for retention, campaigns, audience drops, churn and the contact graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedscope.jobs import churn
from feedscope.operators.audience import cohorts, contacts, drops, lifecycle, sessions
from feedscope.plans import study
from feedscope.session import new_work_dir
from feedscope.sources.app_data import AppData


def retention_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily cohort retention by first active date and acquisition channel."""
    return cohorts.retention_by_source(AppData(spark, data_dir).feed)


def campaign_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the new users acquired by each campaign on its launch day."""
    data = AppData(spark, data_dir)
    return cohorts.campaign_effect(data.feed, data.campaigns)


def campaign_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare retention between launch-day cohorts and users acquired through ads just before launch."""
    data = AppData(spark, data_dir)
    return cohorts.campaign_retention(data.feed, data.campaigns)


def audience_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank segments by active users lost on the day of the audience drop."""
    return drops.audience_drop(AppData(spark, data_dir).feed, study.AUDIENCE_DROP_DATE)


def audience_drop_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill down to the attribute combination most affected by the audience drop, adding one filter per step."""
    return drops.drop_drilldown(AppData(spark, data_dir).feed, study.AUDIENCE_DROP_DATE)


def audience_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the weekly feed audience into new, existing and churned users."""
    return lifecycle.audience_lifecycle(AppData(spark, data_dir).feed)


def product_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week transitions between using the feed, the messenger, both and neither."""
    data = AppData(spark, data_dir)
    return lifecycle.product_transitions(data.feed, data.messages)


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events and summarize session activity per product."""
    data = AppData(spark, data_dir)
    return sessions.user_sessions(data.feed, data.messages)


def churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and predict this week's churn probability for each of last week's feed users."""
    data = AppData(spark, data_dir)
    model_dir = new_work_dir(spark, "churn-model")
    churn.train_churn_model(data, model_dir, study.CHURN_WEEK_START)
    return churn.score_churn(data, model_dir, study.CHURN_WEEK_START)


def message_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute message counts, in-degree, out-degree and mutual contacts per user."""
    return contacts.message_degrees(AppData(spark, data_dir).messages)


def contact_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the contact graph's connected components, each of which should stay in one messenger experiment arm."""
    return contacts.contact_components(AppData(spark, data_dir).messages)

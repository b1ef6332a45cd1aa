"""Predict which of a week's active feed users will churn the following week.

The model is a logistic regression on four weeks of activity. It is trained on earlier weeks with known
outcomes and stored as a small table of weights, so scoring only needs column expressions.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.functions.attendance import (
    activity_bitmap,
    days_from_first_visit_inclusive,
    days_since_last_visit,
    slice_activity_bitmap,
    newest,
)
from feedscope.functions.measures import channel, total
from feedscope.functions.times import WEEK_DAYS, Period
from feedscope.operators.reshape import explode_rows, create_small_df
from feedscope.session import materialize

MODEL_SCHEMA = "term string, weight double"
INTERCEPT = "intercept"

_LOOKBACK_DAYS = 4 * WEEK_DAYS

# Precision of the Gaussian prior on the weights (L2 regularization). Keeps them finite when there are few users.
_PRIOR_PRECISION = 20.0

# Smoothing days added to the visit rate's denominator, so a single visit does not imply daily activity.
_HABIT_DAYS = 3


def fit_churn_model(feed: DataFrame, as_of: date, training_weeks: int = 2) -> DataFrame:
    """Fit the model weights on churn labels from each of the `training_weeks` weeks before `as_of`.

    If all users or no users churned, return an intercept-only model.
    """
    features = _build_feature_columns()
    # Aggregate users with identical features into weighted examples, so each training iteration scans fewer rows.
    training_df = materialize(
        _build_training_examples(feed, as_of, training_weeks)
        .withColumns(features)
        .groupBy(*features, "gone")
        .agg(F.count("*").alias("users"))
    )
    num_users, num_churned = training_df.agg(
        total("users"), total("users", where=F.col("gone") == 1)
    ).first()
    if num_churned in (0, num_users):
        return create_small_df(
            feed.sparkSession,
            [(INTERCEPT, math.log((num_churned + 1) / (num_users - num_churned + 1)))],
            MODEL_SCHEMA,
        )

    regression = GeneralizedLinearRegression(
        family="binomial",
        labelCol="gone",
        weightCol="users",
        regParam=_PRIOR_PRECISION / num_users,
        tol=1e-4,
    )
    model = regression.fit(
        VectorAssembler(inputCols=list(features), outputCol="features").transform(
            training_df
        )
    )
    weights = [
        (INTERCEPT, model.intercept),
        *zip(features, map(float, model.coefficients), strict=True),
    ]
    return create_small_df(feed.sparkSession, weights, MODEL_SCHEMA)


def churn_scores(feed: DataFrame, as_of: date, model: DataFrame) -> DataFrame:
    """For each user active in the seven days before `as_of`, return the probability of no visit in the next seven."""
    terms = {INTERCEPT: F.lit(1.0), **_build_feature_columns()}
    log_odds = sum(
        terms[term] * weight
        for term, weight in sorted(model.select("term", "weight").collect())
    )
    return (
        _build_user_activity(feed, Period.before(as_of, _LOOKBACK_DAYS))
        .withColumns(
            {
                name: slice_activity_bitmap(F.col(name), _LOOKBACK_DAYS)
                for name in ("days", "ads_days")
            }
        )
        .withColumn("active_days", F.bit_count(newest(F.col("days"), WEEK_DAYS)))
        .filter("active_days > 0")
        .select(
            "user_id",
            "active_days",
            (1 / (1 + F.exp(-log_odds))).alias("gone_probability"),
        )
    )


def _build_user_activity(feed: DataFrame, period: Period) -> DataFrame:
    """Build per-user activity bitmaps: `days` for all events and `ads_days` for advertising channel events."""
    return (
        feed.filter(period.holds())
        .groupBy("user_id")
        .agg(
            activity_bitmap(period).alias("days"),
            activity_bitmap(period, where=channel() == "ads").alias("ads_days"),
        )
    )


def _build_training_examples(feed: DataFrame, as_of: date, weeks: int) -> DataFrame:
    """Return activity snapshots and the churn label `gone` for users eligible for scoring 1 to `weeks` weeks ago."""
    if weeks < 1:
        raise ValueError("Train on at least one week.")
    snapshots = [
        (
            slice_activity_bitmap(F.col("days"), _LOOKBACK_DAYS, skip=days_ago),
            slice_activity_bitmap(F.col("ads_days"), _LOOKBACK_DAYS, skip=days_ago),
            (
                slice_activity_bitmap(
                    F.col("days"), WEEK_DAYS, skip=days_ago - WEEK_DAYS
                )
                == 0
            ).cast("double"),
        )
        for days_ago in range(WEEK_DAYS, weeks * WEEK_DAYS + 1, WEEK_DAYS)
    ]
    return (
        _build_user_activity(
            feed, Period.before(as_of, _LOOKBACK_DAYS + weeks * WEEK_DAYS)
        )
        .select(explode_rows(["days", "ads_days", "gone"], snapshots))
        .filter(newest(F.col("days"), WEEK_DAYS) != 0)
    )


def _build_feature_columns() -> dict[str, Column]:
    bitmap = F.col("days")
    visits = F.bit_count(bitmap)
    tenure = days_from_first_visit_inclusive(bitmap)
    recency_days = days_since_last_visit(bitmap)
    from_ads = (F.col("ads_days") != 0).cast("double")
    return {
        "log_recent_visits": F.log(F.bit_count(newest(bitmap, WEEK_DAYS))),
        "log_visits": F.log(visits),
        "log_tenure": F.log(tenure),
        "days_away": recency_days.cast("double"),
        "visits_missed": recency_days * visits / (tenure - recency_days + _HABIT_DAYS),
        "from_ads": from_ads,
        "from_ads_log_tenure": from_ads * F.log(tenure),
    }

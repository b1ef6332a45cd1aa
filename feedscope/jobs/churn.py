"""Jobs that train the churn model and reuse it to score later weeks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from feedscope.operators.audience import churn
from feedscope.sources.app_data import AppData
from feedscope.sources.results import save_table

_WEIGHTS = "weights"


def train_churn_model(
    data: AppData, model: str, as_of: date, training_weeks: int = 2
) -> DataFrame:
    """Fit the churn model on rows dated before `as_of` and save its weights to the `model` directory."""
    return save_table(
        churn.fit_churn_model(data.feed, as_of, training_weeks), model, _WEIGHTS
    )


def score_churn(data: AppData, model: str, as_of: date) -> DataFrame:
    """Predict next-week churn probability for users active in the week before `as_of`, using the saved model."""
    weights = data.spark.read.schema(churn.MODEL_SCHEMA).parquet(f"{model}/{_WEIGHTS}")
    return churn.churn_scores(data.feed, as_of, weights)

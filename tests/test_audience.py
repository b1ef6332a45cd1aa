import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedscope.functions.attendance import (
    activity_bitmap,
    count_active_days,
    slice_activity_bitmap,
)
from feedscope.functions.times import Period
from feedscope.jobs.churn import score_churn, train_churn_model
from feedscope.operators.audience import churn, cohorts, contacts, drops, lifecycle
from feedscope.plans.audience.queries import churn_scores
from feedscope.sources.app_data import AppData
from tests.support import (
    make_feed_df,
    message,
    make_messages_df,
    collect_sorted_tuples,
    view,
    write_tables,
)

WEEK_START = date(2022, 11, 14)


def test_retention_breaks_first_event_ties_by_channel_order(spark):
    rows = [
        view(1, "2022-11-01", source=None),
        view(1, "2022-11-01"),
        view(1, "2022-11-04", source="ads"),
    ]
    retention_df = cohorts.retention_by_source(make_feed_df(spark, rows))
    assert collect_sorted_tuples(retention_df, "channel", "day_n", "retention") == [
        ("organic", 0, 1),
        ("organic", 3, 1),
    ]


def test_lifecycle_includes_periods_without_active_users(spark):
    feed = make_feed_df(
        spark,
        [
            view(1, "2022-01-31"),
            view(2, "2022-01-01"),
            view(1, "2022-04-30"),
            view(3, "2022-04-01"),
        ],
    )
    counts = [
        row[1:]
        for row in collect_sorted_tuples(lifecycle.audience_lifecycle(feed, "month"))
    ]
    assert counts == [(2, 0, 0), (0, 0, 2), (0, 0, 0), (1, 1, 0)]


def test_drop_analysis_identifies_regional_outage(spark):
    users = [
        (city, os)
        for city in ("Alder", "Birch", "Cedar")
        for os in ("iOS", "Android")
        for _ in range(4)
    ]
    feed = make_feed_df(
        spark,
        [
            view(user_id, datetime(2022, 11, day), city=city, os=os)
            for user_id, (city, os) in enumerate(users)
            for day in range(7, 15)
            if (day, city, os) != (14, "Birch", "Android")
        ],
    )
    steps = collect_sorted_tuples(
        drops.drop_drilldown(feed, WEEK_START),
        "step",
        "dimension_value",
        "day_users",
        "baseline_mean",
    )
    assert steps == [(1, "Birch", 4, 8), (2, "Android", 0, 4)]
    ranking = collect_sorted_tuples(
        drops.audience_drop(feed, WEEK_START, ["city"]),
        "loss_rank",
        "dimension_value",
        "lost_users",
    )
    assert ranking == [(1, "Birch", 4), (2, "Alder", 0), (2, "Cedar", 0)]


@pytest.mark.parametrize("links_per_batch", [3, 10_000])
def test_connected_components_of_path_star_and_random_graphs(
    spark, configure, links_per_batch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": links_per_batch})
    rng = random.Random(4)
    edges = [(n, n + 1) for n in range(1000, 1600)] + [
        (-3, n) for n in range(2000, 2400)
    ]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    non_edges = [(1000, -3), (5000, None), (5001, 5001), (0, 2**62)]
    message_pairs = [*edges, *[(b, a) for a, b in edges], *edges[:9], *non_edges]

    components = {
        user_id: {user_id}
        for pair in message_pairs
        for user_id in pair
        if user_id is not None
    }
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))

    actual_df = contacts.contact_components(
        make_messages_df(spark, [message(a, b, "2022-11-01") for a, b in message_pairs])
    )
    assert collect_sorted_tuples(actual_df) == sorted(
        (user_id, min(members), len(members)) for user_id, members in components.items()
    )


def compute_roc_auc(scores: list[float], churned: np.ndarray) -> float:
    positive_scores = np.array(scores)[churned]
    negative_scores = np.array(scores)[~churned]
    return float(np.mean(np.sign(positive_scores[:, None] - negative_scores) + 1) / 2)


def test_churn_scores_outperform_active_days_baseline_on_holdout_week(
    spark, sample_data
):
    data_dir = str(sample_data / "sf0.1")
    scores = churn_scores(spark, data_dir).collect()
    holdout_df = AppData(spark, data_dir).feed.filter(
        "dt BETWEEN '2022-11-14' AND '2022-11-20'"
    )
    retained_ids = {
        user_id for (user_id,) in holdout_df.select("user_id").distinct().collect()
    }
    churned = np.array([row.user_id not in retained_ids for row in scores])
    predicted = [row.gone_probability for row in scores]
    assert (
        compute_roc_auc(predicted, churned)
        > compute_roc_auc([-row.active_days for row in scores], churned) + 0.02
    )
    assert np.mean(predicted) == pytest.approx(churned.mean(), abs=0.05)


def test_saved_churn_model_scores_later_weeks_without_data_leakage(spark, tmp_path):
    rng = random.Random(5)
    days = [datetime(2022, 10, 3) + timedelta(n) for n in range(49)]
    rows = [
        view(user_id, day, source=None)
        for user_id in range(200)
        for day in days
        if rng.random() < (0.05, 0.7)[user_id % 2]
    ]
    full_data = AppData(
        spark, write_tables(tmp_path / "whole", feed_actions=rows + rows[:50])
    )
    historical_rows = [row for row in rows if row["time"].date() < WEEK_START]
    historical_data = AppData(
        spark, write_tables(tmp_path / "past", feed_actions=historical_rows)
    )

    scores = []
    for data in (historical_data, full_data):
        train_churn_model(data, str(tmp_path), WEEK_START)
        scores.append(
            dict(
                collect_sorted_tuples(
                    score_churn(data, str(tmp_path), WEEK_START),
                    "user_id",
                    "gone_probability",
                )
            )
        )
    assert scores[0] == pytest.approx(scores[1], abs=1e-12)

    later_scores_df = score_churn(full_data, str(tmp_path), date(2022, 11, 21))
    infrequent_mean, frequent_mean = (
        mean
        for _, mean in collect_sorted_tuples(
            later_scores_df.groupBy(F.col("user_id") % 2).avg("gone_probability")
        )
    )
    assert infrequent_mean > 0.5 and frequent_mean < 0.1


def test_churn_scores_are_uniformly_low_when_no_users_churned(spark):
    feed = make_feed_df(
        spark,
        [
            view(user_id, day)
            for user_id in range(8)
            for day in ("2022-11-01", "2022-11-08")
        ],
    )
    scores_df = churn.churn_scores(
        feed, WEEK_START, churn.fit_churn_model(feed, WEEK_START)
    )
    assert (
        collect_sorted_tuples(scores_df, "gone_probability")
        == [(pytest.approx(0.1),)] * 8
    )


def test_activity_bitmap_supports_long_lookback_periods(spark):
    period = Period.ending(WEEK_START, 200)
    day_offsets = random.Random(1).sample(range(200), 90)
    feed = make_feed_df(
        spark,
        [view(1, str(WEEK_START - timedelta(days=offset))) for offset in day_offsets],
    )
    bitmap = activity_bitmap(period)
    slice_starts = [0, 35, 36, 62, 63, 120, 172]
    actual = feed.agg(
        count_active_days(bitmap, period),
        *[slice_activity_bitmap(bitmap, 28, start) for start in slice_starts],
    ).first()
    assert list(actual) == [
        90,
        *[
            sum(
                1 << offset - start
                for offset in day_offsets
                if start <= offset < start + 28
            )
            for start in slice_starts
        ],
    ]
    assert churn.fit_churn_model(feed, WEEK_START, training_weeks=12).count() > 0

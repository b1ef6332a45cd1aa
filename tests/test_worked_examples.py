"""Small test cases with hand-computed expected values."""

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from feedscope.functions.times import Period
from feedscope.jobs.alerts import raise_rule_alerts
from feedscope.operators.anomalies.alerts import rule_sweep, slot_contributors
from feedscope.operators.anomalies.history import backtest
from feedscope.operators.audience.cohorts import campaign_effect, campaign_retention
from feedscope.operators.audience.drops import audience_drop, drop_drilldown
from feedscope.operators.audience.lifecycle import product_transitions
from feedscope.operators.audience.sessions import user_sessions
from feedscope.operators.experiments.comparisons import adjusted_tests, cumulative_tests
from feedscope.operators.experiments.pooled import detectable_effects
from feedscope.operators.experiments.units import Pair
from feedscope.operators.reporting.funnel import view_like_funnel
from feedscope.operators.reshape import create_small_df
from feedscope.plans.anomalies.queries import custom_metric_alert
from feedscope.sources import schemas
from feedscope.sources.app_data import AppData
from tests.support import (
    to_datetime,
    make_feed_df,
    like,
    message,
    make_messages_df,
    collect_sorted_tuples,
    unit,
    view,
    write_tables,
)

WEEK = Period(date(2022, 11, 2), date(2022, 11, 8))
NOW = to_datetime("2022-11-21 19:20")


def november_datetime(day: int, hour: int = 12) -> datetime:
    return datetime(2022, 11, day, hour)


def approx_rows(*rows: tuple) -> list:
    return [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]


def make_evening_views(views_by_day: dict[int, int], **columns) -> list[dict]:
    """Build view events for one user on distinct posts at 19:00 on each given day."""
    return [
        view(1, november_datetime(day, 19), post_id=n, **columns)
        for day, views in views_by_day.items()
        for n in range(views)
    ]


def test_detectable_effects(spark):
    # The CTRs 1/2 and 1/4 have variance 1/32. With a pooled CTR of 1/3, the linearized likes are 1/3 and -1/3, with
    # variance 2/9, or 2/81 after dividing by the squared mean views. The MDE is 1.959964 + 0.841621 standard errors.
    result_df = detectable_effects(
        make_feed_df(spark, [*unit(1, 1, 1, 2), *unit(1, 2, 1, 4)]), WEEK
    )
    assert collect_sorted_tuples(result_df) == approx_rows(
        (1, "mean_ctr", 2, 0.375, 2.801585 / math.sqrt(32), 1396),
        (1, "pooled_ctr", 2, 1 / 3, 2.801585 * math.sqrt(2) / 9, 1396),
    )


def test_slot_contributors(spark):
    # Over the previous 30 days, Alder averaged 2 rows a day and Birch 1. In this slot, Alder has none and Cedar is new.
    rows = make_evening_views({1: 60}, city="Alder") + make_evening_views(
        {2: 30, 21: 2}, city="Birch"
    )
    rows += [
        *make_evening_views({21: 5}, city="Cedar"),
        view(1, "2022-11-21 19:15", city="Birch"),
    ]
    result_df = slot_contributors(
        make_feed_df(spark, rows), make_messages_df(spark), NOW, ["city"], top=2
    )
    columns = ["position", "dimension_value", "slot_rows", "usual_rows", "extra_rows"]
    assert collect_sorted_tuples(result_df, *columns) == [
        (1, "Cedar", 5, 0, 5),
        (2, "Alder", 0, 2, -2),
    ]


def test_rule_sweep(spark):
    # Across all five dates the quartiles are 2 and 4, so 9 is outside the 1.5 * IQR fence but inside the 3 * IQR fence.
    # The three Mondays alone have 1, 2 and 9 views, with quartiles 1.5 and 5.5.
    rules = [
        (1, "feed", ["os"], 1.5, False),
        (2, "feed", [], 3.0, False),
        (3, "feed", ["os", "os"], 1.5, True),
    ]
    rules += [
        (4, "feed", ["age"], 1.5, False),
        (5, "Feed", [], 1.5, False),
        (6, "feed", ["city"], 1.5, False),
    ]
    feed_df = make_feed_df(
        spark, make_evening_views({7: 1, 14: 2, 19: 3, 20: 4, 21: 9}, city=None)
    )
    result_df = rule_sweep(
        feed_df,
        make_messages_df(spark),
        create_small_df(spark, rules, schemas.ALERT_RULES.toDDL()),
        NOW,
    )
    assert collect_sorted_tuples(
        result_df.filter("metric = 'views'"),
        "rule_id",
        "os",
        "value",
        "q25",
        "q75",
        "is_anomaly",
    ) == [
        (1, "iOS", 9, 2, 4, True),
        (2, None, 9, 2, 4, False),
        (3, "iOS", 9, 1.5, 5.5, False),
    ]


def test_multi_column_rule_writes_custom_metric_alerts_idempotently(spark, tmp_path):
    rows = make_evening_views({17: 1, 18: 2, 19: 3, 20: 4, 21: 9}) + make_evening_views(
        {20: 1, 21: 1}, gender=0
    )
    data = AppData(
        spark,
        write_tables(
            tmp_path,
            feed_actions=rows,
            alert_rules=[(1, "feed", ["os", "gender"], 1.5, False)],
        ),
    )
    custom_metrics = {"feed": [F.count_distinct("post_id").alias("posts_seen")]}
    for now in (NOW, NOW + timedelta(minutes=15), NOW):
        alerts_df = raise_rule_alerts(
            data, data.alert_rules, str(tmp_path / "alerts"), now, custom_metrics
        )
    assert collect_sorted_tuples(alerts_df, "run_slot", "message", "history.value") == [
        (
            november_datetime(21, 19),
            f"Metric {metric} in slice os: iOS, gender: 1 is 9,00 (+200% against the median)",
            [1, 2, 3, 4, 9],
        )
        for metric in ("posts_seen", "views")
    ]


def test_backtest(spark):
    # As of Nov 5, iOS has 10, 11, 12, 13 and 17, so the upper fences are 16, 17 and 19. Android ends with 6 instead,
    # giving quartiles 10 and 12 and lower fences 7, 6 and 4. A value exactly on a fence does not trigger an alert.
    baseline_views = {1: 10, 2: 11, 3: 12, 4: 13}
    feed_df = make_feed_df(
        spark,
        make_evening_views(baseline_views | {5: 17})
        + make_evening_views(baseline_views | {5: 6}, os="Android"),
    )
    result_df = backtest(feed_df, make_messages_df(spark), dimensions=["os"])
    assert collect_sorted_tuples(result_df.filter("low_alerts + high_alerts > 0")) == [
        (date(2022, 11, 5), "os", "views", 1.5, 2, 1, 1)
    ]
    assert result_df.count() == 5 * 4 * 3


def test_custom_metric_alert(spark, tmp_path):
    # On Nov 14, two users have 12 rows on 11 posts, and one user has a like. Earlier, one user had 1 to 4 views a day.
    rows = [
        *make_evening_views({10: 1, 11: 2, 12: 3, 13: 4, 14: 11}),
        like(2, november_datetime(14), post_id=None),
    ]
    result_df = custom_metric_alert(spark, write_tables(tmp_path, feed_actions=rows))
    assert collect_sorted_tuples(
        result_df, "metric", "value", "q25", "median", "q75", "is_anomaly", "deviation"
    ) == approx_rows(
        ("actions_per_user", 6, 2, 3, 4, False, 1.0),
        ("liker_share", 0.5, 0, 0, 0, True, None),
        ("posts_seen", 11, 2, 3, 4, True, 8 / 3),
    )


def test_cumulative_tests(spark):
    # By Nov 3 the control CTR is 1/2, so the linearized likes are -1 and 1 (control) versus 0 and 2 (treatment).
    # This gives t = -1 / sqrt(2) with two degrees of freedom, for which p = 1 - |t| / sqrt(2 + t^2).
    rows = [*unit(1, 1, 0, 2, "2022-11-02"), *unit(2, 3, 1, 1, "2022-11-02")]
    rows += [*unit(1, 2, 2, 2), *unit(2, 3, 0, 1), *unit(2, 4, 4, 4)]
    result_df = cumulative_tests(
        make_feed_df(spark, rows), Period(WEEK.first, date(2022, 11, 3)), [Pair(1, 2)]
    )
    assert collect_sorted_tuples(
        result_df.drop("control_group", "treat_group", "dt")
    ) == approx_rows(
        (1, 1, 0.0, 1.0, None, None),
        (2, 2, 0.5, 5 / 6, -1 / math.sqrt(2), 1 - 1 / math.sqrt(5)),
    )


def test_adjusted_tests(spark):
    # Pre-period CTRs of 0 are followed by 0.1 and 0.5, and CTRs of 1 by 0.7 and 0.9, so the slope is 0.5. The adjusted
    # CTRs are 0.35 and 0.45 versus 0.75 and 0.65, giving t = -0.3 / sqrt(0.005) with two degrees of freedom.
    users = [(1, 1, 0, 1), (1, 2, 1, 7), (2, 3, 0, 5), (2, 4, 1, 9)]
    rows = [
        row
        for arm, user, pre_period_likes, likes in users
        for row in unit(arm, user, pre_period_likes, 1, "2022-10-30")
        + unit(arm, user, likes, 10)
    ]
    result_df = adjusted_tests(make_feed_df(spark, rows), WEEK, [Pair(1, 2)])
    assert collect_sorted_tuples(result_df) == approx_rows(
        (1, 2, 2, 2, 4, 0.5, 0.3, -math.sqrt(18), 1 - math.sqrt(0.9))
    )


@pytest.fixture
def campaign(spark):
    """Return feed and campaign DataFrames for a Nov 10 launch with a four-day baseline.

    Ads acquire three users on launch day, two during the baseline and one on Nov 5, before the baseline.
    """
    visits = {
        1: (10, 11, 13),
        2: (10, 11),
        3: (10,),
        4: (6, 7, 10),
        5: (9, 12),
        6: (5, 10),
    }
    rows = [
        view(user, november_datetime(day), source="ads")
        for user, days in visits.items()
        for day in days
    ]
    campaigns_df = create_small_df(
        spark, [(1, date(2022, 11, 10), 4)], schemas.CAMPAIGNS.toDDL()
    )
    return make_feed_df(spark, [*rows, view(7, november_datetime(10))]), campaigns_df


def test_campaign_effect(campaign):
    assert collect_sorted_tuples(campaign_effect(*campaign)) == [
        (1, "ads", 3, 0.5, 2.5, 5),
        (1, "organic", 1, 0, 1, None),
        (1, "other", 0, 0, 0, None),
    ]


def test_campaign_retention(campaign):
    # The log ends on Nov 13, so only the user acquired on Nov 6 is eligible for day-7 retention.
    assert collect_sorted_tuples(
        campaign_retention(*campaign, days=[1, 3, 7]).drop("campaign_id")
    ) == approx_rows(
        ("baseline", 1, 2, 1, 0.5),
        ("baseline", 3, 2, 1, 0.5),
        ("baseline", 7, 1, 0, 0.0),
        ("launch", 1, 3, 2, 2 / 3),
        ("launch", 3, 3, 1, 1 / 3),
        ("launch", 7, 0, 0, None),
    )


def test_product_transitions(spark):
    # User 1 uses the feed, then both products, then becomes inactive. User 2 sends a message, is inactive for a week
    # and returns to the feed. User 3 only receives messages.
    feed_df = make_feed_df(
        spark,
        [
            view(1, november_datetime(13)),
            view(1, november_datetime(14)),
            view(2, november_datetime(21)),
        ],
    )
    result_df = product_transitions(
        feed_df,
        make_messages_df(
            spark,
            [message(2, 3, november_datetime(7)), message(1, 3, november_datetime(20))],
        ),
    )
    assert [(week.day, *rest) for week, *rest in collect_sorted_tuples(result_df)] == [
        (7, "unseen", "only_feed", 1),
        (7, "unseen", "only_message", 1),
        (14, "only_feed", "feed_message", 1),
        (14, "only_message", "inactive", 1),
        (21, "feed_message", "inactive", 1),
        (21, "inactive", "only_feed", 1),
    ]


def test_audience_drop_with_90_day_baseline(spark):
    # The iOS user is active on all 90 baseline days and the day before. The Android user is active every other day.
    day = november_datetime(14)
    rows = [
        view(1, day - timedelta(days=days_ago), city=city)
        for days_ago in range(1, 92)
        for city in ("Alder", "Birch")
    ]
    feed_df = make_feed_df(
        spark,
        rows
        + [
            view(2, day - timedelta(days=days_ago), os="Android")
            for days_ago in range(0, 91, 2)
        ],
    )
    result_df = audience_drop(
        feed_df, day.date(), ["os", "city"], baseline_days=90
    ).filter("dimension = 'os'")
    assert collect_sorted_tuples(result_df) == [
        ("os", "Android", 1, 0.5, -0.5, 2),
        ("os", "iOS", 0, 1, 1, 1),
    ]
    assert collect_sorted_tuples(
        drop_drilldown(feed_df, day.date(), ["os"], baseline_days=90)
    ) == approx_rows((1, "os", "iOS", 0, 1.0, 2 / 3))


def test_user_sessions(spark):
    feed_rows = [
        view(1, "2022-11-01 23:45"),
        like(1, "2022-11-02 00:45"),
        view(1, "2022-11-02 01:15:00.000001"),
    ]
    result_df = user_sessions(
        make_feed_df(spark, feed_rows),
        make_messages_df(spark, [message(1, None, "2022-11-02 00:15")] * 2),
    )
    assert collect_sorted_tuples(result_df) == [
        (1, 1, feed_rows[0]["time"], feed_rows[1]["time"], 2, 2, 1, 1),
        (1, 2, feed_rows[2]["time"], feed_rows[2]["time"], 1, 0, 1, 0),
    ]


def test_view_like_funnel(spark):
    # User 1 likes the post immediately. User 2 likes it the day before viewing it, and again 10.5 and 60 seconds after.
    rows = [view(user, november_datetime(2)) for user in (1, 2, 3, 3)] + [
        like(1, november_datetime(2)),
        like(4, november_datetime(1)),
    ]
    rows += [
        like(2, time)
        for time in (november_datetime(1), "2022-11-02 12:00:10.5", "2022-11-02 12:01")
    ]
    assert collect_sorted_tuples(
        view_like_funnel(make_feed_df(spark, rows))
    ) == approx_rows(
        (date(2022, 11, 1), 0, 0, 2, None, None, None),
        (date(2022, 11, 2), 3, 2, 0, 2 / 3, 5.25, 9.45),
    )

from datetime import date, datetime, timedelta
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedscope.functions.times import slot_start
from feedscope.jobs.alerts import raise_alerts, store_slot_history
from feedscope.operators.anomalies import detector, history
from feedscope.operators.anomalies.alerts import anomaly_sweep
from feedscope.operators.anomalies.forecast import slot_forecast
from feedscope.operators.reshape import create_small_df
from feedscope.sources.app_data import AppData
from tests.awkward_tables import write_edge_case_tables
from tests.support import (
    to_datetime,
    collect_by_key,
    make_feed_df,
    make_messages_df,
    collect_sorted_tuples,
    view,
    write_tables,
)

FORECAST_DATE = date(2022, 11, 20)

# Case name -> (values from oldest to latest, expected quartiles, is_anomaly, deviation).
SERIES_CASES = {
    "spike": ([10, 11, 12, 13, 40], (11, 12, 13), True, 7 / 3),
    "drop": ([10, 11, 12, 13, 1], (10, 11, 12), True, -10 / 11),
    "on the fence": ([10, 11, 12, 13, 16], (11, 12, 13), False, 1 / 3),
    "constant": ([5, 5, 5, 5, 5], (5, 5, 5), False, 0),
    "first non-zero": ([0, 0, 0, 0, 3], (0, 0, 0), True, None),
    "all zero": ([0, 0, 0, 0, 0], (0, 0, 0), False, None),
    "newest missing": ([1, 2, None], (1.25, 1.5, 1.75), False, 1 / 3),
    "rounding noise": ([0.3, 0.3, 0.3, 0.3, 0.1 + 0.2], (0.3, 0.3, 0.3), False, 0),
}


def visitors(slot: datetime, num_users: int, **columns) -> list[dict]:
    return [view(user_id, slot, **columns) for user_id in range(num_users)]


def test_iqr_anomaly_detection(spark):
    rows = [
        (name, step, value)
        for name, (values, *_) in SERIES_CASES.items()
        for step, value in enumerate(values)
    ]
    series_df = create_small_df(spark, rows, "name string, step int, load double")
    results = collect_by_key(
        detector.iqr_anomalies(series_df, ["name"], time="step"), "name"
    )
    for name, (_, quartiles, is_anomaly, deviation) in SERIES_CASES.items():
        row = results[name]
        assert (
            row.q25,
            row.median,
            row.q75,
            row.is_anomaly,
            row.deviation,
        ) == pytest.approx((*quartiles, is_anomaly, deviation))
    extreme_anomalies_df = detector.iqr_anomalies(
        series_df, ["name"], time="step", factor=10
    ).filter("is_anomaly")
    assert collect_sorted_tuples(extreme_anomalies_df, "name") == [
        ("first non-zero",),
        ("spike",),
    ]


def test_slice_without_current_data_uses_earlier_day_and_is_marked_stale(spark):
    feed = make_feed_df(
        spark,
        [
            view(1, "2022-11-09 23:50", os="iOS"),
            view(1, "2022-11-10 23:50", os="Android"),
        ],
    )
    sweep_df = anomaly_sweep(
        feed, make_messages_df(spark), to_datetime("2022-11-11 00:05"), ["os"]
    ).filter("metric = 'views'")
    assert collect_sorted_tuples(sweep_df, "slice_value", "is_current") == [
        ("Android", True),
        ("iOS", False),
    ]


def test_history_can_be_limited_to_the_same_weekday(spark):
    feed = make_feed_df(
        spark,
        [
            view(1, datetime(2022, 11, 21, 19) - timedelta(days_ago))
            for days_ago in range(-2, 40)
        ],
    )
    for same_weekday, expected_points in ((False, 31), (True, 5)):
        sweep_df = anomaly_sweep(
            feed,
            make_messages_df(spark),
            to_datetime("2022-11-21 19:20"),
            same_weekday=same_weekday,
        )
        assert set(collect_sorted_tuples(sweep_df, "n_points", "is_current")) == {
            (expected_points, True)
        }


def test_alert_retry_is_idempotent_and_preserves_other_runs(spark, tmp_path):
    users_by_day = enumerate([4, 4, 4, 4, 10, 1], start=1)
    rows = [
        row
        for day, count in users_by_day
        for row in visitors(datetime(2022, 11, day, 12), count)
    ]
    data = AppData(spark, write_tables(tmp_path, feed_actions=rows))
    target = str(tmp_path / "alerts")
    for now in ("2022-11-05 12:15", "2022-11-06 12:16", "2022-11-06 12:29"):
        raise_alerts(data, target, to_datetime(now), ["os"])
    assert collect_sorted_tuples(
        spark.read.parquet(target).filter("metric = 'views'"), "run", "message"
    ) == [
        (
            "2022-11-05_1200",
            "Metric views in slice os: iOS is 10,00 (+150% against the median)",
        ),
        (
            "2022-11-06_1200",
            "Metric views in slice os: iOS is 1,00 (-75% against the median)",
        ),
    ]


def test_slot_history_supports_custom_slice_columns(spark, tmp_path):
    data = AppData(
        spark,
        write_tables(
            tmp_path, feed_actions=[view(1, "2022-11-01 10:14", city=None)] * 2
        ),
    )
    stored_df = store_slot_history(data, str(tmp_path / "slots"), by=["city"])
    assert collect_sorted_tuples(stored_df) == [
        (to_datetime("2022-11-01 10:00"), None, 1, 2, 0, 0, 0, 0)
    ]


def test_detects_outage_and_incident_spanning_midnight(spark):
    slots = [
        datetime(2022, 11, day, 23, 30) + n * timedelta(minutes=15)
        for day in range(1, 9)
        for n in range(5)
    ]
    counts = [2] * 35 + [2, 9, 7, 0, 5]
    feed = make_feed_df(
        spark,
        [
            row
            for slot, count in zip(slots, counts, strict=True)
            for row in visitors(slot, count)
        ],
    )
    assert collect_sorted_tuples(
        history.incidents(feed, make_messages_df(spark)),
        "start_ts",
        "end_ts",
        "direction",
        "excess_users",
    ) == [
        (to_datetime("2022-11-08 23:45"), to_datetime("2022-11-09 00:15"), "high", 12),
        (to_datetime("2022-11-09 00:30"), to_datetime("2022-11-09 00:45"), "high", 3),
    ]
    assert collect_sorted_tuples(history.outages(feed, make_messages_df(spark))) == [
        ("feed", "iOS", to_datetime("2022-11-09 00:15"), 7, 2, True)
    ]


def compute_relative_forecast_error(feed) -> float:
    """Return the ratio of the forecast's total absolute error to the baseline's on the holdout day."""
    grouped_by_slot = feed.filter(F.col("dt") == FORECAST_DATE).groupBy(
        "os", slot_start().alias("ts")
    )
    actuals_df = grouped_by_slot.agg(F.count_distinct("user_id").alias("users"))
    joined_df = (
        slot_forecast(feed, FORECAST_DATE)
        .join(actuals_df, ["os", "ts"], "left")
        .fillna(0)
    )
    return joined_df.selectExpr(
        "sum(abs(forecast - users)) / sum(abs(baseline - users))"
    ).first()[0]


@pytest.mark.parametrize(("size", "limit"), [("sf0.01", 1.1), ("sf0.1", 1.0)])
def test_forecast_error_is_within_limit_on_sample_data(spark, sample_data, size, limit):
    assert (
        compute_relative_forecast_error(AppData(spark, str(sample_data / size)).feed)
        < limit
    )


def test_forecast_captures_trend_and_weekly_seasonality_but_ignores_outliers(spark):
    rng = np.random.default_rng(6)
    slots = []
    for day in range(35):
        midnight = datetime(2022, 10, 17) + timedelta(day)
        level = (
            (60 + day)
            * (1.2 if midnight.weekday() >= 5 else 1)
            * {20: 3, 33: 0}.get(day, 1)
        )
        slots += [
            (
                midnight + timedelta(minutes=15 * n),
                int(rng.poisson(level * (0.3 + n / 60))),
            )
            for n in range(96)
        ]
    feed = create_small_df(spark, slots, "time timestamp_ntz, users int").filter(
        "users > 0"
    )
    feed = feed.selectExpr(
        "time",
        "date(time) AS dt",
        "'iOS' AS os",
        "explode(sequence(1, users)) AS user_id",
    )
    assert compute_relative_forecast_error(feed) < 0.35


def test_forecast_ignores_future_rows_and_baseline_includes_empty_slots(
    spark, tmp_path
):
    feed = AppData(spark, write_edge_case_tables(tmp_path)).feed
    history_df = feed.filter(F.col("dt") < FORECAST_DATE)
    visits = set(
        collect_sorted_tuples(
            history_df.filter("os IS NOT NULL").select("os", slot_start(), "user_id")
        )
    )
    actual = collect_sorted_tuples(slot_forecast(feed, FORECAST_DATE))

    assert actual == collect_sorted_tuples(slot_forecast(history_df, FORECAST_DATE))
    assert len(actual) == 96 * len({os for os, _, _ in visits})
    slots = [visit[:2] for visit in visits]
    for os, ts, baseline, forecast in actual:
        assert baseline == median(
            slots.count((os, ts - timedelta(days_ago))) for days_ago in range(1, 31)
        )
        assert 0 <= forecast < 100

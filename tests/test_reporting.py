import random
import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedscope.functions.times import Period
from feedscope.jobs import reports
from feedscope.operators.reporting import dashboards, digests, kpis, posts, stickiness
from feedscope.operators.reshape import create_small_df
from feedscope.sources.app_data import AppData
from tests.awkward_tables import write_edge_case_tables
from tests.support import (
    LARGE_DATA_SETTINGS,
    to_datetime,
    collect_by_key,
    make_feed_df,
    like,
    message,
    make_messages_df,
    collect_sorted_tuples,
    unit,
    view,
    write_tables,
)

REPORT_DATE = date(2022, 11, 21)


def read_output_text(folder) -> str:
    (path,) = folder.glob("part-*")
    return path.read_text()


def test_feed_report_writes_to_date_directory_and_overwrites_on_rerun(spark, tmp_path):
    for name, rows in {
        "first": [like(1, "2022-11-20")],
        "second": unit(1, 0, 1, 8, "2022-11-19"),
    }.items():
        data = AppData(spark, write_tables(tmp_path / name, feed_actions=rows))
        series_df = reports.feed_report(data, str(tmp_path), REPORT_DATE)
    assert collect_sorted_tuples(series_df, "dt", "ctr") == [
        (date(2022, 11, 19), 0.125)
    ]
    digest = read_output_text(tmp_path / "2022-11-21/feed_digest")
    assert digest == "Feed report 2022-11-19\nDAU: 1\nLikes: 1\nViews: 8\nCTR: 0,12\n"


def test_app_report_includes_metric_dates_and_top_posts(spark, tmp_path):
    rows = unit(1, 0, 1, 3, "2022-11-19", post_id=8)
    rows += [view(1, "2022-11-18", post_id=9), like(1, "2022-11-18", post_id=2)]
    data = AppData(
        spark,
        write_tables(
            tmp_path, feed_actions=rows, message_actions=[message(5, 1, "2022-11-12")]
        ),
    )
    reports.full_report(data, str(tmp_path), REPORT_DATE)
    assert read_output_text(tmp_path / "2022-11-21/app_digest").splitlines() == [
        "App report 2022-11-21",
        "ctr feed message (2022-11-19): n/a",
        "ctr only feed (2022-11-19): 0,333",
        "dau feed message (2022-11-19): 0",
        "dau mau (2022-11-19): 0,5",
        "dau only feed (2022-11-19): 1",
        "dau only message (2022-11-19): 0",
        "num actions per user (2022-11-19): 4,0",
        "num messages per user (2022-11-12): 1,0",
    ]
    assert read_output_text(tmp_path / "2022-11-21/top_posts").splitlines() == [
        "position,post_id,views,likes,ctr",
        f"1,8,3,1,{1 / 3}",
        "2,9,1,0,0.0",
        "3,2,0,1,",
    ]


def test_top_posts_window_ends_at_start_of_yesterday_unless_whole_last_day(spark):
    feed_df = make_feed_df(
        spark,
        [
            view(1, time)
            for time in ("2022-11-20", "2022-11-20 00:00:00.000001", "2022-11-21")
        ],
    )
    assert collect_sorted_tuples(posts.top_posts(feed_df, REPORT_DATE), "views") == [
        (1,)
    ]
    assert collect_sorted_tuples(
        posts.top_posts(feed_df, REPORT_DATE, whole_last_day=True), "views"
    ) == [(2,)]


def test_mau_covers_31_days_ending_on_report_date(spark):
    days = ["2022-10-21", "2022-10-22", "2022-11-20", "2022-11-21", "2022-11-22"]
    series_df = kpis.compute_app_kpis(
        make_feed_df(spark, [view(*visit) for visit in enumerate(days)]),
        make_messages_df(spark),
        REPORT_DATE,
    )
    assert collect_sorted_tuples(series_df.filter("metric = 'dau_mau'"), "value") == [
        (1 / 3,)
    ]


def test_ctr_by_segment_deduplicates_senders_across_arms(spark):
    messages_df = make_messages_df(
        spark, [message(0, 2, "2022-11-03", exp_group=arm) for arm in (1, 2)]
    )
    result_df = kpis.ctr_by_segment(make_feed_df(spark, unit(1, 0, 1, 4)), messages_df)
    assert collect_sorted_tuples(result_df, "segment", "users", "likes", "views") == [
        ("feed_message", 1, 1, 4)
    ]


def test_feed_today_is_empty_before_first_slot_completes(spark):
    assert (
        dashboards.feed_today(
            make_feed_df(spark, [view(1, "2022-11-21")]),
            to_datetime("2022-11-21 00:14"),
        ).count()
        == 0
    )


def reference_dashboard(rows: list[dict], filters: tuple[str, ...]) -> Counter:
    groups, expected = defaultdict(list), Counter()
    for row, size in product(rows, range(len(filters) + 1)):
        for grouping_set in combinations(filters, size):
            values = [row[name] if name in grouping_set else None for name in filters]
            groups[
                (row["time"].date(), ",".join(grouping_set) or "all", *values)
            ].append(row)
    for group_key, group_rows in groups.items():
        distinct_counts = [
            len({row[name] for row in group_rows} - {None})
            for name in ("user_id", "post_id")
        ]
        views, likes = (
            sum(row["action"] == action for row in group_rows)
            for action in ("view", "like")
        )
        expected[
            (
                *group_key,
                *distinct_counts,
                views,
                likes,
                likes / views if views else None,
            )
        ] += 1
    return expected


@pytest.mark.parametrize(
    ("filters", "large"),
    [(dashboards.FILTERS, False), (dashboards.FILTERS, True), ((), False)],
)
def test_dashboard_is_exact_regardless_of_filter_cardinality(
    spark, request, filters, large
):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(4)
    choices = {
        "user_id": range(40),
        "time": ["2022-11-03", "2022-11-04"],
        "post_id": [None, *range(30)],
        "action": ["view", "view", "like", "View", None],
        "gender": [0, 1, None],
        "os": ["iOS", "ios", " iOS", "", None],
        "source": [None, *[f"partner {n}" for n in range(15)]],
    }
    rows = [
        view(**{name: rng.choice(values) for name, values in choices.items()})
        for _ in range(1500)
    ]
    rows += [*rows[:100], like(1, "2022-11-05", post_id=None)]
    result_df = dashboards.feed_dashboard(
        make_feed_df(spark, rows).repartition(3), filters
    )
    assert Counter(collect_sorted_tuples(result_df)) == reference_dashboard(
        rows, filters
    )


def test_dashboard_shuffles_each_post_once_across_filter_combinations(spark, event_log):
    (log_path,) = event_log.glob("local-*")

    def get_log_size() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return log_path.stat().st_size

    ids = range(2000)
    segments = list(product([0, 1], ["Android", "iOS"], ["ads", "organic"]))
    rows = [
        view(n, "2022-11-03", post_id=n, **dict(zip(dashboards.FILTERS, segment)))
        for n in ids
        for segment in segments
    ]
    start_offset = get_log_size()
    assert (
        collect_sorted_tuples(
            dashboards.feed_dashboard(make_feed_df(spark, rows)), "dau", "posts"
        )
        == [(len(ids), len(ids))] * 27
    )
    with log_path.open("rb") as events:
        events.seek(start_offset)
        shuffle_counts = re.findall(
            rb'"Shuffle Records Written":(\d+)',
            events.read(get_log_size() - start_offset),
        )
    assert 2 * len(ids) <= sum(map(int, shuffle_counts)) < 2.2 * len(ids)


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_SETTINGS])
def test_post_performance_counts_duplicates_and_keeps_posts_without_views(
    spark, configure, settings
):
    # Synthetic rows with intentional data quality issues.
    configure(settings)
    start = to_datetime("2022-11-03 12:00")
    before_end = to_datetime("2022-11-04 11:59:59.999999")
    end = to_datetime("2022-11-04 12:00")
    rows = [
        view(9, start, action=None),
        *[view(0, before_end)] * 2,
        view(0, end),
        view(None, end),
        *[like(0, end)] * 5,
    ]
    rows += [
        like(1, start, post_id=0),
        view(1, start, post_id=2, action="View"),
        view(1, start, post_id=None),
    ]
    assert collect_sorted_tuples(posts.post_performance(make_feed_df(spark, rows))) == [
        (0, start, start, 0, 1, 0, 1, None, 0),
        (1, start, end, 4, 5, 2, 1, 1.25, 2),
        (2, start, start, 0, 0, 0, 0, None, 0),
    ]
    assert posts.post_performance(make_feed_df(spark)).isEmpty()


@pytest.mark.parametrize(("settings", "moves"), [({}, 1), (LARGE_DATA_SETTINGS, 2)])
def test_post_performance_shuffles_views_only_for_reach_and_large_joins(
    spark, configure, finished_tasks, settings, moves
):
    configure(settings)
    rows = [
        view(
            user, to_datetime("2022-11-03") + timedelta(minutes=user), post_id=user % 2
        )
        for user in range(40_000)
    ]
    assert (
        collect_sorted_tuples(
            posts.post_performance(make_feed_df(spark, rows)),
            "viewers",
            "first_day_views",
        )
        == [(20_000, 720)] * 2
    )
    shuffle_counts = [
        task["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in finished_tasks()
    ]
    assert sum(shuffle_counts) < (moves + 0.5) * len(rows)


def test_post_performance_avoids_skew_on_hot_key(
    spark, tmp_path, as_if_large, finished_tasks
):
    rows = [
        view(1, to_datetime("2022-11-03") + timedelta(minutes=minute))
        for minute in range(20_000)
    ]
    feed_df = AppData(spark, write_tables(tmp_path, feed_actions=rows)).feed
    assert collect_sorted_tuples(
        posts.post_performance(feed_df), "views", "viewers", "first_day_views"
    ) == [(20_000, 1, 1_440)]
    assert (
        max(
            task["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
            for task in finished_tasks()
        )
        < 10_000
    )


def test_series_digest_supports_custom_date_and_metric_columns(spark):
    rows = [
        (date(2022, 1, 1), 10, 0.0),
        (date(2022, 1, 7), 40, None),
        (date(2022, 1, 8), 20, 2.5),
    ]
    digest_df = digests.compute_series_digest(
        create_small_df(spark, rows, "day date, orders int, refunds double"), day="day"
    )
    assert collect_sorted_tuples(digest_df) == [
        ("orders", date(2022, 1, 8), 20, -0.5, 1),
        ("refunds", date(2022, 1, 8), 2.5, None, None),
    ]


def test_frequent_posts_stay_within_error_bounds_when_sketch_exceeds_capacity(spark):
    rng = random.Random(3)
    post_ids = (
        [0] * 20_000
        + [post for post in range(1, 60) for _ in range(10 * post)]
        + list(range(100, 25_000))
    )
    rng.shuffle(post_ids)
    excluded_rows = [
        view(1, "2022-11-03", post_id=None),
        like(1, "2022-11-03"),
        like(1, "2022-11-04"),
    ] * 500
    feed_df = make_feed_df(
        spark,
        [view(1, "2022-11-03", post_id=post) for post in post_ids] + excluded_rows,
    ).repartition(3)
    actual = collect_by_key(posts.frequent_posts(feed_df), "post_id")
    exact_counts = Counter(post_ids)
    assert {
        post for post, n in exact_counts.items() if n >= 0.005 * len(post_ids)
    } <= set(actual)
    for post, row in actual.items():
        assert row.total_views == len(post_ids) and exact_counts[post] >= 0.0025 * len(
            post_ids
        )
        assert row.views == pytest.approx(
            exact_counts[post], abs=0.00025 * len(post_ids)
        )


def test_sketches_estimate_large_overlapping_audiences(spark):
    day = F.floor(F.col("id") / 20_000).cast("int")
    visits_df = spark.range(40 * 20_000).select(
        F.date_add(F.lit(date(2022, 1, 1)), day).alias("dt"),
        (day * 3000 + F.col("id") % 20_000).alias("user_id"),
    )
    for row in stickiness.estimate_audience_from_sketches(
        stickiness.build_daily_user_sketches(visits_df, by=[])
    ).collect():
        elapsed_days = (row.dt - date(2022, 1, 1)).days
        expected = [
            20_000 + 3000 * min(elapsed_days, window_days - 1)
            for window_days in (1, 7, 31)
        ]
        assert [row.dau, row.wau, row.mau] == pytest.approx(expected, rel=0.03)


def test_rolling_active_users_are_computed_from_stored_sketches_only(spark, tmp_path):
    data = AppData(spark, write_edge_case_tables(tmp_path / "log"))
    sketch_path = str(tmp_path / "sketches")
    reports.estimate_audience(data, sketch_path)
    empty_data = AppData(spark, write_tables(tmp_path / "no_log"))
    actual = collect_by_key(
        reports.estimate_audience(
            empty_data, sketch_path, Period.ending(date(2023, 1, 1), 1)
        ),
        "dt",
        "os",
    )

    visits = set(collect_sorted_tuples(data.feed, "dt", "os", "user_id"))
    assert set(actual) == {visit[:2] for visit in visits}
    for (day, os), row in actual.items():
        for metric, days in stickiness.WINDOW_DAYS.items():
            users = {
                user
                for visit_day, visit_os, user in visits
                if visit_os == os and day - timedelta(days) < visit_day <= day
            }
            assert row[metric] == len(users)


def test_publish_series_sorts_by_date_and_formats_digest_with_decimal_mark(
    spark, tmp_path
):
    rows = [
        (
            REPORT_DATE - timedelta(days=offset),
            1234 * offset,
            17 / 80 * offset,
            1000.0,
            None,
        )
        for offset in (2, 1, 3)
    ]
    series_df = create_small_df(
        spark, rows, "dt date, new_users long, share double, mean double, gap double"
    ).repartition(3)
    for mark in ",.":
        report_df = reports.publish_series(
            series_df, "New users", str(tmp_path), REPORT_DATE, mark
        )
        expected_digest = f"New users 2022-11-20\nnew users: 1234\nshare: 0{mark}212\nmean: 1000{mark}0\ngap: n/a"
        assert [
            (row.position, row.dt.day, row.digest) for row in report_df.collect()
        ] == [
            (1, 18, None),
            (2, 19, None),
            (3, 20, expected_digest),
        ]
        assert (
            read_output_text(tmp_path / "2022-11-21/new_users_digest")
            == expected_digest + "\n"
        )
    lines = read_output_text(tmp_path / "2022-11-21/new_users_series").splitlines()
    assert [line.split(",")[1] for line in lines] == [
        "dt",
        "2022-11-18",
        "2022-11-19",
        "2022-11-20",
    ]


@pytest.mark.parametrize(
    ("job", "name"), [(reports.feed_report, "feed"), (reports.full_report, "app")]
)
def test_reports_sort_series_by_date_and_support_decimal_point(
    spark, tmp_path, job, name
):
    series_df = job(
        AppData(spark, write_edge_case_tables(tmp_path)),
        str(tmp_path),
        REPORT_DATE,
        decimal_mark=".",
    )
    dates = pq.read_table(tmp_path / f"2022-11-21/{name}_series")["dt"].to_pylist()
    assert (
        dates == sorted(dates) == [row.dt for row in series_df.collect()]
        and len(set(dates)) > 3
    )
    assert (
        "," not in (digest := read_output_text(tmp_path / f"2022-11-21/{name}_digest"))
        and "." in digest
    )

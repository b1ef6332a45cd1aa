"""Daily report and dashboard jobs. Reports are written to `<output>/<report date>`, ready for distribution."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.functions.text import DECIMAL_MARK
from feedscope.functions.times import Period
from feedscope.jobs.by_date import overwrite_date_partitions, filter_by_period
from feedscope.operators.audience import contacts
from feedscope.operators.ranking import with_row_number
from feedscope.operators.reporting import dashboards, digests, kpis, posts, stickiness
from feedscope.session import materialize, run_concurrently
from feedscope.sources.app_data import AppData
from feedscope.sources.results import save_csv, save_table, save_text


def feed_report(
    data: AppData,
    output: str,
    report_date: date,
    days: int = 7,
    decimal_mark: str = DECIMAL_MARK,
) -> DataFrame:
    """Write feed KPIs for the last `days` complete days, sorted by date, and a digest of the latest day."""
    report_dir = f"{output}/{report_date}"
    kpi_df = materialize(
        kpis.feed_kpis(filter_by_period(data.feed, Period.before(report_date, days)))
    )
    series_df = save_table(
        digests.with_feed_digest(kpi_df, decimal_mark),
        report_dir,
        "feed_series",
        order_by=["dt"],
    )
    save_text(series_df.select("digest").dropna(), report_dir, "feed_digest")
    return series_df


def full_report(
    data: AppData,
    output: str,
    report_date: date,
    days: int = kpis.REPORT_DAYS,
    decimal_mark: str = DECIMAL_MARK,
) -> DataFrame:
    """Write app-wide KPIs for the last `days` complete days, sorted by date, plus their digest and the top posts."""
    report_dir = f"{output}/{report_date}"
    kpi_df = digests.with_formatted_values(
        kpis.compute_app_kpis(data.feed, data.messages, report_date, days), decimal_mark
    )

    def write_kpis() -> DataFrame:
        report_df = materialize(kpi_df)
        save_text(digests.app_digest(report_df, report_date), report_dir, "app_digest")
        return save_table(
            report_df.select("metric", "dt", "value", "shown"),
            report_dir,
            "app_series",
            ["dt", "metric"],
        )

    series_df, _ = run_concurrently(
        data.spark,
        write_kpis,
        lambda: export_top_posts(data, output, report_date, days),
    )
    return series_df


def publish_series(
    df: DataFrame,
    title: str,
    output: str,
    report_date: date,
    decimal_mark: str = DECIMAL_MARK,
    date_col: str = "dt",
) -> DataFrame:
    """Export a daily time series as a CSV sorted by date, with a text digest of its latest values.

    Expects one row per date and treats every column except `date_col` as a metric. Returns the report as read back
    from storage, with a `position` on every row and the `digest` on the latest row.
    """
    report_dir = f"{output}/{report_date}"
    slug = re.sub(r"\W+", "_", title.lower()).strip("_") or "report"
    numbered_df = with_row_number(df, [], [date_col]).select(
        F.col("position").cast("int"), *df.columns
    )
    exported_df = save_csv(
        numbered_df, report_dir, f"{slug}_series", order_by=["position"]
    )
    digest_df = digests.render_digest_text(
        exported_df.drop("position"), title, decimal_mark, date_col
    ).select("digest")
    text = (
        save_text(digest_df, report_dir, f"{slug}_digest").filter("text != ''").scalar()
    )
    return exported_df.withColumn(
        "digest",
        F.when(F.col(date_col) == exported_df.agg(F.max(date_col)).scalar(), text),
    )


def conversation_report(
    data: AppData, output: str, report_date: date, decimal_mark: str = DECIMAL_MARK
) -> DataFrame:
    """Publish daily messenger conversation metrics for all dates before `report_date`."""
    series_df = contacts.daily_conversations(
        data.messages.filter(F.col("dt") < report_date)
    )
    return publish_series(series_df, "Conversations", output, report_date, decimal_mark)


def export_top_posts(
    data: AppData,
    output: str,
    report_date: date,
    days: int = kpis.REPORT_DAYS,
    top: int = posts.TOP_POSTS,
) -> DataFrame:
    """Write the most viewed posts of the last `days` days as a CSV file."""
    top_posts_df = posts.top_posts(data.feed, report_date, days, top)
    return save_csv(
        top_posts_df, f"{output}/{report_date}", "top_posts", order_by=["position"]
    )


def store_feed_dashboard(
    data: AppData,
    target: str,
    period: Period | None = None,
    filters: Sequence[str] = dashboards.FILTERS,
) -> DataFrame:
    """Write the feed dashboard's daily metrics for every filter combination, partitioned by date."""
    return overwrite_date_partitions(
        dashboards.feed_dashboard(filter_by_period(data.feed, period), filters),
        target,
        period,
        summaries=True,
    )


def estimate_audience(
    data: AppData,
    target: str,
    period: Period | None = None,
    by: Sequence[str] = ("os",),
) -> DataFrame:
    """Write daily distinct-user sketches, then estimate rolling active users using only the full sketch table."""
    sketches_df = stickiness.build_daily_user_sketches(
        filter_by_period(data.feed, period), by
    )
    return stickiness.estimate_audience_from_sketches(
        overwrite_date_partitions(sketches_df, target, period, summaries=True)
    )

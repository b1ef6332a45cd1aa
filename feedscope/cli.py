"""Command-line interface. Each job and analysis is a subcommand whose options are derived from its parameters."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import NoneType, UnionType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from feedscope.functions.times import Period
from feedscope.jobs import ad_hoc, churn, logs, reports
from feedscope.jobs import alerts as alert_jobs
from feedscope.jobs import experiments as experiment_jobs
from feedscope.jobs import slices as slice_jobs
from feedscope.operators.anomalies import alerts, forecast, history
from feedscope.operators.audience import cohorts, contacts, drops, lifecycle, sessions
from feedscope.operators.experiments import (
    comparisons,
    pooled,
    regression,
    resampling,
    shapes,
    split_checks,
    subgroups,
    units,
)
from feedscope.operators.loading import quality, slices
from feedscope.operators.reporting import dashboards, funnel, kpis, posts, stickiness
from feedscope.session import build_session
from feedscope.sources.app_data import AppData
from feedscope.sources.results import save_csv, save_table
from feedscope.streaming import alerts as live_alerts
from feedscope.streaming import closing, daily, outages, slots, users
from feedscope.streaming.live_table import LiveTable

JOBS = (
    logs.load_feed_log,
    logs.append_messages,
    logs.ingest_exports,
    logs.upsert_users,
    slice_jobs.adopt_slices,
    slice_jobs.load_slices,
    slice_jobs.backfill_slices,
    slice_jobs.refresh_slices,
    slice_jobs.store_user_activity,
    reports.feed_report,
    reports.full_report,
    reports.export_top_posts,
    reports.conversation_report,
    reports.store_feed_dashboard,
    reports.estimate_audience,
    alert_jobs.raise_alerts,
    alert_jobs.raise_rule_alerts,
    alert_jobs.store_slot_history,
    experiment_jobs.aa_test,
    experiment_jobs.resample_users,
    experiment_jobs.ab_test,
    experiment_jobs.linearization_test,
    experiment_jobs.fit_ctr_mixture,
    experiment_jobs.store_experiment_users,
    experiment_jobs.store_registered_users,
    experiment_jobs.store_scorecard,
    churn.train_churn_model,
    churn.score_churn,
    ad_hoc.run_sql,
)
STREAMS = (
    slots.stream_feed_slots,
    slots.stream_message_slots,
    slots.stream_approx_users,
    live_alerts.stream_alerts,
    outages.stream_slot_outages,
    daily.stream_daily_slices,
    daily.stream_dau_by_product,
    users.stream_new_users,
    users.stream_experiment_monitor,
    closing.send_heartbeat,
)
ANALYSES = (
    quality.audit_logs,
    slices.reconcile_slices,
    slices.received_by_receiver,
    kpis.feed_kpis,
    kpis.active_users_by_product,
    kpis.ctr_by_segment,
    kpis.activity_per_user,
    stickiness.rolling_stickiness,
    dashboards.feed_today,
    posts.top_posts_history,
    posts.frequent_posts,
    posts.post_performance,
    funnel.view_like_funnel,
    cohorts.retention_by_source,
    cohorts.campaign_effect,
    cohorts.campaign_retention,
    drops.audience_drop,
    drops.drop_drilldown,
    lifecycle.audience_lifecycle,
    lifecycle.product_transitions,
    sessions.user_sessions,
    contacts.message_degrees,
    contacts.contact_components,
    split_checks.pairwise_arm_tests,
    split_checks.split_balance,
    split_checks.arm_contamination,
    units.experiment_units,
    units.linearized_units,
    comparisons.cumulative_tests,
    comparisons.daily_rank_tests,
    comparisons.segment_tests,
    comparisons.adjusted_tests,
    comparisons.messenger_guardrail_tests,
    resampling.bootstrap_ctr_interval,
    pooled.delta_method_tests,
    pooled.detectable_effects,
    regression.effect_regression,
    subgroups.discover_subgroups,
    shapes.ctr_ranks,
    shapes.daily_ctr_quantiles,
    alerts.anomaly_sweep,
    alerts.rule_sweep,
    alerts.slot_contributors,
    history.backtest,
    history.incidents,
    history.outages,
    history.activity_outliers,
    forecast.slot_forecast,
)
COMMANDS = {
    function.__name__.replace("_", "-"): function
    for function in (*JOBS, *STREAMS, *ANALYSES)
}

# Console and CSV output is sorted by these columns for readability.
_TIME_SORT_COLUMNS = (
    "dt",
    "event_date",
    "cohort_date",
    "day_n",
    "week_start",
    "hour_start",
    "ts",
    "position",
)


def period(text: str) -> Period:
    first, _, last = text.partition("..")
    return Period(date.fromisoformat(first), date.fromisoformat(last or first))


def pair(text: str) -> units.Pair:
    control, treatment = text.split(":")
    return units.Pair(int(control), int(treatment))


def assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


# Maps each parameter type to its argparse converter and metavar.
_ARGUMENT_PARSERS = {
    str: (str, "TEXT"),
    int: (int, "N"),
    float: (float, "X"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    datetime: (datetime.fromisoformat, "YYYY-MM-DDTHH:MM"),
    Period: (period, "FIRST..LAST"),
    units.Pair: (pair, "CONTROL:TREAT"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="feedscope", description="Analytics over feed and messenger logs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        description = inspect.getdoc(function)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _add_parameters(subparser, function)
        _add_common_options(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    function = COMMANDS[options.command]
    data = AppData(build_session(), options.root, dict(options.table))
    result = function(**_bind_arguments(function, data, options))
    if isinstance(result, LiveTable):
        result = result.wait()
    if result is None:
        return
    sort_columns = [name for name in _TIME_SORT_COLUMNS if name in result.columns]
    if options.save and options.csv:
        result = save_csv(result, options.save, function.__name__, sort_columns)
    elif options.save:
        result = save_table(result, options.save, function.__name__)
    if options.show:
        (result.orderBy(*sort_columns) if sort_columns else result).show(
            options.show, truncate=60
        )


def _add_common_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("input and result")
    group.add_argument(
        "--data",
        dest="root",
        required=True,
        help="folder of the app's tables, or table:DATABASE",
    )
    group.add_argument(
        "--table",
        type=assignment,
        action="append",
        default=[],
        metavar="NAME=LOCATION",
        help="a table kept elsewhere",
    )
    group.add_argument(
        "--show",
        type=int,
        nargs="?",
        const=20,
        metavar="ROWS",
        help="print the result's first rows",
    )
    group.add_argument(
        "--save",
        metavar="FOLDER",
        help="store the result in this folder, under the command's name",
    )
    group.add_argument(
        "--csv", action="store_true", help="store it as CSV instead of Parquet"
    )


def _add_parameters(parser: argparse.ArgumentParser, function: Callable) -> None:
    parameters = inspect.signature(function).parameters
    for name, param_type in _get_parameter_types(function).items():
        if (settings := _get_option_settings(param_type)) is not None:
            default = parameters[name].default
            required = default is inspect.Parameter.empty
            help_text = (
                None if required or default in (None, ()) else f"default: {default}"
            )
            flag = f"--{name.replace('_', '-')}"
            parser.add_argument(
                flag,
                required=required,
                default=argparse.SUPPRESS,
                help=help_text,
                **settings,
            )


def _get_option_settings(hint: type) -> dict | None:
    """Return the `add_argument` kwargs for a type hint, or None if the type is not supported as a CLI option."""
    if hint is bool:
        return {"action": "store_true"}
    if hint == Mapping[str, object]:
        return {"type": assignment, "metavar": "NAME=VALUE", "nargs": "+"}
    if get_origin(hint) is Sequence:
        return {**_get_option_settings(get_args(hint)[0]), "nargs": "+"}
    return (
        dict(zip(("type", "metavar"), _ARGUMENT_PARSERS[hint], strict=True))
        if hint in _ARGUMENT_PARSERS
        else None
    )


def _bind_arguments(
    function: Callable, data: AppData, options: argparse.Namespace
) -> dict:
    """Build the function's keyword arguments. DataFrame parameters resolve to the `AppData` table of the same name."""
    kwargs = {}
    for name, param_type in _get_parameter_types(function).items():
        if param_type is AppData:
            kwargs[name] = data
        elif param_type is DataFrame or name == "spark":
            kwargs[name] = getattr(data, name)
        elif name in options:
            value = getattr(options, name)
            kwargs[name] = dict(value) if get_origin(param_type) is Mapping else value
    return kwargs


def _get_parameter_types(function: Callable) -> dict[str, type]:
    """Return each parameter's type hint, unwrapping `T | None` to `T`."""
    hints = {
        name: hint
        for name, hint in get_type_hints(function).items()
        if name != "return"
    }
    return {
        name: (
            next(arg for arg in get_args(hint) if arg is not NoneType)
            if get_origin(hint) is UnionType
            else hint
        )
        for name, hint in hints.items()
    }

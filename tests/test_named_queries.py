"""Check each named query against its DuckDB SQL on sample, edge-case and empty tables, and check its physical plans."""

import inspect
import json
import re
from concurrent.futures import Future, ThreadPoolExecutor, wait
from importlib import import_module
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from feedscope.plans.live import queries as live
from feedscope.plans.sql import load_sql_statements
from tests.awkward_tables import write_edge_case_tables
from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql, write_tables

QUERY_MODULES = [
    import_module(f"feedscope.plans.{area}.queries")
    for area in ("loading", "reporting", "audience", "experiments", "anomalies", "live")
]
QUERIES = {
    name: function
    for module in QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
}
SQL_STATEMENTS = load_sql_statements()

# Plan nodes that compare every pair of rows or evaluate Python UDFs row by row.
UNSCALABLE_PLAN_NODES = {
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
}


class QueryChecker:
    """Runs and validates named queries against one dataset.

    Single-threaded planning dominates the runtime of small queries, so several run concurrently.
    """

    def __init__(self, session: SparkSession, folder: str, log_path: Path) -> None:
        self.session, self.folder = session, folder
        self.log = log_path
        self.log_start = log_path.stat().st_size
        self.batches = ThreadPoolExecutor(4)
        self.streams = ThreadPoolExecutor(1)
        self.outcomes: dict[str, Future] = {}

    def start(self, name: str) -> Future:
        if name not in self.outcomes:
            self.outcomes[name] = (
                self.streams if hasattr(live, name) else self.batches
            ).submit(self._check, name)
        return self.outcomes[name]

    def plans(self) -> list[dict]:
        """Return the physical plans of the SQL executions started since this checker was created."""
        with self.log.open() as events:
            events.seek(self.log_start)
            start_events = (
                event
                for event in events
                if re.match(r'\{"Event":"[\w.]+SQLExecutionStart".*\n', event)
            )
            return [json.loads(event)["sparkPlanInfo"] for event in start_events]

    def _check(self, name: str) -> None:
        result_df = QUERIES[name](self.session, self.folder)
        if name in SQL_STATEMENTS:
            assert_matches_sql(result_df, name, self.folder)
        else:
            result_df.collect()


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def checker(request, spark, sample_data, event_log, tmp_path_factory):
    session = spark.newSession()
    if request.param == "sample":
        folder = str(sample_data / "sf0.01")
    elif request.param == "empty":
        folder = write_tables(tmp_path_factory.mktemp("empty"))
    else:
        folder = write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
        for setting in {
            **LARGE_DATA_SETTINGS,
            "spark.sql.session.timeZone": "America/St_Johns",
        }.items():
            session.conf.set(*setting)

    query_checker = QueryChecker(session, folder, *event_log.glob("local-*"))
    with query_checker.batches, query_checker.streams:
        for item in request.session.items:
            if item.originalname == test_query.__name__:
                query_checker.start(item.callspec.params["name"])
        yield query_checker


def flatten_plan(plan: dict) -> list[dict]:
    return [plan, *(node for child in plan["children"] for node in flatten_plan(child))]


def test_every_sql_statement_has_a_named_query():
    assert set(SQL_STATEMENTS) <= set(QUERIES)


@pytest.mark.parametrize("name", QUERIES)
def test_query(checker, name):
    checker.start(name).result()


def test_plans_avoid_unscalable_nodes_and_unaggregated_single_partition_shuffles(
    checker,
):
    wait([checker.start(name) for name in QUERIES])
    plans = checker.plans()
    assert len(plans) > len(QUERIES)
    for node in (node for plan in plans for node in flatten_plan(plan)):
        assert node["nodeName"] not in UNSCALABLE_PLAN_NODES
        if node["simpleString"].startswith("Exchange SinglePartition"):
            input_node = next(
                n
                for n in flatten_plan(node)[1:]
                if not n["nodeName"].startswith("WholeStageCodegen")
            )
            assert (
                "Aggregate(keys=[]" in input_node["simpleString"]
            ), "only partial totals may go to a single task"

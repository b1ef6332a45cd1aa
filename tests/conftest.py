import json
import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from feedscope.session import CHECKPOINT_DIR_KEY, build_session, settings_applied
from tests.support import LARGE_DATA_SETTINGS


@pytest.fixture(scope="session")
def event_log(tmp_path_factory) -> Path:
    """Return the directory of the Spark event log, which records every executed plan."""
    return tmp_path_factory.mktemp("events")


@pytest.fixture(scope="session")
def spark(tmp_path_factory, event_log):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.driver.memory": "6g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(event_log),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configure(spark):
    """Override session settings for one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(settings_applied(spark, settings))


@pytest.fixture
def as_if_large(configure):
    configure(LARGE_DATA_SETTINGS)


@pytest.fixture
def finished_tasks(spark, event_log):
    """Return a function that reads the task-end events logged since the test started."""
    (log_path,) = event_log.glob("local-*")

    def drain_listener_bus() -> None:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()

    def read_task_end_events() -> list[dict]:
        drain_listener_bus()
        with log_path.open() as log_file:
            log_file.seek(start_offset)
            return [
                json.loads(line)
                for line in log_file
                if line.startswith('{"Event":"SparkListenerTaskEnd"')
            ]

    drain_listener_bus()
    start_offset = log_path.stat().st_size
    return read_task_end_events

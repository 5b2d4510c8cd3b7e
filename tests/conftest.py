import os
from pathlib import Path
from time import time

import pytest

from tests.awkward_tables import make_edge_case_tables
from tests.support import write_tables
from tidemart.session import build_session
from tidemart.streaming.runner import finish

# Use ASCII because executors often run without a UTF-8 locale. Disable the C2 JIT, which doesn't help tiny queries.
JVM_OPTIONS = (
    "-Dfile.encoding=US-ASCII -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[8]",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def stored_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def at(tmp_path):
    return lambda name: str(tmp_path / name)


@pytest.fixture
def run(spark, at):
    """Return a function that runs a streaming service on all available input, using the test's checkpoint."""

    def run_service(start, *paths, checkpoint="checkpoint", **options) -> None:
        finish(
            start(spark, *paths, checkpoint=at(checkpoint), interval=None, **options)
        )

    return run_service


@pytest.fixture
def days_pass(monkeypatch):
    """Return a function that patches the jobs' clock to run the given number of days ahead of real time."""

    def set_clock_offset(days: int) -> None:
        for module in ("tidemart.streaming.held_messages", "tidemart.sinks.topics"):
            monkeypatch.setattr(f"{module}.time", lambda: time() + days * 86_400)

    return set_clock_offset

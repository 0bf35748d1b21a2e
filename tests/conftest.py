import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from ledgerloom import build_session
from ledgerloom.sources.files import Location
from tests.support.rows import write_tables

# On small tables, runtime is dominated by query planning and opening files.
SMALL_TABLE_CONF = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.shuffle.sort.bypassMergeThreshold": "1",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}

# Simulate large tables by disabling automatic broadcast joins and partition coalescing.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))
    }
    session = build_session("tests", "local[*]", {**SMALL_TABLE_CONF, **warehouse_conf})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spread_spark(spark):
    """Return a session that uses multiple partitions and shuffle joins even for tiny tables."""
    session = spark.newSession()
    for name, value in {
        **LARGE_TABLE_CONF,
        "spark.sql.shuffle.partitions": "3",
    }.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def sample():
    """Return the directory containing the realistic sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def tables(tmp_path):
    """Return a factory that writes table rows to a new directory; omitted tables are empty."""
    counter = count()
    return lambda **rows: write_tables(tmp_path / f"tables-{next(counter)}", **rows)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@pytest.fixture
def stopping_at(monkeypatch):
    """Return a context manager that crashes the job just before it publishes the given release."""
    original_create = Location.create

    @contextmanager
    def crash_before_publish(label):
        def create_or_crash(location, text=""):
            if str(location).endswith(f"-{label}/_PUBLISHED"):
                raise SimulatedCrash(f"stopped at {label}")
            original_create(location, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match=f"stopped at {label}"
        ):
            patch.setattr(Location, "create", create_or_crash)
            yield

    return crash_before_publish

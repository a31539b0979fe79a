"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyvane.operators import skew
from tallyvane.session import build_session, session_settings
from tests import datasets

# Disable auto-broadcast joins and partition coalescing so small inputs are planned like large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "tests",
        # Allow two attempts per task so tests can inject a failure into the first.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Tests run many tiny jobs, dominated by compilation and forking for file operations.
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=768m"
                " -Djdk.lang.Process.launchMechanism=vfork"
            ),
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def cluster_like(spark, monkeypatch) -> Iterator[None]:
    monkeypatch.setattr(skew, "_ONE_TASK_BYTES", 0)
    with session_settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture
def stopping(monkeypatch) -> Callable:
    """Return a context manager that patches a function to fail once it has run ``after`` times.

    The ``with`` block must raise the injected failure.
    """

    @contextmanager
    def inject_failure(target: object, name: str, after: int = 0) -> Iterator[None]:
        call_counter = count()
        original = getattr(target, name)

        def call_or_fail(*args, **kwargs):
            if next(call_counter) >= after:
                raise InterruptedError("made-up stop")
            return original(*args, **kwargs)

        with monkeypatch.context() as patcher, pytest.raises(
            Exception, match="made-up stop"
        ):
            patcher.setattr(target, name, call_or_fail)
            yield

    return inject_failure


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory) -> str:
    """Return a directory containing the small dataset with edge-case rows appended."""
    output_dir = tmp_path_factory.mktemp("awkward")
    return datasets.write_tables(
        small_dir, output_dir, datasets.make_edge_case_rows(), keep_rows=True
    )


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory) -> str:
    return datasets.write_tables(small_dir, tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def any_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def tables(small_dir, tmp_path_factory) -> Callable[..., str]:
    """Return a factory for data directories whose tables contain only the given rows."""
    return lambda **rows: datasets.write_tables(
        small_dir, tmp_path_factory.mktemp("tables"), rows
    )


@pytest.fixture(scope="session")
def frame(spark) -> Callable[[Sequence[Sequence], str], DataFrame]:
    """Return a factory that builds a DataFrame from tuples and a DDL schema string."""
    return lambda rows, columns: datasets.make_dataframe(spark, rows, columns)


def _get_sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit("Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.", 2)
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"

"""SparkSession helpers and the recommended configuration for the jobs."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default type, INT96, has no statistics, so timestamp filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a Python call site for each column expression makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One batch run or micro-batch compiles more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "tallyvane",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession, with ``settings`` overriding the recommended defaults.

    Job results do not depend on these settings, so any other session also works.
    """
    conf = SparkConf().setAppName(app_name)
    conf.setAll(list({**RECOMMENDED_SETTINGS, **(settings or {})}.items()))
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def runs_in_one_process(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks share one JVM and one disk."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

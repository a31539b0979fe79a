"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyvane.session import runs_in_one_process
from tallyvane.sources import folders

_application_folders: dict[tuple[str, str], str] = {}


def scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path below ``spark.checkpoint.dir`` that lasts until the application ends."""
    return f"{_application_folder(spark)}/{label}-{uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to scratch Parquet files and return a DataFrame that reads them back.

    This truncates the lineage, freezes the results of non-deterministic expressions and gives
    downstream joins an actual size instead of an estimate.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is preserved, so lost blocks are recomputed.

    Caching is eager; otherwise jobs hitting a cold cache on different executors would each fill it.
    """
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def _application_folder(spark: SparkSession) -> str:
    shared_dir = _shared_folder(spark)
    key = (spark.sparkContext.applicationId, shared_dir)
    if key not in _application_folders:
        _application_folders[key] = folders.make_temporary_folder(
            spark, shared_dir, "tallyvane"
        )
    return _application_folders[key]


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not runs_in_one_process(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file://{tempfile.gettempdir()}"

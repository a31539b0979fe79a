"""Hadoop FileSystem helpers for any storage Spark can read: local disk, HDFS and object stores."""

from collections.abc import Callable
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, percent-encoded URI, as reported in ``_metadata.file_path``."""
    fs, hadoop_path = _resolve(spark, path)
    _, qualified_path = _resolve(spark, fs.makeQualified(hadoop_path).toString())
    return qualified_path.toUri().toString()


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's entry names from one listing, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [
        path.rpartition("/")[2] for path in _paths(spark, fs.listStatus(hadoop_path))
    ]


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the full paths that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    return [] if statuses is None else _paths(spark, statuses)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def make_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    fs.create(hadoop_path, False).close()


def move(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a file or directory.

    Return False if the source is missing or the target exists, including due to a concurrent job.
    """
    fs, source_path = _resolve(spark, source)
    _, target_path = _resolve(spark, target)
    if not fs.exists(source_path) or fs.exists(target_path):
        return False
    fs.mkdirs(target_path.getParent())
    try:
        moved = fs.rename(source_path, target_path)
    except Py4JJavaError:
        if fs.exists(source_path):
            raise
        return False
    if not moved and not fs.exists(target_path):
        raise OSError(f"Could not rename {source} to {target}.")
    # If a concurrent job created the target first, Hadoop has moved the source inside it.
    return moved and not exists(spark, f"{target}/{source_path.getName()}")


def hidden_path(folder: str) -> str:
    """Return a unique staging path under ``folder`` that readers of the directory ignore."""
    return f"{folder}/_staging/_{uuid4().hex}"


def write_once(spark: SparkSession, path: str, write: Callable[[str], object]) -> None:
    """If ``path`` is missing, call ``write`` on a sibling directory and rename it to ``path``.

    The output appears atomically, so an interrupted job is safe to retry.
    """
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        staging_path = (
            f"{fs.makeQualified(hadoop_path).getParent().toString()}/_{uuid4().hex}"
        )
        write(staging_path)
        move(spark, staging_path, path)


def make_temporary_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a temporary directory under ``parent``. Only that directory is deleted on JVM exit."""
    path = f"{parent.rstrip('/')}/{label}-{uuid4().hex}"
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def _paths(spark: SparkSession, statuses) -> list[str]:
    # Fetch all paths as one string: a streaming sink table gains thousands of entries a day, and
    # fetching each name separately takes three Py4J calls.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    listing = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        paths
    ).mkString("\0")
    return [path for path in listing.split("\0") if path]


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

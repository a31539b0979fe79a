"""Parquet utilities: writes, compression settings and on-disk dataset sizes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import element_at, split

from tallyvane.session import session_settings
from tallyvane.sources import folders

# Writer options by compression setting. With dictionary encoding disabled, v2 pages use delta
# encoding (bit-packed differences) for integers and timestamps.
COMPRESSION = {
    "none": {"compression": "uncompressed"},
    "lz4": {"compression": "lz4_raw"},
    "zstd": {"compression": "zstd"},
    "doubledelta": {
        "compression": "uncompressed",
        "parquet.writer.version": "v2",
        "parquet.enable.dictionary": "false",
    },
}


def write_parquet(
    rows: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write a new Parquet dataset and return a DataFrame that reads it back."""
    rows.write.options(**(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def append_batch_idempotently(rows: DataFrame, path: str, batch_id: str) -> None:
    """Append a batch to a Parquet directory that may be in use as a streaming source.

    Safe to retry after a failure at any point: only the files that are still missing are added.
    """
    spark = rows.sparkSession
    staging_path = f"{path}/_batches/{batch_id}"
    folders.write_once(spark, staging_path, rows.write.parquet)
    for name in folders.names_in(spark, staging_path):
        if name.endswith(".parquet"):
            folders.move(spark, f"{staging_path}/{name}", f"{path}/{name}")


def list_batches(spark: SparkSession, path: str) -> list[str]:
    """List the IDs of the batches that :func:`append_batch_idempotently` has started appending."""
    return [
        name for name in folders.names_in(spark, f"{path}/_batches") if name[0] != "_"
    ]


def write_compressed(rows: DataFrame, paths: Mapping[str, str]) -> dict[str, DataFrame]:
    """Write ``rows`` once per ``COMPRESSION`` setting in ``paths`` and read each copy back."""
    timestamp_conf = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
    # Write sequentially: writers in one JVM share an encoder factory and would mix up encodings.
    with session_settings(rows.sparkSession, timestamp_conf):
        return {
            name: write_parquet(rows, path, COMPRESSION[name])
            for name, path in paths.items()
        }


def dataset_sizes(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return ``table_name`` and ``bytes_on_disk`` per Parquet dataset, using only file listings."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .load(paths)
    )
    folder_name = element_at(split("path", "/"), -2).alias("table_name")
    return files.groupBy(folder_name).agg(F.sum("length").alias("bytes_on_disk"))

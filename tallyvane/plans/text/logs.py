"""Read and search directories of plain-text logs."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    regexp_replace,
    replace,
    substr,
    substring_index,
    url_decode,
)

from tallyvane.scratch import materialize
from tallyvane.sources import folders

# Matches a log file suffix: a text extension, a compression extension, or both.
_EXTENSION_PATTERN = (
    r"(?i)(\.(log|txt|out|err|csv|jsonl?))?(\.(gz|bz2|deflate|lz4|snappy|zst))?\z"
)

_HIDDEN_PATH_PATTERN = re.compile(r"/(?!_SUCCESS$|\.[^/]*\.crc$)[_.][^/]*$")


def read_logs(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read ``log_dir`` recursively and return each ``line`` with its source ``log_name``.

    Each top-level entry is one log: a directory of part files or a single file. Log names omit
    extensions such as ``.log`` and ``.gz``. Spark skips names starting with ``_`` or ``.``, so
    these raise ``ValueError``, except for ``_SUCCESS`` markers and ``.crc`` checksum files.
    """
    if hidden_paths := _list_hidden_paths(spark, log_dir):
        raise ValueError(
            f"Rename these logs, which would be skipped: {', '.join(hidden_paths)}"
        )
    lines = spark.read.text(log_dir, recursiveFileLookup=True)
    prefix = f"{folders.uri(spark, log_dir)}/"
    rel_path = substr(col("_metadata.file_path"), lit(len(prefix) + 1))
    encoded_name = substring_index(
        regexp_replace(rel_path, _EXTENSION_PATTERN, ""), "/", 1
    )
    # Paths are percent-encoded. Escape literal plus signs so they are not decoded as spaces.
    log_name = url_decode(replace(encoded_name, lit("+"), lit("%2B")))
    return lines.select(log_name.alias("log_name"), col("value").alias("line"))


def summarise_errors(
    spark: SparkSession, log_dir: str, summary_path: str, marker: str = "ERROR"
) -> DataFrame:
    """Write the lines containing ``marker`` as ``log_name:line`` text and return them."""
    matches = read_logs(spark, log_dir).filter(col("line").contains(marker))
    materialized_matches = materialize(matches, "matching-lines")
    materialized_matches.select(concat_ws(":", "log_name", "line")).write.text(
        summary_path
    )
    return materialized_matches


def _list_hidden_paths(spark: SparkSession, log_dir: str) -> list[str]:
    hidden_paths, pattern = [], f"{log_dir}/*"
    while paths := folders.matching(spark, pattern):
        hidden_paths += [path for path in paths if _HIDDEN_PATH_PATTERN.search(path)]
        pattern += "/*"
    return hidden_paths

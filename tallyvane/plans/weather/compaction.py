"""Compact the small files that frequent loads create in the observation table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_distinct

from tallyvane.scratch import materialize
from tallyvane.sources.versioned import AppendTable

TARGET_FILE_BYTES = 128 * 1024 * 1024


def compact_observations(
    table: AppendTable, cutoff: date, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the days before ``cutoff`` and report daily file and row statistics from the table.

    The report is lazy: its table scan only runs when an action is called on it.
    """
    files_before = table.files_per_day().toDF("day", "files_before", "bytes_before")
    files_before = materialize(files_before, "files-before")
    table.compact(cutoff, target_file_bytes)
    daily_stats = (
        table.read()
        .groupBy(table.day.alias("day"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("city").alias("cities"),
            avg("temp").alias("avg_temp"),
        )
    )
    files_after = table.files_per_day().select("day", col("files").alias("files_after"))
    report = daily_stats.join(files_before, "day").join(files_after, "day")
    return report.select(
        "day", (col("day") < cutoff).alias("compacted"), *report.columns[1:]
    )

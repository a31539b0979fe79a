"""Benchmark compression settings on real data to choose one for a time series."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyvane.functions.numbers import readable_size
from tallyvane.operators.ordering import sort_with_salt
from tallyvane.scratch import cached, scratch_path
from tallyvane.session import session_settings
from tallyvane.sources.parquet_files import COMPRESSION, dataset_sizes, write_compressed
from tallyvane.sources.tables import read_table

# Let AQE coalesce small partitions of the cached sort. Parquet footers would dominate tiny files.
_CACHE_COALESCE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def compare_compression(
    df: DataFrame, sort_col: str, time_col: str, output_dir: str
) -> DataFrame:
    """Write ``df`` with each compression setting and report the table sizes, smallest first.

    Rows are sorted by ``sort_col`` before writing. The row count and ``time_col`` range are read
    back from each table.
    """
    spark = df.sparkSession
    paths = {setting: f"{output_dir}/dt_{setting}" for setting in COMPRESSION}
    # Sort once so every table has the same file layout and sizes differ only by compression.
    with session_settings(spark, _CACHE_COALESCE_SETTINGS), cached(
        sort_with_salt(df, sort_col)
    ) as sorted_df:
        tables = write_compressed(sorted_df, paths)
    table_stats = [
        table_df.agg(
            lit(f"dt_{setting}").alias("table_name"),
            count("*").alias("total_rows"),
            F.min(time_col).alias("min_ts"),
            F.max(time_col).alias("max_ts"),
        )
        for setting, table_df in tables.items()
    ]
    return (
        reduce(DataFrame.union, table_stats)
        .join(dataset_sizes(spark, list(paths.values())), "table_name")
        .withColumn("size_on_disk", readable_size(col("bytes_on_disk")))
        .orderBy("bytes_on_disk", "table_name")
    )


def codec_storage_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report row count and disk size of weather IDs and timestamps per compression setting."""
    readings = read_table(spark, data_dir, "weather_readings").select(
        "reading_id", "utc_timestamp"
    )
    output_dir = output_dir or scratch_path(spark, "compression")
    return compare_compression(readings, "reading_id", "utc_timestamp", output_dir)

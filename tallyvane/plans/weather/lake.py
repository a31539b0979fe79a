"""Daily means per city and UTC day, stored in a versioned table that supports time travel."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    raise_error,
)

from tallyvane.functions.numbers import rounded_mean
from tallyvane.functions.times import parse_wall_clock, utc_date, utc_instant
from tallyvane.operators.periods import split_by_period
from tallyvane.operators.profiling import column_ranges
from tallyvane.scratch import materialize, scratch_path
from tallyvane.sources.csv_files import read_csv
from tallyvane.sources.tables import read_table
from tallyvane.sources.versioned import AppendTable

LAKE_SCHEMA = """
    city string, day date, avg_temperature double, avg_humidity double, hourly_count bigint"""

# Schema of the hourly CSV export, which stores timestamps as strings.
EXPORT_SCHEMA = """
    reading_id bigint, city string, lat double, lon double, temp double, humidity int,
    weather string, utc_timestamp string, country string, local_timestamp string"""

LOAD_STARTS = (date(2025, 4, 1),)


def lake_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the versioned table of daily means at ``path``."""
    return AppendTable(spark, path, LAKE_SCHEMA)


def read_hourly_export(
    spark: SparkSession, path: str, one_line_rows: bool = False
) -> DataFrame:
    """Read a CSV export of readings. A timestamp not in ``yyyy-MM-dd HH:mm:ss`` fails the job."""

    def parse_timestamp(col_name: str) -> Column:
        error_message = concat_ws(" ", lit(f"Unreadable {col_name}:"), col_name)
        return coalesce(parse_wall_clock(col(col_name)), raise_error(error_message))

    return read_csv(
        spark, path, EXPORT_SCHEMA, one_line_rows=one_line_rows
    ).withColumns(
        {
            "utc_timestamp": utc_instant(parse_timestamp("utc_timestamp")),
            "local_timestamp": parse_timestamp("local_timestamp"),
        }
    )


def daily_means(readings: DataFrame) -> DataFrame:
    """Compute mean temperature and humidity (two decimals) and row count per city and UTC day."""
    return readings.groupBy("city", utc_date(col("utc_timestamp")).alias("day")).agg(
        rounded_mean(col("temp")).alias("avg_temperature"),
        rounded_mean(col("humidity")).alias("avg_humidity"),
        count("*").alias("hourly_count"),
    )


def build_daily_loads(
    readings: DataFrame, period_starts: Sequence[date] = LOAD_STARTS
) -> list[DataFrame]:
    """Materialize the daily means and split them into one batch per period."""
    return split_by_period(
        materialize(daily_means(readings), "daily-means"), "day", period_starts
    )


def build_lake(batches: Sequence[DataFrame], path: str) -> AppendTable:
    """Create the table from the first batch and append each remaining batch as a new version."""
    first_batch, *remaining_batches = batches
    lake = lake_table(first_batch.sparkSession, path)
    lake.create(first_batch)
    for batch in remaining_batches:
        lake.append(batch)
    return lake


def version_statistics(table: AppendTable) -> DataFrame:
    """Profile the added rows per version and column, including versions that added no rows."""
    version_column_pairs = table.spark.range(table.latest_version() + 1).select(
        col("id").cast("int").alias("load_version"),
        explode(lit(table.read().columns)).alias("column_name"),
    )
    column_stats = column_ranges(table.history(), ["load_version"])
    return version_column_pairs.join(
        column_stats, version_column_pairs.columns, "left"
    ).fillna(0, ["row_count", "null_count"])


def weather_lake_city_means(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Average the daily means per city, using the latest table version."""
    return (
        _build_lake_from_archive(spark, data_dir, output_dir)
        .read()
        .groupBy("city")
        .agg(
            rounded_mean(col("avg_temperature")).alias("global_avg_temp"),
            rounded_mean(col("avg_humidity")).alias("global_avg_humidity"),
            count("*").alias("days_observed"),
        )
    )


def weather_lake_as_of(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    version: int = 0,
    city: str = "Velmarapur",
) -> DataFrame:
    """Union the full table as of ``version`` with the latest version's rows for ``city``."""
    lake = _build_lake_from_archive(spark, data_dir, output_dir)

    def read_as_of(table_version: int) -> DataFrame:
        return lake.read(as_of=table_version).select(
            lit(table_version).alias("as_of_version"), "*"
        )

    return read_as_of(version).union(
        read_as_of(lake.latest_version()).filter(col("city") == city)
    )


def weather_lake_version_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each load's row count and per-column null count, minimum and maximum."""
    return version_statistics(_build_lake_from_archive(spark, data_dir, output_dir))


def _build_lake_from_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> AppendTable:
    batches = build_daily_loads(read_table(spark, data_dir, "weather_readings"))
    return build_lake(batches, output_dir or scratch_path(spark, "lake"))

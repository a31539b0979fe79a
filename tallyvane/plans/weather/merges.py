"""Upserts from the archive into the daily and city tables, recording each row's merge action."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyvane.operators.keyed import upsert
from tallyvane.operators.periods import split_by_period
from tallyvane.operators.skew import materialize_unless_small
from tallyvane.plans.weather import rollups
from tallyvane.scratch import materialize, scratch_path
from tallyvane.sources.tables import read_table
from tallyvane.sources.versioned import SnapshotTable

NEW_READINGS_FROM = datetime(2025, 4, 10, tzinfo=UTC)


def merged_days_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the daily table, where each row has the ``action`` from its date's latest merge."""
    return SnapshotTable(
        spark, path, f"{rollups.DAILY_SCHEMA}, action string", col("date")
    )


def recompute_affected_days(
    daily_table: SnapshotTable, archive: DataFrame, new_readings: DataFrame
) -> None:
    """Recompute from ``archive`` each city and day affected by ``new_readings``.

    ``archive`` must include the new readings. Only the affected date partitions are rewritten.
    """
    date_col = rollups.local_date()
    affected_keys = materialize_unless_small(
        new_readings.select("city", date_col.alias("date")).distinct(), "touched-days"
    )
    dates = daily_table.days_of(affected_keys)
    if not dates:
        return
    # The range filter is logically redundant, but unlike the IN list it is pushed down to the scan.
    filtered_df = archive.filter(
        date_col.between(min(dates), max(dates)) & date_col.isin(*dates)
    )
    updates = rollups.daily_rollup(filtered_df).join(
        affected_keys, list(rollups.DAY_KEY), "left_semi"
    )
    daily_table.replace(
        upsert(daily_table.read(dates).drop("action"), updates, rollups.DAY_KEY)
    )


def upsert_cities(city_table: SnapshotTable, daily_df: DataFrame) -> None:
    """Insert new cities from ``daily_df`` and update only the means of existing cities."""
    updates = rollups.city_rollup(daily_df)
    existing_df = city_table.read().drop("action")
    city_table.replace(
        upsert(existing_df, updates, ["city"], update=rollups.CITY_MEASURES)
    )


def daily_weather_replace(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = NEW_READINGS_FROM,
) -> DataFrame:
    """Build the daily table from readings before ``cutoff``, merge in the rest and return it."""
    daily_table = merged_days_table(spark, output_dir or scratch_path(spark, "daily"))
    readings = read_table(spark, data_dir, "weather_readings")
    old_readings, new_readings = split_by_period(readings, "utc_timestamp", [cutoff])
    daily_table.replace(
        rollups.daily_rollup(old_readings).withColumn("action", lit("kept"))
    )
    recompute_affected_days(daily_table, readings, new_readings)
    return daily_table.read()


def city_weather_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = NEW_READINGS_FROM,
) -> DataFrame:
    """Build the city table from readings before ``cutoff``, upsert from all readings and return it.

    Daily summaries are mergeable, so both loads share a single scan of the archive.
    """
    path = output_dir or scratch_path(spark, "cities")
    city_table = SnapshotTable(spark, path, f"{rollups.CITY_SCHEMA}, action string")
    readings = read_table(spark, data_dir, "weather_readings")
    flagged_df = readings.withColumn("is_older", col("utc_timestamp") < cutoff)
    daily_summaries = materialize(
        rollups.summarise_days(flagged_df, ["city", "country", "is_older"]), "days"
    )
    upsert_cities(
        city_table, rollups.merge_day_summaries(daily_summaries.filter("is_older"))
    )
    upsert_cities(city_table, rollups.merge_day_summaries(daily_summaries))
    return city_table.read()

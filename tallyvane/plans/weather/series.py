"""Time series per city.

Readings are aggregated to one row per city and hour or day before any window function is applied,
so a window holds at most one row per time bucket, regardless of how many readings the city has.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    last,
    lead,
    timestamp_seconds,
    unix_date,
    when,
)

from tallyvane.functions.times import SECONDS_PER_HOUR, epoch_hour
from tallyvane.operators.ordering import rank_descending
from tallyvane.operators.reshaping import expand_range
from tallyvane.plans.weather.rollups import summarise_days
from tallyvane.scratch import materialize
from tallyvane.sources.tables import read_table


def city_temperature_trend(
    spark: SparkSession, data_dir: str, city: str = "Velmarapur"
) -> DataFrame:
    """Return a city's maximum and minimum temperature per local day, ordered by date."""
    readings = read_table(spark, data_dir, "weather_readings").filter(
        col("city") == city
    )
    return (
        summarise_days(readings, keys=[])
        .select("date", "max_temp", "min_temp")
        .orderBy("date")
    )


def city_daily_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's daily high with its 7-day average, day-over-day change and daily rank."""
    readings = read_table(spark, data_dir, "weather_readings").filter(
        col("temp").isNotNull()
    )
    daily_summaries = summarise_days(readings, ["city"])
    daily_highs = materialize(
        daily_summaries.select("city", "date", "max_temp"), "highs"
    )
    city_window = Window.partitionBy("city").orderBy(unix_date("date"))
    previous_day_high = F.max("max_temp").over(city_window.rangeBetween(-1, -1))
    return rank_descending(daily_highs, ["date"], "max_temp", "heat_rank").select(
        *daily_highs.columns,
        avg("max_temp").over(city_window.rangeBetween(-6, 0)).alias("avg_max_7d"),
        (col("max_temp") - previous_day_high).alias("change"),
        col("heat_rank").cast("int"),
    )


def hourly_series_with_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each city's readings hourly, forward-filling the temperature across gaps."""
    hourly_df = _observed_hours(read_table(spark, data_dir, "weather_readings"))
    fill_end_hour = coalesce(col("next_hour") - 1, "hour")
    is_observed = col("step") == col("hour")
    return expand_range(hourly_df, col("hour"), fill_end_hour, "step").select(
        "city",
        timestamp_seconds(col("step") * SECONDS_PER_HOUR).alias("hour_start"),
        when(is_observed, col("readings")).otherwise(0).alias("readings"),
        when(is_observed, col("avg_temp")).alias("avg_temp"),
        "filled_temp",
    )


def city_outages(spark: SparkSession, data_dir: str, min_hours: int = 6) -> DataFrame:
    """Return gaps of at least ``min_hours`` whole UTC hours in each city's readings."""
    hourly_df = _observed_hours(read_table(spark, data_dir, "weather_readings"))
    return hourly_df.select(
        "city",
        timestamp_seconds((col("hour") + 1) * SECONDS_PER_HOUR).alias("silent_from"),
        timestamp_seconds(col("next_hour") * SECONDS_PER_HOUR).alias("silent_until"),
        (col("next_hour") - col("hour") - 1).alias("silent_hours"),
    ).filter(col("silent_hours") >= min_hours)


def stuck_sensor_periods(
    spark: SparkSession, data_dir: str, min_readings: int = 6
) -> DataFrame:
    """Return periods of consecutive local days in which a city reported a constant temperature.

    A stuck sensor has zero variance, so the z-score reports cannot detect it.
    """
    readings = read_table(spark, data_dir, "weather_readings").filter(
        col("temp").isNotNull()
    )
    constant_days = summarise_days(readings, ["city"]).filter(
        col("max_temp") == col("min_temp")
    )
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    row_number = F.row_number().over(
        Window.partitionBy("city", "max_temp").orderBy("date")
    )
    return (
        constant_days.withColumn("spell", unix_date("date") - row_number)
        .groupBy("city", col("max_temp").alias("temp"), "spell")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.sum("observations").alias("readings"),
        )
        .filter(col("readings") >= min_readings)
        .drop("spell")
    )


def _observed_hours(readings: DataFrame) -> DataFrame:
    """Aggregate readings by city and epoch hour, adding the next hour that has readings."""
    hour = epoch_hour(col("utc_timestamp"))
    city_window = Window.partitionBy("city").orderBy("hour")
    return (
        readings.groupBy("city", hour.alias("hour"))
        .agg(count("*").alias("readings"), avg("temp").alias("avg_temp"))
        .withColumns(
            {
                "next_hour": lead("hour").over(city_window),
                "filled_temp": last("avg_temp", ignorenulls=True).over(city_window),
            }
        )
    )

"""Reports on the observation archive. All stored rows are used, including duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyvane.functions.times import utc_date
from tallyvane.operators.keyed import latest_per_key, most_frequent
from tallyvane.operators.outliers import remove_outliers_iteratively, zscore_anomalies
from tallyvane.plans.weather import analytics, rollups
from tallyvane.sources.tables import read_table


def daily_weather_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the high, low and mean humidity per city and local day, without writing a table."""
    return rollups.daily_rollup(_load_readings(spark, data_dir))


def city_weather_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's mean daily high, low and humidity, weighting all days equally."""
    return rollups.city_rollup(daily_weather_rollup(spark, data_dir))


def city_weather_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature and humidity statistics per city and country."""
    return analytics.city_statistics(_load_readings(spark, data_dir))


def latest_reading_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each city, breaking ties by the highest ``reading_id``."""
    return latest_per_key(
        _load_readings(spark, data_dir), ["city"], ["utc_timestamp", "reading_id"]
    )


def hourly_weather_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean temperature, mean humidity and reading count per UTC hour of the day."""
    return analytics.hourly_profile(_load_readings(spark, data_dir))


def top_cities_by_metric(
    spark: SparkSession,
    data_dir: str,
    metrics: Sequence[str] = ("temp", "humidity"),
    n: int = 10,
) -> DataFrame:
    """Return the ``n`` city and country pairs with the highest mean for each metric."""
    return analytics.top_cities(_load_readings(spark, data_dir), metrics, n)


def most_common_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's most frequent weather description and its count."""
    return most_frequent(_load_readings(spark, data_dir), ["city"], "weather")


def day_night_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's mean daytime and nighttime temperature, using local time."""
    return analytics.day_and_night_means(_load_readings(spark, data_dir))


def observed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct UTC dates in the archive."""
    day = utc_date(col("utc_timestamp")).alias("day")
    return _load_readings(spark, data_dir).select(day).distinct()


def temperature_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = 2.0
) -> DataFrame:
    """Return readings over ``threshold`` standard deviations from their city's mean temperature."""
    return zscore_anomalies(
        _load_readings(spark, data_dir), ["city"], "temp", threshold
    )


def iterative_temperature_outlier_removal(
    spark: SparkSession, data_dir: str, threshold: float = 3.0
) -> DataFrame:
    """Compute a per-city temperature baseline without sensor spikes, and count excluded values."""
    baseline_df = remove_outliers_iteratively(
        _load_readings(spark, data_dir), ["city"], "temp", threshold
    )
    return baseline_df.withColumnsRenamed(
        {"passes": "rounds", "mean": "mean_temp", "std": "std_temp"}
    )


def approx_city_temperature_quartiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.002
) -> DataFrame:
    """Estimate per-city temperature quartiles from mergeable sketches, with exact min and max."""
    return analytics.temperature_quartiles(_load_readings(spark, data_dir), rank_error)


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_readings")

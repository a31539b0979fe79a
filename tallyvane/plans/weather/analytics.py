"""Aggregations over weather observations from the archive, batch store or raw streaming table.

Input rows are not deduplicated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    desc_nulls_last,
    percentile_approx,
    row_number,
)

from tallyvane.functions.times import time_of_day, utc_hour


def observation_statistics() -> list[Column]:
    """Return the aggregate expressions shared by batch reports and streaming windows."""
    return [
        avg("temp").alias("avg_temp"),
        avg("humidity").alias("avg_humidity"),
        F.max("temp").alias("max_temp"),
        F.min("temp").alias("min_temp"),
        count("*").alias("record_count"),
        F.max("utc_timestamp").alias("last_updated"),
    ]


def city_statistics(observations: DataFrame) -> DataFrame:
    """Compute :func:`observation_statistics` per city and country."""
    return observations.groupBy("city", "country").agg(*observation_statistics())


def hourly_profile(observations: DataFrame) -> DataFrame:
    """Compute mean temperature, mean humidity and row count per UTC hour of day, sorted by hour."""
    return (
        observations.groupBy(utc_hour(col("utc_timestamp")).alias("hour"))
        .agg(
            avg("temp").alias("avg_temp_by_hour"),
            avg("humidity").alias("avg_humidity_by_hour"),
            count("*").alias("records_per_hour"),
        )
        .orderBy("hour")
    )


def top_cities(observations: DataFrame, metrics: Sequence[str], n: int) -> DataFrame:
    """Return the top ``n`` (city, country) pairs by mean value for each column in ``metrics``.

    All metrics share one scan, and each task emits only its local top ``n`` per metric.
    """
    means = observations.groupBy("city", "country").agg(
        *(avg(m).alias(m) for m in metrics)
    )
    rank_window = Window.partitionBy("metric").orderBy(
        desc_nulls_last("avg_value"), asc_nulls_last("city"), asc_nulls_last("country")
    )
    return (
        means.unpivot(["city", "country"], list(metrics), "metric", "avg_value")
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= n)
        .select("metric", "position", "city", "country", "avg_value")
    )


def day_and_night_means(observations: DataFrame) -> DataFrame:
    """Compute mean temperature and row count per city and ``time_of_day``, using local time."""
    part_of_day = time_of_day(col("local_timestamp")).alias("time_of_day")
    return observations.groupBy("city", part_of_day).agg(
        avg("temp").alias("avg_temp"), count("*").alias("readings")
    )


def temperature_quartiles(observations: DataFrame, rank_error: float) -> DataFrame:
    """Compute exact min and max temperatures and approximate quartiles per city.

    The quartiles have a relative rank error of at most ``rank_error``.
    """
    quartiles = percentile_approx("temp", [0.25, 0.5, 0.75], round(1 / rank_error))
    return (
        observations.filter(col("temp").isNotNull())
        .groupBy("city")
        .agg(
            count("*").alias("value_count"),
            F.min("temp").alias("min_temp"),
            *(
                quartiles[index].alias(name)
                for index, name in enumerate(("q25", "q50", "q75"))
            ),
            F.max("temp").alias("max_temp"),
        )
    )

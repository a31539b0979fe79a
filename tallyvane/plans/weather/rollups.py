"""Observations rolled up per city and local day, and days rolled up per city.

A *day summary* keeps humidity as a total and a count, so two summaries of one day can be merged
exactly without going back to the observations. *City totals* do the same for a city's days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct, try_divide, when

DAY_KEY = ("city", "date")
DAY_MEASURES = ("max_temp", "min_temp", "avg_humidity")
CITY_MEASURES = ("avg_max_temp", "avg_min_temp", "avg_humidity")

DAILY_SCHEMA = """
    city string, date date, max_temp double, min_temp double, avg_humidity double, country string"""
DAY_SUMMARY_SCHEMA = f"""
    {DAILY_SCHEMA}, observations bigint, humidity_total bigint, humidity_count bigint"""
CITY_SCHEMA = """
    city string, avg_max_temp double, avg_min_temp double, avg_humidity double, country string"""
CITY_TOTALS_TYPE = """struct<
    country: string, max_temp_sum: double, min_temp_sum: double, avg_humidity_sum: double,
    max_temp_days: bigint, min_temp_days: bigint, avg_humidity_days: bigint>"""


def local_date() -> Column:
    """The date of an observation on its place's own clock."""
    return col("local_timestamp").cast("date")


def summarise_days(
    observations: DataFrame, keys: Sequence[str] = ("city", "country")
) -> DataFrame:
    """Day summaries per ``keys`` and local ``date``.

    Country is a key here and only reduced when summaries are merged. With numbers alone in its
    buffer, this pass over the observations is a hash aggregation instead of a sort.
    """
    return observations.groupBy(*keys, local_date().alias("date")).agg(
        F.max("temp").alias("max_temp"),
        F.min("temp").alias("min_temp"),
        count("*").alias("observations"),
        F.sum("humidity").alias("humidity_total"),
        count("humidity").alias("humidity_count"),
    )


def merge_day_summaries(
    summaries: DataFrame, keys: Sequence[str] = DAY_KEY
) -> DataFrame:
    """One day summary per key, with its mean humidity and, if known, its greatest country."""
    country = (
        [F.max("country").alias("country")] if "country" in summaries.columns else []
    )
    return summaries.groupBy(*keys).agg(
        F.max("max_temp").alias("max_temp"),
        F.min("min_temp").alias("min_temp"),
        try_divide(F.sum("humidity_total"), F.sum("humidity_count")).alias(
            "avg_humidity"
        ),
        *country,
        *(
            F.sum(name).alias(name)
            for name in ("observations", "humidity_total", "humidity_count")
        ),
    )


def daily_rollup(observations: DataFrame) -> DataFrame:
    """Highest and lowest temperature, mean humidity and country per city and local date."""
    return merge_day_summaries(summarise_days(observations)).select(
        *DAY_KEY, *DAY_MEASURES, "country"
    )


def means_over_days() -> list[Column]:
    """Aggregates over daily rows, in which every day weighs the same."""
    return [avg(daily).alias(mean) for daily, mean in zip(DAY_MEASURES, CITY_MEASURES)]


def city_rollup(daily: DataFrame) -> DataFrame:
    """Each city's typical high, low and humidity, and its country."""
    return daily.groupBy("city").agg(
        *means_over_days(), F.max("country").alias("country")
    )


def update_city_rollup(
    cities: DataFrame, withdrawn: DataFrame, added: DataFrame
) -> DataFrame:
    """The :func:`city_rollup`, with its ``totals``, after some daily rows gave way to others.

    ``cities`` holds the earlier totals, so the days that did not change are not needed.
    """
    parts = cities.select("city", "totals.*")
    parts = parts.unionByName(_to_signed_totals(withdrawn, -1)).unionByName(
        _to_signed_totals(added, 1)
    )
    country = F.max("country").alias("country")
    sums = [F.sum(name).alias(name) for name in parts.drop("city", "country").columns]
    means = [
        try_divide(F.sum(f"{daily}_sum"), F.sum(f"{daily}_days")).alias(mean)
        for daily, mean in zip(DAY_MEASURES, CITY_MEASURES)
    ]
    return parts.groupBy("city").agg(
        *means, country, struct(country, *sums).alias("totals")
    )


def _to_signed_totals(daily: DataFrame, sign: int) -> DataFrame:
    sums = [(col(name) * sign).alias(f"{name}_sum") for name in DAY_MEASURES]
    days = [
        when(col(name).isNotNull(), sign).alias(f"{name}_days") for name in DAY_MEASURES
    ]
    return daily.select("city", "country", *sums, *days)

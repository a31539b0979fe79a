"""Gazetteer jobs that build the list of cities to poll and report weather per place."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tallyvane.operators.keyed import first_per_key, latest_per_key
from tallyvane.operators.nearest import find_nearest_sites, has_valid_coordinates
from tallyvane.operators.skew import lookup_join, summary_join
from tallyvane.plans.weather.rollups import (
    means_over_days,
    merge_day_summaries,
    summarise_days,
)
from tallyvane.scratch import materialize
from tallyvane.sources import folders
from tallyvane.sources.csv_files import read_csv, write_csv
from tallyvane.sources.json_files import read_json_arrays
from tallyvane.sources.tables import read_table

log = logging.getLogger(__name__)

GAZETTEER_SCHEMA = (
    "id bigint, name string, country string, coord struct<lon: double, lat: double>"
)
CITY_LIST_SCHEMA = "city string, id bigint, lon double, lat double, country string"


def city_list(gazetteer: DataFrame, country: str = "IN") -> DataFrame:
    """Filter the gazetteer to one country and flatten the coordinates."""
    return gazetteer.filter(col("country") == country).select(
        col("name").alias("city"), "id", "coord.lon", "coord.lat", "country"
    )


def read_city_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV city list with numeric coordinates. Raise if it was only partially written."""
    if folders.exists(spark, f"{path}/_temporary"):
        raise RuntimeError(
            f"The city list at {path} was never finished; export it to a new path."
        )
    return read_csv(spark, path, CITY_LIST_SCHEMA)


def export_city_list(
    spark: SparkSession, gazetteer_path: str, list_path: str, country: str = "IN"
) -> DataFrame:
    """Extract the city list from a JSON gazetteer, write it as CSV and read it back.

    An existing list is returned unchanged because it may have been edited manually.
    """
    if folders.exists(spark, list_path):
        log.info("Keeping the existing city list at %s", list_path)
    else:
        gazetteer = read_json_arrays(spark, gazetteer_path, GAZETTEER_SCHEMA)
        folders.write_once(
            spark, list_path, partial(write_csv, city_list(gazetteer, country))
        )
    return read_city_list(spark, list_path)


def place_nearest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest station's latest temperature for every place, polled or not."""
    coord_cols = ["lat", "lon"]
    raw_places = read_table(spark, data_dir, "places").select(
        "place_id", "coord.lat", "coord.lon"
    )
    places = first_per_key(
        raw_places.filter(has_valid_coordinates()), ["place_id"], coord_cols
    )
    readings = (
        read_table(spark, data_dir, "weather_readings")
        .filter(has_valid_coordinates() & col("temp").isNotNull())
        .select(*coord_cols, "city", "temp", "utc_timestamp", "reading_id")
    )
    stations = latest_per_key(readings, coord_cols, ["utc_timestamp", "reading_id"])
    places = materialize(places, "places")
    stations = materialize(stations, "stations")
    matched_df = summary_join(places, find_nearest_sites(places, stations), coord_cols)
    sites = stations.withColumnsRenamed({"lat": "site_lat", "lon": "site_lon"})
    return summary_join(matched_df, sites, ["site_lat", "site_lon"]).select(
        "place_id",
        col("site_lat").alias("station_lat"),
        col("site_lon").alias("station_lon"),
        col("km").alias("distance_km"),
        col("city").alias("station_city"),
        "temp",
        "utc_timestamp",
    )


def place_weather_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weather per place, including unobserved ones. Same-name places stay separate."""
    join_keys = ["city", "lat", "lon"]
    places = (
        read_table(spark, data_dir, "places")
        .select("place_id", col("name").alias("city"), "coord.lat", "coord.lon")
        .distinct()
    )
    site_summaries = summarise_days(
        read_table(spark, data_dir, "weather_readings"), join_keys
    )
    place_summaries = merge_day_summaries(
        lookup_join(places, site_summaries, join_keys, "left"), ["place_id", "date"]
    )
    return place_summaries.groupBy("place_id").agg(
        coalesce(F.sum("observations"), lit(0)).alias("readings"),
        count("date").alias("days_observed"),
        *means_over_days(),
    )

"""Validate and flatten weather API responses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    timestamp_seconds,
    when,
)

from tallyvane.functions.numbers import kelvin_to_celsius
from tallyvane.functions.times import utc_date, wall_clock
from tallyvane.operators.json_fields import (
    JsonField,
    filter_by_json_key,
    with_json_fields,
)
from tallyvane.operators.json_paths import ROOT, path_counts
from tallyvane.operators.skew import summary_join, repartition_small_input
from tallyvane.scratch import materialize, scratch_path
from tallyvane.session import run_concurrently
from tallyvane.sources.parquet_files import write_parquet
from tallyvane.sources.tables import read_table

# Required fields of a valid response. If several are missing, the first one listed is reported.
OBSERVATION_FIELDS = (
    JsonField("reported_temp", "double", "main.temp"),
    JsonField("humidity", "int", "main.humidity"),
    JsonField("weather", "string", "weather[0].description"),
    JsonField("country", "string", "sys.country"),
    JsonField("dt", "bigint", "dt"),
    JsonField("timezone_offset", "int", "timezone"),
)
POSITION_FIELDS = (
    JsonField("reported_lat", "double", "coord.lat"),
    JsonField("reported_lon", "double", "coord.lon"),
)

ARRIVAL_ORDER = ("requested_at", "request_id")

# The last epoch second of the year 9998. Larger values indicate the wrong unit.
_MAX_EPOCH_SECONDS = 253_370_764_799


def validate_responses(
    responses: DataFrame, required_fields: Sequence[JsonField] = OBSERVATION_FIELDS
) -> DataFrame:
    """Flatten responses and tag invalid ones with a rejection reason. Also supports streaming.

    Valid rows have a null ``reason``, the required fields, ``temp`` in Celsius and both timestamps.
    Invalid rows keep their ``body`` for debugging and report the first missing ``field``.
    """
    flattened_df = with_json_fields(responses, "body", required_fields).withColumn(
        "dt", when(col("dt").between(0, _MAX_EPOCH_SECONDS), col("dt"))
    )
    response_error = (
        when(col("http_status").isNull(), "no_answer")
        .when(col("http_status") != 200, "http_error")
        .when(col("city").isNull(), "no_city")
        .when(~col("is_object"), "malformed")
    )
    missing_field = coalesce(
        *(when(col(field.name).isNull(), field.path) for field in required_fields)
    )
    reason = coalesce(response_error, when(missing_field.isNotNull(), "missing_field"))
    reported_temp = col("reported_temp")
    observed_at = timestamp_seconds("dt")
    temp_celsius = when(col("units") == "metric", reported_temp).otherwise(
        kelvin_to_celsius(reported_temp)
    )
    return flattened_df.withColumns(
        {
            "reason": reason,
            "field": when(response_error.isNull(), missing_field),
            "body": when(reason.isNotNull(), col("body")),
            "temp": temp_celsius,
            "utc_timestamp": observed_at,
            "local_timestamp": wall_clock(observed_at, col("timezone_offset")),
        }
    ).drop("is_object", "reported_temp", "units", "http_status")


def validate_and_materialize(
    responses: DataFrame, required_fields: Sequence[JsonField] = OBSERVATION_FIELDS
) -> DataFrame:
    """Materialize :func:`validate_responses` so bodies are parsed once for multiple outputs."""
    return materialize(
        validate_responses(repartition_small_input(responses), required_fields),
        "screened-responses",
    )


def is_valid_response() -> Column:
    """Return a predicate that is true for responses that passed validation."""
    return col("reason").isNull()


def get_valid_observations(validated_df: DataFrame) -> DataFrame:
    """Return the valid responses as flattened observations."""
    return validated_df.filter(is_valid_response()).drop("reason", "field", "body")


def get_rejected_responses(validated_df: DataFrame) -> DataFrame:
    """Return the invalid responses with the columns needed to debug them."""
    return validated_df.filter(~is_valid_response()).select(
        "request_id", "requested_at", "city", "reason", "field", "body"
    )


def weather_response_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split responses into ``usable`` and ``quarantine`` datasets and return the latter."""
    output_dir = output_dir or scratch_path(spark, "screening")
    validated_df = validate_and_materialize(
        read_table(spark, data_dir, "weather_responses")
    )
    _, quarantine_df = run_concurrently(
        spark,
        lambda: write_parquet(
            get_valid_observations(validated_df), f"{output_dir}/usable"
        ),
        lambda: write_parquet(
            get_rejected_responses(validated_df), f"{output_dir}/quarantine"
        ),
    )
    return quarantine_df.drop("requested_at")


def weather_lookup_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful and failed lookups per city, to show which cities have API failures."""
    validated_df = validate_responses(
        repartition_small_input(read_table(spark, data_dir, "weather_responses"))
    )
    status = (
        when(col("failed") == 0, "SUCCESS")
        .when(col("successful") == 0, "FAILED")
        .otherwise("PARTIAL_SUCCESS")
    )
    return (
        validated_df.groupBy("city")
        .agg(
            count("*").alias("lookups"),
            count_if(is_valid_response()).alias("successful"),
            count("reason").alias("failed"),
            F.max(when(is_valid_response(), col("requested_at"))).alias(
                "last_success_at"
            ),
        )
        .withColumn("status", status)
    )


def response_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON paths and value types in each day's responses to detect schema drift."""
    ok_responses = read_table(spark, data_dir, "weather_responses").filter(
        col("http_status") == 200
    )
    bodies = repartition_small_input(ok_responses).select(
        utc_date(col("requested_at")).alias("day"), "body"
    )
    counts = materialize(path_counts(bodies, "day", "body"), "path-counts")
    is_root = col("path") == ROOT
    totals = counts.filter(is_root).select("day", col("documents").alias("total"))
    return summary_join(counts.filter(~is_root), totals, ["day"]).select(
        "day",
        "path",
        "json_type",
        col("documents").alias("responses"),
        (col("documents") / col("total")).alias("share"),
    )


def response_json_field(
    spark: SparkSession, data_dir: str, key: str = "visibility"
) -> DataFrame:
    """Return responses with a top-level ``key`` outside the schema, and its value as a string."""
    responses = repartition_small_input(
        read_table(spark, data_dir, "weather_responses")
    )
    matched_df = filter_by_json_key(responses, "body", key, "_value")
    return matched_df.select("request_id", "city", col("_value").alias(key))

"""Batch audits of captured stream messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    min_by,
    struct,
    when,
)

from tallyvane.functions.times import elapsed_seconds
from tallyvane.operators.keyed import first_per_key
from tallyvane.operators.skew import summary_join, repartition_small_input
from tallyvane.scratch import materialize
from tallyvane.sources.tables import read_table
from tallyvane.streaming.consumer import STREAM_KEY
from tallyvane.streaming.messages import (
    ARRIVAL_ORDER,
    parse_messages,
    get_valid_messages,
)

# Inclusive upper bounds of the delay buckets, in minutes.
DELAY_BUCKETS = (0, 1, 5, 10, 30, 60, 360, 1440)


def batch_stream_reconciliation(
    spark: SparkSession, data_dir: str, tolerance: float = 0.005
) -> DataFrame:
    """Reconcile streamed observations with the batch archive, per city.

    Both sides are deduplicated to the first record per city and timestamp. The archive is filtered
    to the time range of each city's messages before aggregation.
    """
    deduped = first_per_key(
        _read_valid_messages(spark, data_dir, "temp"), STREAM_KEY, ARRIVAL_ORDER
    )
    streamed = materialize(
        deduped.select(*STREAM_KEY, struct("temp").alias("stream")), "streamed"
    )
    time_ranges = streamed.groupBy("city").agg(
        F.min("utc_timestamp").alias("earliest"), F.max("utc_timestamp").alias("latest")
    )
    readings = read_table(spark, data_dir, "weather_readings")
    archived = (
        summary_join(
            readings.select(*STREAM_KEY, "reading_id", "temp"), time_ranges, ["city"]
        )
        .filter(col("utc_timestamp").between(col("earliest"), col("latest")))
        .groupBy(*STREAM_KEY)
        .agg(struct(min_by("temp", "reading_id").alias("temp")).alias("batch"))
    )
    stream, batch = col("stream"), col("batch")
    in_both = stream.isNotNull() & batch.isNotNull()
    temps_match = coalesce(
        F.abs(stream["temp"] - batch["temp"]) < tolerance,
        stream["temp"].eqNullSafe(batch["temp"]),
    )
    return (
        streamed.join(archived, list(STREAM_KEY), "full_outer")
        .groupBy("city")
        .agg(
            count_if(in_both & temps_match).alias("matching"),
            count_if(in_both & ~temps_match).alias("differing"),
            count_if(batch.isNull()).alias("stream_only"),
            count_if(stream.isNull()).alias("batch_only"),
        )
    )


def message_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket valid messages by delay from event time to arrival, to help choose a watermark delay.

    Each bucket covers delays above the previous bucket and up to ``up_to_minutes``, which is null
    for the overflow bucket.
    """
    delay = elapsed_seconds(col("utc_timestamp"), col("arrived_at"))
    return (
        _read_valid_messages(spark, data_dir)
        .withColumn("delay", delay)
        .groupBy(_delay_bucket(col("delay")).alias("up_to_minutes"))
        .agg(count("*").alias("messages"), count_distinct("city").alias("cities"))
        .orderBy(asc_nulls_last("up_to_minutes"))
    )


def _delay_bucket(seconds: Column) -> Column:
    return coalesce(
        *(when(seconds <= minutes * 60, minutes) for minutes in DELAY_BUCKETS)
    )


def _read_valid_messages(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return get_valid_messages(
        repartition_small_input(read_table(spark, data_dir, "weather_messages")), fields
    )


def reconcile_calls_with_messages(
    responses: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return each API call of a poll with a ``published`` flag and its message's fields."""
    fields = ["temp", "humidity", "utc_timestamp"]
    parsed = parse_messages(messages, fields).select(
        "message_id", "message_key", *fields
    )
    published = col("message_id").isNotNull().alias("published")
    joined = responses.join(parsed, col("request_id") == col("message_id"), "left")
    return joined.select(
        "poll_round", "place_id", "city", published, "message_key", *fields
    )

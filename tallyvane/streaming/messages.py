"""Encode and decode observation messages: JSON objects with eleven fields, keyed by city.

All functions support both batch and streaming DataFrames.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, to_json, when

from tallyvane.functions.times import (
    format_wall_clock,
    parse_wall_clock,
    utc_instant,
    wall_clock,
)
from tallyvane.operators.json_fields import JsonField, with_json_fields

# Message schema. Both timestamps are strings in yyyy-MM-dd HH:mm:ss format.
MESSAGE_TYPES = {
    "city": "string",
    "country": "string",
    "lat": "double",
    "lon": "double",
    "temp": "double",
    "humidity": "int",
    "weather_desc": "string",
    "utc_timestamp": "string",
    "local_timestamp": "string",
    "dt": "bigint",
    "timezone_offset": "int",
}

ALL_FIELDS = tuple(MESSAGE_TYPES)

ARRIVAL_ORDER = ("arrived_at", "message_id")

TOPIC_PARTITIONS = 3


def encode_messages(observations: DataFrame) -> DataFrame:
    """Serialize validated responses as messages, taking ID and arrival time from the request."""
    formatted = observations.withColumns(
        {
            "lat": col("reported_lat"),
            "lon": col("reported_lon"),
            "weather_desc": col("weather"),
            "utc_timestamp": format_wall_clock(wall_clock(col("utc_timestamp"))),
            "local_timestamp": format_wall_clock(col("local_timestamp")),
        }
    )
    return formatted.select(
        col("request_id").alias("message_id"),
        col("requested_at").alias("arrived_at"),
        pmod(F.hash("city"), lit(TOPIC_PARTITIONS)).alias("topic_partition"),
        col("city").alias("message_key"),
        to_json(struct(*MESSAGE_TYPES), {"ignoreNullFields": "false"}).alias(
            "message_value"
        ),
    )


def parse_messages(
    messages: DataFrame, fields: Collection[str] = ALL_FIELDS
) -> DataFrame:
    """Extract ``fields`` from the JSON payload as is; missing or mistyped fields become null."""
    schema = [JsonField(name, MESSAGE_TYPES[name], name) for name in fields]
    return with_json_fields(messages, "message_value", schema)


def decode_messages(
    messages: DataFrame, fields: Collection[str] = ALL_FIELDS
) -> DataFrame:
    """Extract the city, event time and ``fields``, parsing timestamps. Never fails on bad data.

    ``is_valid`` is true when both city and event time are non-null. Already decoded messages are
    returned unchanged.
    """
    if "is_valid" in messages.columns:
        return messages
    selected_fields = [
        name for name in MESSAGE_TYPES if name in {"city", "utc_timestamp", *fields}
    ]
    timestamp_cols = {
        "utc_timestamp": utc_instant(parse_wall_clock(col("utc_timestamp")))
    }
    if "local_timestamp" in selected_fields:
        timestamp_cols["local_timestamp"] = parse_wall_clock(col("local_timestamp"))
    return (
        parse_messages(messages, selected_fields)
        .withColumns(timestamp_cols)
        .withColumn(
            "is_valid", col("city").isNotNull() & col("utc_timestamp").isNotNull()
        )
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Decode all fields and add a rejection ``reason`` to messages that cannot be stored.

    Only rejected messages retain their ``message_value``, for debugging.
    """
    reason = (
        when(~col("is_object"), "malformed")
        .when(col("city").isNull(), "no_city")
        .when(col("utc_timestamp").isNull(), "no_utc_time")
        .when(col("local_timestamp").isNull(), "no_local_time")
    )
    payload = when(reason.isNotNull(), col("message_value"))
    return decode_messages(messages).withColumns(
        {"reason": reason, "message_value": payload}
    )


def get_valid_messages(messages: DataFrame, fields: Collection[str]) -> DataFrame:
    """Return the arrival time, ID, city, event time and ``fields`` of each valid message."""
    decoded = decode_messages(messages, fields).filter("is_valid")
    return decoded.select(*ARRIVAL_ORDER, "city", "utc_timestamp", *fields)

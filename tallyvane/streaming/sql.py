"""DuckDB reference queries that tests compare with the final output of the streaming jobs."""

from tallyvane.plans.weather.sql import VALIDATED_RESPONSES, json_value

_TIMESTAMP_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)


def _parse_timestamp_sql(field: str) -> str:
    text = json_value(field, "VARCHAR")
    return f"""CASE WHEN regexp_full_match({text}, '{_TIMESTAMP_PATTERN}') AND {text} >= '0001'
        THEN try_cast({text} AS TIMESTAMP) END"""


_MESSAGES = f"""
parsed AS (
    SELECT *, CASE WHEN json_valid(message_value) THEN message_value::JSON END AS doc
    FROM weather_messages),
decoded AS (
    SELECT message_id, arrived_at,
        {json_value("city", "VARCHAR")} AS city,
        {json_value("country", "VARCHAR")} AS country,
        {json_value("lat", "DOUBLE")} AS lat,
        {json_value("lon", "DOUBLE")} AS lon,
        {json_value("temp", "DOUBLE")} AS "temp",
        {json_value("humidity", "INTEGER")} AS humidity,
        {json_value("weather_desc", "VARCHAR")} AS weather_desc,
        ({_parse_timestamp_sql("utc_timestamp")}) AT TIME ZONE 'UTC' AS utc_timestamp,
        {_parse_timestamp_sql("local_timestamp")} AS local_timestamp,
        {json_value("dt", "BIGINT")} AS dt,
        {json_value("timezone_offset", "INTEGER")} AS timezone_offset
    FROM parsed),
valid AS (SELECT * FROM decoded WHERE city IS NOT NULL AND utc_timestamp IS NOT NULL),
kept AS (
    SELECT * FROM valid WHERE local_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY city, utc_timestamp ORDER BY arrived_at, message_id) = 1)
"""

_STATISTICS = """
    avg(temp) AS avg_temp, avg(humidity) AS avg_humidity, max(temp) AS max_temp,
    min(temp) AS min_temp, count(*) AS record_count, max(utc_timestamp) AS last_updated"""

_WINDOWED = """
windowed AS (
    SELECT *, to_timestamp((floor(epoch(utc_timestamp) / 60) - back) * 60) AS window_start,
        window_start + INTERVAL 5 MINUTE AS window_end
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS back FROM valid))
"""

_WATERMARK = "SELECT max(utc_timestamp) - INTERVAL 10 MINUTE FROM valid"

_RESPONSES_WITH_COORDINATES = (
    "located AS (SELECT * FROM usable WHERE reported_lat + reported_lon IS NOT NULL)"
)

DECODED_MESSAGES = f"""
WITH {_MESSAGES}
SELECT * EXCLUDE (arrived_at), city IS NOT NULL AND utc_timestamp IS NOT NULL AS is_valid
FROM decoded
"""

PUBLISHED_MESSAGES = f"""
WITH {VALIDATED_RESPONSES}, {_RESPONSES_WITH_COORDINATES}
SELECT request_id, city AS message_key, city, country, reported_lat AS lat, reported_lon AS lon,
    temp, humidity, weather AS weather_desc,
    strftime(utc_timestamp AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS utc_timestamp,
    strftime(local_timestamp, '%Y-%m-%d %H:%M:%S') AS local_timestamp, dt, timezone_offset
FROM located
"""

STREAMED_CITY_STATISTICS = f"""
WITH {VALIDATED_RESPONSES}, {_RESPONSES_WITH_COORDINATES},
stored AS (
    SELECT * FROM located
    QUALIFY row_number() OVER (
        PARTITION BY city, utc_timestamp ORDER BY requested_at, request_id) = 1)
SELECT city, country, {_STATISTICS} FROM stored GROUP BY ALL
"""

# Excludes processed_at, which is set at write time.
RAW_OBSERVATIONS = f"""
WITH {_MESSAGES}
SELECT city, utc_timestamp, lat, lon, temp, humidity, weather_desc, country, local_timestamp
FROM kept
"""

CLOSED_WINDOWS = f"""
WITH {_MESSAGES}, {_WINDOWED}
SELECT window_start, window_end, city, country, {_STATISTICS}
FROM windowed WHERE window_end <= ({_WATERMARK})
GROUP BY ALL
"""

CLOSED_WINDOWS_WITHOUT_LATE_MESSAGES = f"""
WITH {_MESSAGES}, {_WINDOWED}
SELECT window_start, window_end, city, country, {_STATISTICS}
FROM windowed
WHERE window_end <= ({_WATERMARK}) AND coalesce(window_end > CASE
    WHEN arrived_at >= '2025-04-14 20:00:00+00'
        THEN ({_WATERMARK} WHERE arrived_at < '2025-04-14 20:00:00+00')
    WHEN arrived_at >= '2025-04-14 18:00:00+00'
        THEN ({_WATERMARK} WHERE arrived_at < '2025-04-14 18:00:00+00')
    END, true)
GROUP BY ALL
"""

STREAMED_DAYS = f"""
WITH {_MESSAGES}
SELECT city, local_timestamp::DATE AS date, max(temp) AS max_temp, min(temp) AS min_temp,
    avg(humidity) AS avg_humidity, max(country) AS country, count(*) AS observations
FROM kept GROUP BY ALL
"""

TEMPERATURE_ALERTS = f"""
WITH {_MESSAGES},
history AS (
    SELECT city, avg(temp) AS mean_temp, stddev_samp(temp) AS std_temp
    FROM weather_readings GROUP BY city HAVING count(DISTINCT temp) > 1)
SELECT message_id, city, utc_timestamp, temp, mean_temp, std_temp,
    (temp - mean_temp) / std_temp AS temp_zscore
FROM valid JOIN history USING (city) WHERE abs(temp_zscore) > 2
"""

CURRENT_CONDITIONS = f"""
WITH {_MESSAGES}
SELECT city, message_id, utc_timestamp, country, temp, humidity, weather_desc FROM valid
QUALIFY row_number() OVER (
    PARTITION BY city ORDER BY utc_timestamp DESC, arrived_at DESC, message_id DESC) = 1
"""

LIVE_TOTALS = """
SELECT count(*) AS row_count, avg(value) FILTER (isfinite(value)) AS avg_value, max(ts) AS latest
FROM events
"""

RECONCILIATION = f"""
WITH {_MESSAGES},
streamed AS (
    SELECT city, utc_timestamp, temp AS stream_temp, true AS in_stream FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY city, utc_timestamp ORDER BY arrived_at, message_id) = 1),
archived AS (
    SELECT city, utc_timestamp, temp AS batch_temp, true AS in_batch FROM weather_readings
    QUALIFY row_number() OVER (PARTITION BY city, utc_timestamp ORDER BY reading_id) = 1),
spans AS (
    SELECT city, min(utc_timestamp) AS earliest, max(utc_timestamp) AS latest
    FROM valid GROUP BY city),
paired AS (
    SELECT *, coalesce(
        abs(stream_temp - batch_temp) < 0.005, stream_temp IS NULL AND batch_temp IS NULL) AS agree
    FROM streamed FULL JOIN archived USING (city, utc_timestamp))
SELECT city,
    count(*) FILTER (in_stream AND in_batch AND agree) AS matching,
    count(*) FILTER (in_stream AND in_batch AND NOT agree) AS differing,
    count(*) FILTER (in_batch IS NULL) AS stream_only,
    count(*) FILTER (in_stream IS NULL AND utc_timestamp BETWEEN earliest AND latest) AS batch_only
FROM paired JOIN spans USING (city) GROUP BY city
"""

MESSAGE_DELAYS = f"""
WITH {_MESSAGES}
SELECT (SELECT min(band) FROM unnest([0, 1, 5, 10, 30, 60, 360, 1440]) bands(band)
        WHERE epoch_us(arrived_at) - epoch_us(utc_timestamp) <= band * 60000000::BIGINT
    ) AS up_to_minutes,
    count(*) AS messages, count(DISTINCT city) AS cities
FROM valid GROUP BY 1
"""

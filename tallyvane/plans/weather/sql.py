"""DuckDB reference queries that the tests compare with the output of the weather jobs."""

_JSON_TYPES = {
    "VARCHAR": "'VARCHAR'",
    "INTEGER": "'BIGINT', 'UBIGINT'",
    "BIGINT": "'BIGINT', 'UBIGINT'",
    "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
}


def json_value(path: str, sql_type: str) -> str:
    """Build SQL that extracts ``path`` from the JSON column ``doc``, or NULL on a type mismatch."""
    return f"""CASE WHEN json_type(doc, '$.{path}') IN ({_JSON_TYPES[sql_type]})
        THEN try_cast(json_extract_string(doc, '$.{path}') AS {sql_type}) END"""


def build_validation_ctes(source: str) -> str:
    """Build the CTEs that parse and validate responses, ending in ``screened`` and ``usable``."""
    return f"""
parsed AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM {source}),
flat AS (
    SELECT *,
        {json_value("main.temp", "DOUBLE")} AS reported_temp,
        {json_value("main.humidity", "INTEGER")} AS humidity,
        {json_value("weather[0].description", "VARCHAR")} AS weather,
        {json_value("sys.country", "VARCHAR")} AS country,
        {json_value("dt", "BIGINT")} AS dt,
        {json_value("timezone", "INTEGER")} AS timezone_offset,
        {json_value("coord.lat", "DOUBLE")} AS reported_lat,
        {json_value("coord.lon", "DOUBLE")} AS reported_lon
    FROM parsed),
screened AS (
    SELECT *,
        CASE WHEN reported_temp IS NULL THEN 'main.temp'
            WHEN humidity IS NULL THEN 'main.humidity'
            WHEN weather IS NULL THEN 'weather[0].description'
            WHEN country IS NULL THEN 'sys.country'
            WHEN dt IS NULL OR dt < 0 OR dt >= epoch(TIMESTAMP '9999-01-01') THEN 'dt'
            WHEN timezone_offset IS NULL THEN 'timezone' END AS missing,
        CASE WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN city IS NULL THEN 'no_city'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN missing IS NOT NULL THEN 'missing_field' END AS reason
    FROM flat),
usable AS (
    SELECT *,
        CASE WHEN units = 'metric' THEN reported_temp ELSE reported_temp - 273.15 END AS "temp",
        make_timestamp(dt * 1000000) AT TIME ZONE 'UTC' AS utc_timestamp,
        make_timestamp((dt + timezone_offset) * 1000000) AS local_timestamp
    FROM screened WHERE reason IS NULL)
"""


VALIDATED_RESPONSES = build_validation_ctes("weather_responses")

_DEDUPLICATED_RESPONSES = f"""
{VALIDATED_RESPONSES},
firsts AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (
        PARTITION BY city, utc_timestamp, local_timestamp ORDER BY requested_at, request_id) = 1)
"""

_NEW_OBSERVATIONS = """
unseen AS (
    SELECT * FROM firsts ANTI JOIN weather_readings USING (city, utc_timestamp, local_timestamp))
"""

_IS_OLDER = "utc_timestamp < '2025-04-10 00:00:00+00'"


def _days(source: str) -> str:
    return f"""
    SELECT city, local_timestamp::DATE AS date, max(temp) AS max_temp, min(temp) AS min_temp,
        avg(humidity) AS avg_humidity, max(country) AS country
    FROM {source} GROUP BY ALL"""


def _city_rollup_sql(source: str) -> str:
    return f"""
    SELECT city, avg(max_temp) AS avg_max_temp, avg(min_temp) AS avg_min_temp,
        avg(avg_humidity) AS avg_humidity, max(country) AS country
    FROM ({_days(source)}) GROUP BY city"""


def _rounded_mean(column: str) -> str:
    sum_millionths = f"(sum({column}::DECIMAL(22, 6)) * 1000000)::HUGEINT"
    count = f"nullif(count({column}), 0)"
    mean_hundredths = f"(abs({sum_millionths}) + 5000 * {count}) // (10000 * {count})"
    return f"(sign({sum_millionths}) * ({mean_hundredths})) / 100"


CITY_TABLE = f"WITH {_DEDUPLICATED_RESPONSES} {_city_rollup_sql('firsts')}"

BACKFILLED_DAYS = f"""
WITH {_DEDUPLICATED_RESPONSES}, {_NEW_OBSERVATIONS},
history AS (
    SELECT * FROM weather_readings
    QUALIFY row_number() OVER (
        PARTITION BY city, utc_timestamp, local_timestamp ORDER BY reading_id) = 1),
stored AS (
    SELECT city, local_timestamp, temp, humidity, country FROM history
    UNION ALL SELECT city, local_timestamp, temp, humidity, country FROM unseen)
{_days("stored")}
"""

RUN_SUMMARY = f"""
WITH {_DEDUPLICATED_RESPONSES}
SELECT TIMESTAMPTZ '2025-09-01 00:00:00+00' AS executed_at,
    count(*) FILTER (reason IS NULL) AS successful_fetches, count(reason) AS failed_fetches,
    (SELECT count(*) FROM firsts) AS stored_observations,
    (SELECT count(*) FROM ({_days("firsts")})) AS daily_records,
    (SELECT count(DISTINCT city) FROM firsts) AS city_records,
    CASE WHEN count(reason) = 0 THEN 'SUCCESS' ELSE 'PARTIAL_SUCCESS' END AS status
FROM screened
"""

NEW_READINGS = f"""
WITH {_DEDUPLICATED_RESPONSES}, {_NEW_OBSERVATIONS}
SELECT (SELECT coalesce(max(reading_id), 0) FROM weather_readings)
        + row_number() OVER (ORDER BY requested_at, request_id) AS reading_id,
    city, lat, lon, temp, humidity, weather, utc_timestamp, country, local_timestamp
FROM unseen
"""

QUARANTINED_RESPONSES = f"""
WITH {VALIDATED_RESPONSES}
SELECT request_id, city, reason, CASE WHEN reason = 'missing_field' THEN missing END AS field, body
FROM screened WHERE reason IS NOT NULL
"""

LOOKUP_QUALITY = f"""
WITH {VALIDATED_RESPONSES}
SELECT city, count(*) AS lookups, count(*) FILTER (reason IS NULL) AS successful,
    count(reason) AS failed, max(requested_at) FILTER (reason IS NULL) AS last_success_at,
    CASE WHEN failed = 0 THEN 'SUCCESS' WHEN successful = 0 THEN 'FAILED'
        ELSE 'PARTIAL_SUCCESS' END AS status
FROM screened GROUP BY city
"""

RESPONSE_VISIBILITY = f"""
WITH {VALIDATED_RESPONSES}
SELECT request_id, city, json_extract_string(doc, '$.visibility') AS visibility
FROM parsed WHERE list_contains(json_keys(doc), 'visibility')
"""

RESPONSE_PATHS_PER_DAY = """
WITH RECURSIVE taken AS (
    SELECT request_id, (requested_at AT TIME ZONE 'UTC')::DATE AS day,
        CASE WHEN json_valid(body) THEN body::JSON END AS doc
    FROM weather_responses WHERE http_status = 200 AND json_type(doc) = 'OBJECT'),
walked AS (
    SELECT request_id, day, '$' AS path, doc FROM taken
    UNION ALL
    SELECT request_id, day, path || coalesce('.' || unnest(json_keys(doc)), '[]'),
        unnest(json_extract(doc, '$.*') || json_extract(doc, '$[*]'))
    FROM walked)
SELECT day, path,
    CASE WHEN json_type(doc) = 'VARCHAR' THEN 'string'
        WHEN json_type(doc) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE coalesce(lower(json_type(doc)), 'null') END AS json_type,
    count(DISTINCT request_id) AS responses, responses / any_value(total) AS share
FROM walked JOIN (SELECT day, count(*) AS total FROM taken GROUP BY day) USING (day)
WHERE path <> '$' GROUP BY 1, 2, 3
"""

NEAREST_STATIONS = """
WITH points AS (
    SELECT place_id, coord.lat, coord.lon FROM places
    WHERE abs(coord.lat) <= 90 AND abs(coord.lon) <= 180
    QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY coord.lat, coord.lon) = 1),
stations AS (
    SELECT * FROM weather_readings WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND temp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY lat, lon ORDER BY utc_timestamp DESC, reading_id DESC) = 1),
closest AS (
    SELECT place_id, s.lat AS station_lat, s.lon AS station_lon,
        2 * 6371 * asin(least(1, sqrt(sin(radians(s.lat - p.lat) / 2) ** 2
            + cos(radians(s.lat)) * cos(radians(p.lat)) * sin(radians(s.lon - p.lon) / 2) ** 2)))
            AS distance_km,
        city AS station_city, temp, utc_timestamp
    FROM points p, stations s
    QUALIFY distance_km <= min(distance_km) OVER (PARTITION BY place_id) + 0.000001)
SELECT * FROM closest
QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY station_lat, station_lon) = 1
"""

MERGED_DAYS = f"""
WITH ages AS (
    SELECT city, local_timestamp::DATE AS date,
        CASE WHEN bool_and({_IS_OLDER}) THEN 'kept' WHEN bool_or({_IS_OLDER}) THEN 'replaced'
            ELSE 'inserted' END AS action
    FROM weather_readings GROUP BY 1, 2)
SELECT * FROM ({_days("weather_readings")}) JOIN ages USING (city, date)
"""

UPSERTED_CITIES = f"""
WITH older AS (SELECT * FROM weather_readings WHERE {_IS_OLDER}),
stored AS ({_city_rollup_sql("older")}), fresh AS ({_city_rollup_sql("weather_readings")})
SELECT fresh.* EXCLUDE (country),
    CASE WHEN stored.city IS NULL THEN fresh.country ELSE stored.country END AS country,
    CASE WHEN stored.city IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM fresh LEFT JOIN stored ON stored.city = fresh.city
"""

LAKE_HISTORY = f"""
SELECT city, (utc_timestamp AT TIME ZONE 'UTC')::DATE AS day,
    {_rounded_mean("temp")} AS avg_temperature, {_rounded_mean("humidity")} AS avg_humidity,
    count(*) AS hourly_count, (day >= '2025-04-01')::INTEGER AS load_version
FROM weather_readings GROUP BY city, day
"""

LAKE_CITY_MEANS = f"""
SELECT city, {_rounded_mean("avg_temperature")} AS global_avg_temp,
    {_rounded_mean("avg_humidity")} AS global_avg_humidity, count(*) AS days_observed
FROM ({LAKE_HISTORY}) GROUP BY city
"""

LAKE_AS_OF = f"""
WITH lake AS ({LAKE_HISTORY})
SELECT 0 AS as_of_version, * EXCLUDE (load_version) FROM lake WHERE load_version = 0
UNION ALL SELECT 1, * EXCLUDE (load_version) FROM lake WHERE city = 'Velmarapur'
"""

_LAKE_TEXT_TYPES = {
    "city": "VARCHAR",
    "day": "DATE",
    "avg_temperature": "DECIMAL(18, 2)",
    "avg_humidity": "DECIMAL(18, 2)",
    "hourly_count": "BIGINT",
}

LAKE_VERSION_STATISTICS = f"WITH lake AS ({LAKE_HISTORY})" + " UNION ALL ".join(f"""
    SELECT load_version, '{name}' AS column_name, count(city) AS row_count,
        count(city) - count({name}) AS null_count,
        min({name})::{sql_type}::VARCHAR AS min_value, max({name})::{sql_type}::VARCHAR AS max_value
    FROM (VALUES (0), (1)) versions(load_version) LEFT JOIN lake USING (load_version)
    GROUP BY load_version""" for name, sql_type in _LAKE_TEXT_TYPES.items())

ARCHIVE_DAYS = _days("weather_readings")

ARCHIVE_CITIES = _city_rollup_sql("weather_readings")

CITY_STATISTICS = """
SELECT city, country, avg(temp) AS avg_temp, avg(humidity) AS avg_humidity, max(temp) AS max_temp,
    min(temp) AS min_temp, count(*) AS record_count, max(utc_timestamp) AS last_updated
FROM weather_readings GROUP BY ALL
"""

LATEST_READINGS = """
SELECT * FROM weather_readings
QUALIFY row_number() OVER (PARTITION BY city ORDER BY utc_timestamp DESC, reading_id DESC) = 1
"""

HOURLY_PROFILE = """
SELECT hour(utc_timestamp AT TIME ZONE 'UTC')::INTEGER AS hour, avg(temp) AS avg_temp_by_hour,
    avg(humidity) AS avg_humidity_by_hour, count(*) AS records_per_hour
FROM weather_readings GROUP BY ALL ORDER BY 1
"""

TOP_CITIES = """
WITH means AS (
    SELECT 'temp' AS metric, city, country, avg(temp) AS avg_value
    FROM weather_readings GROUP BY city, country
    UNION ALL SELECT 'humidity', city, country, avg(humidity)
    FROM weather_readings GROUP BY city, country)
SELECT metric,
    row_number() OVER (PARTITION BY metric ORDER BY avg_value DESC, city, country)::INTEGER
        AS position,
    city, country, avg_value
FROM means QUALIFY position <= 10
"""

MOST_COMMON_CONDITIONS = """
SELECT city, weather, count(weather) AS occurrences FROM weather_readings GROUP BY city, weather
QUALIFY row_number() OVER (PARTITION BY city ORDER BY occurrences DESC, weather) = 1
"""

DAY_AND_NIGHT_TEMPERATURES = """
SELECT city,
    CASE WHEN hour(local_timestamp) BETWEEN 6 AND 17 THEN 'Day' ELSE 'Night' END AS time_of_day,
    avg(temp) AS avg_temp, count(*) AS readings
FROM weather_readings GROUP BY ALL
"""

OBSERVED_DAYS = """
SELECT DISTINCT (utc_timestamp AT TIME ZONE 'UTC')::DATE AS day FROM weather_readings
"""

TEMPERATURE_ANOMALIES = """
SELECT *, avg(temp) OVER peers AS mean_temp, stddev_samp(temp) OVER peers AS std_temp,
    (temp - mean_temp) / std_temp AS temp_zscore
FROM weather_readings WINDOW peers AS (PARTITION BY city)
QUALIFY count(DISTINCT temp) OVER peers > 1 AND abs(temp_zscore) > 2
"""

CITY_TEMPERATURE_TREND = f"""
SELECT date, max_temp, min_temp FROM ({_days("weather_readings")})
WHERE city = 'Velmarapur' ORDER BY date
"""

DAILY_TRENDS = f"""
WITH highs AS (
    SELECT city, date, max_temp FROM ({_days("weather_readings")}) WHERE max_temp IS NOT NULL)
SELECT today.*,
    (SELECT avg(max_temp) FROM highs
        WHERE city = today.city AND date BETWEEN today.date - 6 AND today.date) AS avg_max_7d,
    max_temp - (SELECT max_temp FROM highs WHERE city = today.city AND date = today.date - 1)
        AS change,
    rank() OVER (PARTITION BY date ORDER BY max_temp DESC)::INTEGER AS heat_rank
FROM highs today
"""

_OBSERVED_HOURS = """
hours AS (
    SELECT city, floor(epoch(utc_timestamp) / 3600)::BIGINT AS step, count(*) AS readings,
        avg(temp) AS avg_temp
    FROM weather_readings GROUP BY ALL)
"""

HOURLY_SERIES = f"""
WITH {_OBSERVED_HOURS},
grid AS (
    SELECT city, unnest(generate_series(min(step), max(step))) AS step FROM hours GROUP BY city)
SELECT city, to_timestamp(step * 3600) AS hour_start, coalesce(readings, 0) AS readings, avg_temp,
    last_value(avg_temp IGNORE NULLS) OVER (PARTITION BY city ORDER BY step) AS filled_temp
FROM grid LEFT JOIN hours USING (city, step)
"""

CITY_OUTAGES = f"""
WITH {_OBSERVED_HOURS},
resumed AS (SELECT city, step, lag(step) OVER (PARTITION BY city ORDER BY step) AS seen FROM hours)
SELECT city, to_timestamp((seen + 1) * 3600) AS silent_from,
    to_timestamp(step * 3600) AS silent_until, step - seen - 1 AS silent_hours
FROM resumed WHERE silent_hours >= 6
"""

STUCK_SENSOR_PERIODS = """
WITH flat AS (
    SELECT city, local_timestamp::DATE AS date, min(temp) AS "temp", count(temp) AS readings
    FROM weather_readings GROUP BY 1, 2 HAVING count(DISTINCT weather_readings.temp) = 1),
marked AS (
    SELECT *, lag((date + 1, temp)) OVER (PARTITION BY city ORDER BY date)
        IS DISTINCT FROM (date, temp) AS opens
    FROM flat),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY city ORDER BY date) AS spell FROM marked)
SELECT city, temp, min(date) AS first_date, max(date) AS last_date,
    sum(readings)::BIGINT AS readings
FROM numbered GROUP BY city, temp, spell HAVING sum(numbered.readings) >= 6
"""

PLACE_WEATHER = """
WITH sites AS (
    SELECT DISTINCT place_id, name AS city, coord.lat AS lat, coord.lon AS lon FROM places),
days AS (
    SELECT place_id, local_timestamp::DATE AS date, count(*) AS readings, max(temp) AS max_temp,
        min(temp) AS min_temp, avg(humidity) AS humidity
    FROM sites JOIN weather_readings USING (city, lat, lon) GROUP BY ALL)
SELECT place_id, coalesce(sum(readings), 0)::BIGINT AS readings, count(date) AS days_observed,
    avg(max_temp) AS avg_max_temp, avg(min_temp) AS avg_min_temp, avg(humidity) AS avg_humidity
FROM (SELECT DISTINCT place_id FROM places) LEFT JOIN days USING (place_id) GROUP BY place_id
"""

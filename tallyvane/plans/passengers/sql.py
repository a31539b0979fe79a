"""DuckDB reference queries that the tests compare against the passenger jobs' output."""

_NUMERIC_COLUMNS = {
    "passenger_id": "bigint",
    "survived": "int",
    "pclass": "int",
    "age": "double",
    "sibsp": "int",
    "parch": "int",
    "fare": "double",
}
_TEXT_COLUMNS = ("name", "sex", "embarked")


def _numeric_profile_sql(name: str, data_type: str) -> str:
    def quartile(q: float) -> str:
        return f"list({name} ORDER BY {name})[1 + round((count({name}) - 1) * {q})::BIGINT]::DOUBLE"

    return f"""
    SELECT '{name}' AS column_name, '{data_type}' AS data_type, count({name}) AS value_count,
        count(*) - count({name}) AS null_count, avg({name}) AS mean, stddev_samp({name}) AS std,
        min({name})::DOUBLE AS min_value, {quartile(0.25)} AS q25, {quartile(0.5)} AS q50,
        {quartile(0.75)} AS q75, max({name})::DOUBLE AS max_value,
        NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text
    FROM passengers"""


def _text_profile_sql(name: str) -> str:
    return f"""
    SELECT '{name}', 'string', count({name}), count(*) - count({name}),
        NULL, NULL, NULL, NULL, NULL, NULL, NULL, min({name}), max({name})
    FROM passengers"""


PASSENGER_PROFILE = " UNION ALL ".join(
    [*map(_numeric_profile_sql, _NUMERIC_COLUMNS, _NUMERIC_COLUMNS.values())]
    + [*map(_text_profile_sql, _TEXT_COLUMNS)]
)

HIGH_FARE_PASSENGERS = "SELECT * FROM passengers WHERE age IS NOT NULL AND fare > 100"

OVER_FORTY_BY_SEX = (
    "SELECT sex, count(*) AS passengers FROM passengers WHERE age > 40 GROUP BY sex"
)

MEAN_FARES = "SELECT pclass, avg(fare) AS mean_fare FROM passengers GROUP BY pclass"

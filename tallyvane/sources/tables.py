"""Input tables, each stored as a ``<name>.parquet`` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyvane.operators.reshaping import conform_to_schema
from tallyvane.operators.skew import repartition_small_input

SCHEMAS = {
    "places": """
        place_id bigint, name string, country string, coord struct<lon: double, lat: double>""",
    "weather_readings": """
        reading_id bigint, city string, lat double, lon double, temp double, humidity int,
        weather string, utc_timestamp timestamp, country string, local_timestamp timestamp_ntz""",
    "weather_responses": """
        request_id bigint, requested_at timestamp, city string, lat double, lon double,
        units string, http_status int, body string""",
    "weather_messages": """
        message_id bigint, arrived_at timestamp, topic_partition int, message_key string,
        message_value string""",
    "rentals": """
        rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, customer_id bigint,
        return_date timestamp_ntz, last_update timestamp_ntz""",
    "payments": """
        payment_id bigint, customer_id bigint, rental_id bigint, amount decimal(18,2),
        payment_date timestamp_ntz""",
    "inventory": """
        inventory_id bigint, film_id bigint, store_id bigint, last_update timestamp_ntz""",
    "rental_customers": """
        customer_id bigint, store_id bigint, first_name string, last_name string, email string,
        last_update timestamp_ntz""",
    "films": """
        film_id bigint, title string, description string, rental_rate decimal(18,2),
        categories array<string>, last_update timestamp_ntz""",
    "stores": """
        store_id bigint, address string, city string, country string, last_update timestamp_ntz""",
    "people": """
        person_id bigint, first_name string, last_name string, sex string, email string,
        phone string, date_of_birth string, job_title string, salary decimal(18,2),
        preferences string""",
    "passengers": """
        passenger_id bigint, survived int, pclass int, name string, sex string, age double,
        sibsp int, parch int, fare double, embarked string""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_table_with_merged_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with the merged schema of all its files, including undeclared columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet", mergeSchema=True)


def write_table(rows: DataFrame, data_dir: str, name: str) -> None:
    """Write a new table to the data directory, conformed to its declared schema."""
    conform_to_schema(rows, SCHEMAS[name]).write.parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table in place as a stream, with all rows available from the start."""
    table = read_table(spark, data_dir, name)
    # The file source requires a directory or a glob; the braces turn a single file into a glob.
    stream = spark.readStream.schema(table.schema).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )
    return repartition_small_input(stream, sized_like=table)

"""Clean raw passenger data and write it as analysis-ready Parquet."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyvane.operators.keyed import all_not_null
from tallyvane.operators.ordering import sort_with_salt
from tallyvane.scratch import materialize, scratch_path
from tallyvane.sources.csv_files import read_csv
from tallyvane.sources.parquet_files import write_parquet
from tallyvane.sources.tables import SCHEMAS, read_table

# Minimum and maximum adult age, both inclusive.
ADULT_AGES = (18, 60)


def age_group(age: Column) -> Column:
    """Bucket the unrounded age into ``Child``, ``Adult`` or ``Senior``, or ``Unknown`` if null."""
    min_adult_age, max_adult_age = ADULT_AGES
    return (
        when(age.isNull(), "Unknown")
        .when(age < min_adult_age, "Child")
        .when(age <= max_adult_age, "Adult")
        .otherwise("Senior")
    )


def clean(passengers: DataFrame) -> DataFrame:
    """Keep passengers with a positive fare and non-null age and port, and add ``age_group``."""
    valid_passengers = passengers.filter(
        all_not_null(["age", "embarked"]) & (col("fare") > 0)
    )
    return valid_passengers.withColumn("age_group", age_group(col("age")))


def clean_passenger_file(
    spark: SparkSession, csv_path: str, output_path: str, one_line_rows: bool = False
) -> DataFrame:
    """Clean a passenger CSV, write it as Parquet sorted by fare, and read the output back."""
    passengers = read_csv(
        spark, csv_path, SCHEMAS["passengers"], one_line_rows=one_line_rows
    )
    # Materialize first: the sort samples its input, which would otherwise parse the CSV twice.
    cleaned = materialize(clean(passengers), "clean-passengers")
    return write_parquet(sort_with_salt(cleaned, "fare", "passenger_id"), output_path)


def high_fare_passengers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    above: float = 100.0,
) -> DataFrame:
    """Write passengers with a non-null age and a fare over ``above``, and read the output back."""
    passengers = read_table(spark, data_dir, "passengers")
    filtered = passengers.filter(col("age").isNotNull() & (col("fare") > above))
    return write_parquet(filtered, output_dir or scratch_path(spark, "high-fares"))

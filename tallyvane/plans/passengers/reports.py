"""Passenger statistics over the full, uncleaned table. Null keys form their own group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from tallyvane.operators.profiling import profile_columns
from tallyvane.sources.tables import read_table, read_table_with_merged_schema


def passenger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column: type, counts, mean, standard deviation, min, max and exact quartiles."""
    return profile_columns(read_table_with_merged_schema(spark, data_dir, "passengers"))


def passengers_over_40_by_sex(
    spark: SparkSession, data_dir: str, above: float = 40.0
) -> DataFrame:
    """Count passengers older than ``above``, grouped by sex."""
    older_passengers = read_table(spark, data_dir, "passengers").filter(
        col("age") > above
    )
    return older_passengers.groupBy("sex").agg(count("*").alias("passengers"))


def mean_fare_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean fare for each passenger class."""
    passengers = read_table(spark, data_dir, "passengers")
    return passengers.groupBy("pclass").agg(avg("fare").alias("mean_fare"))

"""DataFrames that are generated rather than read from storage."""

from collections.abc import Mapping
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_add
from pyspark.sql.types import StructType

from tallyvane.functions.times import timestamp_ntz_literal


def empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are eliminated."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*null_cols).limit(0)


def single_row_df(spark: SparkSession, values: Mapping[str, Any]) -> DataFrame:
    """Return a single-row DataFrame of literals without starting a Python worker."""
    literals = [lit(value).alias(name) for name, value in values.items()]
    return spark.range(1, numPartitions=1).select(*literals)


def time_spine(
    spark: SparkSession,
    count: int,
    start: datetime,
    step: timedelta = timedelta(seconds=1),
) -> DataFrame:
    """Return ``count`` rows of ``id`` and timezone-naive ``ts``, ``step`` apart from ``start``."""
    offset_micros = col("id") * (step // timedelta(microseconds=1))
    timestamp = timestamp_add(
        "MICROSECOND", offset_micros, timestamp_ntz_literal(start)
    )
    return spark.range(count).withColumn("ts", timestamp)

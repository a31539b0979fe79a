"""Aggregations for the payment charts. Refunds and zero-amount charges are included."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyvane.functions.times import time_of_day, weekday_name, weekday_number
from tallyvane.operators.distributions import box_stats, density_curve, histogram
from tallyvane.plans.rentals.star import MONEY_TOTAL_TYPE
from tallyvane.sources.tables import read_table


def payment_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Compute a histogram of payment amounts with ``bins`` equal-width bins."""
    counts = histogram(read_table(spark, data_dir, "payments"), "amount", bins)
    return counts.withColumnRenamed("value_count", "payments")


def payment_density_curve(
    spark: SparkSession, data_dir: str, points: int = 200, bins: int = 20
) -> DataFrame:
    """Compute a kernel density estimate of payment amounts, scaled to match the histogram."""
    return density_curve(
        read_table(spark, data_dir, "payments"), "amount", points, bins
    )


def payment_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts of payment amounts per weekday."""
    weekday = weekday_name(weekday_number(col("payment_date")))
    payments = read_table(spark, data_dir, "payments").withColumn(
        "day_of_week", weekday
    )
    stats = box_stats(payments, ["day_of_week"], "amount")
    return stats.withColumnRenamed("value_count", "payments")


def payment_totals_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum payment amounts by time of day (day or night)."""
    return (
        read_table(spark, data_dir, "payments")
        .groupBy(time_of_day(col("payment_date")).alias("time_of_day"))
        .agg(F.sum("amount").alias("total_amount"))
    )


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges duplicated across payment IDs and the excess amount each adds to totals."""
    return (
        read_table(spark, data_dir, "payments")
        .groupBy("customer_id", "rental_id", "amount", "payment_date")
        .agg(
            F.min("payment_id").alias("first_payment_id"), count("*").alias("postings")
        )
        .filter(col("postings") > 1)
        .withColumn(
            "excess", (col("amount") * (col("postings") - 1)).cast(MONEY_TOTAL_TYPE)
        )
    )

"""Reports on rental volume over time and overlapping rental periods."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, hour, month

from tallyvane.functions.times import (
    month_label,
    month_start,
    weekday_name,
    weekday_number,
)
from tallyvane.operators import date_ranges
from tallyvane.operators.reshaping import pivot_values
from tallyvane.plans.rentals.star import RentalStar
from tallyvane.sources.tables import read_table


def rentals_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rentals per calendar month in chronological order, omitting empty months."""
    counts = _count_by(spark, data_dir, month=month_start(col("rental_date")))
    return counts.orderBy("month").withColumn("month", month_label(col("month")))


def rentals_per_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rentals per weekday, Monday to Sunday. Days with no rentals have a null count."""
    counts = _count_by(spark, data_dir, day_number=weekday_number(col("rental_date")))
    day_number = col("id").cast("int")
    weekdays = spark.range(1, 8, numPartitions=1).select(
        day_number.alias("day_number"), weekday_name(day_number).alias("day_of_week")
    )
    return weekdays.join(counts, "day_number", "left").orderBy("day_number")


def rentals_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rentals per hour of the day, omitting hours with no rentals."""
    return _count_by(spark, data_dir, rental_hour=hour("rental_date")).orderBy(
        "rental_hour"
    )


def rental_month_year_matrix(
    spark: SparkSession, data_dir: str, years: Sequence[int] = (2023, 2024, 2025)
) -> DataFrame:
    """Pivot rental counts to one row per month and one column per year for a seasonal heat map."""
    counts = _count_by(
        spark, data_dir, month=month("rental_date"), year=F.year("rental_date")
    )
    year_columns = {year: f"y{year}" for year in years}
    return pivot_values(counts, "month", "year", "rentals", year_columns).orderBy(
        "month"
    )


def rental_period_overlaps(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2025, 8, 23),
    end: date = date(2025, 8, 24),
) -> DataFrame:
    """Return loans whose period overlaps the date range ``[start, end)``."""
    return date_ranges.filter_overlapping(
        _loan_periods(spark, data_dir).drop("inventory_id"), start, end
    )


def double_booked_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of overlapping loans of the same inventory item, with the overlap range."""
    loans = _loan_periods(spark, data_dir)
    pairs = date_ranges.find_overlapping_pairs(loans, ["inventory_id"], "rental_id")
    return pairs.withColumnsRenamed({"id_a": "rental_a", "id_b": "rental_b"})


def double_booked_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan that overlaps others of the same inventory item, with its overlap count."""
    loans = _loan_periods(spark, data_dir)
    counts = date_ranges.count_overlaps(loans, ["inventory_id"], "rental_id")
    return counts.filter(col("overlaps") > 0)


def store_open_loans_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count end-of-day open loans of each store's inventory, for stock planning.

    Each known store's series runs from its first loan to the latest rental or return date overall.
    """
    star = RentalStar.read(spark, data_dir)
    periods = _loan_periods(spark, data_dir)
    max_date = periods.agg(F.max(greatest("from_date", "to_date"))).first()[0]
    daily = date_ranges.daily_coverage(
        star.with_copy(periods, "store_id"), ["store_id"], max_date
    )
    return daily.join(star.stores, "store_id", "left_semi").withColumnRenamed(
        "ranges", "loans_out"
    )


def _count_by(spark: SparkSession, data_dir: str, **keys: Column) -> DataFrame:
    cols = [key.alias(name) for name, key in keys.items()]
    return (
        read_table(spark, data_dir, "rentals")
        .groupBy(*cols)
        .agg(count("*").alias("rentals"))
    )


def _loan_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rentals").select(
        "rental_id",
        "customer_id",
        "inventory_id",
        col("rental_date").cast("date").alias("from_date"),
        col("return_date").cast("date").alias("to_date"),
    )

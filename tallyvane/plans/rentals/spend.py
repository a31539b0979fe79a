"""The customer spend export and the analyst reports that query its CSV files directly.

The export is denormalised: a customer's total for a film repeats for each rental and category.
The reports sum these rows without deduplicating them. For revenue that counts each payment once,
see :func:`tallyvane.plans.rentals.films.film_revenue`.

Each report reads the export from ``export_dir``, or first writes an unsorted one if it is unset.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_distinct, desc, when

from tallyvane.functions.strings import full_name
from tallyvane.operators.ordering import top_rows
from tallyvane.operators.skew import lookup_join
from tallyvane.plans.rentals.star import RentalStar, explode_categories
from tallyvane.scratch import materialize, scratch_path
from tallyvane.sources.csv_files import read_csv, write_csv

_ROWS_PER_SORTED_PARTITION = 500_000

EXPORT_SCHEMA = """
    film_title string, category_name string, customer_name string, rental_date timestamp_ntz,
    total_amount_paid decimal(28,2)"""


def build_spend_export(star: RentalStar, in_order: bool = False) -> DataFrame:
    """Return one row per rental and category, with the customer's total spend on that film.

    If ``in_order`` is true, sort by title, last name and rental date.
    """
    rentals = star.rentals.select(
        "rental_id", "inventory_id", "customer_id", "rental_date"
    )
    facts = materialize(
        star.with_copy(rentals, "film_id").drop("inventory_id"), "rented-films"
    )
    payments = star.payments.select("rental_id", "customer_id", "amount")
    totals = (
        lookup_join(payments, facts.select("rental_id", "film_id"), ["rental_id"])
        .groupBy("customer_id", "film_id")
        .agg(F.sum("amount").alias("total_amount_paid"))
    )
    # Join names to the totals to avoid hot keys: a customer has at most one total per film.
    names = star.rental_customers.select("customer_id", "first_name", "last_name")
    spend_df = lookup_join(
        facts, totals.join(names, "customer_id"), ["customer_id", "film_id"]
    )
    films = star.films.select("film_id", "title", explode_categories())
    df = lookup_join(spend_df, films, ["film_id"])
    if in_order:
        # Materialize first so range sampling does not run the last join twice. An explicit
        # partition count keeps partitions balanced regardless of how well some titles compress.
        sort_keys = ["title", asc_nulls_last("last_name"), "rental_date", "rental_id"]
        df = materialize(df.drop("customer_id", "film_id"), "spend")
        num_partitions = max(math.ceil(df.count() / _ROWS_PER_SORTED_PARTITION), 1)
        df = df.repartitionByRange(num_partitions, *sort_keys).sortWithinPartitions(
            *sort_keys
        )
    return df.select(
        col("title").alias("film_title"),
        col("category").alias("category_name"),
        full_name("first_name", "last_name").alias("customer_name"),
        "rental_date",
        "total_amount_paid",
    )


def customer_film_spend_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    in_order: bool = True,
) -> DataFrame:
    """Write the spend export as CSV and return a DataFrame that reads it back."""
    path = output_dir or scratch_path(spark, "spend-export")
    write_csv(build_spend_export(RentalStar.read(spark, data_dir), in_order), path)
    return read_csv(spark, path, EXPORT_SCHEMA)


def top_films_by_revenue(
    spark: SparkSession, data_dir: str, export_dir: str | None = None, n: int = 5
) -> DataFrame:
    """Return the top ``n`` titles by revenue in the export."""
    revenue = F.sum("total_amount_paid").alias("revenue")
    titles = (
        _load_spend_export(spark, data_dir, export_dir)
        .groupBy("film_title")
        .agg(revenue)
    )
    return top_rows(titles, [desc("revenue"), "film_title"], n)


def customers_per_category(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Count distinct customer names per category in the export, highest count first."""
    return (
        _load_spend_export(spark, data_dir, export_dir)
        .groupBy("category_name")
        .agg(count_distinct("customer_name").alias("customer_count"))
        .orderBy(desc("customer_count"), "category_name")
    )


def films_above_category_average(
    spark: SparkSession,
    data_dir: str,
    export_dir: str | None = None,
    category: str = "Action",
    per_film: bool = False,
) -> DataFrame:
    """Return titles in ``category`` with revenue above the category average, highest first.

    The average is computed over export rows, or over per-title revenue if ``per_film`` is true.
    """
    title_revenue = materialize(
        _load_spend_export(spark, data_dir, export_dir)
        .filter(col("category_name") == category)
        .groupBy("film_title", "category_name")
        .agg(
            F.sum("total_amount_paid").alias("revenue"), count("*").alias("export_rows")
        ),
        "title-revenue",
    )
    total = title_revenue.agg(F.sum("revenue")).scalar()
    denominator = title_revenue.agg(
        count("*") if per_film else F.sum("export_rows")
    ).scalar()
    # Multiplying instead of dividing keeps the comparison exact.
    above_average = title_revenue.filter(col("revenue") * denominator > total).drop(
        "export_rows"
    )
    return above_average.orderBy(desc("revenue"), "film_title")


def revenue_buckets(
    spark: SparkSession,
    data_dir: str,
    export_dir: str | None = None,
    low: int = 10,
    high: int = 50,
) -> DataFrame:
    """Count customer-title pairs with spend below, within and above ``[low, high]``.

    Buckets are sorted by descending count.
    """
    spend = col("spent")
    bucket = (
        when(spend < low, f"< ${low}")
        .when(spend <= high, f"${low} - ${high}")
        .otherwise(f"> ${high}")
    )
    return (
        _load_spend_export(spark, data_dir, export_dir)
        .groupBy("customer_name", "film_title")
        .agg(F.sum("total_amount_paid").alias("spent"))
        .groupBy(bucket.alias("revenue_bucket"))
        .agg(count("*").alias("pair_count"))
        .orderBy(desc("pair_count"), "revenue_bucket")
    )


def _load_spend_export(
    spark: SparkSession, data_dir: str, export_dir: str | None
) -> DataFrame:
    if export_dir:
        return read_csv(spark, export_dir, EXPORT_SCHEMA)
    return customer_film_spend_export(spark, data_dir, in_order=False)

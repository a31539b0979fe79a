"""Customer rental and spend reports. Customers are identified by ID, never by name."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit

from tallyvane.functions.strings import full_name
from tallyvane.operators.keyed import most_frequent
from tallyvane.operators.ordering import top_rows
from tallyvane.operators.skew import lookup_join
from tallyvane.plans.rentals.star import MONEY_TOTAL_TYPE, RentalStar
from tallyvane.scratch import materialize, scratch_path
from tallyvane.sources.csv_files import write_csv


def top_customers_by_rentals(
    spark: SparkSession, data_dir: str, n: int = 5
) -> DataFrame:
    """Return the top ``n`` customers by rental count, with their names where available."""
    star = RentalStar.read(spark, data_dir)
    counts = star.rentals.groupBy("customer_id").agg(count("*").alias("rental_count"))
    top_customers = materialize(
        top_rows(counts, [desc("rental_count"), "customer_id"], n), "best"
    )
    # Semi-join against the small top-n result first to avoid shuffling the customer table.
    names = star.rental_customers.join(top_customers, "customer_id", "left_semi")
    enriched = top_customers.join(names, "customer_id", "left").orderBy("position")
    return enriched.select(
        "position", "customer_id", "first_name", "last_name", "rental_count"
    )


def top_customers_by_spend(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the top ``n`` payers by total spend, excluding those with a null full name."""
    star = RentalStar.read(spark, data_dir)
    customers = (
        _named_customers(star).drop("store_id").filter(col("customer_name").isNotNull())
    )
    totals = customers.join(_spend_per_payer(star), "customer_id")
    return top_rows(totals, [desc("total_spend"), "customer_id"], n)


def top_customers_per_country_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 3
) -> DataFrame:
    """Export each country's top ``k`` customers by total payment, including ties, as a sorted CSV.

    Payments are attributed to the renter regardless of payer. The country comes from the renter's
    home store.
    """
    star = RentalStar.read(spark, data_dir)
    countries = star.stores.select("store_id", "country")
    totals = (
        star.with_payments(star.rentals)
        .groupBy("customer_id")
        .agg(F.sum("paid").cast(MONEY_TOTAL_TYPE).alias("total_payment"))
        .join(
            lookup_join(_named_customers(star), countries, ["store_id"]), "customer_id"
        )
        .select("country", "customer_id", "customer_name", "total_payment")
    )
    # Spark limits each task's rows to the top k ranks before shuffling by country.
    rank = F.rank().over(Window.partitionBy("country").orderBy(desc("total_payment")))
    ranked = totals.withColumn("country_rank", rank).filter(col("country_rank") <= k)
    top_customers = materialize(ranked, "best-customers")
    sorted_customers = top_customers.orderBy(
        "country", desc("total_payment"), "customer_id"
    )
    write_csv(
        sorted_customers.select("country", "customer_name", "total_payment"),
        output_dir or scratch_path(spark, "best-customers"),
    )
    return sorted_customers


def customer_rental_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's rental count, last rental date, total spend and favourite category.

    Each fact table is first aggregated to one row per customer to prevent join fan-out.
    """
    star = RentalStar.read(spark, data_dir)
    activity = star.rentals.groupBy("customer_id").agg(
        count("*").alias("rentals"), F.max("rental_date").alias("last_rental")
    )
    top_categories = most_frequent(
        star.with_category(star.rentals), ["customer_id"], "category"
    )
    return (
        star.rental_customers.join(activity, "customer_id", "left")
        .join(_spend_per_payer(star), "customer_id", "left")
        .join(top_categories, "customer_id", "left")
        .select(
            "customer_id",
            coalesce("rentals", lit(0)).alias("rentals"),
            "last_rental",
            "total_spend",
            col("category").alias("favourite_category"),
        )
    )


def _named_customers(star: RentalStar) -> DataFrame:
    name = full_name("first_name", "last_name").alias("customer_name")
    return star.rental_customers.select("customer_id", name, "store_id")


def _spend_per_payer(star: RentalStar) -> DataFrame:
    return star.payments.groupBy("customer_id").agg(
        F.sum("amount").alias("total_spend")
    )

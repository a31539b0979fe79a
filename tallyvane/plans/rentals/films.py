"""Rental volume, duration and customer reports by film and category."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    row_number,
    stack,
    try_divide,
)

from tallyvane.functions.numbers import rounded_ratio
from tallyvane.functions.times import elapsed_days, month_label, month_start
from tallyvane.operators.ordering import top_rows
from tallyvane.operators.reshaping import pivot_sum
from tallyvane.operators.skew import lookup_join, many_to_many_join
from tallyvane.plans.rentals.star import (
    MONEY_TOTAL_TYPE,
    RentalStar,
    explode_categories,
)
from tallyvane.scratch import materialize

# Categories that get their own column in the monthly pivot table.
GENRES = (
    "Action",
    "Adventure",
    "Biography",
    "Comedy",
    "Crime",
    "Fantasy",
    "Musical",
    "Mystery",
    "Romance",
    "Thriller",
    "War",
    "Western",
)

# 2^14 registers give a standard error of 0.8% in at most 16 KiB per sketch.
_SKETCH_SIZE_LOG2 = 14


def top_films_by_rentals(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` films by rental count. Films sharing a title are counted separately."""
    star = RentalStar.read(spark, data_dir)
    films = _aggregate_by_film(star, star.per_copy(count("*").alias("rentals")))
    return top_rows(
        films.select("film_id", "title", "rentals"), [desc("rentals"), "film_id"], n
    )


def film_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rental count and revenue per rented film, counting each payment exactly once."""
    star = RentalStar.read(spark, data_dir)
    item_metrics = (
        star.with_payments(star.rentals, "left")
        .groupBy("inventory_id")
        .agg(count("*").alias("rentals"), F.sum("paid").alias("paid"))
    )
    revenue = coalesce("paid", lit(0)).cast(MONEY_TOTAL_TYPE).alias("revenue")
    return _aggregate_by_film(star, item_metrics).select(
        "film_id", "title", "rentals", revenue
    )


def films_rented_together(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return each film's ``n`` most similar films by customer overlap ("customers also rented").

    ``similarity`` is the Jaccard index: customers who rented both films divided by those who rented
    either. Pairs are aggregated map-side, and a high-volume customer's pairs span multiple tasks.
    """
    star = RentalStar.read(spark, data_dir)
    rentals = star.with_copy(
        star.rentals.select("inventory_id", "customer_id"), "film_id"
    )
    matched = lookup_join(
        rentals, star.films.select("film_id"), ["film_id"], "left_semi"
    )
    customer_films = materialize(
        matched.select("customer_id", "film_id").distinct(), "audiences"
    )
    customer_counts = materialize(
        customer_films.groupBy("film_id").count(), "audience-sizes"
    )
    other_films = customer_films.withColumnRenamed("film_id", "other_film_id")
    pairs = (
        many_to_many_join(customer_films, other_films, ["customer_id"], col("film_id"))
        .filter(col("film_id") < col("other_film_id"))
        .groupBy("film_id", "other_film_id")
        .agg(count("*").alias("shared_customers"))
        .join(customer_counts.toDF("film_id", "own"), "film_id")
        .join(customer_counts.toDF("other_film_id", "other"), "other_film_id")
    )
    overlap = col("shared_customers")
    symmetric_pairs = stack(
        lit(2), "film_id", "other_film_id", "other_film_id", "film_id"
    )
    rank_window = Window.partitionBy("film_id").orderBy(
        desc("similarity"), "other_film_id"
    )
    return (
        pairs.withColumn("similarity", overlap / (col("own") + col("other") - overlap))
        .select(
            symmetric_pairs.alias("film_id", "other_film_id"), overlap, "similarity"
        )
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= n)
        .select("film_id", "position", "other_film_id", overlap, "similarity")
    )


def category_rental_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's rental count and percentage of the all-category total, descending."""
    star = RentalStar.read(spark, data_dir)
    counts = _aggregate_by_category(star, star.per_copy(count("*").alias("rentals")))
    total = counts.agg(F.sum("rentals")).scalar()
    shares = counts.withColumn(
        "percentage", rounded_ratio(col("rentals") * 100, total, 1)
    )
    return shares.orderBy(desc("rentals"), "category")


def rental_duration_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean rental days per category, longest first, excluding unreturned rentals."""
    star = RentalStar.read(spark, data_dir)
    item_metrics = star.per_copy(
        F.sum(elapsed_days(col("rental_date"), col("return_date"))).alias("days"),
        count("return_date").alias("returned_rentals"),
    )
    avg_days = try_divide("days", "returned_rentals").alias("avg_duration_days")
    durations = _aggregate_by_category(star, item_metrics).select(
        "category", avg_days, "returned_rentals"
    )
    return durations.orderBy(desc_nulls_last("avg_duration_days"), "category")


def genre_month_pivot(
    spark: SparkSession, data_dir: str, genres: Sequence[str] = GENRES
) -> DataFrame:
    """Pivot monthly rental counts by genre, grouping unlisted categories under ``other``."""
    counts = (
        _monthly_rentals(RentalStar.read(spark, data_dir))
        .count()
        .withColumn("rental_month", month_label(col("month")))
    )
    genre_columns = {genre: genre.lower() for genre in genres}
    pivoted = pivot_sum(
        counts, "rental_month", "category", "count", genre_columns, rest="other"
    )
    return pivoted.orderBy("rental_month")


def approx_customers_per_category_month(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Estimate distinct customers per category and month, plus an all-time rollup (month ``all``).

    Only HyperLogLog sketches are shuffled. The rollup is the union of the monthly sketches.
    """
    monthly_sketches = _monthly_rentals(RentalStar.read(spark, data_dir)).agg(
        count("*").alias("rentals"),
        hll_sketch_agg("customer_id", _SKETCH_SIZE_LOG2).alias("customers"),
    )
    periods = explode(array(month_label(col("month")), lit("all")))
    return (
        monthly_sketches.withColumn("month", periods)
        .groupBy("category", "month")
        .agg(
            F.sum("rentals").alias("rentals"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
    )


def _monthly_rentals(star: RentalStar) -> GroupedData:
    month = month_start(col("rental_date")).alias("month")
    return star.with_category(star.rentals).groupBy("category", month)


def _sum_metrics(item_metrics: DataFrame) -> list[Column]:
    return [
        F.sum(name).alias(name)
        for name in item_metrics.columns
        if name != "inventory_id"
    ]


def _aggregate_by_film(star: RentalStar, item_metrics: DataFrame) -> DataFrame:
    """Sum inventory item metrics by film, dropping items with no matching film."""
    joined = item_metrics.join(star.inventory, "inventory_id")
    return (
        joined.groupBy("film_id")
        .agg(*_sum_metrics(item_metrics))
        .join(star.films, "film_id")
    )


def _aggregate_by_category(star: RentalStar, item_metrics: DataFrame) -> DataFrame:
    """Sum inventory item metrics by category, counting each film in all of its categories."""
    film_metrics = _aggregate_by_film(star, item_metrics).select(
        "*", explode_categories()
    )
    return film_metrics.groupBy("category").agg(*_sum_metrics(item_metrics))

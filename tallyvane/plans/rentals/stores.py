"""Store-level metrics. Each rental is attributed to the store that owns the inventory item."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if, lit

from tallyvane.functions.times import month_label, month_start
from tallyvane.plans.rentals.star import MONEY_TOTAL_TYPE, RentalStar


def revenue_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the payments for rentals of each store's inventory, excluding unknown stores."""
    star = RentalStar.read(spark, data_dir)
    return (
        star.with_payments(star.rentals)
        .groupBy("inventory_id")
        .agg(F.sum("paid").alias("paid"))
        .join(star.inventory, "inventory_id")
        .groupBy("store_id")
        .agg(F.sum("paid").cast(MONEY_TOTAL_TYPE).alias("total_revenue"))
        .join(star.stores.select("store_id"), "store_id")
        .orderBy("store_id")
    )


def store_monthly_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rentals, distinct customers, open loans and revenue by store and rental month."""
    star = RentalStar.read(spark, data_dir)
    return (
        star.with_payments(star.with_copy(star.rentals, "store_id"), "left")
        .groupBy("store_id", month_start(col("rental_date")).alias("month"))
        .agg(
            count("*").alias("rentals"),
            count_distinct("customer_id").alias("customers"),
            count_if(col("return_date").isNull()).alias("unreturned"),
            coalesce(F.sum("paid"), lit(0)).cast(MONEY_TOTAL_TYPE).alias("revenue"),
        )
        .join(star.stores, "store_id")
        .withColumn("month", month_label(col("month")))
        .select(
            "store_id",
            "month",
            "country",
            "rentals",
            "customers",
            "unreturned",
            "revenue",
        )
    )

"""Materialized views and column defaults for catalog tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tallyvane.functions.numbers import finite_or_null
from tallyvane.functions.times import timestamp_ntz_literal
from tallyvane.sources.catalog import NamedTable, MaterializedView, ensure_database
from tallyvane.sources.tables import read_table


def order_summary(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return order count and spend per customer. Spend is null if there are no finite prices."""
    totals = orders.groupBy(col("o_custkey").alias("customer_id")).agg(
        count("*").alias("total_orders"),
        F.sum(finite_or_null(col("o_totalprice"))).alias("total_spent"),
    )
    names = customers.select(
        col("c_custkey").alias("customer_id"), col("c_name").alias("name")
    )
    return names.join(totals, "customer_id", "left").fillna({"total_orders": 0})


def order_summary_refresh(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    cutoff: datetime = datetime(1996, 1, 1),
) -> DataFrame:
    """Compare the materialized order summary before and after a refresh with newer orders."""
    database = ensure_database(spark, database)
    customers = read_table(spark, data_dir, "customer")
    source = read_table(spark, data_dir, "orders").select(
        "o_custkey", "o_totalprice", "o_orderdate"
    )
    before_cutoff = coalesce(
        col("o_orderdate") < timestamp_ntz_literal(cutoff), lit(False)
    )
    orders = NamedTable(spark, database, "orders")
    summary = MaterializedView(
        NamedTable(spark, database, "order_summary"),
        lambda: order_summary(customers, orders.read()),
    )

    orders.replace(source.filter(before_cutoff))
    summary.refresh()
    orders.append(source.filter(~before_cutoff))
    stale_summary = summary.read().withColumnsRenamed(
        {"total_orders": "stale_orders", "total_spent": "stale_spent"}
    )
    summary.refresh()
    return stale_summary.join(summary.read().drop("name"), "customer_id")


def append_live_data(
    batch: DataFrame, database: str, load_ts: datetime | None = None
) -> DataFrame:
    """Append a batch to ``live_data``, creating the table if needed, and return its contents.

    If the batch omits ``created_at``, the column default applies. The default is defined at table
    creation as either the time of each append or, for a backfill, the given ``load_ts``.
    """
    table = NamedTable(batch.sparkSession, database, "live_data")
    default = "localtimestamp()" if load_ts is None else f"TIMESTAMP_NTZ '{load_ts}'"
    table.create_if_absent(
        f"id bigint, value double, created_at timestamp_ntz DEFAULT {default}"
    )
    table.append(batch)
    return table.read()

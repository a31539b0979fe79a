"""Publish the rental tables to a catalog database for SQL users and dashboards."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tallyvane.plans.rentals.star import RentalStar
from tallyvane.session import run_concurrently
from tallyvane.sources.catalog import NamedTable, ensure_database, load_tables
from tallyvane.sources.tables import read_table_with_merged_schema


def table_shapes(spark: SparkSession, database: str) -> DataFrame:
    """Return the row and column counts of every table in a database."""
    shapes = [
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
        )
        for name, df in load_tables(spark, database).items()
    ]
    return reduce(DataFrame.union, shapes)


def rental_database_load(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Create or overwrite the six rental tables and return the database's table shapes."""
    database = ensure_database(spark, database)
    load_tasks = [
        partial(
            NamedTable(spark, database, name).replace,
            read_table_with_merged_schema(spark, data_dir, name),
        )
        for name in RentalStar.read(spark, data_dir).by_name()
    ]
    run_concurrently(spark, *load_tasks)
    return table_shapes(spark, database)


def rental_wide_table(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Write and return ``rental_wide``: rentals denormalized with inventory, film and category."""
    star = RentalStar.read(spark, data_dir)
    table = NamedTable(spark, ensure_database(spark, database), "rental_wide")
    table.replace(
        star.with_category(star.rentals).select(
            "rental_id",
            "category",
            "rental_date",
            "return_date",
            "customer_id",
            "inventory_id",
            "store_id",
            "film_id",
            "title",
        )
    )
    return table.read()

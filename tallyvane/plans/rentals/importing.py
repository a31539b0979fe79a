"""Import a normalized rental database into the six-table star schema used by the reports.

The source stores film categories in a junction table and store locations across the address, city
and country tables. Denormalizing them once at import saves five joins in every report.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, collect_set, sort_array

from tallyvane.operators.skew import lookup_join
from tallyvane.plans.rentals.star import RentalStar
from tallyvane.scratch import materialize
from tallyvane.session import run_concurrently
from tallyvane.sources.jdbc import Database
from tallyvane.sources.tables import write_table

# Maps each source table to the integer column used to partition its JDBC read.
SOURCE_TABLES = {
    "rental": "rental_id",
    "payment": "payment_id",
    "inventory": "inventory_id",
    "customer": "customer_id",
    "film": "film_id",
    "film_category": "film_id",
    "category": "category_id",
    "store": "store_id",
    "address": "address_id",
    "city": "city_id",
    "country": "country_id",
}


def build_star_schema(source: Mapping[str, DataFrame]) -> RentalStar:
    """Build the rental star schema from the ``SOURCE_TABLES``.

    Films with no matching category get an empty array. Stores with no matching country are
    dropped, so the reports treat them as unknown.
    """

    def join_parent(df: DataFrame, parent_table: str, *columns: str) -> DataFrame:
        join_key = SOURCE_TABLES[parent_table]
        return lookup_join(
            df, source[parent_table].select(join_key, *columns), [join_key]
        )

    # Each film's array is bounded by the size of the category table.
    film_categories = (
        join_parent(source["film_category"], "category", "name")
        .groupBy("film_id")
        .agg(sort_array(collect_set("name")).alias("categories"))
    )
    films = source["film"].join(film_categories, "film_id", "left")
    stores = join_parent(source["store"], "address", "address", "city_id")
    return RentalStar(
        rentals=source["rental"],
        payments=source["payment"],
        inventory=source["inventory"],
        films=films.withColumn("categories", coalesce("categories", array())),
        rental_customers=source["customer"],
        stores=join_parent(
            join_parent(stores, "city", "city", "country_id"), "country", "country"
        ),
    )


def import_rentals(spark: SparkSession, source: Database, output_dir: str) -> None:
    """Import a rental database into ``output_dir``, reading each source table once."""
    staged_tables = {
        name: materialize(
            source.read_query(spark, f"SELECT * FROM {name}", partition_column), name
        )
        for name, partition_column in SOURCE_TABLES.items()
    }
    tables = build_star_schema(staged_tables).by_name()
    run_concurrently(
        spark,
        *(partial(write_table, tables[name], output_dir, name) for name in tables),
    )

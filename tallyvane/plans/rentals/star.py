"""The six tables of the rental star schema and the joins shared across reports.

Foreign keys are not enforced, so inner joins drop orphaned rows.
"""

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, array_distinct, explode

from tallyvane.operators.skew import lookup_join
from tallyvane.sources.tables import read_table

# Data type for summed payment amounts.
MONEY_TOTAL_TYPE = "decimal(28,2)"


def explode_categories() -> Column:
    """Explode a film's ``categories`` into one ``category`` row per distinct non-null value."""
    return explode(array_distinct(array_compact("categories"))).alias("category")


@dataclass(frozen=True)
class RentalStar:
    """DataFrames for the tables in the rental star schema."""

    rentals: DataFrame
    payments: DataFrame
    inventory: DataFrame
    films: DataFrame
    rental_customers: DataFrame
    stores: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "RentalStar":
        """Read the rental tables from ``data_dir``."""
        return cls(*(read_table(spark, data_dir, field.name) for field in fields(cls)))

    def by_name(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by table name."""
        return {field.name: getattr(self, field.name) for field in fields(self)}

    def with_copy(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add the given inventory columns to ``df`` by joining on ``inventory_id``."""
        return lookup_join(
            df, self.inventory.select("inventory_id", *columns), ["inventory_id"]
        )

    def with_category(self, df: DataFrame) -> DataFrame:
        """Join store, film and title via ``inventory_id``, with one row per ``category``."""
        films = self.films.select("film_id", "title", explode_categories())
        return lookup_join(
            self.with_copy(df, "store_id", "film_id"), films, ["film_id"]
        )

    def per_copy(self, *aggregates: Column) -> DataFrame:
        """Pre-aggregate rentals by ``inventory_id`` so joins are cheap and have no hot keys."""
        return self.rentals.groupBy("inventory_id").agg(*aggregates)

    def with_payments(self, rentals: DataFrame, how: str = "inner") -> DataFrame:
        """Add each rental's total ``paid`` by any payer. The join key is unique on both sides."""
        payment_totals = self.payments.groupBy("rental_id").agg(
            F.sum("amount").alias("paid")
        )
        return rentals.join(payment_totals, "rental_id", how)

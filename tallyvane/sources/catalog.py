"""Named tables in the session's catalog.

Every table is an external Parquet table. Replacing one writes to a new directory and then switches
the table location, so readers never see a partial write, a failed write leaves the previous version
intact, and a table can be rebuilt from its own rows. Previous versions are not deleted.
"""

import atexit
from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyvane.scratch import scratch_path
from tallyvane.sources import folders


def ensure_database(
    spark: SparkSession, name: str | None = None, location: str | None = None
) -> str:
    """Create a database if it does not exist, and return its name.

    If ``name`` is omitted, create a scratch database that lasts until the application exits.
    """
    if name is None:
        return _create_scratch_database(spark)
    location_clause = f" LOCATION {_text(location)}" if location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)}{location_clause}"
    )
    return name


def load_tables(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """Return a DataFrame for each non-temporary table in a database, keyed by name."""
    table_rows = spark.sql(f"SHOW TABLES IN {_quote_identifier(database)}").collect()
    names = sorted(row.tableName for row in table_rows if not row.isTemporary)
    return {name: NamedTable(spark, database, name).read() for name in names}


@dataclass(frozen=True)
class NamedTable:
    """A catalog table identified by ``name`` in an existing ``database``."""

    spark: SparkSession
    database: str
    name: str

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self._qualified)

    def read(self) -> DataFrame:
        """Return the current rows. The DataFrame is unaffected if the table is replaced later."""
        return self.spark.table(self._qualified)

    def create_if_absent(self, schema_ddl: str) -> None:
        """Create an empty table if none exists. ``schema_ddl`` may include ``DEFAULT`` clauses."""
        if not self.exists():
            location = self._new_location()
            folders.make_folder(self.spark, location)
            self._register(schema_ddl, location)

    def append(self, df: DataFrame) -> None:
        """Append rows by column name. Columns missing from ``df`` use their declared defaults."""
        self.spark.sql(
            f"INSERT INTO {self._qualified} BY NAME SELECT * FROM {{rows}}", rows=df
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, creating it if needed."""
        table_exists = self.exists()
        if (
            table_exists
            and self.spark.catalog.getTable(self._qualified).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"{self._qualified} is not an external table; it is left as it is."
            )
        location = self._new_location()
        df.write.parquet(location)
        if table_exists and self.read().dtypes == df.dtypes:
            self.spark.sql(
                f"ALTER TABLE {self._qualified} SET LOCATION {_text(location)}"
            )
            return
        if table_exists:
            self.spark.sql(f"DROP TABLE {self._qualified}")
        self._register(df.schema.toNullable().toDDL(), location)

    def add_column(self, name: str, data_type: str) -> None:
        """Add a column if it is missing, without rewriting data. It is null for existing rows."""
        if name not in self.read().columns:
            column_ddl = f"{_quote_identifier(name)} {data_type}"
            self.spark.sql(f"ALTER TABLE {self._qualified} ADD COLUMNS ({column_ddl})")

    @property
    def _qualified(self) -> str:
        return f"{_quote_identifier(self.database)}.{_quote_identifier(self.name)}"

    def _new_location(self) -> str:
        database_uri = self.spark.catalog.getDatabase(
            _quote_identifier(self.database)
        ).locationUri
        return f"{database_uri}/{self.name}/{uuid4().hex}"

    def _register(self, schema_ddl: str, location: str) -> None:
        self.spark.sql(
            f"CREATE TABLE {self._qualified} ({schema_ddl}) USING parquet LOCATION {_text(location)}"
        )


@dataclass(frozen=True)
class MaterializedView:
    """A persisted query result that reflects the data as of its last refresh."""

    table: NamedTable
    query: Callable[[], DataFrame]

    def refresh(self) -> None:
        """Rerun the query and overwrite the persisted result."""
        self.table.replace(self.query())

    def read(self) -> DataFrame:
        """Return the persisted result."""
        return self.table.read()


def _create_scratch_database(spark: SparkSession) -> str:
    name = ensure_database(
        spark, f"scratch_{uuid4().hex}", scratch_path(spark, "database")
    )

    def drop_database() -> None:
        if SparkSession.getActiveSession():
            spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")

    # A persistent metastore would still list the database after its scratch directory is deleted.
    if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
        atexit.register(drop_database)
    return name


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"

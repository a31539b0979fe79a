"""Read and write CSV with a header, using a dialect that round-trips every value.

Quotes are doubled as in RFC 4180 and leading and trailing whitespace is preserved. Null is written
as an empty field and an empty string as ``""``.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_DIALECT = {
    "header": "true",
    "escape": '"',
    # This defaults to the NUL character, which would then be dropped from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Values may contain line breaks, which makes files non-splittable, so keep each file small.
ROWS_PER_FILE = 1_000_000


def write_csv(rows: DataFrame, path: str, separator: str = ",") -> None:
    """Write CSV files to a new directory. Sorted rows stay sorted in file name order."""
    rows.write.options(
        **_DIALECT,
        sep=separator,
        maxRecordsPerFile=ROWS_PER_FILE,
        timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        timeZone="UTC",
    ).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    separator: str = ",",
    one_line_rows: bool = False,
) -> DataFrame:
    """Read CSV files, inferring the schema unless one is given.

    A header that does not match the schema, or a value of the wrong type, raises an error.
    By default each file is read by one task. Set ``one_line_rows`` if no value contains a line
    break, so that large files can be split across tasks.
    """
    reader = spark.read.options(
        **_DIALECT,
        sep=separator,
        multiLine=not one_line_rows,
        mode="FAILFAST",
        enforceSchema=False,
        timeZone="UTC",
        # Empty fields are always null. With the default nullValue, a quoted "" would be null too.
        nullValue=uuid4().hex,
    )
    return (
        reader.schema(schema) if schema else reader.option("inferSchema", True)
    ).csv(path)


def query_csv(
    spark: SparkSession,
    path: str,
    sql: str,
    schema: StructType | str | None = None,
    one_line_rows: bool = False,
) -> DataFrame:
    """Run a SQL query directly on CSV files, referenced in the query as ``{csv}``."""
    return spark.sql(
        sql, csv=read_csv(spark, path, schema, one_line_rows=one_line_rows)
    )

"""Read single-document JSON files and write JSON Lines.

A task reads one document at a time, so large datasets should be split across many files. A missing
path raises when the DataFrame is created; a malformed file raises at read time, naming the file.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, explode, lit, raise_error
from pyspark.sql.types import StructType

from tallyvane.functions.json_values import parse_map


def read_json_arrays(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read ``[{...}, {...}]`` files as one row per element, ignoring fields not in the schema."""
    return spark.read.schema(schema).json(path, multiLine=True, mode="FAILFAST")


def read_keyed_json(
    spark: SparkSession, path: str, schema: str, key: str | None = None
) -> DataFrame:
    """Read ``{"name1": {...}, "name2": {...}}`` files as one row per record.

    Each record's key is returned as ``record_key``. Pass ``key`` to filter on it.
    """
    records = parse_map(col("value"), StructType.fromDDL(schema))
    parse_error = raise_error(concat(lit("Not a JSON object of records: "), "file"))
    rows = (
        spark.read.text(path, wholetext=True)
        .withColumn("file", col("_metadata.file_path"))
        .select(explode(coalesce(records, parse_error)).alias("record_key", "record"))
        .select("record_key", "record.*")
    )
    return rows if key is None else rows.filter(col("record_key") == key)


def write_json_lines(rows: DataFrame, path: str) -> DataFrame:
    """Write JSON Lines, including null fields, and return a DataFrame that reads the files back."""
    rows.write.json(path, ignoreNullFields=False)
    return rows.sparkSession.read.schema(rows.schema).json(path, mode="FAILFAST")

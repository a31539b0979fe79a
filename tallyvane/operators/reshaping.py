"""Reshape DataFrames by conforming to a schema, pivoting or expanding ranges."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    least,
    lit,
    raise_error,
    sequence,
    when,
)
from pyspark.sql.types import StructType

# Maximum number of integers that `expand_range` generates per block.
_BLOCK_SIZE = 4096


def conform_to_schema(df: DataFrame, schema_ddl: str) -> DataFrame:
    """Select the columns declared in ``schema_ddl``, in order, and cast them to its types."""
    schema = StructType.fromDDL(schema_ddl)
    return df.select([col(field.name).cast(field.dataType) for field in schema])


def pivot_sum(
    df: DataFrame,
    index_col: str,
    pivot_col: str,
    value_col: str,
    column_names: Mapping[Any, str],
    rest: str,
) -> DataFrame:
    """Pivot on ``pivot_col`` and sum ``value_col``, returning one row per ``index_col`` value.

    ``column_names`` maps pivot values to output column names. Unmapped pivot values are summed
    into the column named by ``rest``, and empty cells are 0.
    """

    def sum_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col(value_col))), lit(0))

    agg_exprs = [
        sum_where(col(pivot_col) == label).alias(name)
        for label, name in column_names.items()
    ]
    is_unmapped = ~coalesce(col(pivot_col).isin(*column_names), lit(False))
    return df.groupBy(index_col).agg(*agg_exprs, sum_where(is_unmapped).alias(rest))


def pivot_values(
    df: DataFrame,
    index_col: str,
    pivot_col: str,
    value_col: str,
    column_names: Mapping[Any, str],
) -> DataFrame:
    """Pivot ``value_col`` to wide format without summing; empty cells are null.

    ``column_names`` maps the pivot values to include to output column names. The job fails if the
    input has a duplicate (``index_col``, ``pivot_col``) pair.
    """
    cell_key = concat_ws(
        ", ", col(index_col).cast("string"), col(pivot_col).cast("string")
    )
    duplicate_error = raise_error(
        concat(lit("The long form holds a cell twice: "), cell_key)
    )
    unique_value = when(count("*") > 1, duplicate_error).otherwise(F.max(value_col))
    cells_df = df.groupBy(index_col, pivot_col).agg(
        array(unique_value).alias("_checked")
    )
    # The generator forces the duplicate check to run for every cell, even those not in the output.
    validated_df = cells_df.select(
        index_col, pivot_col, explode("_checked").alias(value_col)
    )
    return validated_df.groupBy(index_col).agg(
        *(
            F.max(when(col(pivot_col) == label, col(value_col))).alias(name)
            for label, name in column_names.items()
        )
    )


def expand_range(
    df: DataFrame, start: Column, end: Column, output_col: str
) -> DataFrame:
    """Repeat each row for every integer in ``[start, end]``, added as ``output_col``.

    The integers are generated in blocks, so a range of any length fits in memory.
    """
    block_start = col("_block")
    return (
        df.withColumn("_block", explode(sequence(start, end, lit(_BLOCK_SIZE))))
        .withColumn(
            output_col,
            explode(sequence(block_start, least(block_start + (_BLOCK_SIZE - 1), end))),
        )
        .drop("_block")
    )

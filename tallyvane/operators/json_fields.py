"""Extract typed columns from a column of JSON strings."""

import re
from collections import defaultdict
from collections.abc import Sequence
from functools import cache, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, inline, lit, struct, when
from pyspark.sql.types import StructType

from tallyvane.functions.json_values import (
    has_key,
    parse_struct,
    parse_variant,
    resembles_json_value,
    extract_typed_value,
    extract_value_text,
)


class JsonField(NamedTuple):
    """A field in a declared schema: its output column name, data type and JSON path."""

    name: str
    data_type: str
    path: str

    @property
    def steps(self) -> list[str | int]:
        """The keys and array indexes along the path."""
        return [
            key or int(index)
            for index, key in re.findall(r"\[(\d+)]|([^.\[]+)", self.path)
        ]


def with_json_fields(
    df: DataFrame, column: str, schema: Sequence[JsonField]
) -> DataFrame:
    """Add the declared fields and ``is_object``, which is true if the text is one JSON object.

    A field that is missing, null or of the wrong type is null and does not affect the others.
    Supports streaming DataFrames.

    Every document is parsed against the schema. Only those that do not clearly match are reparsed
    as a variant, which preserves each value's original type but is several times slower.
    """
    parsed, variant, fields = _build_parse_expressions(column, tuple(schema))
    # A filter cannot be pushed below a generator. Without `inline`, Catalyst would copy the
    # parsing into each downstream predicate on a field, and parse every document many times.
    return (
        df.withColumn("_parsed", parsed)
        .withColumn("_variant", variant)
        .withColumn("_fields", fields)
        .select(*df.columns, inline(array("_fields")))
    )


def filter_by_json_key(
    df: DataFrame, column: str, key: str, output_col: str
) -> DataFrame:
    """Return the rows holding a JSON object with the top-level ``key``, even if its value is null.

    The value is added as ``output_col``. Strings are unquoted, and other values are returned as
    JSON text with their original number formatting.
    """
    return df.filter(has_key(col(column), key)).withColumn(
        output_col, extract_value_text(col(column), key)
    )


@cache
def _build_parse_expressions(
    column: str, schema: tuple[JsonField, ...]
) -> tuple[Column, Column, Column]:
    """Build the ``_parsed``, ``_variant`` and ``_fields`` expressions.

    Cached because they are too large to rebuild for every batch.
    """
    parsed = col("_parsed")
    variant = col("_variant")
    raw_json = col(column)
    ambiguity_checks = [
        resembles_json_value(_get_nested_field(parsed, f))
        for f in schema
        if f.data_type == "string"
    ]
    struct_fields = [
        _get_nested_field(parsed, field).alias(field.name) for field in schema
    ]
    variant_fields = [
        extract_typed_value(variant, f.path, f.data_type).alias(f.name) for f in schema
    ]
    fields = when(
        variant.isNull(), struct(parsed.isNotNull().alias("is_object"), *struct_fields)
    ).otherwise(struct(lit(True).alias("is_object"), *variant_fields))
    return (
        parse_struct(raw_json, StructType.fromDDL(_build_nested_ddl(schema))),
        when(reduce(or_, ambiguity_checks, parsed.isNull()), parse_variant(raw_json)),
        fields,
    )


def _get_nested_field(value: Column, field: JsonField) -> Column:
    for step in field.steps:
        value = get(value, step) if isinstance(step, int) else value[step]
    return value


def _build_nested_ddl(fields: Sequence[JsonField], depth: int = 0) -> str:
    """Build the DDL type for ``fields``, whose paths share their first ``depth`` steps."""
    first_field = fields[0]
    if len(first_field.steps) == depth:
        return first_field.data_type
    if isinstance(first_field.steps[depth], int):
        return f"array<{_build_nested_ddl(fields, depth + 1)}>"
    fields_by_key = defaultdict(list)
    for field in fields:
        fields_by_key[field.steps[depth]].append(field)
    members = (
        f"`{key}`: {_build_nested_ddl(children, depth + 1)}"
        for key, children in fields_by_key.items()
    )
    return f"struct<{', '.join(members)}>"

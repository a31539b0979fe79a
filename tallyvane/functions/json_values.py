"""Strict JSON parsing.

Spark's parsers stop after the first JSON value and ignore trailing content. These functions parse
``[text, checksum]`` instead: if the second element is the checksum, the input contains exactly one
JSON value.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    map_contains_key,
    regexp_replace,
    replace,
    schema_of_variant,
    substring_index,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

# Variant types accepted for each declared column type.
_ACCEPTED_VARIANT_TYPES = {
    "string": ("STRING",),
    "boolean": ("BOOLEAN",),
    "int": ("BIGINT",),
    "bigint": ("BIGINT",),
    "double": ("BIGINT", "DECIMAL", "DOUBLE"),
}

# Matches serialised non-string JSON values. Numbers that overflow are serialised in quotes.
_NON_STRING_PATTERN = r'\A(?:[\[{"]|(?:-?[0-9.]++(?:[eE][-+]?[0-9]++)?|true|false)\z)'

# Captures the text before the next number outside a string (group 1) and the number (group 2).
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)([-0-9][-+0-9.eE]*+)'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}


def parse_struct(text: Column, schema: StructType) -> Column:
    """Parse ``text`` as a struct; return null unless it is one JSON object matching ``schema``.

    String fields accept any value and store it as JSON text; see :func:`resembles_json_value`.
    """
    checksum = xxhash64(text).cast("string")
    # Padding avoids a collision with schema fields. The string type tolerates one with input keys.
    checksum_field = "_checksum" + "_" * max(map(len, schema.names))

    def unwrap(pair: Column) -> Column:
        return when(
            get(pair, 1)[checksum_field] == checksum, pair[0].dropFields(checksum_field)
        )

    element_type = StructType(list(schema)).add(checksum_field, "string")
    return _evaluate_once(
        _parse_pair(
            text,
            _concat_as_string(f'{{"{checksum_field}":"', checksum, '"}'),
            element_type,
        ),
        unwrap,
    )


def extract_value_text(text: Column, key: str) -> Column:
    """Extract a top-level value from a valid JSON object: strings unquoted, other types as JSON.

    Spark would convert numbers to doubles. To preserve their digits, numbers are quoted and wrapped
    in sentinels that cannot occur in the input by chance, then unwrapped after parsing.
    """

    def extract_with_sentinel(sentinel: Column) -> Column:
        quoted = regexp_replace(
            text,
            _NEXT_NUMBER_PATTERN,
            _concat_as_string('$1"', sentinel, "$2", sentinel, '"'),
        )
        value = parse_struct(quoted, StructType().add(key, "string"))[key]
        return replace(
            replace(
                replace(value, _concat_as_string('"', sentinel)),
                _concat_as_string(sentinel, '"'),
            ),
            sentinel,
        )

    return _evaluate_once(
        _concat_as_string("<", xxhash64(text), ">"), extract_with_sentinel
    )


def parse_map(text: Column, value_type: DataType) -> Column:
    """Parse ``text`` as a map; return null unless it is one JSON object of ``value_type`` values."""
    checksum = xxhash64(text).cast("string")

    def unwrap(pair: Column) -> Column:
        return when(map_contains_key(get(pair, 1), checksum), pair[0])

    element_type = MapType(StringType(), value_type)
    return _evaluate_once(
        _parse_pair(text, _concat_as_string('{"', checksum, '":null}'), element_type),
        unwrap,
    )


def parse_variant(text: Column) -> Column:
    """Parse ``text`` as a variant; return null unless it is exactly one JSON object."""
    checksum = xxhash64(text)

    def unwrap(pair: Column) -> Column:
        checksum_matches = try_variant_get(pair, "$[1]", "bigint") == checksum
        return when(checksum_matches, try_variant_get(pair, "$[0]", "variant"))

    parsed_pair = try_parse_json(_concat_as_string("[", text, ",", checksum, "]"))
    return when(text.rlike(r"\A\s*\{"), _evaluate_once(parsed_pair, unwrap))


def extract_typed_value(variant: Column, path: str, data_type: str) -> Column:
    """Return the value at a path like ``weather[0].id``, or null if missing or of another type."""
    value = try_variant_get(variant, f"$.{path}", "variant")
    variant_type = substring_index(schema_of_variant(value), "(", 1)
    return when(
        variant_type.isin(*_ACCEPTED_VARIANT_TYPES[data_type]),
        try_variant_get(value, "$", data_type),
    )


def resembles_json_value(text: Column) -> Column:
    """Check whether a string field could be a serialised number, boolean, array or object."""
    return text.rlike(_NON_STRING_PATTERN)


def has_key(text: Column, key: str) -> Column:
    """Check whether ``text`` is a JSON object with top-level ``key``, even if its value is null."""
    is_valid = parse_struct(text, StructType().add(key, "string")).isNotNull()
    return is_valid & array_contains(json_object_keys(text), key)


def _parse_pair(first: Column, second: Column, element_type: DataType) -> Column:
    """Parse ``[first, second]`` as an array; on any error, return null, not a partial result."""
    parsed = from_json(
        _concat_as_string('{"pair":[', first, ",", second, "]}"),
        StructType().add("pair", ArrayType(element_type)).add("rejected", "string"),
        _STRICT_JSON_OPTIONS,
    )
    return _evaluate_once(
        parsed, lambda record: when(record["rejected"].isNull(), record["pair"])
    )


def _concat_as_string(*parts: Column | str) -> Column:
    return concat(*(lit(part).cast("string") for part in parts))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]

"""Column expressions for names, email validation, tokenization and key-value parsing."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    collate,
    concat,
    create_map,
    get,
    lit,
    lower,
    map_concat,
    map_contains_key,
    regexp_extract_all,
    replace,
    split,
    when,
)

# Matches a run of Unicode letters, marks and numbers, or any other single non-whitespace character.
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|\P{IsWhite_Space}"

# Matches local@domain.suffix. Each part stops at the first separator that can end it, and possessive
# quantifiers prevent backtracking, so matching takes linear time even on adversarial input.
_EMAIL_PATTERN = r"\A\S[^\s@]*+@\S[^\s.]*+\.\S++\z"

# Matches "key"=>"value" or "key"=>NULL.
_KEY_VALUE_PATTERN = r'"[^"]*+"=>(?:"[^"]*+"|NULL)'


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Concatenate first and last name with a space; return null if either is null."""
    return concat(first_name, lit(" "), last_name)


def lower_case(text: Column | str) -> Column:
    """Lowercase using Unicode rules. Plain ``lower`` uses the JVM locale for non-ASCII text."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def is_email(text: Column) -> Column:
    """Check whether the entire string has the form ``a@b.c`` with no whitespace."""
    return text.rlike(_EMAIL_PATTERN)


def words(text: Column) -> Column:
    """Remove full stops and split on single spaces, keeping empty strings."""
    return split(replace(text, lit("."), lit("")), " ")


def tokens(text: Column) -> Column:
    """Tokenize text into words and individual punctuation marks, preserving order."""
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def parse_key_values(text: Column) -> Column:
    """A map from text such as ``"theme"=>"dark", "font"=>NULL``; null if it is malformed.

    Keys and values may hold anything but a double quote. A repeated key keeps its first value.
    """

    def extract_quoted(pair: Column, index: int) -> Column:
        return get(split(pair, '"'), 2 * index + 1)

    def put_if_absent(acc: Column, pair: Column) -> Column:
        key = extract_quoted(pair, 0)
        value = extract_quoted(pair, 1)
        updated_map = map_concat(acc, create_map(key, value))
        return when(map_contains_key(acc, key), acc).otherwise(updated_map)

    is_valid = text.rlike(rf"\A(?:{_KEY_VALUE_PATTERN}(?:, {_KEY_VALUE_PATTERN})*+)?\z")
    pairs = regexp_extract_all(text, lit(_KEY_VALUE_PATTERN), 0)
    empty_map = create_map().cast("map<string,string>")
    return when(is_valid, aggregate(pairs, empty_map, put_if_absent))


def extract_value_by_key(text: Column, key: str) -> Column:
    """Return the value :func:`parse_key_values` would give for ``key``, without building the map."""
    if '"' in key:
        return lit(None).cast("string")
    key_prefix = f'"{re.escape(key)}"=>'
    pattern = rf'\A(?:(?!{key_prefix}){_KEY_VALUE_PATTERN}, )*+{key_prefix}"([^"]*+)"(?:, {_KEY_VALUE_PATTERN})*+\z'
    return get(regexp_extract_all(text, lit(pattern), 1), 0)

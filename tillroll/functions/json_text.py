"""Strict JSON parsing and removal of the type wrappers in MongoDB exports."""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    create_map,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    substring,
    transform,
    when,
)

_STRING_PATTERN = r'"(?:[^"\\\n]++|\\.)*+"'
_NUMBER_PATTERN = r"[-+.0-9eE]+"

# Matches NumberInt(7), NumberLong(7), NumberLong("7") and ISODate("...").
_MONGO_WRAPPER_PATTERN = (
    rf'(?:NumberInt|NumberLong)\(\s*(?:({_NUMBER_PATTERN})|"({_NUMBER_PATTERN})")\s*\)'
    rf"|ISODate\(\s*({_STRING_PATTERN})\s*\)"
)

# Matches all text from the previous match up to the next unquoted N or I. String literals are
# consumed whole so that wrapper keywords inside product names are preserved.
_SKIP_PREFIX_PATTERN = rf'\G((?:[^"NI]++|{_STRING_PATTERN}|")*+)'
_UNQUOTED_NONE_PATTERN = rf'\G((?:[^"N]++|{_STRING_PATTERN}|"|N(?!one))*+)None'

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Required to parse objects with duplicate keys as variants.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Maps the prefix of each non-numeric variant type name to its JSON type.
_JSON_TYPE_BY_PREFIX = {
    "VOID": "null",
    "BOOL": "boolean",
    "STRI": "string",
    "ARRA": "array",
    "OBJE": "object",
}


def unwrap_literals(text: Column) -> Column:
    """Convert export text to JSON: strip type wrappers and replace unquoted ``None`` with null."""
    unwrapped = regexp_replace(
        text, f"{_SKIP_PREFIX_PATTERN}(?:{_MONGO_WRAPPER_PATTERN}|([NI]))", "$1$2$3$4$5"
    )
    none_replaced = regexp_replace(unwrapped, _UNQUOTED_NONE_PATTERN, "$1null")
    return when(text.contains("None"), none_replaced).otherwise(unwrapped)


def parse_json_strict(text: Column, value_type: str) -> Column:
    """Parse ``text`` as exactly one JSON value of ``value_type``, returning null otherwise.

    ``from_json`` returns partial results and ignores trailing content, so the text is wrapped in
    an envelope ending in a sentinel field that is only reached if there is no trailing content.
    The sentinel's name is random so the input cannot spoof it.
    """
    sentinel_field = f"seal_{uuid.uuid4().hex}"
    envelope = from_json(
        concat(lit('{"values":['), text, lit(f'],"{sentinel_field}":true}}')),
        f"values array<{value_type}>, {sentinel_field} boolean, corrupt string",
        _STRICT_OPTIONS,
    )

    def extract_single_value(parsed: Column) -> Column:
        is_valid = (
            parsed[sentinel_field]
            & parsed["corrupt"].isNull()
            & (size(parsed["values"]) == 1)
        )
        return when(is_valid, get(parsed["values"], 0))

    # Pass the envelope to a lambda so it is parsed once rather than on every field access.
    return get(transform(array(envelope), extract_single_value), 0)


def get_json_type(variant: Column) -> Column:
    """Return a variant's JSON type name: null, boolean, number, string, array or object."""
    type_map = create_map(
        *(lit(text) for pair in _JSON_TYPE_BY_PREFIX.items() for text in pair)
    )
    type_prefix = coalesce(substring(schema_of_variant(variant), 1, 4), lit("VOID"))
    return coalesce(type_map[type_prefix], lit("number"))


def is_number_or_null(json_value: Column) -> Column:
    """Return whether a JSON-encoded value is a number, null or missing."""
    return json_value.isNull() | ~substring(json_value, 1, 1).isin(
        '"', "[", "{", "t", "f"
    )


def parse_json_integer(json_value: Column) -> Column:
    """Parse a JSON-encoded value as a bigint, returning null for fractions and other types."""
    return regexp_replace(json_value, r"\.0+\z", "").try_cast("bigint")

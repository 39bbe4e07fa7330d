"""String expressions for normalizing product names and parsing numbers."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    regexp_replace,
    replace,
    translate,
    trim,
    when,
)

# Punctuation replacements for product names. These determine which spellings map to one product.
_NAME_REPLACEMENTS = {"(": "", ")": "", "[": "", "]": "", ",": "."}

# Control characters and space (U+0000 to U+0020).
_PADDING_CHARS = "".join(map(chr, range(0x21)))


def product_name(name: Column) -> Column:
    """Return the canonical product name: only remove brackets and replace commas with dots."""
    for char, replacement in _NAME_REPLACEMENTS.items():
        name = replace(name, lit(char), lit(replacement))
    return name


def normalize_name(name: Column) -> Column:
    """Uppercase ASCII letters, collapse repeated spaces and trim surrounding spaces."""
    uppercased = translate(name, string.ascii_lowercase, string.ascii_uppercase)
    return trim(regexp_replace(uppercased, " +", " "))


def trim_padding(text: Column) -> Column:
    """Strip leading and trailing spaces and control characters."""
    return btrim(text, lit(_PADDING_CHARS))


def parse_integer_strict(text: Column, integer_type: str) -> Column:
    """Parse optionally signed ASCII digits as ``integer_type``; null if padded, out of range or invalid."""
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(integer_type))

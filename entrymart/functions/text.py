"""Column expressions for trimming and splitting strings."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    char_length,
    get,
    lit,
    nullif,
    octet_length,
    split,
    substring,
    when,
)

# Characters with the Unicode White_Space property.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0            " "    　"


def strip_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` only removes spaces."""
    return btrim(text, lit(WHITE_SPACE))


def unquote(text: Column) -> Column:
    """Strip leading and trailing single quotes and the whitespace on either side of them."""
    return strip_space(btrim(strip_space(text), lit("'")))


def get_split_part(text: Column, separator: str, index: int) -> Column:
    """Return the trimmed part at zero-based ``index``, or null if the string is empty or has too few parts."""
    parts = split(non_empty(text), re.escape(separator), index + 2)
    return strip_space(get(parts, index))


def truncate_to_bytes(text: Column, max_bytes: int) -> Column:
    """Truncate a string to at most ``max_bytes`` of UTF-8 without splitting a code point."""
    # All but the last character starting in the first max_bytes + 1 bytes fit. Keep this expression short:
    # applied to a dozen columns, a longer one generates a method too large for the JVM to compile.
    prefix_length = char_length(
        substring(text.cast("binary"), 1, max_bytes + 1).cast("string")
    )
    return when(
        octet_length(text) > max_bytes, substring(text, 1, prefix_length - 1)
    ).otherwise(text)


def non_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches; unlike ``^...$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")

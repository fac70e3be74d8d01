"""Word tokenization expressions that run entirely in the JVM. Null text yields no tokens."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    size,
    translate,
    when,
)

# One or more characters other than ASCII whitespace.
WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
# One or more ASCII letters, digits or non-ASCII characters.
ALPHANUMERIC_TOKEN_PATTERN = r"[a-z\x{80}-\x{10FFFF}A-Z0-9]+"


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only, using the much faster built-in `lower` when the text is all ASCII."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def words(text: Column, pattern: str) -> Column:
    """Extract all tokens matching `pattern`, in order."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def word_count(text: Column, pattern: str = WHITESPACE_TOKEN_PATTERN) -> Column:
    """Count the words in a text."""
    return size(words(text, pattern)).cast("bigint")

"""String trimming and identifier normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, lit, lower, nullif, substring, when

# The Unicode White_Space characters and the four ASCII separators, in code point order.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace.

    Nearly all values start and end with visible ASCII, so a fast path skips the slower trim for them.
    """
    is_trimmed = text.between("!", "~") & substring(text, -1, 1).between("!", "~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def match_id(text: Column) -> Column:
    """Normalize an event ID for matching across stores: trim it and return null if the result is empty."""
    return nullif(strip(text), lit(""))


def lower_hex(data: Column | str) -> Column:
    """Encode bytes as a lowercase hexadecimal string."""
    return lower(F.hex(data))

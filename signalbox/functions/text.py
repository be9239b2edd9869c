"""Text cleaning and comparison."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

# The characters with the Unicode White_Space property, and the separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def clean_text(text: Column | str) -> Column:
    """Trim leading and trailing whitespace, then convert empty strings to null."""
    return F.nullif(F.btrim(text, F.lit(WHITE_SPACE)), F.lit(""))


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a single leading byte order mark."""
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, so that accented capitals stay distinct."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def digest(text: Column | str) -> Column:
    """Return the SHA-256 hash of the full text, so long texts can be compared without shuffling them."""
    return F.sha2(text, 256)

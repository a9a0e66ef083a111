"""Text expressions: Unicode-aware stripping and the stable record hash."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing whitespace in the sense of Python's str.strip(): the
# Unicode White_Space characters (Java's (?U)\s: tab, line feed, vertical tab,
# form feed, carriage return, space, U+0085, U+00A0, U+1680, U+2000..U+200A,
# U+2028, U+2029, U+202F, U+205F, U+3000) plus the separators U+001C..U+001F.
_EDGE_WHITESPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"

# Separator placed between id and symbol before hashing (the unit separator).
_HASH_SEPARATOR = "\u001f"


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; inner whitespace stays."""
    return F.regexp_replace(col, _EDGE_WHITESPACE, "")


def record_hash(id_col: Column, symbol_col: Column) -> Column:
    """Stable 60-bit identity hash of an asset record.

    The first 15 hex digits of md5(coalesce(id, '') || U+001F || coalesce(symbol, '')),
    read as a bigint. The symbol is the raw one, before upper-casing.
    """
    key = F.concat(F.coalesce(id_col, F.lit("")), F.lit(_HASH_SEPARATOR), F.coalesce(symbol_col, F.lit("")))
    return F.conv(F.substring(F.md5(key), 1, 15), 16, 10).cast("long")


def is_blank(col: Column) -> Column:
    """True when the text is NULL or holds only Unicode whitespace."""
    return col.isNull() | (strip_unicode(col) == "")

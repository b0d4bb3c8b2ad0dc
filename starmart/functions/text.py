"""Text cleaning applied when raw values are loaded into the staging tables.

The staging tables hold text in columns of a fixed byte width. Over-long text is cut to that
width without splitting a UTF-8 character, and empty or whitespace-only text becomes NULL.
Everything here is a built-in Spark expression, so it runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Width, in UTF-8 bytes, of every text column of the staging tables.
TEXT_WIDTH_BYTES = 256

# The white-space characters a blank value may consist of: space, tab, line feed,
# vertical tab, form feed and carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncate_utf8(col: Column | str, max_bytes: int = TEXT_WIDTH_BYTES) -> Column:
    """Cut text to at most ``max_bytes`` UTF-8 bytes, never splitting a character.

    A UTF-8 character is at most 4 bytes long, so one of the byte prefixes of length
    ``max_bytes``, ``max_bytes - 1``, ``max_bytes - 2`` or ``max_bytes - 3`` ends on a
    character boundary; the longest valid one is kept.
    """
    c = _col(col)
    raw = c.cast("binary")
    prefixes = [
        F.try_validate_utf8(F.substring(raw, 1, max_bytes - k).cast("string")) for k in range(4)
    ]
    return F.when(F.octet_length(c) <= max_bytes, c).otherwise(F.coalesce(*prefixes))


def is_blank(col: Column | str) -> Column:
    """True for '' and whitespace-only text, NULL for NULL."""
    return F.trim(_col(col), F.lit(WHITESPACE)) == F.lit("")


def empty_as_null(col: Column | str) -> Column:
    """Turn '' into NULL; white space is kept."""
    return F.nullif(_col(col), F.lit(""))


def blank_to_null(col: Column | str) -> Column:
    """Turn '' and whitespace-only text into NULL; other text is kept as is, untrimmed."""
    c = _col(col)
    return F.when(~is_blank(c), c)


def truncate_columns(df, columns, max_bytes: int = TEXT_WIDTH_BYTES):
    """Cut the named text columns of ``df`` to ``max_bytes`` UTF-8 bytes."""
    return df.select(
        *[truncate_utf8(F.col(c), max_bytes).alias(c) if c in columns else F.col(c) for c in df.columns]
    )


def clean_text(col: Column | str, max_bytes: int = TEXT_WIDTH_BYTES) -> Column:
    """Load-time text rule: cut to the column width, then blank text to NULL."""
    return blank_to_null(truncate_utf8(col, max_bytes))


def exceeds_width(col: Column | str, max_bytes: int = TEXT_WIDTH_BYTES) -> Column:
    """True when the text is longer than the column width and would be cut."""
    return F.coalesce(F.octet_length(_col(col)) > max_bytes, F.lit(False))


def strip_whitespace(col: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks), unlike ``trim``,
    which removes only spaces."""
    return F.regexp_replace(_col(col), r"^\s+|\s+$", "")

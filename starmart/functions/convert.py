"""Type conversions for raw log and catalogue values.

Raw JSON carries integers in several spellings: as numbers (``39``), as quoted digits
(``"39"``) and as floats with a zero fraction (``1540919166796.0``). The loaders accept all
three, turn ``''`` into NULL, and treat anything else as an unconvertible value.
Timestamps arrive as epoch milliseconds and become UTC wall-clock ``timestamp_ntz`` values,
independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.text import is_blank, strip_whitespace

# Inclusive value ranges of the integer column types used by the staging tables.
INTEGER_RANGES = {
    "int": (-(2**31), 2**31 - 1),
    "bigint": (-(2**63), 2**63 - 1),
}

_EPOCH_NTZ = "1970-01-01 00:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis_to_timestamp(col: Column | str) -> Column:
    """Epoch milliseconds (UTC) to a ``timestamp_ntz`` holding the UTC wall clock,
    milliseconds kept. Unlike ``timestamp_millis`` it does not move with the session zone."""
    return F.timestamp_add("MILLISECOND", _col(col), F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))


def timestamp_to_epoch_millis(col: Column | str) -> Column:
    """Inverse of :func:`epoch_millis_to_timestamp`."""
    return F.timestamp_diff("MILLISECOND", F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), _col(col))


def integral_decimal_ok(dec: Column, type_name: str) -> Column:
    """True when a decimal value has no fraction and fits the integer type."""
    lo, hi = INTEGER_RANGES[type_name]
    return (dec == F.floor(dec)) & (dec >= F.lit(lo)) & (dec <= F.lit(hi))


def text_to_integer(col: Column | str, type_name: str = "int") -> tuple[Column, Column]:
    """Convert text holding an integer; returns ``(value, bad)``.

    Blank text is NULL and not bad. Digits, signs and a zero fraction are accepted
    (``'39'``, ``'1540919166796.0'``); other text, fractions and out-of-range values are bad.
    """
    c = _col(col)
    dec = strip_whitespace(c).try_cast("decimal(38,6)")
    present = c.isNotNull() & ~is_blank(c)
    ok = F.coalesce(integral_decimal_ok(dec, type_name), F.lit(False))
    bad = present & ~ok
    value = F.when(present & ok, dec.cast(type_name))
    return value, bad


def require(value: Column, bad: Column, message: str) -> Column:
    """Pass ``value`` through, failing the job when ``bad`` holds."""
    return F.when(bad, F.raise_error(F.lit(message))).otherwise(value)


def known_user_id(col: Column | str) -> Column:
    """A known user's ID: the integer of a userId made of digits, surrounding white space
    ignored. Empty and any other text give NULL (visitors and malformed IDs)."""
    t = strip_whitespace(_col(col))
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint"))


def coerce_types(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Convert text (or number) columns to the types of ``schema``, by column name, with
    the load rules: integers accept digits and zero fractions ('39', '1540919166796.0'),
    blank text is NULL, and any other value fails the job; timestamps are epoch
    milliseconds; doubles must parse; text is kept as text."""
    out = []
    for field in schema.fields:
        c = F.col(field.name)
        t = field.dataType
        if isinstance(t, (T.IntegerType, T.LongType, T.TimestampNTZType)):
            kind = "int" if isinstance(t, T.IntegerType) else "bigint"
            value, bad = text_to_integer(c.cast("string"), kind)
            value = require(value, bad, f"{field.name} holds a value that is not an integer")
            if isinstance(t, T.TimestampNTZType):
                value = epoch_millis_to_timestamp(value)
            out.append(value.alias(field.name))
        elif isinstance(t, T.DoubleType):
            text = c.cast("string")
            dbl = strip_whitespace(text).try_cast("double")
            bad = text.isNotNull() & ~is_blank(text) & dbl.isNull()
            out.append(require(F.when(~is_blank(text), dbl), bad, f"{field.name} is not a number").alias(field.name))
        else:
            out.append(c.cast(t).alias(field.name))
    return df.select(*out)

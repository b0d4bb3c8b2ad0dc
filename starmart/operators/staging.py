"""Typed, cleaned staging tables from parsed log records and song records.

Both staging steps are narrow: one output row per input row, no shuffle. Text columns are
cut to the column width and blank text becomes NULL; numbers take the staging types.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.convert import epoch_millis_to_timestamp, text_to_integer
from starmart.functions.text import TEXT_WIDTH_BYTES, blank_to_null, truncate_utf8
from starmart.schemas import STAGING_EVENTS, STAGING_SONGS, text_columns

EVENT_TEXT_COLUMNS = text_columns(STAGING_EVENTS)
SONG_TEXT_COLUMNS = text_columns(STAGING_SONGS)


def _cut_text(df: DataFrame, text_columns: Sequence[str], max_bytes: int) -> DataFrame:
    """Cut text columns to the width in their own projection, so the blank test that
    follows reads the cut value instead of recomputing it."""
    return df.select(
        *[truncate_utf8(F.col(c), max_bytes).alias(c) if c in text_columns else F.col(c) for c in df.columns]
    )


def stage_events(
    listen_log: DataFrame, max_bytes: int = TEXT_WIDTH_BYTES, keep: Sequence[str] = ()
) -> DataFrame:
    """Staging events from parsed log records (``listen_log`` shape).

    Repeated records stay repeated and the source file column is dropped. ``userId`` text
    becomes an int (blank text, and text that is not an integer, is NULL: an unknown user,
    as for visitors), the float
    ``registration`` becomes the equal bigint and ``ts`` epoch milliseconds become a UTC
    ``timestamp_ntz``. Columns named in ``keep`` are passed through unchanged.
    """
    cut = _cut_text(listen_log.select(*STAGING_EVENTS.fieldNames(), *keep), EVENT_TEXT_COLUMNS, max_bytes)
    user_id, _ = text_to_integer(F.col("userId"), "int")
    out = []
    for field in STAGING_EVENTS.fields:
        name = field.name
        if name in EVENT_TEXT_COLUMNS:
            c = blank_to_null(F.col(name))
        elif name == "userId":
            c = user_id
        elif name == "ts":
            c = epoch_millis_to_timestamp(F.col("ts"))
        else:
            c = F.col(name).cast(field.dataType)
        out.append(c.alias(name))
    return cut.select(*out, *keep)


def stage_songs(song_catalog: DataFrame, max_bytes: int = TEXT_WIDTH_BYTES) -> DataFrame:
    """Staging songs from parsed song records (``song_catalog`` shape).

    ``num_songs`` is kept as text, ``year`` becomes an int (0 stays 0), text columns are cut
    and blank text becomes NULL; coordinates and duration stay doubles.
    """
    cleaned = [c for c in SONG_TEXT_COLUMNS if c != "num_songs"]
    cut = _cut_text(song_catalog.select(*STAGING_SONGS.fieldNames()), cleaned, max_bytes)
    out = []
    for field in STAGING_SONGS.fields:
        name = field.name
        if name in cleaned:
            c = blank_to_null(F.col(name))
        else:
            c = F.col(name).cast(field.dataType)
        out.append(c.alias(name))
    return cut.select(*out)

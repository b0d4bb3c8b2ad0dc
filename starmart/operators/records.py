"""Shared views over raw activity-log records for the reports.

Reports count a record once however often it was delivered: rows equal in every column but
their source file are one record. A known user has a ``userId`` of digits; visitors (``''``)
and malformed IDs are unknown. Times are UTC, read from epoch-millisecond ``ts``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.convert import epoch_millis_to_timestamp, known_user_id
from starmart.functions.text import clean_text
from starmart.schemas import LOG_RECORD_COLUMNS

SONG_PLAY_PAGE = "NextSong"
#: Records that a task is meant to compare in memory.
RECORDS_PER_TASK = 500_000


def spread_records(listen_log: DataFrame, columns: Sequence[str] = LOG_RECORD_COLUMNS) -> DataFrame:
    """``listen_log`` with records equal in ``columns`` in one partition, before any are compared.

    Nearly all records differ. To look for repeats where a file is read would fill a task's memory with
    most of that file and spare next to nothing of the shuffle.
    """
    partitions = listen_log.count() // RECORDS_PER_TASK + 1
    if partitions <= int(listen_log.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return listen_log.repartition(*columns)
    return listen_log.repartition(partitions, *columns)


def distinct_records(listen_log: DataFrame, columns: Sequence[str] = LOG_RECORD_COLUMNS) -> DataFrame:
    """One row per distinct record, ignoring which file delivered it (NULLs compare equal).

    A report that asks only which values occur, not how often, names the ``columns`` it needs, and
    no others are moved.
    """
    return spread_records(listen_log.select(*columns), columns).distinct()


def with_user_and_time(records: DataFrame) -> DataFrame:
    """Add ``user_id`` (known users only), ``event_time`` (UTC) and ``date``."""
    event_time = epoch_millis_to_timestamp(F.col("ts"))
    return records.select(
        "*",
        known_user_id(F.col("userId")).alias("user_id"),
        event_time.alias("event_time"),
        F.to_date(event_time).alias("date"),
    )


def is_song_play() -> F.Column:
    return (F.col("page") == SONG_PLAY_PAGE) & F.col("ts").isNotNull()


def log_records(listen_log: DataFrame, columns: Sequence[str] = LOG_RECORD_COLUMNS) -> DataFrame:
    """Distinct records with ``user_id``, ``event_time`` and ``date``."""
    return with_user_and_time(distinct_records(listen_log, columns))


def song_plays(listen_log: DataFrame) -> DataFrame:
    """Distinct song-play records (page ``NextSong`` with a time), with user and time."""
    return log_records(listen_log).where(is_song_play())


def staged_play_text(plays: DataFrame) -> DataFrame:
    """Replace ``song`` and ``artist`` by their staged text (cut to width, blank to NULL),
    the form in which plays are matched against the staged catalogue."""
    return plays.withColumn("song", clean_text(F.col("song"))).withColumn(
        "artist", clean_text(F.col("artist"))
    )

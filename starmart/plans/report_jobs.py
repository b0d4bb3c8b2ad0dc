"""Report jobs: each reads the raw tables of one data folder and returns a report.

The reports themselves are DataFrame functions in :mod:`activity`, :mod:`behavior`,
:mod:`quality` and :mod:`approx`; these wrappers only bind them to the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import activity, approx, behavior, quality
from starmart.sources.tables import RawTables


def plays_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners per UTC hour of the day, all 24 hours present."""
    raw = RawTables(spark, data_dir)
    return activity.plays_by_hour(raw.listen_log)


def plays_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners per weekday (Sunday = 0), all seven present."""
    raw = RawTables(spark, data_dir)
    return activity.plays_by_weekday(raw.listen_log)


def daily_plays_and_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC date: plays, listeners, paying listeners and seconds listened."""
    raw = RawTables(spark, data_dir)
    return activity.daily_plays_and_listeners(raw.listen_log)


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``k`` most played (song, artist) pairs as logged, with their listeners."""
    raw = RawTables(spark, data_dir)
    return activity.top_songs(raw.listen_log)


def top_artists_by_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``k`` artists with the most plays, with their listeners."""
    raw = RawTables(spark, data_dir)
    return activity.top_artists_by_plays(raw.listen_log)


def top_artists_by_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``k`` artists reaching the most distinct known listeners."""
    raw = RawTables(spark, data_dir)
    return activity.top_artists_by_listeners(raw.listen_log)


def plays_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily plays and listeners per subscription level as logged."""
    raw = RawTables(spark, data_dir)
    return activity.plays_by_level(raw.listen_log)


def top_songs_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each listener location, its ``k`` most played (song, artist) pairs."""
    raw = RawTables(spark, data_dir)
    return activity.top_songs_per_location(raw.listen_log)


def location_region_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, listeners and distinct locations per region code of the listener's place."""
    raw = RawTables(spark, data_dir)
    return activity.location_region_plays(raw.listen_log)


def user_agent_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners per device platform read from the browser string."""
    raw = RawTables(spark, data_dir)
    return activity.user_agent_platforms(raw.listen_log)


def weekly_artist_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each week's ``k`` most played artists with their rank in the week before."""
    raw = RawTables(spark, data_dir)
    return activity.weekly_artist_rank(raw.listen_log)


def user_listening_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known user: plays, distinct songs, seconds, first and last play, active days."""
    raw = RawTables(spark, data_dir)
    return activity.user_listening_summary(raw.listen_log)


def user_daily_listening_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known user and UTC date: plays, seconds listened and distinct sessions."""
    raw = RawTables(spark, data_dir)
    return activity.user_daily_listening_time(raw.listen_log)


def top_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``k`` known users with the most plays, with seconds and active days."""
    raw = RawTables(spark, data_dir)
    return activity.top_listeners(raw.listen_log)


def bot_like_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known users whose busiest clock hour has more than ``limit`` plays."""
    raw = RawTables(spark, data_dir)
    return activity.bot_like_users(raw.listen_log)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (known user or NULL, sessionId): start, end, records, plays, seconds listened and distinct pages."""
    raw = RawTables(spark, data_dir)
    return behavior.session_summary(raw.listen_log)


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of time each known user spent at one level: a new stretch starts at each record whose level differs from the record before (by time, ties by level)."""
    raw = RawTables(spark, data_dir)
    return behavior.user_level_history(raw.listen_log)


def upgrade_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known users with a 'paid' record after a 'free' one: the first such paid time, the registration time and whole days between them."""
    raw = RawTables(spark, data_dir)
    return behavior.upgrade_conversions(raw.listen_log)


def churned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known users who confirmed a cancellation: when, at what level, and their plays and active days before it."""
    raw = RawTables(spark, data_dir)
    return behavior.churned_users(raw.listen_log)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users of each registration-week cohort playing in each later week."""
    raw = RawTables(spark, data_dir)
    return behavior.cohort_retention(raw.listen_log)


def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each known listener's active days and longest run of consecutive play days."""
    raw = RawTables(spark, data_dir)
    return behavior.listening_streaks(raw.listen_log)


def repeat_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known user: plays that repeat the song just played in the same session, and all their plays. Sessions are split by clock hour for the previous-play lookup."""
    raw = RawTables(spark, data_dir)
    return behavior.repeat_plays(raw.listen_log)


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of (page, next page) pairs within sessions (userId text, sessionId), ordered by item number, then time (NULL last), then page."""
    raw = RawTables(spark, data_dir)
    return behavior.page_transitions(raw.listen_log)


def error_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC date: records, not-found errors and their share."""
    raw = RawTables(spark, data_dir)
    return behavior.error_rate_by_day(raw.listen_log)


def session_item_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions (userId text, sessionId) whose item numbers skip values."""
    raw = RawTables(spark, data_dir)
    return behavior.session_item_gaps(raw.listen_log)


def user_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known users whose records disagree on first name, last name, gender or registration."""
    raw = RawTables(spark, data_dir)
    return behavior.user_attribute_conflicts(raw.listen_log)


def visitor_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC date: sessions with a visitor record, and how many of them registered."""
    raw = RawTables(spark, data_dir)
    return behavior.visitor_conversion(raw.listen_log)


def late_arriving_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records per (file date, days between the event date and the file date), for records filed on another day than they happened."""
    raw = RawTables(spark, data_dir)
    return quality.late_arriving_events(raw.listen_log)


def staging_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staging-events column: staged rows, NULL values after cleaning, and values cut to the column width. One pass computes all 18 columns, then the row is unpivoted."""
    raw = RawTables(spark, data_dir)
    return quality.staging_null_profile(raw.listen_log)


def duplicate_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many records occur 2, 3, ... times, and how many of those span several files."""
    raw = RawTables(spark, data_dir)
    return quality.duplicate_log_records(raw.listen_log)


def unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged (song, artist) pairs that match no catalogue row: plays, listeners, and whether a case- and space-insensitive comparison would match."""
    raw = RawTables(spark, data_dir)
    return quality.unmatched_plays(raw.listen_log, raw.song_catalog)


def ambiguous_song_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged (song, artist) pairs matching catalogue rows of two or more song IDs."""
    raw = RawTables(spark, data_dir)
    return quality.ambiguous_song_matches(raw.listen_log, raw.song_catalog)


def normalized_match_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many plays match the catalogue exactly, and how many after NFC normalisation, trimming and lower-casing both sides."""
    raw = RawTables(spark, data_dir)
    return quality.normalized_match_gain(raw.listen_log, raw.song_catalog)


def length_duration_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue songs whose matched plays' logged length differs from the catalogue duration by more than a second: distinct such plays and the largest difference."""
    raw = RawTables(spark, data_dir)
    return quality.length_duration_mismatch(raw.listen_log, raw.song_catalog)


def artist_geo_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays on a 10-degree grid of the played artists' home coordinates."""
    raw = RawTables(spark, data_dir)
    return quality.artist_geo_grid(raw.listen_log, raw.song_catalog)


def artist_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist names used by several artist IDs ('name') and IDs with several names ('id')."""
    raw = RawTables(spark, data_dir)
    return quality.artist_name_conflicts(raw.song_catalog)


def catalog_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song IDs with several raw catalogue records: record count and distinct versions."""
    raw = RawTables(spark, data_dir)
    return quality.catalog_duplicates(raw.song_catalog)


def approx_listeners_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct known listeners per logged location (NULL is one group)."""
    raw = RawTables(spark, data_dir)
    return approx.approx_listeners_by_location(raw.listen_log)


def approx_daily_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct known listeners per UTC date, with the exact play count."""
    raw = RawTables(spark, data_dir)
    return approx.approx_daily_listeners(raw.listen_log)


def approx_session_length_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of session duration in seconds, sessions being (userId text, sessionId) with at least one time."""
    raw = RawTables(spark, data_dir)
    return approx.approx_session_length_percentiles(raw.listen_log)


def approx_heavy_hitter_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(song, artist) pairs taking at least ``share`` of all plays with both known."""
    raw = RawTables(spark, data_dir)
    return approx.approx_heavy_hitter_songs(raw.listen_log)

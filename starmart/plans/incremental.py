"""Add newly arrived log and song files to the stored star schema.

Only what is new is parsed and written. The star tables are distinct rows of joins between
staged events and songs, so their new rows come from new events with all songs and from old events
with new songs, less what is stored already. The fact has far more rows than there are plays and songs,
so its new rows are told from the staged tables, and the stored ones are not read again. All tables change at the same moment; a load that is
stopped before changes nothing and can simply be run again.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import star
from starmart.plans import star_schema
from starmart.plans.erasure import ERASED_USERS
from starmart.plans.loading import store_events_load, store_songs_load
from starmart.plans.pipeline import LOADED_FILES, STAR_TABLES, file_names, refresh
from starmart.sources.json_loader import jsonpaths_from_table
from starmart.sources.store import Load, TableStore, checkpoint
from starmart.sources.tables import RawTables

NEW_LOGS = "log_data/2026/"
NEW_SONGS = "song_data/A/"


def rows_not_in(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """The distinct ``rows`` that ``stored`` lacks; NULLs compare equal."""
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in rows.columns]
    return rows.distinct().alias("new").join(stored.alias("old"), reduce(and_, same), "left_anti")


def add_files(store: TableStore, lines: DataFrame, jsonpaths: list[str], song_files: DataFrame) -> DataFrame:
    """Add the log lines (log_file, line_no, line) and song files (song_file, body) of all files
    that the tables of ``store`` do not hold yet. Returns ``table_name``, ``rows_before``,
    ``rows_added`` and ``rows_after`` for each table.

    Afterwards the tables hold the rows of one refresh over all files. Stored fact rows keep their
    ``songplay_id``, and new ones continue the numbering. A file counts as loaded by its name,
    and users who were erased stay out.
    """
    load = Load(store)
    files = checkpoint(file_names(lines, song_files).join(store.read(LOADED_FILES), "file", "left_anti"))
    new_lines = lines.join(files, F.col("log_file") == F.col("file"), "left_semi")
    new_files = song_files.join(files, F.col("song_file") == F.col("file"), "left_semi")
    erased = store.read(ERASED_USERS) if store.exists(ERASED_USERS) else None

    old_events, old_songs = store.read("staging_events"), store.read("staging_songs")
    events = store_events_load(load, new_lines, jsonpaths, erased_users=erased)
    songs = store_songs_load(load, new_files)
    all_songs = old_songs.union(songs)

    last_key = store.read("fact_songplay").agg(F.max("songplay_id")).first()[0]
    next_key = 0 if last_key is None else last_key + 1
    new_plays = star.fact_songplay(events, songs, next_key, held=(old_events, old_songs))
    star_schema.write_fact_songplay(load, new_plays, in_order=True)
    star_schema.write_dim_users(load, rows_not_in(star.dim_users(events), store.read("dim_users")))
    star_schema.write_dim_songs(load, rows_not_in(star.dim_songs(songs), store.read("dim_songs")))
    artists = star.dim_artists(events, all_songs).union(star.dim_artists(old_events, songs))
    star_schema.write_dim_artists(load, rows_not_in(artists, store.read("dim_artists")))
    star_schema.write_dim_time(load, rows_not_in(star.dim_time(events), store.read("dim_time")))
    load.write(files, LOADED_FILES)

    sizes = [(name, store.read(name).count(), load.read(name).count()) for name in STAR_TABLES]
    report = store.spark.createDataFrame(
        [(name, before, added, before + added) for name, before, added in sizes],
        "table_name string, rows_before bigint, rows_added bigint, rows_after bigint",
    )
    return load.commit(report.coalesce(1))


def load_new_files(
    spark: SparkSession,
    data_dir: str,
    log_prefix: str = NEW_LOGS,
    song_prefix: str = NEW_SONGS,
    store_root: str | None = None,
) -> DataFrame:
    """Build the tables from all files but those whose path starts with ``log_prefix`` or
    ``song_prefix``, then let these arrive and add them."""
    store = TableStore.for_source(spark, f"{data_dir}/incremental", store_root)
    raw = RawTables(spark, data_dir)
    jsonpaths = jsonpaths_from_table(raw.log_jsonpaths)
    old_lines = raw.log_json.where(~F.col("log_file").startswith(log_prefix))
    refresh(store, old_lines, jsonpaths, raw.song_json.where(~F.col("song_file").startswith(song_prefix)))
    return add_files(store, raw.log_json, jsonpaths, raw.song_json)

"""Loads of new files and erasure of users, against full refreshes."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from starmart.operators import star
from tests.compare import assert_same_rows


def test_added_fact_rows_are_those_that_the_held_tables_do_not_give(spark):
    moment = "ts timestamp_ntz, userId int, level string, sessionId int, location string, userAgent string"
    play = lambda song, session: ("NextSong", song, "A", datetime(2026, 1, 1), None, "free", session, None, "x")
    frame = lambda rows: spark.createDataFrame(rows, f"page string, song string, artist string, {moment}")
    catalogue = lambda rows: spark.createDataFrame(rows, "title string, artist_name string, song_id string, artist_id string")
    # The new play of "two" is the held play of "one" but for its title, and S1 has both titles.
    old_events, events = frame([play("one", 1), play("two", 2)]), frame([play("two", 1), play("one", 3), play("one", 1)])
    old_songs = catalogue([("one", "A", "S1", "A1"), ("two", "A", "S1", "A1"), ("two", "A", None, "A1")])
    songs = catalogue([("one", "A", "S1", "A1"), ("one", "A", "S4", "A1"), ("two", "A", "S5", None)])
    added = star.fact_songplay(events, songs, 7, held=(old_events, old_songs)).collect()
    held = star.fact_songplay_rows(old_events, old_songs)
    wanted = star.fact_songplay_rows(old_events.union(events), old_songs.union(songs)).exceptAll(held).collect()
    assert_same_rows([tuple(r)[1:] for r in added], [tuple(r) for r in wanted])
    assert sorted(r.songplay_id for r in added) == list(range(7, 7 + len(wanted)))

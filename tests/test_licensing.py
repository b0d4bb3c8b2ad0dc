"""Licensing reports and the wide play table, against plain statements of the same thing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starmart.operators import star
from starmart.plans import licensing, star_schema
from starmart.sources.store import TableStore
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck_for


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
@pytest.mark.parametrize("name", ["peak_concurrent_sessions", "monthly_artist_royalties"])
def test_report_matches_its_statement(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    with open(os.path.join(os.path.dirname(licensing.__file__), f"{name}.sql")) as f:
        want = rows_of_duck(duck_for(data_dir), f.read())
    got = rows_of_spark(getattr(licensing, name)(spark, data_dir))
    assert got
    assert_same_rows(got, want)


def test_peaks_of_overlapping_plays(spark):
    day, second = 86_400_000, 1000
    plays = [
        # Session 1 plays twice at once, then goes on where its play ends.
        (1, 10 * second, 30.9), (1, 20 * second, 5.0), (1, 40 * second, 10.0),
        (2, 15 * second, 10.0), (2, 15 * second, 10.0),
        # Starts as another ends: never both.
        (3, 25 * second, 5.0),
        # Runs over two midnights, once beside a play of the second day after.
        (4, day - 5 * second, 90_000.0), (5, 2 * day, 10.0),
        # None of these is a play.
        (6, 15 * second, 0.9), (7, 15 * second, float("nan")), (8, 15 * second, float("inf")), (9, None, 5.0), (10, 15 * second, None),
    ]
    log = spark.createDataFrame([("NextSong", *p) for p in plays] + [("Home", 11, 15 * second, 9.0)], "page string, sessionId long, ts long, length double")
    found = {r.date.isoformat(): (r.peak, r.peak_at.isoformat()) for r in licensing.concurrent_sessions(log).collect()}
    assert found == {"1970-01-01": (2, "1970-01-01T00:00:15"), "1970-01-03": (2, "1970-01-03T00:00:00")}
    assert licensing.concurrent_sessions(log.where("false")).count() == 0


def test_plays_of_a_month_add_up(spark, sf_odd):
    rows = licensing.monthly_artist_royalties(spark, sf_odd).toPandas()
    months = rows.groupby("month")
    assert months["share"].sum().sub(1).abs().max() < 1e-9
    assert (months["plays"].sum() - months["plays"].sum().round()).abs().max() < 1e-6


def test_wide_plays_take_one_whole_row_of_each_dimension(spark, scratch, sf_odd):
    wide = star_schema.songplay_wide(spark, sf_odd, os.path.join(scratch, "wide"))
    assert "start_date" in TableStore(spark, os.path.join(scratch, "wide")).read("songplay_wide").columns
    events, songs = star_schema.staged(spark, sf_odd)

    def least(df, keys, details):
        found = {}
        for r in df.collect():
            row = tuple(r[c] for c in details)
            order = tuple((v is None, v.encode() if isinstance(v, str) else v or 0) for v in row)
            key = tuple(r[k] for k in keys)
            found[key] = min(found.get(key, (order, row)), (order, row))
        return {k: row for k, (_, row) in found.items()}

    users = least(star.dim_users(events), ["user_id", "level"], ["first_name", "last_name", "gender"])
    titles = least(star.dim_songs(songs), ["song_id", "artist_id"], ["title", "year", "duration"])
    artists = least(star.dim_artists(events, songs), ["artist_id"], ["name", "location"])
    expected = []
    for r in star.fact_songplay_rows(events, songs).collect():
        t = r.start_time
        parts = (t.hour, t.isocalendar().week, t.isoweekday() % 7) if t else (None,) * 3
        expected.append((
            *r, *users.get((r.user_id, r.level), (None,) * 3), *titles.get((r.song_id, r.artist_id), (None,) * 3),
            *artists.get((r.artist_id,), (None,) * 2), *parts,
        ))
    assert_same_rows(rows_of_spark(wide), expected)


def test_stored_dimensions_are_joined_in_place(spark, scratch, sf_small):
    stored = star_schema.song_artist_join_stored(spark, sf_small, os.path.join(scratch, "in-place"))
    assert_same_rows(rows_of_spark(stored), rows_of_spark(star_schema.song_artist_join(spark, sf_small)))


def test_pairs_dealt_by_day_are_all_pairs(spark, monkeypatch):
    """Two days play the same lists; with few rows a task, lists are also shared by several tasks."""
    monkeypatch.setattr(star, "ROWS_PER_TASK", 8)
    plays = [(f"2025-11-0{1 + i % 2} 10:00:{i:02d}" if i else None, i, i % 3) for i in range(40)]
    found = {0: ["a"], 1: ["a", "b"], 2: [f"s{i}" for i in range(9)]}
    moments = spark.createDataFrame(
        [(ts, user, user % 7, at, len(found[at])) for ts, user, at in plays],
        "start_time string, user_id int, session_id int, list long, n long",
    ).withColumn("start_time", F.col("start_time").cast("timestamp_ntz"))
    lists = spark.createDataFrame([(at, [(s,) for s in songs]) for at, songs in found.items()], "list long, found array<struct<song_id: string>>")
    pairs = [(r.user_id, r.song_id) for r in star.pair_by_day(moments, lists).collect()]
    assert sorted(pairs) == sorted((user, s) for _, user, at in plays for s in found[at])

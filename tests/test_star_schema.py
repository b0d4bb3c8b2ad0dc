"""Star-schema jobs agree with their DuckDB statements on the sample tables and the odd tables
(nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starmart.plans import star_schema as jobs
from tests.compare import  rows_of_spark

SQL_DIR = os.path.dirname(jobs.__file__)

STORED = ["stage_listen_log", "stage_song_catalog", "build_fact_songplay", "build_dim_users",
          "build_dim_songs", "build_dim_artists", "build_dim_time"]
PLAIN = ["top_locations", "song_artist_join", "song_play_counts", "star_integrity_check",
         "dangling_song_artists", "songs_never_played", "plays_by_release_decade"]


def expected_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as f:
        return f.read()


def test_location_report_same_with_and_without_users_join(spark, sf_odd):
    from starmart.operators import star

    events, songs = jobs.staged(spark, sf_odd)
    fact = star.fact_songplay_rows(events, songs)
    joined = rows_of_spark(star.top_locations(fact, star.dim_users(events)))
    assert joined == rows_of_spark(star.top_locations(fact, None))


def _one_user_plays(spark, names, songs):
    """Staged plays of one user at one moment, a title each by artist A, and staged songs from
    (title, song_id, artist_id)."""
    from starmart.schemas import STAGING_EVENTS, STAGING_SONGS

    when = datetime(2026, 1, 1)
    plays = [{"page": "NextSong", "ts": when, "userId": 1, "sessionId": 1, "song": n, "artist": "A"} for n in names]
    catalogue = [{"title": t, "artist_name": "A", "song_id": s, "artist_id": a} for t, s, a in songs]
    tables = ((plays, STAGING_EVENTS), (catalogue, STAGING_SONGS))
    return [
        spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema) for rows, schema in tables
    ]


def test_fact_rows_are_distinct_without_comparing_all_pairs(spark):
    from starmart.operators import star

    # S1 and the song without ID come under two titles that were both played at one moment.
    songs = [("x", "S1", "A1"), ("y", "S1", "A1"), ("x", None, "A1"), ("y", None, "A1"), ("x", "S2", "A1"), ("x", "S2", "A1")]
    fact = star.fact_songplay_rows(*_one_user_plays(spark, ["x", "y", "x"], songs))
    assert sorted(str(r.song_id) for r in fact.collect()) == ["None", "S1", "S2"]
    # Only a part of the pairs is compared, so no aggregation stands above all of them.
    assert fact._jdf.queryExecution().optimizedPlan().nodeName() == "Union"


def test_songs_of_one_title_and_artist_take_the_counts_of_one_of_them(spark):
    from starmart.operators import star

    # S4 has two artist IDs, so each play gives it two fact rows; S5 comes under both titles.
    songs = [("x", "S1", "A1"), ("x", "S2", "A1"), ("y", "S3", "A1"), ("x", "S4", "A1"), ("x", "S4", "A2"), ("x", "S5", "A1"),
             ("y", "S5", "A1"), ("z", "S6", "A1"), ("x", None, "A1")]
    found = star.song_plays(*_one_user_plays(spark, ["x", "y"], songs))
    assert sorted(map(tuple, found.collect())) == [("S1", 1, 1), ("S2", 1, 1), ("S3", 1, 1), ("S4", 2, 1), ("S5", 1, 1)]


def test_integrity_check_counts_references_without_a_dimension_row(spark, monkeypatch):
    from starmart.operators import star
    from starmart.schemas import FACT_COLUMNS

    day = datetime(2026, 1, 1)
    # Made-up references for the test; the first moment is the start of the epoch, and one ID is empty.
    keys = [(datetime(1970, 1, 1), 1, "S1", "A1"), (day, 1, "S1", "A1"), (day, 2, "", "A1"), (day, 2, "", None), (None, None, None, None)]
    names = ["start_time", "user_id", "song_id", "artist_id"]
    fact = spark.createDataFrame(keys, "start_time timestamp_ntz, user_id int, song_id string, artist_id string")
    fact = fact.select(*[F.col(c) if c in names else F.lit(None).cast("string").alias(c) for c in FACT_COLUMNS])
    made = {
        "fact_songplay_rows": fact,
        "dim_users": spark.createDataFrame([(1, "free"), (1, "paid"), (None, "free")], "user_id int, level string"),
        "dim_songs": spark.createDataFrame([("S1", "A1"), ("S2", "A2"), ("S3", "A2"), ("S4", None)], "song_id string, artist_id string"),
        "dim_artists": spark.createDataFrame([("A1", "x"), ("A1", "y"), (None, "z")], "artist_id string, name string"),
        "dim_time": spark.createDataFrame([(day.replace(microsecond=1),)], "start_time timestamp_ntz"),
    }
    for name, rows in made.items():
        monkeypatch.setattr(star, name, lambda *_, rows=rows: rows)
    monkeypatch.setattr(jobs, "staged", lambda *_: (None, None))
    checks = jobs.star_integrity_check(spark, "")
    assert {r["check"]: r["rows"] for r in checks.collect()} == {
        "fact_user": 2, "fact_song": 2, "fact_artist": 0, "fact_time": 4, "song_artist": 2,
    }
    # Times are compared as they are: as text they would fill most of what is moved.
    assert "cast(start_time" not in checks._jdf.queryExecution().optimizedPlan().toString()

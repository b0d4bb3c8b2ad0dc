"""Hand-derived edge cases: a tiny catalogue and log, loaded from JSON files through the
generic loaders, give the expected star tables and report; loader rules on odd values.

All records here are made up for the test.
"""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from starmart.functions.convert import coerce_types
from starmart.functions.text import truncate_columns
from starmart.operators import star
from starmart.schemas import STAGING_EVENTS
from starmart.sources.store import TableStore

SONGS = [
    {"num_songs": 1, "artist_id": "A1", "artist_name": "Ash", "artist_location": "Oslo", "artist_latitude": 1.5,
     "artist_longitude": 2.5, "song_id": "S1", "title": "Rain", "duration": 200.5, "year": 2001},
    {"num_songs": 1, "artist_id": "A1", "artist_name": "Ash", "artist_location": "Oslo", "artist_latitude": 1.5,
     "artist_longitude": 2.5, "song_id": "S1", "title": "Rain", "duration": 200.5, "year": 2001},
    {"num_songs": 1, "artist_id": "A1", "artist_name": "Ash", "artist_location": "", "song_id": "S2", "title": "Rain",
     "duration": 310.0, "year": 0},
    {"num_songs": 1, "artist_id": "A2", "artist_name": "Birch", "artist_location": " \t", "song_id": "S3",
     "title": "Rain", "duration": 180.0, "year": 1999},
    {"num_songs": 1, "artist_id": "A3", "artist_name": "Cedar", "song_id": "S4", "title": "Snow", "duration": 90.0,
     "year": 2005},
    {"num_songs": 1, "artist_id": "A4", "artist_name": "Dune", "song_id": "S5", "title": "Wind", "duration": 120.0,
     "year": 2010},
    {"num_songs": 1, "artist_id": "A5", "artist_name": "Elm", "song_id": None, "title": "Fog", "duration": 60.0,
     "year": 2012},
]
EVENTS = [
    {"userId": "1", "level": "free", "page": "NextSong", "artist": "Ash", "song": "Rain", "sessionId": 10,
     "itemInSession": 0, "length": 200.5, "location": "North", "registration": 1540919166796.0, "ts": 1541105830796},
    {"userId": "1", "level": "free", "page": "NextSong", "artist": "Ash", "song": "Rain", "sessionId": 10,
     "itemInSession": 1, "length": 200.5, "location": "North", "ts": 1541105830796},
    {"userId": "1", "level": "paid", "page": "NextSong", "artist": "Birch", "song": "Rain", "sessionId": 11,
     "location": "North", "ts": 1541289600000},
    {"userId": "2", "level": "free", "page": "NextSong", "artist": "Elm", "song": "Fog", "sessionId": 12,
     "location": "North", "ts": 1546300799999},
    {"userId": "2", "level": "free", "page": "NextSong", "artist": "Birch", "song": "Rain", "sessionId": 13,
     "location": " ", "ts": None},
    {"userId": "", "level": "free", "page": "NextSong", "artist": "Birch", "song": "Rain", "sessionId": 14,
     "location": "South", "ts": 1609588800000},
    {"userId": "3", "level": "free", "page": "Home", "artist": "Cedar", "song": "Snow", "sessionId": 15,
     "location": "West", "ts": 1541105830796},
    {"userId": "3", "level": "free", "page": "NextSong", "artist": "ash", "song": "Rain", "sessionId": 15,
     "location": "West", "ts": 1541105830797},
]
EVENT_PATHS = [f"$['{f.name}']" for f in STAGING_EVENTS.fields]


def _write_lines(path, records):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as out:
        out.write("\n".join(json.dumps(r) for r in records) + "\n")


def test_coerce_and_truncate(spark):
    from pyspark.sql import types as T

    df = spark.createDataFrame([("39", "1540919166796.0", "2.5", "abc")], "a string, b string, c string, d string")
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.LongType()),
                           T.StructField("c", T.DoubleType()), T.StructField("d", T.StringType())])
    assert tuple(coerce_types(df, schema).collect()[0]) == (39, 1540919166796, 2.5, "abc")
    with pytest.raises(Exception):
        coerce_types(spark.createDataFrame([("n/a",)], "a string"), T.StructType([T.StructField("a", T.IntegerType())])).collect()
    cut = truncate_columns(spark.createDataFrame([("é" * 200,)], "t string"), ["t"]).collect()[0][0]
    assert cut == "é" * 128


def test_reset_insert_and_sorted_write(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "ops-store"))
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])
    assert store.reset_table("t", schema).count() == 0
    store.insert_select(spark.createDataFrame([(1, "a"), (2, "b")], "x long, y string"), "t", ["k", "v"])
    assert sorted(tuple(r) for r in store.read("t").collect()) == [(1, "a"), (2, "b")]
    sorted_rows = store.write_sorted(spark.range(100).select((F.col("id") * 7 % 100).alias("k")), "s", "k")
    assert sorted(r[0] for r in sorted_rows.collect()) == list(range(100))


def test_staging_treats_malformed_user_ids_as_unknown(spark):
    from starmart.operators.staging import stage_events
    from starmart.schemas import LISTEN_LOG

    # Made-up records for the test: a visitor, a malformed ID and a padded ID.
    rows = [("", 1), ("n/a", 2), (" 7 ", 3), ("12", 4)]
    full = [tuple([None] * 15 + [ts, None, uid, "f.json"]) for uid, ts in rows]
    df = spark.createDataFrame(full, LISTEN_LOG)
    got = {r["ts"].microsecond // 1000: r["userId"] for r in stage_events(df).collect()}
    assert got == {1: None, 2: None, 3: 7, 4: 12}

"""Schemas of the raw tables, the staging tables and the star schema."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of one activity-log record, in staging order (the log also names its source file).
LOG_RECORD_COLUMNS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level",
    "location", "method", "page", "registration", "sessionId", "song", "status", "ts",
    "userAgent", "userId",
]

# The activity log as the JSON reader yields it: types by inference, plus the source file.
LISTEN_LOG = T.StructType(
    [
        T.StructField("artist", T.StringType()),
        T.StructField("auth", T.StringType()),
        T.StructField("firstName", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("itemInSession", T.LongType()),
        T.StructField("lastName", T.StringType()),
        T.StructField("length", T.DoubleType()),
        T.StructField("level", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("registration", T.DoubleType()),
        T.StructField("sessionId", T.LongType()),
        T.StructField("song", T.StringType()),
        T.StructField("status", T.LongType()),
        T.StructField("ts", T.LongType()),
        T.StructField("userAgent", T.StringType()),
        T.StructField("userId", T.StringType()),
        T.StructField("log_file", T.StringType()),
    ]
)

SONG_CATALOG = T.StructType(
    [
        T.StructField("num_songs", T.LongType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("artist_latitude", T.DoubleType()),
        T.StructField("artist_longitude", T.DoubleType()),
        T.StructField("artist_location", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("year", T.LongType()),
    ]
)

STAGING_EVENTS = T.StructType(
    [
        T.StructField("artist", T.StringType()),
        T.StructField("auth", T.StringType()),
        T.StructField("firstName", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("itemInSession", T.IntegerType()),
        T.StructField("lastName", T.StringType()),
        T.StructField("length", T.DoubleType()),
        T.StructField("level", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("registration", T.LongType()),
        T.StructField("sessionId", T.IntegerType()),
        T.StructField("song", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("userAgent", T.StringType()),
        T.StructField("userId", T.IntegerType()),
    ]
)

STAGING_SONGS = T.StructType(
    [
        T.StructField("num_songs", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("artist_latitude", T.DoubleType()),
        T.StructField("artist_longitude", T.DoubleType()),
        T.StructField("artist_location", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
    ]
)

FACT_SONGPLAY = T.StructType(
    [
        T.StructField("songplay_id", T.LongType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("level", T.StringType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("session_id", T.IntegerType()),
        T.StructField("location", T.StringType()),
        T.StructField("user_agent", T.StringType()),
    ]
)

# The fact's columns other than its key; a play is identified by all of them together.
FACT_COLUMNS = [f.name for f in FACT_SONGPLAY.fields[1:]]

DIM_USERS = ["user_id", "first_name", "last_name", "gender", "level"]
DIM_SONGS = ["song_id", "title", "artist_id", "year", "duration"]
DIM_ARTISTS = ["artist_id", "name", "location", "lattitude", "longitude"]
DIM_TIME = ["start_time", "hour", "day", "week", "month", "year", "weekday"]


def text_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]

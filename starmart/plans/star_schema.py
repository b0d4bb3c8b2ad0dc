"""Jobs that stage the parsed records and build, store and check the star schema.

Each job takes the session and the folder of raw tables (plus optional parameters) and
returns a DataFrame. Jobs that own a table write it to a :class:`TableStore` (by default a
``starmart`` folder in the session's warehouse), replacing earlier content, and return the
stored table:

- ``staging_events``, ``staging_songs``: plain Parquet tables.
- ``fact_songplay``: one folder per UTC start date, files in ``songplay_id`` order.
- ``dim_users``: bucketed by ``user_id``.
- ``dim_songs`` and ``dim_artists``: bucketed by ``artist_id`` with equal bucket counts, so
  joining them on ``artist_id`` needs no shuffle.
- ``dim_time``: bucketed and sorted by ``start_time``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import star
from starmart.operators.staging import stage_events, stage_songs
from starmart.schemas import FACT_SONGPLAY
from starmart.sources.store import TableStore
from starmart.sources.tables import RawTables

FACT_DATE_COLUMN = "start_date"


def staged(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Staging events and staging songs from the parsed raw tables (not stored)."""
    raw = RawTables(spark, data_dir)
    return stage_events(raw.listen_log), stage_songs(raw.song_catalog)


# ---------------------------------------------------------------- table writers


def write_staging_events(store: TableStore, events: DataFrame) -> DataFrame:
    return store.write(events, "staging_events")


def write_staging_songs(store: TableStore, songs: DataFrame) -> DataFrame:
    return store.write(songs, "staging_songs")


def write_fact_songplay(store: TableStore, fact: DataFrame, in_order: bool = False) -> DataFrame:
    """Store the keyed fact in one folder per UTC start date; the key follows start time,
    so each folder holds a contiguous key range, and files are written in key order. A fact whose
    partitions are ``in_order`` already is not sorted again."""
    dated = fact.withColumn(FACT_DATE_COLUMN, F.to_date("start_time"))
    order = () if in_order else (FACT_DATE_COLUMN, "songplay_id")
    stored = store.write(dated, "fact_songplay", partition_by=[FACT_DATE_COLUMN], sort_by=order, as_it_comes=in_order)
    return stored.select(*FACT_SONGPLAY.fieldNames())


def write_dim_users(store: TableStore, users: DataFrame, buckets: int | None = None) -> DataFrame:
    return store.write(users, "dim_users", bucket_by="user_id", buckets=buckets, sort_by=["user_id"])


def write_dim_songs(store: TableStore, songs: DataFrame, buckets: int | None = None) -> DataFrame:
    return store.write(songs, "dim_songs", bucket_by="artist_id", buckets=buckets, sort_by=["artist_id"])


def write_dim_artists(store: TableStore, artists: DataFrame, buckets: int | None = None) -> DataFrame:
    return store.write(
        artists, "dim_artists", bucket_by="artist_id", buckets=buckets, sort_by=["artist_id"]
    )


def write_dim_time(store: TableStore, times: DataFrame, buckets: int | None = None) -> DataFrame:
    return store.write(
        times, "dim_time", bucket_by="start_time", buckets=buckets, sort_by=["start_time"]
    )


# ---------------------------------------------------------------- jobs


def stage_listen_log(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Typed, cleaned staging events, one row per log record; stored as staging_events."""
    events = stage_events(RawTables(spark, data_dir).listen_log)
    return write_staging_events(TableStore.for_source(spark, data_dir, store_root), events)


def stage_song_catalog(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Typed, cleaned staging songs, one row per song record; stored as staging_songs."""
    songs = stage_songs(RawTables(spark, data_dir).song_catalog)
    return write_staging_songs(TableStore.for_source(spark, data_dir, store_root), songs)


def build_fact_songplay(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Distinct matched plays with a dense, repeatable key; stored as fact_songplay."""
    events, songs = staged(spark, data_dir)
    fact = star.fact_songplay(events, songs)
    return write_fact_songplay(TableStore.for_source(spark, data_dir, store_root), fact, in_order=True)


def build_dim_users(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Distinct known users with names, gender and level; stored bucketed by user_id."""
    events, _ = staged(spark, data_dir)
    return write_dim_users(TableStore.for_source(spark, data_dir, store_root), star.dim_users(events))


def build_dim_songs(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Distinct catalogue songs with an ID; stored bucketed by artist_id."""
    _, songs = staged(spark, data_dir)
    return write_dim_songs(TableStore.for_source(spark, data_dir, store_root), star.dim_songs(songs))


def build_dim_artists(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Distinct catalogue artists named in the log; stored bucketed by artist_id."""
    events, songs = staged(spark, data_dir)
    return write_dim_artists(TableStore.for_source(spark, data_dir, store_root), star.dim_artists(events, songs))


def dim_time_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time dimension's rows, not stored."""
    events, _ = staged(spark, data_dir)
    return star.dim_time(events)


def build_dim_time(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Distinct event times with calendar parts; stored bucketed and sorted by start_time."""
    events, _ = staged(spark, data_dir)
    return write_dim_time(TableStore.for_source(spark, data_dir, store_root), star.dim_time(events))


def top_locations(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five play locations with the most distinct known listeners."""
    events, songs = staged(spark, data_dir)
    # The fact and users both come from these staged events, so no users join is needed.
    return star.top_locations(star.fact_songplay_rows(events, songs), None, k)


def song_artist_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs dimension joined to the artists dimension on artist ID."""
    events, songs = staged(spark, data_dir)
    return star.join_songs_to_artists(star.dim_songs(songs), star.dim_artists(events, songs))


def join_stored_songs_to_artists(store: TableStore) -> DataFrame:
    """The same join over the stored dimensions. Both are bucketed by artist_id with equal bucket
    counts, so matching buckets are read together; a plan that would move rows is an error."""
    songs, artists = store.read("dim_songs").hint("merge"), store.read("dim_artists")
    joined = star.join_songs_to_artists(songs, artists)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    if "Exchange" in plan:
        raise ValueError(f"joining the stored songs and artists would move rows:\n{plan}")
    return joined


def song_artist_join_stored(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Store both dimensions grouped by artist ID and join what was stored."""
    store = TableStore.for_source(spark, data_dir, store_root)
    events, songs = staged(spark, data_dir)
    write_dim_songs(store, star.dim_songs(songs))
    write_dim_artists(store, star.dim_artists(events, songs))
    return join_stored_songs_to_artists(store)


def songplay_wide(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """One row per song play with its user, song, artist and calendar details; stored by date."""
    events, songs = staged(spark, data_dir)
    wide = star.wide_songplay(events, songs)
    dated = wide.withColumn(FACT_DATE_COLUMN, F.to_date("start_time"))
    store = TableStore.for_source(spark, data_dir, store_root)
    return store.write(dated, "songplay_wide", partition_by=[FACT_DATE_COLUMN], as_it_comes=True).select(*wide.columns)


def song_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and distinct known listeners per song ID of the fact."""
    events, songs = staged(spark, data_dir)
    return star.song_plays(events, songs)


def _references(df: DataFrame, **columns: str) -> DataFrame:
    """(check, id, time) for each given column of ``df``, named after its check, in one pass, without
    NULLs. Times keep their type: there are about as many as plays, and as text they are three times
    as long. What a key does not use, ``id`` or ``time``, is the same in all of them."""
    is_time = {c: kind.startswith("timestamp") for c, kind in df.dtypes}
    no_time = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    keys = [
        F.when(
            F.col(c).isNotNull(),
            F.struct(
                F.lit(k).alias("check"),
                (F.lit("") if is_time[c] else F.col(c).cast("string")).alias("id"),
                (F.col(c) if is_time[c] else no_time).alias("time"),
            ),
        )
        for k, c in columns.items()
    ]
    return df.select(F.explode(F.array(*keys)).alias("r")).where(F.col("r").isNotNull()).select("r.*")


def star_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of star references that point at no dimension row, one row per check.

    The fact is built once; its references are counted per key before they meet the
    dimensions' keys.
    """
    events, songs = staged(spark, data_dir)
    fact, dsongs = star.fact_songplay_rows(events, songs), star.dim_songs(songs)
    checks = {"fact_user": "user_id", "fact_song": "song_id", "fact_artist": "artist_id", "fact_time": "start_time"}
    references = _references(fact, **checks).union(_references(dsongs, song_artist="artist_id"))
    per_key = references.groupBy("check", "id", "time").agg(F.count(F.lit(1)).alias("n"))
    present = (
        _references(star.dim_users(events), fact_user="user_id")
        .union(_references(dsongs, fact_song="song_id"))
        .union(_references(star.dim_artists(events, songs), fact_artist="artist_id", song_artist="artist_id"))
        .distinct()
        # Times have one row each, so they are not compared again.
        .union(_references(star.dim_time(events), fact_time="start_time"))
    )
    missing = per_key.join(present, ["check", "id", "time"], "left_anti").select("check", "n")
    # A check without a missing reference has its row too.
    every = spark.createDataFrame([(c, 0) for c in (*checks, "song_artist")], "check string, n bigint")
    return missing.union(every).groupBy("check").agg(F.sum("n").alias("rows"))


def dangling_song_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist IDs of the songs dimension that the artists dimension lacks, with their
    number of distinct songs."""
    events, songs = staged(spark, data_dir)
    dsongs = star.dim_songs(songs).where(F.col("artist_id").isNotNull())
    known = star.dim_artists(events, songs).select("artist_id").distinct()
    missing = dsongs.join(known, "artist_id", "left_anti")
    return missing.groupBy("artist_id").agg(F.countDistinct("song_id").alias("songs"))


def songs_never_played(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct catalogue songs (ID, title, artist name) that no song play matches."""
    events, songs = staged(spark, data_dir)
    played = (
        events.where(F.col("page") == star.SONG_PLAY_PAGE)
        .where(F.col("song").isNotNull() & F.col("artist").isNotNull())
        .select("song", "artist")
        .distinct()
    )
    catalogue = songs.where(F.col("song_id").isNotNull()).select("song_id", "title", "artist_name").distinct()
    return catalogue.join(
        played,
        (catalogue["title"] == played["song"]) & (catalogue["artist_name"] == played["artist"]),
        "left_anti",
    )


def plays_by_release_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact plays and distinct songs per release decade (NULL for unknown year 0)."""
    events, songs = staged(spark, data_dir)
    per_song = star.song_plays(events, songs).select("song_id", F.col("plays").alias("n"))
    years = songs.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(F.max("year").alias("year"))
    decade = F.when(F.col("year") != 0, (F.floor(F.col("year") / 10) * 10).cast("int"))
    joined = per_song.join(years, "song_id", "left").select("song_id", "n", decade.alias("decade"))
    return joined.groupBy("decade").agg(
        F.sum("n").alias("plays"), F.countDistinct("song_id").alias("songs")
    )

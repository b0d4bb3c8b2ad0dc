"""The star schema: one song-play fact and the users, songs, artists and time dimensions,
built from the staging tables, and the location report over them.

Every builder keeps distinct rows over its projected columns (NULLs compare equal); none
keeps one row per key, so a user seen at two levels has two user rows, as in the source
data. Joins are inner equi-joins on exact text, so NULL keys never match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.calendar import calendar_parts
from starmart.operators.keys import with_first_key
from starmart.schemas import FACT_COLUMNS
from starmart.sources.store import stored

SONG_PLAY_PAGE = "NextSong"
#: Fact rows that a task is meant to form, and to hand on at once.
ROWS_PER_TASK = 1 << 22
BATCH_ROWS = 1 << 16


def match_plays_to_songs(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Staged song plays paired with every staged song of the same title and artist name.

    Duration is not compared; an unmatched play vanishes and a play matching ``n`` songs
    gives ``n`` rows. The catalogue side is reduced to the four columns the fact needs, so
    the planner can broadcast it when its measured size allows and otherwise sort-merge,
    with adaptive execution splitting hot title/artist keys.
    """
    plays = events.where(F.col("page") == SONG_PLAY_PAGE).select(
        "ts", "userId", "level", "sessionId", "location", "userAgent", "song", "artist"
    )
    catalogue = songs.select("title", "artist_name", "song_id", "artist_id")
    return plays.join(
        catalogue,
        (plays["song"] == catalogue["title"]) & (plays["artist"] == catalogue["artist_name"]),
        "inner",
    )


def _catalogue_ids(songs: DataFrame, ids: list[str]) -> DataFrame:
    """The catalogue's distinct titles and artist names with their song and artist IDs, and whether
    the values of ``ids`` stand in no other row (``alone``)."""
    rows = songs.select("title", "artist_name", "song_id", "artist_id").distinct()
    return rows.withColumn("alone", F.count(F.lit(1)).over(Window.partitionBy(*ids)) == 1)


def fact_songplay_rows(events: DataFrame, songs: DataFrame) -> DataFrame:
    """The fact's distinct rows, without the key.

    Repeats are removed from the plays and from the catalogue before they are paired: the pairs may
    be many times as many. After that only songs whose IDs come under several titles or
    artist names can give equal rows, so only their pairs are compared again.
    """
    plays = events.where(F.col("page") == SONG_PLAY_PAGE).select(
        "page", "ts", "userId", "level", "sessionId", "location", "userAgent", "song", "artist"
    ).distinct()
    catalogue = _catalogue_ids(songs, ["song_id", "artist_id"])

    def rows(some_songs: DataFrame) -> DataFrame:
        return match_plays_to_songs(plays, some_songs).select(
            F.col("ts").alias("start_time"),
            F.col("userId").alias("user_id"),
            "level",
            "song_id",
            "artist_id",
            F.col("sessionId").alias("session_id"),
            "location",
            F.col("userAgent").alias("user_agent"),
        )

    return rows(catalogue.where("alone")).union(rows(catalogue.where("NOT alone")).distinct())


def alike_songs(songs: DataFrame) -> DataFrame:
    """The catalogue's songs that have an ID, with the ID that they are ``counted_as``.

    Songs of one title and artist name have the same plays, so all are counted as the least of them;
    a song ID that has several catalogue rows is counted by itself.
    """
    catalogue = _catalogue_ids(songs.where(F.col("song_id").isNotNull()), ["song_id"])
    alike = Window.partitionBy("title", "artist_name", "alone")
    counted_as = F.when(F.col("alone"), F.min("song_id").over(alike)).otherwise(F.col("song_id"))
    return catalogue.withColumn("counted_as", counted_as)


def plays_per_listener(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """``n`` fact rows per user ID and song ID, for the songs of :func:`alike_songs` that others are
    counted as."""
    fact = fact_songplay_rows(events, catalogue.where(F.col("song_id") == F.col("counted_as")))
    return fact.groupBy("song_id", "user_id").agg(F.count(F.lit(1)).alias("n"))


def song_plays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """``plays`` (fact rows) and ``listeners`` (distinct known users) per song ID of the fact. The fact
    is built for one of several alike songs, and the others take its counts."""
    catalogue = alike_songs(songs)
    counts = plays_per_listener(events, catalogue).groupBy(F.col("song_id").alias("counted_as")).agg(
        F.sum("n").alias("plays"), F.count("user_id").alias("listeners")
    )
    return catalogue.select("song_id", "counted_as").distinct().join(counts, "counted_as").drop("counted_as")


#: What the fact keeps of a play besides its song, in the order in which its rows are numbered.
MOMENT = {"ts": "start_time", "userId": "user_id", "level": "level", "sessionId": "session_id", "location": "location", "userAgent": "user_agent"}


def matched_moments(events: DataFrame, songs: DataFrame, held: tuple[DataFrame, DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """The fact in two small tables, whose pairs are its rows.

    A moment is what the fact keeps of a play besides its song. The first table has the distinct
    moments with the number ``list`` of their song list and its length ``n``; the second has each
    ``list`` once, as ``found``, an array of distinct (song_id, artist_id). Plays of one title and
    artist name share a list. Plays that agree in all but these texts are one moment, whose list
    holds a song once however many of the texts name it.

    With the events and songs ``held``, these are the rows that ``events`` and ``songs`` add to
    the fact of those: a list then lacks what the held texts of its moments match in the held songs.
    """
    events, songs = (rows.withColumn("held", F.lit(False)) for rows in (events, songs))
    if held:
        events, songs = (rows.union(old.withColumn("held", F.lit(True))) for rows, old in zip((events, songs), held))
    plays = events.where((F.col("page") == SONG_PLAY_PAGE) & F.col("song").isNotNull() & F.col("artist").isNotNull())
    texts = F.sort_array(F.collect_set(F.struct("song", "artist", "held"))).alias("texts")
    moments = stored(plays.groupBy(*[F.col(c).alias(name) for c, name in MOMENT.items()]).agg(texts), "moments")
    named = moments.select("texts").distinct().select("texts", F.inline("texts"))
    catalogue = songs.select("title", "artist_name", "song_id", "artist_id", F.col("held").alias("held_song")).distinct()
    matches = named.join(catalogue, (F.col("song") == F.col("title")) & (F.col("artist") == F.col("artist_name")))
    if held:
        known = F.max(F.col("held") & F.col("held_song")).alias("known")
        matches = matches.groupBy("texts", "song_id", "artist_id").agg(known).where("NOT known")
    found = F.sort_array(F.collect_set(F.struct("song_id", "artist_id"))).alias("found")
    lists = stored(matches.groupBy("texts").agg(found).withColumn("list", F.monotonically_increasing_id()), "lists")
    sizes = lists.select("texts", "list", F.size("found").cast("long").alias("n"))
    return moments.join(sizes, "texts").drop("texts"), lists.select("list", "found")


def pair_moments(moments: DataFrame, lists: DataFrame, first_key: int = 0) -> DataFrame:
    """Each moment with every entry of its song list, numbered as ``songplay_id`` from ``first_key`` on.

    There may be very many more pairs than moments and songs, so pairs are never moved or sorted.
    Moments are sorted and cut into ranges; each range gets the lists that it needs and forms its
    pairs in key order, one range a task.
    """
    moments = stored(moments, "matched")
    n_rows = moments.agg(F.sum("n")).first()[0] or 0
    parts = max(int(moments.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_rows // ROWS_PER_TASK + 1)
    numbered = with_first_key(moments, "songplay_id", "n", list(MOMENT.values()), parts, first_key)
    needed = numbered.select("part", "list").distinct().join(lists, "list")
    # Lists have no key yet, so they come before the moments.
    both = numbered.unionByName(needed, allowMissingColumns=True)
    laid_out = both.repartitionById(parts, "part").sortWithinPartitions(F.asc_nulls_first("songplay_id")).drop("part", "n")
    return laid_out.mapInArrow(_pairs, _pair_schema(numbered.drop("part", "n", "list"), lists))


def pair_by_day(moments: DataFrame, lists: DataFrame) -> DataFrame:
    """Each moment with every entry of its song list, as :func:`pair_moments` forms them, but without a
    key and in no order over all.

    A day's pairs are dealt to tasks by their list, so a list is moved once for each day that plays it,
    however many pairs there are. A list with very many pairs in a day is copied to several tasks, which
    share its moments.
    """
    day = F.coalesce(F.unix_date(F.to_date("start_time")), F.lit(0))
    moments = stored(moments.withColumn("day", day), "matched")
    of_list = stored(moments.groupBy("day", "list").agg(F.sum("n").alias("pairs")), "pairs")
    of_day = of_list.groupBy("day").agg(F.floor(F.sum("pairs") / ROWS_PER_TASK + 1).alias("tasks"))
    n_tasks = of_day.agg(F.sum("tasks")).first()[0] or 0
    parts = max(int(moments.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_tasks)
    dealt = of_list.join(of_day, "day").select("day", "list", "tasks", F.floor(F.col("pairs") * 4 / ROWS_PER_TASK + 1).alias("shares"))
    task = F.pmod(F.xxhash64("list", "share"), "tasks").alias("task")
    share = F.pmod(F.xxhash64("start_time", "user_id", "session_id"), "shares")
    # Lists have no key, so they come before the moments.
    keyed = moments.drop("n").withColumns({"songplay_id": F.lit(0).cast("long")})
    of_moment = [c for c in keyed.columns if c not in ("day", "list", "songplay_id")]
    mine = keyed.join(dealt, ["day", "list"]).withColumn("share", share).select("songplay_id", *of_moment, "day", task, "list")
    copies = dealt.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)))
    needed = copies.select("day", task, "list").distinct().join(lists, "list")
    both = mine.unionByName(needed, allowMissingColumns=True).repartition(parts, "day", "task")
    laid_out = both.sortWithinPartitions(F.asc_nulls_first("songplay_id"), "day", "list").drop("day", "task")
    return laid_out.mapInArrow(_pairs, _pair_schema(mine.drop("day", "task", "list"), lists)).drop("songplay_id")


def _pair_schema(moments: DataFrame, lists: DataFrame) -> T.StructType:
    return T.StructType([*moments.schema, *lists.schema["found"].dataType.elementType.fields])


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of moments with the entries of their lists, which come before them."""
    lists, known = [], None
    for batch in batches:
        is_list = pc.is_null(batch.column("songplay_id"))
        if pc.any(is_list).as_py():
            lists.append(batch.select(["list", "found"]).filter(is_list))
            batch = batch.filter(pc.invert(is_list))
        if not batch.num_rows:
            continue
        if known is None:
            table = pa.Table.from_batches(lists).combine_chunks().sort_by("list")
            known, found = table["list"].to_numpy(), table["found"].combine_chunks()
            ends = np.cumsum(found.value_lengths().to_numpy())
            entries = found.flatten()
        at = np.searchsorted(known, batch.column("list").to_numpy())
        sizes = np.diff(ends, prepend=0)[at]
        moment = batch.drop_columns(["list", "found"])
        upto = np.cumsum(sizes)
        for first in range(0, int(upto[-1]), BATCH_ROWS):
            pair = np.arange(first, min(first + BATCH_ROWS, int(upto[-1])))
            row = np.searchsorted(upto, pair, "right")
            place = pair - (upto - sizes)[row]
            columns = moment.take(pa.array(row)).columns
            columns[0] = pc.add(columns[0], pa.array(place))
            songs = entries.take(pa.array((ends - np.diff(ends, prepend=0))[at[row]] + place))
            names = [*moment.schema.names, *(f.name for f in songs.type)]
            yield pa.RecordBatch.from_arrays([*columns, *songs.flatten()], names)


def fact_songplay(
    events: DataFrame, songs: DataFrame, first_key: int = 0, held: tuple[DataFrame, DataFrame] | None = None
) -> DataFrame:
    """The song-play fact with ``songplay_id`` numbering its rows densely from
    ``first_key``; the numbering follows the order of the plays' columns and then of the songs' (NULLs
    first), so a rerun over the same staging data gives the same keys. Each partition is in key order.
    With the events and songs ``held``, only rows that the fact of those lacks."""
    return pair_moments(*matched_moments(events, songs, held), first_key).select("songplay_id", *FACT_COLUMNS)


def dim_users(events: DataFrame) -> DataFrame:
    """Every distinct (user, names, gender, level) seen on any page, for known users."""
    return (
        events.where(F.col("userId").isNotNull())
        .select(
            F.col("userId").alias("user_id"),
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "gender",
            "level",
        )
        .distinct()
    )


def dim_songs(songs: DataFrame) -> DataFrame:
    """Every distinct catalogue song record that has a song ID, played or not."""
    return (
        songs.where(F.col("song_id").isNotNull())
        .select("song_id", "title", "artist_id", "year", "duration")
        .distinct()
    )


def logged_artist_names(events: DataFrame) -> DataFrame:
    """Distinct non-NULL artist names of the log, any page. The partial aggregation removes
    repeats of a heavily played name inside each task before anything is shuffled."""
    return events.where(F.col("artist").isNotNull()).select("artist").distinct()


def dim_artists(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Distinct catalogue artist records whose name is the artist of some log record.

    Written as a semi-join against the distinct logged names, which gives the same rows as
    an inner join followed by DISTINCT without forming events x songs pairs.
    """
    names = logged_artist_names(events)
    return (
        songs.join(names, songs["artist_name"] == names["artist"], "left_semi")
        .select(
            "artist_id",
            F.col("artist_name").alias("name"),
            F.col("artist_location").alias("location"),
            F.col("artist_latitude").alias("lattitude"),
            F.col("artist_longitude").alias("longitude"),
        )
        .distinct()
    )


def dim_time(events: DataFrame) -> DataFrame:
    """Each distinct non-NULL event time of any page, with its calendar parts."""
    times = events.where(F.col("ts").isNotNull()).select(F.col("ts").alias("start_time")).distinct()
    return times.select("start_time", *calendar_parts("start_time"))


def top_locations(fact: DataFrame, users: DataFrame | None, k: int = 5) -> DataFrame:
    """The ``k`` play locations with the most distinct known users.

    Fact rows count only when their user is in the users dimension (a NULL user never is);
    a NULL location is one group. A user with two levels counts once. Ties go to the
    location in ascending order, NULL last. Pass ``users=None`` when both tables come from
    the same staged events: every non-NULL fact user then has a users row, so a NULL test
    replaces the join.
    """
    if users is None:
        plays = fact.where(F.col("user_id").isNotNull())
    else:
        plays = fact.join(users.select("user_id").distinct(), "user_id", "left_semi")
    # Two-level distinct count: (location, user) pairs first, so a heavy user is one row
    # per location and task before the shuffle.
    pairs = plays.select("location", "user_id").distinct()
    counts = pairs.groupBy("location").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.desc("count"), F.asc_nulls_last("location")).limit(k)


def join_songs_to_artists(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Songs dimension joined to artists dimension on artist ID (inner)."""
    return songs.join(artists, "artist_id", "inner").select(
        "song_id", "title", "year", "duration", "artist_id", "name", "location", "lattitude",
        "longitude",
    )


def _least_rows(df: DataFrame, keys: list[str], details: dict[str, str]) -> DataFrame:
    """One whole row per key: the least by its ``details`` in their order, NULL last. These are
    renamed as ``details`` says."""
    ordered = [c for name in details for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))]
    least = df.groupBy(*keys).agg(F.min(F.struct(*ordered)).alias("row"))
    return least.select(*keys, *[F.col(f"row.{name}").alias(new) for name, new in details.items()])


def wide_songplay(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Every fact row with the details of its user, song, artist and time.

    Dimensions may hold several rows per key. One whole row of them is taken, so that no play is
    multiplied; where none fits, the details are NULL. They are looked up before plays and songs are
    paired, once for each play and once for each song of a list.
    """
    moments, lists = matched_moments(events, songs)
    of_user = _least_rows(dim_users(events), ["user_id", "level"], {c: c for c in ("first_name", "last_name", "gender")})
    of_user = of_user.withColumnsRenamed({"user_id": "u_id", "level": "u_level"})
    of_song = _least_rows(dim_songs(songs), ["song_id", "artist_id"], {"title": "title", "year": "release_year", "duration": "duration"})
    of_artist = _least_rows(dim_artists(events, songs), ["artist_id"], {"name": "artist_name", "location": "artist_location"})
    moments = moments.join(of_user, (F.col("user_id") == F.col("u_id")) & F.col("level").eqNullSafe(F.col("u_level")), "left")
    moments = moments.drop("u_id", "u_level").select("*", *calendar_parts("start_time")).drop("day", "month", "year")
    entries = lists.select("list", F.inline("found")).join(of_song, ["song_id", "artist_id"], "left").join(of_artist, "artist_id", "left")
    entry = ["song_id", "artist_id", "title", "release_year", "duration", "artist_name", "artist_location"]
    lists = entries.groupBy("list").agg(F.collect_list(F.struct(*entry)).alias("found"))
    details = ["first_name", "last_name", "gender", *entry[2:], "hour", "week", "weekday"]
    return pair_by_day(moments, lists).select(*FACT_COLUMNS, *details)

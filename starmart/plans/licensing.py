"""Reports for streaming licences: how many sessions listen at once, and what each artist earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.convert import epoch_millis_to_timestamp
from starmart.operators.records import is_song_play, song_plays
from starmart.sources.store import checkpoint
from starmart.sources.tables import RawTables

HOUR_MS, DAY_MS = 3_600_000, 86_400_000
#: Longer plays end after every moment that a log can hold.
LONGEST_SECONDS = 1e12


def _hour(moment: str) -> F.Column:
    return F.floor(F.col(moment) / HOUR_MS)


def concurrent_sessions(listen_log: DataFrame) -> DataFrame:
    """For each UTC date on which a play starts: ``date``, ``peak``, the most sessions that listen at
    the same moment of it, and ``peak_at``, the first such moment.

    A play runs from its time for its whole seconds; plays without a finite length of a second are
    none. Of each play only the part counts that no earlier play of its session covers. A session
    is looked at hour by hour, with the latest end of its earlier hours carried over, and so is the
    running sum of all starts and ends: no task gets a whole session, day or log.
    """
    finite = (F.col("length") >= 1) & (F.col("length") < F.lit(float("inf")))
    seconds = F.floor(F.least("length", F.lit(LONGEST_SECONDS)))
    plays = listen_log.where(is_song_play() & finite)
    plays = plays.select("sessionId", F.col("ts").alias("start"), (F.col("ts") + seconds * 1000).alias("end")).distinct()
    plays = checkpoint(plays.withColumn("hour", _hour("start")))

    earlier_hours = Window.partitionBy("sessionId").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = plays.groupBy("sessionId", "hour").agg(F.max("end").alias("last"))
    carried = hours.select("sessionId", "hour", F.max("last").over(earlier_hours).alias("carried"))
    earlier = Window.partitionBy("sessionId", "hour").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    own = plays.join(carried, ["sessionId", "hour"]).select(
        F.greatest("start", "carried", F.max("end").over(earlier)).alias("start"), "end"
    )
    own = own.where("start < end")

    dates = plays.select(F.floor(F.col("start") / DAY_MS).alias("day")).distinct()
    changes = (
        own.select(F.col("start").alias("moment"), F.lit(1).alias("change"))
        .union(own.select("end", F.lit(-1)))
        .union(dates.select(F.col("day") * DAY_MS, F.lit(0)))
        .groupBy("moment")
        .agg(F.sum("change").alias("change"))
        .withColumn("hour", _hour("moment"))
    )
    changes = checkpoint(changes)
    # One row per hour of the log, however many plays it holds.
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    sums = changes.groupBy("hour").agg(F.sum("change").alias("change"))
    offsets = sums.select("hour", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("offset"))
    so_far = F.sum("change").over(Window.partitionBy("hour").orderBy("moment"))
    running = changes.join(offsets, "hour").select("moment", (F.col("offset") + so_far).alias("n"))
    peaks = running.groupBy(F.floor(F.col("moment") / DAY_MS).alias("day")).agg(
        F.max(F.struct("n", (-F.col("moment")).alias("before"))).alias("top")
    )
    return peaks.join(dates, "day", "left_semi").select(
        F.to_date(epoch_millis_to_timestamp(F.col("day") * DAY_MS)).alias("date"),
        F.col("top.n").alias("peak"),
        epoch_millis_to_timestamp(-F.col("top.before")).alias("peak_at"),
    )


def artist_royalties(listen_log: DataFrame, song_catalog: DataFrame) -> DataFrame:
    """Each month's song plays divided among artists: ``month`` (its first day), ``artist_id``,
    ``plays``, the sum of the artist's parts, and ``share`` of all plays of the month.

    A play is divided evenly among the distinct artist IDs of the catalogue songs with its exact title
    and artist name. Plays that match none go to a NULL artist, so that none is lost. Parts are counted
    by the number of artists before they are added up, so the sums do not depend on the order of rows.
    """
    month = F.trunc("date", "month").alias("month")
    plays = song_plays(listen_log).groupBy(month, "song", "artist").agg(F.count(F.lit(1)).alias("n"))
    plays = checkpoint(plays)
    owners = song_catalog.where("artist_id is not null").select(
        F.col("title").alias("song"), F.col("artist_name").alias("artist"), "artist_id"
    )
    owners = owners.distinct().withColumn("among", F.count(F.lit(1)).over(Window.partitionBy("song", "artist")))
    parts = plays.join(owners, ["song", "artist"], "left").withColumn("among", F.coalesce("among", F.lit(1)))
    parts = parts.groupBy("month", "artist_id", "among").agg(F.sum("n").alias("n"))
    listed = F.sort_array(F.collect_list(F.struct("among", "n")))
    earned = parts.groupBy("month", "artist_id").agg(
        F.aggregate(listed, F.lit(0.0), lambda total, part: total + part["n"] / part["among"]).alias("plays")
    )
    months = plays.groupBy("month").agg(F.sum("n").alias("all_plays"))
    return earned.join(months, "month").select("month", "artist_id", "plays", (F.col("plays") / F.col("all_plays")).alias("share"))


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most sessions listening at once on each day of the log, and when."""
    return concurrent_sessions(RawTables(spark, data_dir).listen_log)


def monthly_artist_royalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every play of the log divided among the artists of the catalogue, by month."""
    raw = RawTables(spark, data_dir)
    return artist_royalties(raw.listen_log, raw.song_catalog)

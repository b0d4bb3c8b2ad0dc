"""User and session behaviour reports: sessions, level history, upgrades, churn, cohorts,
streaks, navigation and request errors.

Ordered questions ("the record before this one") use :func:`with_previous`, which splits
each user's rows by clock hour (or item range) so one heavy account never lands in a single
task. Everything else is aggregation with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import hour_start, week_monday
from starmart.functions.convert import epoch_millis_to_timestamp
from starmart.operators.records import is_song_play, log_records, song_plays, with_user_and_time
from starmart.operators.sequence import with_previous
from starmart.schemas import LOG_RECORD_COLUMNS

CANCELLATION_PAGE = "Cancellation Confirmation"
REGISTRATION_PAGE = "Submit Registration"
VISITOR_AUTH = ["Guest", "Logged Out"]
NOT_FOUND = 404
MILLIS_PER_DAY = 86_400_000


def session_summary(listen_log: DataFrame) -> DataFrame:
    """One row per (known user or NULL, sessionId): start, end, records, plays, seconds
    listened and distinct pages."""
    records = log_records(listen_log).withColumn("is_play", is_song_play())
    per_page = records.groupBy("user_id", "sessionId", "page").agg(
        F.min("event_time").alias("start_time"),
        F.max("event_time").alias("end_time"),
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("is_play"), True)).alias("plays"),
        F.sum(F.when(F.col("is_play"), F.col("length"))).alias("seconds"),
    )
    out = per_page.groupBy("user_id", "sessionId").agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("records").alias("records"),
        F.sum("plays").alias("plays"),
        F.coalesce(F.sum("seconds"), F.lit(0.0)).alias("seconds"),
        F.count("page").alias("pages"),
    )
    return out.select(
        "user_id", F.col("sessionId").alias("session_id"), "start_time", "end_time", "records",
        "plays", "seconds", "pages",
    )


def _known_timed(listen_log: DataFrame, columns: Sequence[str] = LOG_RECORD_COLUMNS) -> DataFrame:
    return log_records(listen_log, columns).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())


def user_level_history(listen_log: DataFrame) -> DataFrame:
    """Stretches of time each known user spent at one level: a new stretch starts at each
    record whose level differs from the record before (by time, ties by level)."""
    rows = (
        _known_timed(listen_log)
        .where(F.col("level").isNotNull())
        .select("user_id", "event_time", "level")
        .distinct()
    )
    prev = with_previous(
        rows,
        keys=["user_id"],
        order=[F.col("event_time"), F.col("level")],
        order_names=["event_time", "level"],
        values=["level"],
        bucket=hour_start("event_time"),
    )
    starts = prev.where(F.col("prev_level").isNull() | (F.col("prev_level") != F.col("level")))
    # One row per level change; a user has far fewer changes than records.
    w = Window.partitionBy("user_id").orderBy("event_time", "level")
    return starts.select(
        "user_id",
        "level",
        F.col("event_time").alias("valid_from"),
        F.lead("event_time").over(w).alias("valid_to"),
    )


def first_paid_after_free(records: DataFrame) -> DataFrame:
    """``user_id`` and ``paid_ts``, the first 'paid' time at or after the user's first 'free'
    time, for users who have one.

    Each (user, date) is summarised first, which settles every date but that of the first free
    record, and that one too unless a paid record came before it. Only then are the date's records
    looked at again, so no account is joined whole.
    """
    free, paid = F.col("level") == "free", F.col("level") == "paid"
    # One row per user and date, so a user's window is bounded by the calendar.
    days = (
        records.where(free | paid)
        .groupBy("user_id", "date")
        .agg(F.min(F.when(free, F.col("ts"))).alias("free_ts"), F.min(F.when(paid, F.col("ts"))).alias("paid_ts"))
        .withColumn("first_free_ts", F.min("free_ts").over(Window.partitionBy("user_id")))
    )
    settled = days.where(F.col("paid_ts") >= F.col("first_free_ts"))
    paid_before = days.where((F.col("free_ts") == F.col("first_free_ts")) & (F.col("paid_ts") < F.col("first_free_ts")))
    same_date = (
        records.where(paid)
        .select("user_id", "date", "ts")
        .join(paid_before.select("user_id", "date", "first_free_ts"), ["user_id", "date"])
        .where(F.col("ts") >= F.col("first_free_ts"))
    )
    found = settled.select("user_id", "paid_ts").union(same_date.select("user_id", "ts"))
    return found.groupBy("user_id").agg(F.min("paid_ts").alias("paid_ts"))


def upgrade_conversions(listen_log: DataFrame) -> DataFrame:
    """Known users with a 'paid' record after a 'free' one: the first such paid time, the
    registration time and whole days between them.

    With records ordered by time and then level ('free' before 'paid'), a paid record
    follows some free record exactly when its time is at or after the user's first free time.
    """
    first_paid = first_paid_after_free(_known_timed(listen_log, ["userId", "ts", "level"]))
    # Copies of a record cannot change a minimum, so the log is not de-duplicated for it.
    registered = (
        with_user_and_time(listen_log.select("userId", "ts", "registration"))
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min("registration").cast("bigint").alias("reg_ms"))
    )
    joined = first_paid.join(registered, "user_id", "left")
    return joined.select(
        "user_id",
        epoch_millis_to_timestamp("paid_ts").alias("first_paid_at"),
        epoch_millis_to_timestamp("reg_ms").alias("registered_at"),
        F.floor((F.col("paid_ts") - F.col("reg_ms")) / MILLIS_PER_DAY).cast("int").alias("days_to_upgrade"),
    )


def churned_users(listen_log: DataFrame) -> DataFrame:
    """Known users who confirmed a cancellation: when, at what level, and their plays and
    active days before it.

    Days before that of the cancellation count by their (user, date) summary; only the day
    itself is looked at record by record.
    """
    records = _known_timed(listen_log)
    cancels = records.where(F.col("page") == CANCELLATION_PAGE)
    first = (
        cancels.groupBy("user_id", "ts")
        .agg(F.max("level").alias("level"))
        .groupBy("user_id")
        .agg(F.min(F.struct("ts", "level")).alias("c"))
        .select(
            "user_id",
            F.col("c.ts").alias("churn_ts"),
            F.col("c.level").alias("level_at_churn"),
            F.to_date(epoch_millis_to_timestamp("c.ts")).alias("churn_date"),
        )
    )
    plays = F.count(F.when(is_song_play(), True)).alias("plays")
    ends = first.select("user_id", "churn_ts", "churn_date")
    earlier = (
        records.groupBy("user_id", "date")
        .agg(plays)
        .join(ends, "user_id")
        .where(F.col("date") < F.col("churn_date"))
        .select("user_id", "date", "plays")
    )
    last_date = (
        records.join(ends.withColumnRenamed("churn_date", "date"), ["user_id", "date"])
        .where(F.col("ts") < F.col("churn_ts"))
        .groupBy("user_id", "date")
        .agg(plays)
    )
    history = earlier.union(last_date).groupBy("user_id").agg(
        F.sum("plays").alias("plays_before"), F.count(F.lit(1)).alias("active_days")
    )
    out = first.join(history, "user_id", "left")
    return out.select(
        "user_id",
        epoch_millis_to_timestamp("churn_ts").alias("churned_at"),
        "level_at_churn",
        F.coalesce("plays_before", F.lit(0)).cast("bigint").alias("plays_before"),
        F.coalesce("active_days", F.lit(0)).cast("bigint").alias("active_days"),
    )


def cohort_retention(listen_log: DataFrame) -> DataFrame:
    """Distinct users of each registration-week cohort playing in each later week."""
    records = log_records(listen_log).where(F.col("user_id").isNotNull())
    cohorts = (
        records.where(F.col("registration").isNotNull())
        .groupBy("user_id")
        .agg(F.min("registration").cast("bigint").alias("reg_ms"))
        .select("user_id", week_monday(epoch_millis_to_timestamp("reg_ms")).alias("cohort_week"))
    )
    play_weeks = (
        records.where(is_song_play())
        .select("user_id", week_monday("date").alias("play_week"))
        .distinct()
    )
    active = play_weeks.join(cohorts, "user_id").select(
        "user_id",
        "cohort_week",
        (F.datediff("play_week", "cohort_week") / 7).cast("int").alias("week_offset"),
    )
    sizes = active.groupBy("cohort_week").agg(F.countDistinct("user_id").alias("cohort_size"))
    counts = active.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("users"))
    return counts.join(sizes, "cohort_week").select("cohort_week", "week_offset", "users", "cohort_size")


def listening_streaks(listen_log: DataFrame) -> DataFrame:
    """Each known listener's active days and longest run of consecutive play days.

    The window runs over one row per user and active date, so a user's group is bounded by
    the calendar, not by how much they play.
    """
    days = song_plays(listen_log).where(F.col("user_id").isNotNull()).select("user_id", "date").distinct()
    w = Window.partitionBy("user_id").orderBy("date")
    islands = days.withColumn("grp", F.date_sub("date", F.row_number().over(w).cast("int")))
    runs = islands.groupBy("user_id", "grp").agg(
        F.count(F.lit(1)).alias("len"), F.min("date").alias("start")
    )
    return runs.groupBy("user_id").agg(
        F.sum("len").cast("int").alias("active_days"),
        F.max("len").cast("int").alias("longest_streak"),
        F.min_by("start", F.struct(-F.col("len"), F.col("start"))).alias("streak_start"),
    )


def repeat_plays(listen_log: DataFrame) -> DataFrame:
    """Per known user: plays that repeat the song just played in the same session, and all
    their plays. Plays are ordered by time and item number; plays tied on both (copies
    differing only in, say, the artist's spelling) are ordered by song and artist so the
    count does not depend on task order. Sessions are split by clock hour for the
    previous-play lookup."""
    plays = song_plays(listen_log).where(F.col("user_id").isNotNull())
    prev = with_previous(
        plays.select("user_id", "sessionId", "event_time", "itemInSession", "song", "artist"),
        keys=["user_id", "sessionId"],
        order=[F.col("event_time"), F.col("itemInSession"), F.col("song"), F.col("artist")],
        order_names=["event_time", "itemInSession", "song", "artist"],
        values=["song", "artist"],
        bucket=hour_start("event_time"),
    )
    is_repeat = (
        F.col("song").isNotNull()
        & F.col("artist").isNotNull()
        & (F.col("song") == F.col("prev_song"))
        & (F.col("artist") == F.col("prev_artist"))
    )
    out = prev.groupBy("user_id").agg(
        F.count(F.when(is_repeat, True)).alias("repeats"), F.count(F.lit(1)).alias("plays")
    )
    return out.where(F.col("repeats") > 0)


# Items per bucket when splitting a session for the next-page lookup.
ITEM_BUCKET = 512


def page_transitions(listen_log: DataFrame) -> DataFrame:
    """Counts of (page, next page) pairs within sessions (userId text, sessionId), ordered
    by item number, then time (NULL last), then page."""
    records = log_records(listen_log).select(
        "userId", "sessionId", "itemInSession", "ts", "page", F.col("ts").isNull().alias("ts_null")
    )
    prev = with_previous(
        records,
        keys=["userId", "sessionId"],
        order=[F.col("itemInSession"), F.col("ts").asc_nulls_last(), F.col("page")],
        order_names=["itemInSession", "ts_null", "ts", "page"],
        values=["page"],
        bucket=F.floor(F.col("itemInSession") / ITEM_BUCKET),
    )
    pairs = prev.where(~F.col("_first_in_group"))
    return pairs.groupBy(F.col("prev_page").alias("from_page"), F.col("page").alias("to_page")).agg(
        F.count(F.lit(1)).alias("transitions")
    )


def error_rate_by_day(listen_log: DataFrame) -> DataFrame:
    """Per UTC date: records, not-found errors and their share."""
    records = log_records(listen_log).where(F.col("ts").isNotNull())
    out = records.groupBy("date").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("status") == NOT_FOUND, True)).alias("errors"),
    )
    return out.withColumn("error_rate", F.col("errors") / F.col("records"))


def session_item_gaps(listen_log: DataFrame) -> DataFrame:
    """Sessions (userId text, sessionId) whose item numbers skip values."""
    items = listen_log.where(F.col("itemInSession").isNotNull()).select(
        "userId", "sessionId", "itemInSession"
    ).distinct()
    per = items.groupBy("userId", "sessionId").agg(
        F.count(F.lit(1)).alias("items"), F.max("itemInSession").alias("max_item")
    )
    out = per.select(
        F.col("userId").alias("user_id"),
        F.col("sessionId").alias("session_id"),
        "items",
        "max_item",
        (F.col("max_item") + 1 - F.col("items")).alias("missing"),
    )
    return out.where(F.col("missing") > 0)


def user_attribute_conflicts(listen_log: DataFrame) -> DataFrame:
    """Known users whose records disagree on first name, last name, gender or registration."""
    records = log_records(listen_log).where(F.col("user_id").isNotNull())
    combos = records.select("user_id", "firstName", "lastName", "gender", "registration").distinct()
    per = combos.groupBy("user_id").agg(
        F.countDistinct("firstName").alias("first_names"),
        F.countDistinct("lastName").alias("last_names"),
        F.countDistinct("gender").alias("genders"),
        F.countDistinct("registration").alias("registrations"),
    )
    return per.where(
        (F.col("first_names") > 1) | (F.col("last_names") > 1) | (F.col("genders") > 1)
        | (F.col("registrations") > 1)
    )


def visitor_conversion(listen_log: DataFrame) -> DataFrame:
    """Per UTC date: sessions with a visitor record, and how many of them registered."""
    records = log_records(listen_log)
    sessions = records.groupBy("userId", "sessionId").agg(
        F.max(F.col("auth").isin(VISITOR_AUTH)).alias("visitor"),
        F.max(F.col("page") == REGISTRATION_PAGE).alias("registered"),
        F.min("event_time").alias("start"),
    )
    visits = sessions.where(F.col("visitor") & F.col("start").isNotNull())
    return visits.groupBy(F.to_date("start").alias("date")).agg(
        F.count(F.lit(1)).alias("visitor_sessions"),
        F.count(F.when(F.col("registered"), True)).alias("registering_sessions"),
    )

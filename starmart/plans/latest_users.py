"""One row per user with their latest name, gender and level, kept current day by day.

Log files are merged by the date in their name. A merge keeps each user's greatest record by
(time, level, first name, last name, gender), so merging dates in any order, or a date twice,
gives the same table. :func:`users_latest_by_day` reports what each merge changed.
"""

from __future__ import annotations

import time
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.staging import stage_events
from starmart.plans.quality import file_date
from starmart.sources.store import TableStore, remove_on_exit, scratch_path, stored
from starmart.sources.tables import RawTables

USERS_LATEST = "users_latest"
#: The tables behind the report: users merged date by date, users merged at once, and merge times.
USERS_BY_DAY, USERS_AT_ONCE, MERGE_TIMES = "users_by_day", "users_at_once", "users_merge_times"

USER_ROW = "user_id int, first_name string, last_name string, gender string, level string, last_seen timestamp_ntz"
#: Users that a bucket of the table is meant to hold. A merge writes every bucket anew, and most merges
#: bring few users, so more buckets would cost more time than they save.
USERS_PER_BUCKET = 250_000
#: The columns that decide which of two rows of a user is the latest; NULL is lowest.
_ORDER = ("last_seen", "level", "first_name", "last_name", "gender")


def latest_user_rows(events: DataFrame, *per: str) -> DataFrame:
    """Each known user's latest row among staged ``events``; with ``per``, one for each value of
    those columns. Records without a time are left out."""
    named = events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull()).select(
        *per,
        F.col("userId").alias("user_id"),
        F.struct(
            F.col("ts").alias("last_seen"),
            "level",
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "gender",
        ).alias("row"),
    )
    latest = named.groupBy(*per, "user_id").agg(F.max("row").alias("row"))
    return latest.select(*per, "user_id", *(f"row.{c}" for c in ("first_name", "last_name", "gender", "level", "last_seen")))


def merge_users(store: TableStore, batch: DataFrame, table: str = USERS_LATEST) -> tuple[int, int]:
    """Merge ``batch``, one row per user, into a stored table of latest users. Returns how many
    users are new to it and how many changed; if none, the table is not written."""
    if not store.exists(table):
        store.write_distributed(batch, table, "user_id", batch.count() // USERS_PER_BUCKET + 1)
        return store.read(table).count(), 0
    users = store.read(table)
    held = users.select(F.col("user_id").alias("held_id"), F.struct(*_ORDER).alias("held"))
    is_new = F.col("held_id").isNull()
    changes = stored(
        batch.join(held, F.col("user_id") == F.col("held_id"), "left")
        .where(is_new | (F.struct(*_ORDER) > F.col("held")))
        .select(*users.columns, is_new.alias("is_new")),
        "changed-users",
    )
    inserted, updated = changes.agg(F.count_if("is_new"), F.count_if(~F.col("is_new"))).first()
    if inserted or updated:
        same = users.join(changes, "user_id", "left_anti")
        buckets = (users.count() + inserted) // USERS_PER_BUCKET + 1
        store.write_distributed(same.unionByName(changes.drop("is_new")), table, "user_id", buckets)
    return inserted, updated


def upsert_users(store: TableStore, events: DataFrame) -> DataFrame:
    """Merge staged events into the stored latest-users table and return it."""
    merge_users(store, latest_user_rows(events))
    return store.read(USERS_LATEST)


def merge_file_dates(store: TableStore, log: DataFrame, table: str = USERS_LATEST) -> list[tuple]:
    """Merge a log into a table of latest users, one file date after another, files without a date
    last. Returns (file date, users inserted, users updated, users in the table, seconds) for each.

    The log is read once: each date's latest users go to a folder of their own, and a merge reads
    only that folder.
    """
    spark, of_file = log.sparkSession, file_date(F.col("log_file")).alias("file_date")
    dates = log.select(of_file).distinct().orderBy(F.asc_nulls_last("file_date")).collect()
    events = stage_events(log, keep=["log_file"]).withColumn("file_date", of_file)
    by_date = latest_user_rows(events, "file_date").repartitionByRange("file_date", "user_id")
    path = scratch_path(spark, "users-by-file-date")
    by_date.write.partitionBy("file_date").parquet(path)
    remove_on_exit(spark, path)
    batches = spark.read.schema(f"{USER_ROW}, file_date date").parquet(path)
    users = store.read(table).count() if store.exists(table) else 0
    report = []
    for (day,) in dates:
        began = time.monotonic()
        batch = batches.where(F.col("file_date").eqNullSafe(F.lit(day))).drop("file_date")
        inserted, updated = merge_users(store, batch, table)
        users += inserted
        report.append((day, inserted, updated, users, time.monotonic() - began))
    return report


def upsert_dim_users(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Merge the log into the stored latest-users table, one file date after another."""
    store = TableStore.for_source(spark, data_dir, store_root)
    if not store.exists(USERS_LATEST):
        store.reset_table(USERS_LATEST, USER_ROW)
    merge_file_dates(store, RawTables(spark, data_dir).listen_log)
    return store.read(USERS_LATEST)


def users_latest_by_day(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """What each file date's merge changes in a latest-users table that starts empty: users inserted,
    users updated, and users in the table after it.

    The seconds each merge took are stored as ``users_merge_times``, with those of one merge of the
    whole log for comparison (``whole_log``).
    """
    store = TableStore.for_source(spark, data_dir, store_root)
    log = RawTables(spark, data_dir).listen_log
    for table in (USERS_BY_DAY, USERS_AT_ONCE):
        store.reset_table(table, USER_ROW)
    report = merge_file_dates(store, log, USERS_BY_DAY)
    began = time.monotonic()
    merge_users(store, latest_user_rows(stage_events(log)), USERS_AT_ONCE)
    times = [(False, row[0], row[4]) for row in report] + [(True, None, time.monotonic() - began)]
    store.write(spark.createDataFrame(times, "whole_log boolean, file_date date, seconds double"), MERGE_TIMES)
    return spark.createDataFrame(
        [row[:4] for row in report], "file_date date, inserted bigint, updated bigint, users bigint"
    )


def merge_users_day(spark: SparkSession, data_dir: str, day: str | date, store_root: str | None = None) -> DataFrame:
    """Merge the log files dated ``day`` (by the date in their name) into the stored
    latest-users table, as a daily job does. Only that day's files are read: the file-name
    prefix is pushed into the scan."""
    d = date.fromisoformat(str(day))
    prefix = f"log_data/{d:%Y}/{d:%m}/{d:%Y-%m-%d}"
    log = RawTables(spark, data_dir).listen_log.where(F.col("log_file").startswith(prefix))
    return upsert_users(TableStore.for_source(spark, data_dir, store_root), stage_events(log))

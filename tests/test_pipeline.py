"""Full refresh, per-day fact rebuild, latest-user merge and per-day event storage."""

from __future__ import annotations

import os

import duckdb
from pyspark.sql import functions as F
from starmart.plans import latest_users
from starmart.sources.store import TableStore
from tests.compare import assert_same_rows, rows_of_spark


def test_upsert_users_is_order_free_and_latest(spark, scratch, sf_odd):
    from starmart.operators.staging import stage_events
    from starmart.sources.tables import RawTables

    log = RawTables(spark, sf_odd).listen_log
    events = stage_events(log, keep=["log_file"])
    early = events.where(F.col("log_file") < "log_data/2025/12")
    late = events.where(F.col("log_file") >= "log_data/2025/12")
    a = TableStore(spark, os.path.join(scratch, "users-a"))
    b = TableStore(spark, os.path.join(scratch, "users-b"))
    latest_users.upsert_users(a, early)
    latest_users.upsert_users(a, late)
    latest_users.upsert_users(b, late)
    latest_users.upsert_users(b, early)
    latest_users.upsert_users(b, late)
    ra, rb = rows_of_spark(a.read("users_latest")), rows_of_spark(b.read("users_latest"))
    assert_same_rows(ra, rb)
    con = duckdb.connect()
    want = con.execute(f"""
        WITH s AS (SELECT CAST(userId AS INTEGER) AS user_id, firstName, lastName, gender, level,
                          make_timestamp(ts * 1000) AS t
                   FROM '{sf_odd}/listen_log.parquet' WHERE userId <> '' AND ts IS NOT NULL)
        SELECT user_id,
               arg_max(firstName, (t, level, firstName, lastName, gender)),
               arg_max(lastName, (t, level, firstName, lastName, gender)),
               arg_max(gender, (t, level, firstName, lastName, gender)),
               arg_max(level, (t, level, firstName, lastName, gender)), max(t)
        FROM s GROUP BY user_id""").fetchall()
    assert len(want) == len(ra)
    assert {r[0]: r[5] for r in ra} == {r[0]: r[5] for r in want}


def test_daily_merges_in_any_order_equal_one_merge(spark, scratch, sf_small):
    import random

    from starmart.operators.staging import stage_events
    from starmart.sources.tables import RawTables

    days = ["2025-11-06", "2025-11-09", "2025-11-10", "2025-11-11", "2025-11-12"]
    shuffled = days[:]
    random.Random(3).shuffle(shuffled)
    root = os.path.join(scratch, "daily-users")
    for d in shuffled + shuffled[:1]:
        latest_users.merge_users_day(spark, sf_small, d, root)
    daily = rows_of_spark(TableStore(spark, root).read("users_latest"))
    assert daily
    log = RawTables(spark, sf_small).listen_log
    picked = log.where(F.substring("log_file", 18, 10).isin(days))
    once = TableStore(spark, os.path.join(scratch, "daily-once"))
    latest_users.upsert_users(once, stage_events(picked))
    assert_same_rows(daily, rows_of_spark(once.read("users_latest")))


def test_merges_by_file_date_match_statement(spark, scratch, sf_odd):
    from tests.conftest import duck_for
    from tests.compare import rows_of_duck

    root = os.path.join(scratch, "users-by-day")
    with open(os.path.join(os.path.dirname(latest_users.__file__), "users_latest_by_day.sql")) as f:
        want = rows_of_duck(duck_for(sf_odd), f.read())
    assert_same_rows(rows_of_spark(latest_users.users_latest_by_day(spark, sf_odd, root)), want)
    store = TableStore(spark, root)
    by_day = rows_of_spark(store.read("users_by_day"))
    assert_same_rows(by_day, rows_of_spark(store.read("users_at_once")))
    times = store.read("users_merge_times").collect()
    assert len(times) == len(want) + 1 and all(t.seconds > 0 for t in times)


def test_merging_file_dates_again_changes_nothing(spark, scratch, sf_small):
    from starmart.sources.tables import RawTables

    log = RawTables(spark, sf_small).listen_log.where(F.col("log_file").contains("2025-11-1"))
    store = TableStore(spark, os.path.join(scratch, "users-again"))
    first = latest_users.merge_file_dates(store, log)
    before = store.path("users_latest")
    again = latest_users.merge_file_dates(store, log)
    assert [row[0] for row in again] == [row[0] for row in first]
    assert {row[1:4] for row in again} == {(0, 0, first[-1][3])}
    assert store.path("users_latest") == before
    # So few users fill one bucket, however many tasks a shuffle has.
    assert len(store.read("users_latest").inputFiles()) == 1

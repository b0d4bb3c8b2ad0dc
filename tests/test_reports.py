"""Reports agree with their DuckDB statements on the sample tables and the odd tables."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest

from starmart.plans import behavior, report_jobs
from starmart.schemas import LISTEN_LOG
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck_for

SQL_DIR = os.path.dirname(report_jobs.__file__)
WITH_SQL = sorted(
    n for n in dir(report_jobs)
    if callable(getattr(report_jobs, n)) and os.path.exists(os.path.join(SQL_DIR, f"{n}.sql"))
)
ORDERED = {"top_songs", "top_artists_by_plays", "top_artists_by_listeners", "top_listeners"}


def expected_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as f:
        return f.read()


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_report_matches_expected_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    df = getattr(report_jobs, name)(spark, data_dir)
    got = rows_of_spark(df.orderBy("rank") if name in ORDERED else df)
    want = rows_of_duck(duck_for(data_dir), expected_sql(name) if name not in ORDERED
                        else expected_sql(name).rstrip().rstrip(";"))
    assert_same_rows(got, want, ordered=name in ORDERED)


def _table(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def test_upgrades_are_found_from_users_times_and_levels_alone(spark):
    hour, day = 3_600_000, 86_400_000
    # Made-up times and levels for the test, per user.
    levels = {
        "1": [(0, "paid"), (hour, "free"), (2 * hour, "paid"), (3 * hour, "paid")],  # paid, free and paid on one date
        "2": [(0, "paid"), (hour, "free"), (5 * day, "paid")],
        "3": [(hour, "free"), (hour, "paid")],  # both at one moment
        "4": [(0, "paid"), (hour, "free")],
        "5": [(0, "free"), (None, "paid")],
        "": [(0, "free"), (hour, "paid")],
        " 6 ": [(0, "free"), (day, "other"), (2 * day, None), (3 * day, "paid"), (4 * day, "free"), (5 * day, "paid")],
        "7": [(0, "paid"), (day, "free"), (day + hour, "paid")],
    }
    rows = [{"userId": u, "ts": ts, "level": v} for u, records in levels.items() for ts, v in records]
    rows += [{"userId": "2", "registration": float(-hour)}, rows[0] | {"log_file": "again"}]
    found = behavior.upgrade_conversions(_table(spark, LISTEN_LOG, rows))
    epoch = datetime(1970, 1, 1)
    times = {r["user_id"]: (r["first_paid_at"] - epoch) // timedelta(hours=1) for r in found.collect()}
    assert times == {1: 2, 2: 120, 3: 1, 6: 72, 7: 25}
    assert [r["days_to_upgrade"] for r in found.orderBy("user_id").collect()] == [None, 5, None, None, None]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    moved = [line for line in plan.splitlines() if "RepartitionByExpression" in line]
    assert moved and not any("userAgent" in line or "song" in line for line in moved)

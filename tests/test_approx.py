"""Estimates stay within their promised error of exact answers computed by DuckDB."""

from __future__ import annotations

import math

import pytest

from starmart.plans import report_jobs
from tests.conftest import duck_for

RECORDS = """
WITH r AS (
  SELECT DISTINCT artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
         method, page, registration, sessionId, song, status, ts, userAgent, userId FROM listen_log),
p AS (
  SELECT *, CASE WHEN regexp_matches(trim(userId, ' \t\n\r'), '^[0-9]+$')
                 THEN TRY_CAST(trim(userId, ' \t\n\r') AS BIGINT) END AS user_id,
         CAST(make_timestamp(ts * 1000) AS DATE) AS date
  FROM r WHERE page = 'NextSong' AND ts IS NOT NULL)
"""


def _close(est, exact):
    return est == 0 if exact == 0 else abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_listeners_by_location_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = dict(duck_for(data_dir).execute(RECORDS + "SELECT location, count(DISTINCT user_id) FROM p GROUP BY location").fetchall())
    got = {r[0]: r[1] for r in report_jobs.approx_listeners_by_location(spark, data_dir).collect()}
    assert set(got) == set(exact)
    assert all(_close(got[k], exact[k]) for k in exact)


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_daily_listeners_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = duck_for(data_dir).execute(RECORDS + "SELECT date, count(DISTINCT user_id), count(*) FROM p GROUP BY date").fetchall()
    exact = {r[0]: (r[1], r[2]) for r in rows}
    got = {r[0]: (r[1], r[2]) for r in report_jobs.approx_daily_listeners(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for d, (listeners, plays) in exact.items():
        assert _close(got[d][0], listeners)
        assert got[d][1] == plays


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_session_percentiles_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    durations = sorted(r[0] for r in duck_for(data_dir).execute(
        "SELECT (max(ts) - min(ts)) / 1000.0 FROM listen_log WHERE ts IS NOT NULL GROUP BY userId, sessionId").fetchall())
    n = len(durations)
    got = report_jobs.approx_session_length_percentiles(spark, data_dir).collect()[0]
    for q, value in zip([0.5, 0.9, 0.99], got):
        exact = durations[max(0, math.ceil(q * n) - 1)]
        ranks = [i + 1 for i, d in enumerate(durations) if d == value]
        assert any(abs(r - q * n) <= 0.01 * n for r in ranks) or abs(value - exact) <= 0.05 * abs(exact)


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_heavy_hitters(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = duck_for(data_dir).execute(
        RECORDS + "SELECT song, artist, count(*) FROM p WHERE song IS NOT NULL AND artist IS NOT NULL GROUP BY ALL").fetchall()
    counts = {(r[0], r[1]): r[2] for r in rows}
    total = sum(counts.values())
    got = {(r[0], r[1]): r[2] for r in report_jobs.approx_heavy_hitter_songs(spark, data_dir).collect()}
    for pair, c in counts.items():
        if c >= 0.01 * total:
            assert pair in got
        if c < 0.009 * total:
            assert pair not in got
    for pair, est in got.items():
        assert abs(est - counts[pair]) <= 0.001 * total

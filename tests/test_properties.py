"""Properties of the star schema and of the plans behind it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.operators import star
from starmart.operators.staging import stage_events, stage_songs
from starmart.plans import report_jobs, star_schema
from starmart.sources.tables import RawTables
from tests.compare import assert_same_rows, rows_of_spark


def _staged(spark, data_dir, transform=lambda df: df):
    raw = RawTables(spark, data_dir)
    return stage_events(transform(raw.listen_log)), stage_songs(transform(raw.song_catalog))


def test_duplicated_and_repartitioned_input_changes_no_star_table(spark, sf_small):
    events, songs = _staged(spark, sf_small)
    doubled_events, doubled_songs = _staged(
        spark, sf_small, lambda df: df.unionByName(df).repartition(5, F.rand(seed=11))
    )
    builders = [
        lambda e, s: star.fact_songplay(e, s),
        lambda e, s: star.dim_users(e),
        lambda e, s: star.dim_songs(s),
        lambda e, s: star.dim_artists(e, s),
        lambda e, s: star.dim_time(e),
    ]
    for build in builders:
        assert_same_rows(rows_of_spark(build(events, songs)), rows_of_spark(build(doubled_events, doubled_songs)))


def test_fact_references_resolve(spark, sf_odd):
    checks = {r["check"]: r["rows"] for r in star_schema.star_integrity_check(spark, sf_odd).collect()}
    assert checks["fact_user"] == 0 and checks["fact_song"] == 0 and checks["fact_time"] == 0
    assert set(checks) == {"fact_user", "fact_song", "fact_artist", "fact_time", "song_artist"}


def test_fact_keys_are_unique_and_dense(spark, sf_odd):
    events, songs = _staged(spark, sf_odd)
    keys = [r[0] for r in star.fact_songplay(events, songs).select("songplay_id").collect()]
    assert sorted(keys) == list(range(len(keys)))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "build",
    [
        lambda spark, d: star.fact_songplay_rows(*_staged(spark, d)),
        lambda spark, d: star_schema.top_locations(spark, d),
        lambda spark, d: report_jobs.user_level_history(spark, d),
        lambda spark, d: report_jobs.page_transitions(spark, d),
        lambda spark, d: report_jobs.repeat_plays(spark, d),
        lambda spark, d: report_jobs.session_summary(spark, d),
    ],
)
def test_plans_have_no_cartesian_product_or_row_udf(spark, sf_small, build):
    plan = _plan(build(spark, sf_small))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf_small):
    df = report_jobs.plays_by_hour(spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(page,NextSong)" in plan
    # The users dimension reads 5 of the 19 log columns.
    users = star.dim_users(_staged(spark, sf_small)[0])
    scan = [line for line in _plan(users).splitlines() if "FileScan parquet" in line]
    assert scan
    columns = scan[0].split("FileScan parquet [", 1)[1].split("]", 1)[0].split(",")
    assert sorted(c.split("#")[0] for c in columns) == ["firstName", "gender", "lastName", "level", "userId"]

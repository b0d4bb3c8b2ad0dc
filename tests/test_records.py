"""Comparing whole log records: repeats are found, and no task holds most of a file."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.operators import records
from starmart.sources.tables import RawTables


@pytest.mark.parametrize("compare", [records.distinct_records])
def test_records_meet_before_they_are_compared(spark, sf_small, compare):
    plan = compare(RawTables(spark, sf_small).listen_log)._jdf.queryExecution().executedPlan().toString()
    where_read = plan[plan.rindex("Exchange") :]
    assert "Scan" in where_read and "Aggregate" not in where_read


def test_a_larger_log_is_compared_in_more_tasks(spark, sf_small, monkeypatch):
    log = RawTables(spark, sf_small).listen_log
    monkeypatch.setattr(records, "RECORDS_PER_TASK", 100)
    assert records.spread_records(log).rdd.getNumPartitions() == log.count() // 100 + 1
    # Zero has two forms that are equal.
    twice = log.limit(50).withColumn("length", F.lit(0.0))
    twice = twice.union(twice.withColumn("length", F.lit(-0.0)))
    assert records.distinct_records(twice).count() == twice.where("length = 0").select(*records.LOG_RECORD_COLUMNS).distinct().count() <= 50

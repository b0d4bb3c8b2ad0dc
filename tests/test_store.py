"""Table versions: concurrent writes, inserts into every layout, partitions that become empty."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starmart.plans import  star_schema
from starmart.sources.store import TableStore


def test_inserts_reach_tables_of_every_layout(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "inserts"))
    rows = spark.createDataFrame([(k, f"v{k}", k % 3) for k in range(20)], "k long, v string, part int")
    more = spark.createDataFrame([(100, 1), (101, 7)], "a long, b int")
    for name, layout in {"plain": {}, "parts": {"partition_by": ["part"]}, "buckets": {"bucket_by": "k", "buckets": 4}}.items():
        store.write(rows, name, **layout)
        found = store.insert_select(more, name, ["k", "part"])
        assert {tuple(r) for r in found.where("k >= 100").select("k", "v", "part").collect()} == {(100, None, 1), (101, None, 7)}
        assert found.count() == 22
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined = store.read("buckets").join(store.read("buckets").withColumnRenamed("v", "w"), "k")
    assert "Exchange hashpartitioning" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == 22
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_a_day_without_plays_becomes_empty(spark, scratch, sf_odd):
    root = os.path.join(scratch, "emptied")
    day = "2025-12-31"
    star_schema.build_fact_songplay(spark, sf_odd, root)
    store = TableStore(spark, root)
    before = store.read("fact_songplay")
    others = before.where(f"start_date is null or start_date <> '{day}'").count()
    assert before.count() > others
    store.replace_partitions(before.where("false"), "fact_songplay", ["start_date"], covered=[(day,), ("1999-01-01",)])
    after = TableStore(spark, root).read("fact_songplay")
    assert after.where(f"start_date = '{day}'").isEmpty()
    assert after.count() == others


@pytest.mark.parametrize("build", [star_schema.build_fact_songplay])
def test_fact_files_are_in_key_order(spark, scratch, sf_small, build):
    root = os.path.join(scratch, f"key-order-{build.__name__}")
    build(spark, sf_small, root)
    keys = TableStore(spark, root).read("fact_songplay").select("songplay_id", F.input_file_name().alias("f"))
    for part in keys.groupBy("f").agg(F.collect_list("songplay_id").alias("k")).collect():
        assert part.k == sorted(part.k)


def test_plays_of_a_title_with_many_songs_take_little_room(spark, scratch):
    root = os.path.join(scratch, "many-songs")
    songs = spark.range(4000).select(F.sha2(F.col("id").cast("string"), 256).alias("song_id"))
    plays = spark.range(100).select(F.col("id").alias("play"))
    rows = plays.repartition(1).crossJoin(F.broadcast(songs)).withColumn("songplay_id", F.monotonically_increasing_id())
    assert TableStore(spark, root).write(rows, "fact").count() == 400_000
    files = [os.path.join(folder, f) for folder, _, names in os.walk(root) for f in names]
    # The song IDs alone, stored once, take 256 kB.
    assert sum(map(os.path.getsize, files)) < 600_000

"""Artists linked by shared listeners: clusters and centrality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.graph import connected_components, page_ranks, sharing_nodes
from starmart.operators.keys import with_dense_key
from starmart.operators.records import song_plays
from starmart.sources.store import stored
from starmart.sources.tables import RawTables

#: Two artists are linked when so many known users played both.
SHARED_LISTENERS = 3


def shared_listener_graph(listen_log: DataFrame, at_least: int = SHARED_LISTENERS) -> tuple[DataFrame, DataFrame]:
    """The artists of all plays, numbered in byte order (``node``, ``artist``), and the links
    (``a``, ``b``) between those that share ``at_least`` known listeners."""
    heard = song_plays(listen_log).where("artist is not null and user_id is not null")
    heard = stored(heard.select("artist", F.col("user_id").alias("member")).distinct(), "heard")
    artists = stored(with_dense_key(heard.select("artist").distinct(), "node", ["artist"]), "artists")
    return artists, stored(sharing_nodes(heard.join(artists, "artist").select("node", "member"), at_least), "shared")


def artist_co_listen_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every artist with a link, and the least artist name that links lead to."""
    artists, links = shared_listener_graph(RawTables(spark, data_dir).listen_log)
    names = artists.toDF("component", "least")
    found = connected_components(links).join(artists, "node").join(names, "component")
    return found.select("artist", F.col("least").alias("component"))


def artist_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every artist with a link, and its centrality; all ranks add up to 1."""
    artists, links = shared_listener_graph(RawTables(spark, data_dir).listen_log)
    return page_ranks(links).join(artists, "node").select("artist", "rank")

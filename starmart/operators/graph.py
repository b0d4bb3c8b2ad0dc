"""Graphs as tables of links: who shares members with whom, connected components, and ranks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.store import stored

#: Nodes are compared in blocks of this many.
BLOCK_NODES = 512


def sharing_nodes(pairs: DataFrame, at_least: int) -> DataFrame:
    """The links (``a`` < ``b``) between nodes that have ``at_least`` members in common.

    ``pairs`` has distinct rows of ``node`` (numbered from 0) and ``member``. Nodes are cut into
    blocks, and a task counts what two blocks share by multiplying their membership tables. So a
    member of very many nodes brings one list for each two blocks, not a row for each two nodes, and
    only links leave a task.
    """
    held = pairs.withColumn("block", F.floor(F.col("node") / BLOCK_NODES)).groupBy("member", "block")
    held = stored(held.agg(F.collect_list((F.col("node") % BLOCK_NODES).cast("int")).alias("nodes")), "members")
    left, right = held.toDF("member", "block_a", "of_a"), held.toDF("member", "block_b", "of_b")
    met = left.join(right, "member").where("block_a <= block_b").select("block_a", "block_b", "of_a", "of_b")

    def count(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_a, first_b = (k.as_py() * BLOCK_NODES for k in key)
        shared = np.zeros((BLOCK_NODES, BLOCK_NODES), np.int64)
        for batch in batches:
            tables = []
            for name in ("of_a", "of_b"):
                lists = batch.column(name)
                table = np.zeros((len(lists), BLOCK_NODES), np.float32)
                table[np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()] = 1
                tables.append(table)
            shared += (tables[0].T @ tables[1]).astype(np.int64)
        a, b = np.nonzero(shared >= at_least)
        a, b = a + first_a, b + first_b
        yield pa.RecordBatch.from_arrays([pa.array(a[a < b]), pa.array(b[a < b])], ["a", "b"])

    return met.groupBy("block_a", "block_b").applyInArrow(count, "a long, b long")


def _both_ways(links: DataFrame) -> DataFrame:
    apart = links.where("a <> b")
    return stored(apart.select("a", "b").union(apart.select("b", "a")).distinct(), "links")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node that occurs in
    ``links`` (columns ``a`` and ``b``, both long).

    Each round first gives every node the smallest label around it, then lets it take over the
    label of that label, so chains shorten by at least half each time. Rounds go on until no label
    changes. The joins move two numbers a row, and adaptive execution splits those of a node with very
    many links.
    """
    both = _both_ways(links)
    labels = stored(
        both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels"
    )
    while True:
        seen = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
        around = labels.join(seen.agg(F.min("component").alias("near")), "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("via")
        )
        onward = labels.select(F.col("node").alias("via"), F.col("component").alias("far"))
        moved = stored(
            around.join(onward, "via", "left").select(
                "node", "old", F.least("via", F.coalesce("far", "via")).alias("component")
            ),
            "labels",
        )
        labels = moved.select("node", "component")
        if moved.where("old <> component").isEmpty():
            return labels


def page_ranks(links: DataFrame, damping: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """``node`` and ``rank`` for every node that occurs in ``links`` (``a``, ``b``), undirected.

    A node hands its rank on to its neighbours in equal parts, ``damping`` of it, and all nodes share
    the rest. The ranks that fit are found by conjugate gradients, in which links count both ways and
    so weigh nodes by their degree: that takes a few rounds, where handing ranks on until they settle
    takes a hundred. It ends when what all ranks together lack is less than ``tolerance``.

    In each round only sums reach the driver. The joins are merges, as a broadcast would take all ranks
    there every time.
    """
    neighbours = _both_ways(links).groupBy(F.col("a").alias("node")).agg(F.collect_list("b").alias("near"))
    neighbours = stored(neighbours, "neighbours")
    n = neighbours.count()
    share = F.lit((1 - damping) / max(n, 1))
    ranks = neighbours.select("node", F.size("near").alias("degree"), F.lit(0.0).alias("rank"), share.alias("lack"), share.alias("step"))
    while n:
        parts = ranks.select("node", (F.col("step") / F.col("degree")).alias("part"))
        handed = neighbours.join(parts.hint("merge"), "node").select(F.explode("near").alias("node"), "part")
        received = handed.groupBy("node").agg(F.sum("part").alias("part"))
        kept = (F.col("step") - damping * F.col("part")).alias("kept")
        ranks = stored(ranks.join(received.hint("merge"), "node").select(*ranks.columns, kept), "ranks")
        lacking, lack2, step_kept, kept2 = ranks.agg(
            F.sum(F.abs("lack")), *[F.sum(F.col(a) * F.col(b) / F.col("degree")) for a, b in (("lack", "lack"), ("step", "kept"), ("kept", "kept"))]
        ).first()
        if lacking < tolerance:
            break
        far = lack2 / step_kept
        lack = F.col("lack") - far * F.col("kept")
        step = lack + (far * far * kept2 / lack2 - 1) * F.col("step")
        ranks = ranks.select("node", "degree", (F.col("rank") + far * F.col("step")).alias("rank"), lack.alias("lack"), step.alias("step"))
    return ranks.select("node", "rank")

"""Shards of near equal size by a k-d tree over document metadata.

The documents are split again and again at the weighted median of their widest dimension, until
every leaf is small against a shard; leaves are then packed into the shards. Documents alike in
their metadata so stay in neighbouring leaves, and the shards come out level in bytes. All
dimensions follow from the text, and a cut never parts equal values, so equal texts share a
shard.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.sources.store import stored

SHARDS = 8
#: A leaf is split until it holds at most this part of a shard.
LEAVES_PER_SHARD = 16
#: Each level's median is found on a histogram of so many steps of each leaf's range.
STEPS = 512
MAX_DEPTH = 40
SLICES = 1024


class Cut(NamedTuple):
    """Node ``node`` sends values of dimension ``dim`` up to ``at`` left, others right."""

    node: int
    dim: int
    at: float


def _nodes(points: list[np.ndarray], cuts: list[Cut]) -> np.ndarray:
    """The leaf of each point: the root is 1, and the children of n are 2n and 2n + 1."""
    node = np.ones(len(points[0]), np.int64)
    for cut in cuts:  # parents come before their children
        here = node == cut.node
        node[here] = 2 * cut.node + (points[cut.dim][here] > cut.at)
    return node


def _histogram_slot(cuts: list[Cut], plan: dict[int, tuple[int, float, float]]):
    """The step of its leaf's range that a point lies on, or -1 in leaves that are done. ``plan``
    has the dimension and range to divide for each leaf that is still too large."""

    def place(*columns: pd.Series) -> pd.Series:
        values = [c.to_numpy() for c in columns]
        node = _nodes(values, cuts)
        out = np.full(len(node), -1, np.int64)
        for n, (d, low, high) in plan.items():
            here = node == n
            step = np.minimum((values[d][here] - low) * (STEPS / (high - low)), STEPS - 1)
            out[here] = n * STEPS + step.astype(np.int64)
        return pd.Series(out)

    return F.pandas_udf(place, "long")


def grow_tree(points: DataFrame, dims: list[str], target: float) -> tuple[list[Cut], dict[int, float]]:
    """Cuts, and the weight of each leaf, for ``points`` (the dimensions, as doubles, and
    ``weight``). Each level is one distributed aggregation; the driver sees only histograms."""
    edges = [f(d) for d in dims for f in (F.min, F.max)]
    first = points.agg(F.sum("weight"), *edges).first()
    if first[0] is None:
        return [], {}
    cuts: list[Cut] = []
    leaves = {1: first[0]}
    ranges = {1: list(zip(first[1::2], first[2::2]))}
    whole = [max(high - low, 1e-9) for low, high in ranges[1]]
    for _ in range(MAX_DEPTH):
        # Ranges compare as parts of the whole range, as dimensions have units of their own.
        widest = {
            n: max(range(len(dims)), key=lambda d, n=n: (ranges[n][d][1] - ranges[n][d][0]) / whole[d])
            for n, weight in leaves.items()
            if weight > target and any(high > low for low, high in ranges[n])
        }
        if not widest:
            break
        slot = _histogram_slot(cuts, {n: (d, *ranges[n][d]) for n, d in widest.items()})(*dims)
        table = points.groupBy(slot.alias("slot")).agg(F.sum("weight").alias("w"), *edges).where("slot >= 0")
        rows: dict[int, list] = {}
        for r in sorted(table.collect()):
            rows.setdefault(r[0] // STEPS, []).append(r)
        for n, steps in rows.items():
            d = widest[n]
            sums = np.cumsum([r[1] for r in steps])
            k = int(np.argmin(np.abs(sums[:-1] - sums[-1] / 2))) if len(steps) > 1 else 0
            cuts.append(Cut(n, d, steps[k][3 + 2 * d]))
            del leaves[n]
            for child, part in ((2 * n, steps[: k + 1]), (2 * n + 1, steps[k + 1 :])):
                if part:
                    leaves[child] = sum(r[1] for r in part)
                    ranges[child] = [
                        (min(r[2 + 2 * i] for r in part), max(r[3 + 2 * i] for r in part)) for i in range(len(dims))
                    ]
    return cuts, leaves


def pack_leaves(leaves: dict[int, float], shards: int) -> dict[int, int]:
    """A shard for each leaf: the heaviest leaf goes first, always to the lightest shard."""
    load = [(0.0, k) for k in range(shards)]
    shard_of = {}
    for leaf, weight in sorted(leaves.items(), key=lambda x: (-x[1], x[0])):
        held, k = heapq.heappop(load)
        shard_of[leaf] = k
        heapq.heappush(load, (held + weight, k))
    return shard_of


def _bytes(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its ``size`` (bytes of text and one more),
    ``shard``, and ``slot``, its place in the shard from 0 on.

    The dimensions are the text's size, its share of characters beyond ASCII, and its checksum,
    which tells texts apart that agree in the others. A null text counts as empty. Equal texts
    that alone outweigh a shard still stay together, and that shard is larger. Rows that
    repeat a doc_id get slots of their own. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    points = stored(
        docs.select(
            "doc_id",
            (_bytes(F.col("text")) + 1).alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.log2(_bytes(F.col("text")) + 1).alias("scale"),
            (F.octet_length(text) / F.greatest(F.length(text), F.lit(1))).cast("double").alias("width"),
        ),
        "points",
    ).withColumn("digest", F.col("text_crc32").cast("double"))
    dims = ["scale", "width", "digest"]
    total = points.agg(F.sum("size")).first()[0] or 0
    cuts, leaves = grow_tree(
        points.withColumn("weight", F.col("size").cast("double")), dims, total / (shards * LEAVES_PER_SHARD)
    )
    shard_of = pack_leaves(leaves, shards)

    def place(*columns: pd.Series) -> pd.Series:
        return pd.Series(_nodes([c.to_numpy() for c in columns], cuts)).map(shard_of).astype("int32")

    placed = stored(
        points.select("doc_id", "size", "text_crc32", F.pandas_udf(place, "int")(*dims).alias("shard")).withColumn(
            "slice", F.pmod(F.xxhash64("doc_id"), F.lit(SLICES))
        ),
        "placed",
    )
    # Slots count on from slice to slice, so no task ever orders a whole shard.
    earlier = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", "slice")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("shard", "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    )
    inside = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("doc_id")) - 1
    return (
        placed.withColumn("inside", inside)
        .join(starts, ["shard", "slice"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("inside")).alias("slot"))
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shards 0 to 7, level in bytes, for the whole ``documents`` table."""
    placed = shard_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )

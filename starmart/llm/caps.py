"""Near-duplicate vectors by locality-sensitive filters on spherical caps.

A filter is a direction; a vector passes it if their inner product exceeds a bound, that is,
if it lies in the cap around the direction. Two close vectors share most of their caps, while
distant ones seldom share any. The directions form a random product code: each part of the
(randomly rotated) vector has a small code of unit directions, and a filter is one choice from
each. Each vector is list-decoded: its best directions part by part give all the filters it
exceeds, without trying the whole code. Vectors of one label that pass the same filter are
compared in double precision.

Equal vectors are one class from the start. A crowded filter is compared in tiles, so no task
holds a whole group, and each pair counts once, in its first common filter.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.graph import connected_components
from starmart.sources.store import stored

MIN_COSINE = 0.98
#: Parts of a vector; a filter is one direction for each.
PARTS = 2
#: The code has about one filter for so many vectors, so that filters stay small as data grows.
VECTORS_PER_FILTER = 64
#: A vector passes the filters whose inner product is within this of its best one. At the least
#: cosine, inner products differ by about 0.05.
SLACK = 0.15
#: Vectors of one filter are compared in tiles of about so many.
TILE = 512


@lru_cache(maxsize=4)
def product_code(size: int, directions: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """A rotation of ``size`` dimensions and the directions of each part."""
    draw = np.random.default_rng(64)
    rotation = np.linalg.qr(draw.standard_normal((size, size)))[0]
    codes = []
    for part in np.array_split(np.arange(size), min(PARTS, size)):
        code = draw.standard_normal((directions, len(part)))
        codes.append(code / np.linalg.norm(code, axis=1, keepdims=True))
    return rotation, codes


def filters_passed(x: np.ndarray, directions: int) -> list[list[int]]:
    """The numbers, in order, of all filters that each unit vector exceeds."""
    rotation, codes = product_code(x.shape[1], directions)
    turned, at, scores = x @ rotation, 0, []
    for code in codes:
        scores.append(turned[:, at : at + code.shape[1]] @ code.T)
        at += code.shape[1]
    tops = [s.max(axis=1) for s in scores]
    found = []
    for i in range(len(x)):
        # What each direction loses against the best of its part; a filter that passes loses
        # no more than the slack over all parts.
        lost = {0: 0.0}
        for s, top in zip(scores, tops):
            near = np.flatnonzero(s[i] >= top[i] - SLACK).tolist()
            lost = {
                f * directions + k: total
                for f, so_far in lost.items()
                for k in near
                if (total := so_far + top[i] - s[i, k]) <= SLACK
            }
        found.append(sorted(lost))
    return found


def _unit(column: pd.Series) -> np.ndarray:
    x = np.stack([np.frombuffer(v, np.float64) for v in column])
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _compare(group: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """For one pair of tiles: how many vectors each class is linked with, and a class that it
    reaches here (the smallest)."""
    low, high = group["low"].iloc[0], group["high"].iloc[0]
    x, node, copies = _unit(group["vector"]), group["node"].to_numpy(), group["copies"].to_numpy()
    linked = x @ x.T >= min_cosine
    np.fill_diagonal(linked, False)
    if low != high:  # pairs inside a tile are compared where the tile meets itself
        tile = group["tile"].to_numpy()
        linked &= tile[:, None] != tile[None, :]
    busy = linked.any(axis=1)
    linked, node, copies = linked[busy][:, busy], node[busy], copies[busy]
    root = np.arange(len(node))
    if len(node):
        order = np.argsort(node, kind="stable")
        rank = np.argsort(order, kind="stable")
        root = rank.copy()
        while True:
            near = np.minimum(root, np.where(linked, root[None, :], len(node)).min(axis=1))
            if (near == root).all():
                break
            root = near
        root = order[root]
        # A pair that shares several filters counts in the first of them only.
        own = group["filter"].iloc[0]
        earlier = [[f for f in fs if f < own] for fs in group["filters"][busy]]
        numbers = {f: k for k, f in enumerate({f for fs in earlier for f in fs})}
        if numbers:
            passed = np.zeros((len(node), len(numbers)), np.float32)
            for i, fs in enumerate(earlier):
                passed[i, [numbers[f] for f in fs]] = 1
            linked = linked & (passed @ passed.T == 0)
    return pd.DataFrame({"a": node, "b": node[root], "n_links": linked @ copies if len(node) else copies})


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``
    (vec_id, embedding, label).

    Only vectors with equal labels are compared. A null label or vector, a vector of zeros and
    one with a null or non-finite component link with nothing. Rows that repeat a vec_id count
    as further copies of their vector.
    """
    values = F.col("embedding").cast("array<double>")
    sound = (
        F.col("label").isNotNull()
        & (F.size(values) > 0)
        & F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        & F.exists(values, lambda v: v != 0)
    )
    rows = vectors.select("vec_id", "label", values.alias("values"), F.coalesce(sound, F.lit(False)).alias("sound"))
    members = rows.where("sound").select("vec_id", "label", "values")
    classes = stored(
        members.groupBy("label", "values").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")),
        "vectors",
    )
    directions = max(8, math.ceil((classes.count() / VECTORS_PER_FILTER) ** (1 / PARTS)))

    def decode(batches):
        for batch in batches:
            found, packed = [None] * batch.num_rows, [None] * batch.num_rows
            vectors = [np.array(v, np.float64) for v in batch.column("values").to_pylist()]
            sizes = np.array([len(v) for v in vectors])
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                x = np.stack([vectors[i] for i in at])
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                for i, filters in zip(at.tolist(), filters_passed(x, directions)):
                    found[i], packed[i] = filters, vectors[i].tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(k) for k in ("label", "node", "copies")),
                    pa.array(sizes, pa.int64()),
                    pa.array(packed, pa.binary()),
                    pa.array(found, pa.list_(pa.int64())),
                ],
                ["label", "node", "copies", "size", "vector", "filters"],
            )

    label = classes.schema["label"].dataType.simpleString()
    decoded = stored(
        classes.mapInArrow(
            decode, f"label {label}, node long, copies long, size long, vector binary, filters array<long>"
        ),
        "filters",
    )
    passed = decoded.withColumn("filter", F.explode("filters"))
    key = ["label", "size", "filter"]
    tiles = passed.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    tiles = tiles.select(*key, F.ceil(F.col("n") / TILE).cast("int").alias("tiles"))
    tiled = (
        passed.join(tiles, key)
        .withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")})
    )
    links = stored(
        tiled.groupBy(*key, "low", "high").applyInPandas(
            lambda group: _compare(group, min_cosine), "a long, b long, n_links long"
        ),
        "links",
    )
    components = connected_components(links)
    degrees = links.groupBy(F.col("a").alias("node")).agg(F.sum("n_links").alias("others"))
    by_class = (
        classes.join(degrees, "node", "left")
        .join(components, "node", "left")
        .select(
            F.col("label"),
            F.col("values"),
            (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    linked = members.join(by_class, ["label", "values"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("not sound").select("vec_id", F.lit(0).cast("long"), F.col("vec_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over all of the ``embeddings`` table."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))

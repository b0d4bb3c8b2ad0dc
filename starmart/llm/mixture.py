"""Mixing sources to target weights, to the word where the documents allow it.

Each source gets a target number of words and the documents that meet it. Documents are
counted by exact length. Whole passes over the source come first; of what is left, each length
gives its share, and a bounded-knapsack dynamic programme over the length counts fits the rest,
so the mix keeps the source's spread of lengths and still ends on the target. Which documents
of a length are taken is drawn by a seeded hash of their id: reruns agree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.sources.store import stored

#: Weights of the sources in code-point order, null last, repeating.
WEIGHTS = (3, 1, 2)
#: The mix holds this share of all words.
SHARE = 1.5
#: No document is taken more often than this.
MAX_PASSES = 2
#: The dynamic programme fits what the shares leave and the words of this many average documents;
#: the second number counts where the first misses the target. Up to so many are fitted as well as can be.
SPARE_DOCUMENTS = (4, 16)
#: Documents of one source and length are ranked in this many slices, so that one very common
#: length is no hot spot.
SLICES = 256
SEED = 20


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: list[tuple[str | None, int]], weights=WEIGHTS, share: float = SHARE) -> dict[str | None, float]:
    """Words wanted of each source, given its words. A target stops at ``MAX_PASSES`` times the
    source's words; what lies above goes to the others by weight."""
    ordered = sorted(sizes, key=lambda s: (s[0] is None, s[0] or ""))
    weight = {name: weights[i % len(weights)] for i, (name, _) in enumerate(ordered)}
    most = {name: float(MAX_PASSES * size) for name, size in ordered}
    targets, budget = dict.fromkeys(weight, 0.0), share * sum(size for _, size in ordered)
    free = set(weight)
    while free:
        total = sum(weight[s] for s in free)
        full = {s for s in free if budget * weight[s] / total > most[s]}
        for s in full or free:
            targets[s] = most[s] if full else budget * weight[s] / total
        if not full:
            break
        budget -= sum(most[s] for s in full)
        free -= full
    return targets


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come to ``budget`` or as
    close below it as can be found; never more than ``counts``."""
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    order = np.argsort(-lengths).tolist()
    for documents in SPARE_DOCUMENTS:
        # The programme gets words for a few average documents, so that it has sums to choose from.
        taken = _shares(lengths, counts, budget - documents * total // int(counts.sum()), order)
        taken += _fill(lengths, counts - taken, budget - int((lengths * taken).sum()), order)
        if (lengths * taken).sum() == budget:
            break
    return taken


def _shares(lengths: np.ndarray, counts: np.ndarray, budget: int, order: list[int]) -> np.ndarray:
    """About the same share of the documents of every length, with ``budget`` words at most."""
    taken, left, rest, owed = np.zeros(len(counts), dtype=np.int64), max(0, budget), int((lengths * counts).sum()), 0.0
    # From the longest down, each length gives the share that is still wanted of the words left. What
    # rounding leaves of a count goes on to the next length, and what it leaves of the words changes
    # the share of all shorter ones a little.
    for i in order:
        length, count = int(lengths[i]), int(counts[i])
        if length == 0:
            break
        owed += count * left / rest
        taken[i] = max(0, min(count, left // length, round(owed)))
        owed -= int(taken[i])
        left -= int(taken[i]) * length
        rest -= count * length
    return taken


def _fill(lengths: np.ndarray, counts: np.ndarray, budget: int, order: list[int]) -> np.ndarray:
    """The bounded knapsack: documents whose words come as close to ``budget`` as can be, not above."""
    # Bit s of ``reach`` is set if some choice has s words. Counts are split into powers of
    # two, and ``by`` notes the item that first reached each sum, to trace the choice back.
    taken, by, items = np.zeros(len(counts), dtype=np.int64), np.zeros(budget + 1, dtype=np.int32), []
    reach, mask = 1, (1 << (budget + 1)) - 1
    for i in order:
        spare, part = int(counts[i]), 1
        while 0 < part * int(lengths[i]) <= budget and spare > 0 and not reach >> budget & 1:
            part = min(part, spare)
            size = part * int(lengths[i])
            new = (reach << size) & mask & ~reach
            if new:
                bits = np.unpackbits(np.frombuffer(new.to_bytes(budget // 8 + 1, "little"), np.uint8), bitorder="little")
                by[np.flatnonzero(bits)] = len(items)
                items.append((i, part, size))
                reach |= new
            spare, part = spare - part, part * 2
    at = reach.bit_length() - 1
    while at:
        i, part, size = items[by[at]]
        taken[i] += part
        at -= size
    return taken


def mix_sources(docs: DataFrame, weights=WEIGHTS, share: float = SHARE, seed: int = SEED) -> DataFrame:
    """Every row of ``docs`` (doc_id, source, text) with its ``size`` in words, ``source_size``
    and ``target`` of its source, and ``taken``: the words that the mix takes from it, its size
    times the number of times it is taken.

    A null source is a source of its own. A document without words takes no part: its size
    and ``taken`` are 0. Rows that repeat a ``doc_id`` are drawn in any order among themselves.
    """
    draw = F.xxhash64("doc_id", F.lit(seed))
    sized = stored(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).withColumn(
            "slice", F.pmod(draw, F.lit(SLICES))
        ),
        "sizes",
    )
    cells = sized.groupBy("source", "size", "slice").agg(F.count(F.lit(1)).alias("n"))
    lengths = cells.groupBy("source", "size").agg(F.sum("n").alias("n"))
    words = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("words")).collect()
    targets = source_targets([(r.source, r.words) for r in words], weights, share)
    wanted = docs.sparkSession.createDataFrame(
        [(r.source, r.words, targets[r.source]) for r in words], "of_source string, source_size long, target double"
    )

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        size, target = int(group["source_size"].iloc[0]), round(float(group["target"].iloc[0]))
        passes = target // size if size else 0
        more = fit_lengths(group["size"].to_numpy(), group["n"].to_numpy(), target - passes * size)
        return group[["source", "size", "source_size", "target"]].assign(passes=passes, more=more)

    same_source = F.col("source").eqNullSafe(F.col("of_source"))
    plan = (
        lengths.join(wanted, same_source)
        .drop("of_source")
        .groupBy("source")
        .applyInPandas(fit, "source string, size long, source_size long, target double, passes long, more long")
        .withColumnsRenamed({"source": "plan_source", "size": "plan_size"})
    )
    # The slices of a length are used up in order; only the one where the count ends is ranked.
    earlier = Window.partitionBy("source", "size").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    quotas = cells.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(
        plan, F.col("source").eqNullSafe(F.col("plan_source")) & (F.col("size") == F.col("plan_size"))
    )
    quotas = quotas.select(
        F.col("source").alias("q_source"),
        F.col("size").alias("q_size"),
        F.col("slice").alias("q_slice"),
        *("source_size", "target", "passes"),
        (F.col("more") - F.col("before")).alias("quota"),
    )
    place = F.row_number().over(Window.partitionBy("source", "size", "slice").orderBy(draw, "doc_id"))
    ranked = sized.withColumn("place", place)
    same = (
        F.col("source").eqNullSafe(F.col("q_source"))
        & (F.col("size") == F.col("q_size"))
        & (F.col("slice") == F.col("q_slice"))
    )
    times = F.col("passes") + (F.col("place") <= F.col("quota")).cast("long")
    return ranked.join(quotas, same).select(
        "doc_id", "source", "size", "source_size", "target", (times * F.col("size")).alias("taken"), times.alias("times")
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all sources of the ``documents`` table."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))

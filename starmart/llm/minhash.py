"""Near-duplicate documents by one-permutation MinHash.

Each text becomes the set of its distinct five-word shingles. One hash function deals the
shingles into bins, and the least value of each bin is the text's signature; an empty bin
borrows from another bin drawn at random for it alone (optimal densification), which keeps
short texts comparable. Bands of the signature are bucket keys.

Texts with equal shingle sets are one class from the start, so copies never meet as pairs.
In each bucket one class is the centre and every other class is compared with it alone: a
bucket of n classes gives n - 1 pairs. Every pair is confirmed on the full shingle sets. Two
classes that were never compared may still be alike, so those left in buckets of several components
are joined exactly at the end.

That join rests on one order of all shingles, rare ones first. Sets that overlap enough have their
first common shingle early in both, so only the beginnings of the sets meet, and what thousands
of texts have in common stands further back.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.groups import join_groups
from starmart.llm.spans import LOWER, Texts, mix, span_hashes, text_blocks, window_hashes, word_spans
from starmart.llm.workers import tidy
from starmart.operators.graph import connected_components
from starmart.sources.store import stored

SHINGLE_WORDS = 5
#: Two texts are linked if they share at least this many percent of their joint shingles.
MIN_PERCENT = 85
#: 25 bands of 5 bins: two texts at the threshold miss every bucket once in 2 million.
BINS, BANDS, ROWS = 128, 25, 5

#: Shingles are counted in this many slots to tell common ones from rare ones.
SLOTS = 1 << 18

_EDGES = np.arange(BINS, dtype=np.uint64) << np.uint64(57)
_LENDERS = np.array([np.random.default_rng(7000 + i).permutation(BINS) for i in range(BINS)])
_ROW = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)).reshape(BANDS, ROWS) | np.uint64(1)


def shingle_sets(texts: Texts):
    """The sorted distinct shingle hashes of each text. A text of fewer words has one shingle,
    the whole sequence; one without words has none."""
    lower = texts._replace(data=LOWER[texts.data])
    starts, ends, first = word_spans(lower)
    words = span_hashes(lower.data, starts, ends)
    windows = window_hashes(words, SHINGLE_WORDS)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            found = np.sort(windows[a : b - SHINGLE_WORDS + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        else:
            yield window_hashes(words[a:b], b - a) if b > a else words[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least shingle of each bin; the top bits of a shingle are its bin."""
    at = np.searchsorted(shingles, _EDGES)
    filled = np.diff(at, append=len(shingles)) > 0
    least = shingles[np.minimum(at, len(shingles) - 1)]
    if not filled.all():
        empty = np.flatnonzero(~filled)
        lenders = _LENDERS[empty]
        least[empty] = least[lenders[np.arange(len(empty)), filled[lenders].argmax(axis=1)]]
    return least


def band_keys(shingles: np.ndarray) -> np.ndarray:
    used = signature(shingles)[: BANDS * ROWS].reshape(BANDS, ROWS)
    return mix((used * _ROW).sum(axis=1, dtype=np.uint64)).view(np.int64)


@tidy
def _sketch(batches):
    for batch in batches:
        sizes, sets, keys = [], [], []
        for texts in text_blocks(batch.column("text")):
            for shingles in shingle_sets(texts):
                sizes.append(len(shingles))
                sets.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                keys.append(band_keys(shingles) if len(shingles) else None)
        bands = pa.array(keys, pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), bands],
            ["doc_id", "n_shingles", "set_key", "bands"],
        )


@tidy
def _full_sets(batches):
    for batch in batches:
        sets = [s.view(np.int64) for t in text_blocks(batch.column("text")) for s in shingle_sets(t)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"]
        )


def _confirmed(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets overlap enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(right, "b")
        .join(left, "a")
        .select("a", "b", shared.alias("both"), (F.size("of_a") + F.size("of_b")).alias("sizes"))
        .where(F.lit(100) * F.col("both") >= F.lit(min_percent) * (F.col("sizes") - F.col("both")))
        .select("a", "b")
    )


def _shared(slots: DataFrame) -> DataFrame:
    """The slots (node, band, key) of buckets with more than one class."""
    several = slots.groupBy("band", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return stored(slots.join(several.select("band", "key"), ["band", "key"]), "buckets")


def _star_pairs(buckets: DataFrame) -> DataFrame:
    """Each bucket's centre, its smallest node, with every other member."""
    centres = buckets.groupBy("band", "key").agg(F.min("node").alias("a"))
    return buckets.join(centres, ["band", "key"]).where("a < node").select("a", F.col("node").alias("b")).distinct()


def _slot(shingles: np.ndarray) -> np.ndarray:
    return (mix(shingles.view(np.uint64)) >> np.uint64(46)).astype(np.int64)


def _slot_counts(sets: DataFrame) -> np.ndarray:
    """How often the shingles of each slot occur in ``sets``."""

    @tidy
    def run(batches):
        counts = np.zeros(SLOTS, np.int64)
        for batch in batches:
            counts += np.bincount(_slot(batch.column("shingles").flatten().to_numpy()), minlength=SLOTS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "n"])

    found = sets.select("shingles").mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(SLOTS, np.int64)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    return counts


def _beginnings(sets: DataFrame, min_percent: int) -> DataFrame:
    """The first shingles of each set (node, component, shingles), rare ones first: as many as must
    hold one in common with any set that overlaps enough. ``narrow`` marks those that suffice
    towards sets of the same size or larger ones."""
    counts = _slot_counts(sets)

    @tidy
    def run(batches):
        for batch in batches:
            sizes = batch.column("shingles").value_lengths().to_numpy()
            starts = np.cumsum(sizes) - sizes
            shingles = batch.column("shingles").flatten().to_numpy()
            firsts, narrow = [], []
            for start, size in zip(starts.tolist(), sizes.tolist()):
                own = shingles[start : start + size]
                most = size + 1 - -(-min_percent * size // 100)
                firsts.append(own[np.lexsort((own, counts[_slot(own)]))[:most]])
                narrow.append(np.arange(most) < size + 1 - -(-2 * min_percent * size // (100 + min_percent)))
            lengths = np.fromiter(map(len, firsts), np.int64, len(firsts))
            if not len(lengths):
                continue
            each = [np.repeat(batch.column(k).to_numpy(), lengths) for k in ("node", "component")]
            each += [np.repeat(sizes.astype(np.int64), lengths), np.concatenate([np.arange(n) for n in lengths.tolist()])]
            each += [np.concatenate(firsts), np.concatenate(narrow)]
            names = ["node", "component", "size", "place", "shingle", "narrow"]
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in each], names)

    return sets.select("node", "component", "shingles").mapInArrow(
        run, "node long, component long, size long, place long, shingle long, narrow boolean"
    )


def _overlapping_pairs(sets: DataFrame, min_percent: int) -> DataFrame:
    """All pairs (a, b) of ``sets`` (node, component, shingles) in different components that may
    overlap enough; every pair that does is among them."""
    first = stored(_beginnings(sets, min_percent), "beginnings")
    # Members of the component that holds most of a shingle's sets need not meet each other.
    held = first.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("shingle")
    main = held.agg(F.max(F.struct("n", "component")).alias("main"), F.count(F.lit(1)).alias("several"))
    main = main.where("several > 1").select("shingle", F.col("main.component").alias("main"))
    met = stored(first.join(main, "shingle").withColumn("minor", F.expr("component <> main")).drop("main"), "met")

    def joined(small: DataFrame, large: DataFrame) -> DataFrame:
        needed = F.expr(f"{min_percent} * (s.size + l.size)")
        ahead = F.expr("least(s.size - s.place, l.size - l.place)")
        return (
            small.alias("s")
            .join(large.alias("l"), F.expr("s.shingle = l.shingle and s.component <> l.component and s.size <= l.size"))
            .where((100 + min_percent) * ahead >= needed)
            .select(F.expr("least(s.node, l.node) a"), F.expr("greatest(s.node, l.node) b"))
        )

    pairs = joined(met.where("narrow and minor"), met).union(joined(met.where("narrow and not minor"), met.where("minor")))
    return pairs.distinct()


def near_duplicates(docs: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``
    (doc_id, text).

    A component is what links reach; its id is its smallest ``doc_id``, and that document is
    the one to keep. Texts without words link with nothing, not even each other. A null text
    has no words; rows that repeat a doc_id share its fate; an empty table gives no rows.
    """
    docs = docs.select("doc_id", "text")
    sketches = stored(
        docs.mapInArrow(_sketch, "doc_id long, n_shingles long, set_key binary, bands array<long>"), "sketches"
    )
    worded = sketches.where("set_key is not null")
    # One row per distinct shingle set; equal sets have equal bands.
    classes = stored(
        worded.groupBy("set_key").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"), F.count(F.lit(1)).alias("copies")),
        "classes",
    )
    buckets = _shared(classes.select("node", F.posexplode("bands").alias("band", "key")))
    nodes = buckets.select(F.col("node").alias("doc_id")).distinct()
    sets = stored(
        docs.join(nodes, "doc_id", "left_semi").mapInArrow(_full_sets, "node long, shingles array<long>"), "sets"
    )
    components = connected_components(stored(_confirmed(_star_pairs(buckets), sets, min_percent), "found"))

    # Members that their centre did not reach may still be linked with each other.
    apart = sets.join(_mixed_nodes(buckets, components), "node", "left_semi").join(components, "node", "left")
    apart = stored(apart.withColumn("component", F.coalesce("component", "node")), "apart")
    found = stored(_confirmed(_overlapping_pairs(apart, min_percent), sets, min_percent), "found")
    # What they link is whole components, so only these are joined further.
    of = apart.select("node", "component")
    bridges = found.join(of.toDF("a", "of_a"), "a").join(of.toDF("b", "of_b"), "b").select(F.col("of_a").alias("a"), F.col("of_b").alias("b"))
    joined = connected_components(bridges).toDF("component", "joined")

    labels = classes.select("set_key", "node", "copies").join(components, "node", "left")
    labels = labels.withColumn("component", F.coalesce("component", "node")).join(joined, "component", "left")
    labels = labels.select("set_key", "copies", F.coalesce("joined", "component").alias("component_id"))
    members = join_groups(worded.select("doc_id", "n_shingles", "set_key"), labels, "set_key", "copies")
    members = members.select("doc_id", "n_shingles", "component_id")
    alone = sketches.where("set_key is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return members.union(alone).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def _mixed_nodes(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """Classes in a bucket whose members are not all of one component."""
    labelled = buckets.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = labelled.groupBy("band", "key").agg((F.min("component") < F.max("component")).alias("mixed")).where("mixed")
    return buckets.join(mixed.select("band", "key"), ["band", "key"]).select("node").distinct()


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over all of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))

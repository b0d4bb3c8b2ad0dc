"""Drawing documents that read like a target collection.

Texts are compared by their runs of one or more successive words, hashed into buckets. A bucket
gains as much as it is likelier in the target than in the documents (in thousandths of a natural
logarithm), a document weighs the mean gain of its runs, and the draw takes the highest weights
after adding Gumbel noise from a seeded hash of the document's id. That equals drawing without
replacement in proportion to the likelihood ratio, and repeats itself.

Words are cut from the UTF-8 bytes: one table of 256 bytes lower-cases A to Z and blanks all that
is neither letter nor digit, and ``split`` does the rest. The CRC of a run is continued from that of
the run without its last word. Each task adds up its own counts before any are moved.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from itertools import repeat
from operator import mod

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.keys import with_dense_key
from starmart.sources.store import stored

#: The longest run of words that is a feature.
RUN_WORDS = 1
BUCKETS = 10_000
#: Shorter documents are not drawn.
MIN_WORDS = 20
PERCENT = 10
SEED = 2024

#: Letters, digits and the bytes of non-ASCII characters stay; A to Z are lower-cased.
_TO_WORDS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
#: Longer texts are cut between words.
_PART_BYTES = 1 << 20


def _parts(text: bytes):
    start = 0
    while start < len(text):
        end = text.find(b" ", start + _PART_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def feature_counts(text: bytes, run_words: int = RUN_WORDS, buckets: int = BUCKETS) -> tuple[int, Counter]:
    """The number of words of ``text``, and how many of its features fall into each bucket."""
    n_words, counts, before = 0, Counter(), []
    for own in _parts(text.translate(_TO_WORDS)):
        n_words += len(own)
        words, old = before + own, len(before)
        hashes = list(map(zlib.crc32, words))
        counts.update(map(mod, hashes[old:], repeat(buckets)))
        following = [b" " + w for w in words] if run_words > 1 else []
        for k in range(1, run_words):
            hashes = list(map(zlib.crc32, following[k:], hashes))
            # Runs that end before this part have been counted with the part before.
            counts.update(map(mod, hashes[max(0, old - k) :], repeat(buckets)))
        before = words[len(words) - run_words + 1 :] if len(words) >= run_words else words
    return n_words, counts


def _texts(batch: pa.RecordBatch):
    return (t.as_py() or b"" for t in batch.column("text").cast(pa.large_binary()))


def _bucket_sizes(texts: DataFrame, run_words: int, buckets: int) -> list[int]:
    """How many features of all ``texts`` fall into each bucket."""

    def run(batches):
        counts = Counter()
        for batch in batches:
            for text in _texts(batch):
                counts.update(feature_counts(text, run_words, buckets)[1])
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int64()), pa.array(list(counts.values()), pa.int64())], ["bucket", "n"])

    counted = texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    sizes = [0] * buckets
    for row in counted.collect():
        sizes[row.bucket] = row.n
    return sizes


def bucket_gains(ours: list[int], wanted: list[int]) -> list[int]:
    """What a feature of each bucket is worth, given the bucket sizes of both collections."""
    all_ours, all_wanted = float(sum(ours) + len(ours)), float(sum(wanted) + len(wanted))
    return [math.floor(1000 * math.log((t + 1) * all_ours / ((s + 1) * all_wanted))) for s, t in zip(ours, wanted)]


def _noise(doc_id: str, seed: int) -> Column:
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296))).cast("long")


def resample(
    docs: DataFrame,
    target: DataFrame,
    run_words: int = RUN_WORDS,
    buckets: int = BUCKETS,
    min_words: int = MIN_WORDS,
    percent: int = PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` for every row
    of ``docs`` (doc_id, text), drawn towards the texts of ``target`` (text).

    ``rank`` counts the drawn documents from 1, the best score first and the smaller ``doc_id``
    first among equals; it is null for the others. ``percent`` of the documents with at least
    ``min_words`` words are drawn, rounded down. A null text has no words and weighs 0. An empty
    target makes all buckets nearly alike. Rows that repeat a ``doc_id`` are drawn one by one; a
    null ``doc_id`` is a value like any other and comes first. Only the ``buckets`` totals pass
    through the driver.
    """
    gains = bucket_gains(_bucket_sizes(docs, run_words, buckets), _bucket_sizes(target, run_words, buckets))

    def run(batches):
        for batch in batches:
            rows = []
            for text in _texts(batch):
                n_words, counts = feature_counts(text, run_words, buckets)
                n = counts.total()
                rows.append((n_words, n, sum(gains[b] * c for b, c in counts.items()) // n if n else 0))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_words", "n_features", "weight"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    weighed = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, n_words long, n_features long, weight long")
    scored = stored(weighed.withColumn("score", F.col("weight") + _noise("doc_id", seed)), "scores")
    long_enough = F.col("n_words") >= min_words
    wanted = scored.where(long_enough).count() * percent // 100
    ranked = with_dense_key(scored.where(long_enough), "rank", [-F.col("score"), "doc_id"], 1)
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return ranked.select(*scored.columns, "rank").union(scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long")))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents drawn towards the ``benchmark`` texts, and the weights of all others."""
    drawn = resample(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")

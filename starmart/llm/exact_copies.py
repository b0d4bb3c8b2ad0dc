"""Exact copies among documents, found by looking at no more of a text than it takes.

Texts can only be equal if they are equally long, then only if they begin alike, and only those
that share both are read to the end and hashed whole. Which lengths and beginnings occur more
than once is kept in a bit table of fixed size that every task holds, so no text is ever moved. When
two keys share a bit, a text is hashed in vain, but no copy is missed.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.groups import join_groups
from starmart.sources.store import stored

#: Characters that count as the beginning of a text.
START_CHARS = 64
#: Bits of the table of repeated keys. It has a row for 64 of them: 262,144 rows, 4 MB, at most.
SLOTS = 1 << 24


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z lower-cased and all else as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _slot(*key: str) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(SLOTS))


def _repeated(rows: DataFrame, *key: str) -> DataFrame:
    """The bits of all keys that occur more than once, 64 to a row."""
    several = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(_slot(*key).alias("slot"))
    return several.groupBy(F.expr("slot div 64").alias("_word")).agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("_bits"))


def _with_mark(rows: DataFrame, name: str, repeated: DataFrame, *key: str) -> DataFrame:
    """Add ``name``: whether the key of a row may occur more than once."""
    marked = rows.withColumn("_slot", _slot(*key)).withColumn("_word", F.expr("_slot div 64")).join(F.broadcast(repeated), "_word", "left")
    found = F.expr("coalesce(_bits & shiftleft(1L, int(_slot % 64)), 0L) <> 0")
    return marked.withColumn(name, found).drop("_word", "_bits", "_slot")


def exact_copies(docs: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for every row of ``docs`` (doc_id,
    text), with the columns named in ``carried``.

    Texts are equal if they are identical but for the case of A to Z; a null text counts as
    empty. Of equal texts the row with the largest ``doc_id`` stays, and ``keep_id`` names it; a null
    ``doc_id`` is less than any other. Of rows that repeat both text and ``doc_id``, one stays.
    """
    texts = docs.select("doc_id", *carried, F.coalesce("text", F.lit("")).alias("_text"))
    texts = texts.withColumn("_size", F.octet_length("_text")).withColumn(
        "_start", F.xxhash64(lower_ascii(F.substring("_text", 1, START_CHARS)))
    )
    begun = stored(texts.select("_size", "_start"), "beginnings")
    same_size = _with_mark(begun, "_again", _repeated(begun, "_size"), "_size").where("_again")
    marked = _with_mark(texts, "_again", _repeated(same_size, "_size", "_start"), "_size", "_start")
    rows = stored(
        marked.select(
            "doc_id",
            *carried,
            F.when(F.col("_again"), F.sha2(lower_ascii(F.col("_text")), 256)).alias("_digest"),
            F.monotonically_increasing_id().alias("_row"),
        ),
        "digests",
    )
    groups = stored(
        rows.where("_digest is not null")
        .groupBy("_digest")
        .agg(F.max(F.struct("doc_id", "_row")).alias("_keep"), F.count(F.lit(1)).alias("group_size")),
        "groups",
    )
    copies = join_groups(rows, groups, "_digest", "group_size").select(
        "doc_id", *carried, F.col("_keep.doc_id").alias("keep_id"), "group_size", (F.col("_keep._row") == F.col("_row")).alias("kept")
    )
    alone = rows.where("_digest is null").select(
        "doc_id", *carried, F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept")
    )
    return copies.union(alone)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all ``documents``, with the digest of each text in lower case."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    digest = F.sha2(lower_ascii(F.coalesce("text", F.lit(""))), 256)
    found = exact_copies(docs.select("doc_id", "text", digest.alias("text_sha256")), ("text_sha256",))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")

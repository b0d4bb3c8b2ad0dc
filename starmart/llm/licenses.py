"""Licence texts and notices, recognised by the digest of their canonical form.

Copies of a licence differ in case, line breaks, punctuation, British or American spelling and
the copyright line. These are evened out, and what is left is compared as a whole by its
digest: one hash join against the known licences, however many documents there are. Whole
documents are looked up, and so is every line that speaks of a licence.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.license_texts import KNOWN_LICENSES

#: Spellings that mean the same, in lower-case words with single spaces between.
SAME_SPELLING = {
    " licenc": " licens",
    " sub licens": " sublicens",
    " non infring": " noninfring",
    " copyright owner": " copyright holder",
    " merchantib": " merchantab",
    " authoris": " authoriz",
    " favour": " favor",
    " whilst ": " while ",
    " version ": " ",
}
_COPYRIGHT_LINE = r"(?im)^[^\p{L}\n]*(?:copyright\b(?! notice| holder| owner)|\(c\)|©|all rights reserved)[^\n]*$"
_LEAD_IN = r"^ (?:th(?:is|e) \w+ is )?(?:licensed|released|distributed|published|available) under (?:the )?(?:terms of the )?"


def canonical_text(text: Column) -> Column:
    """Lower-case words with single spaces between, without copyright lines and lead-ins."""
    # Plain searches tell the few texts that a pattern can concern.
    marks = ("copyright", "(c)", "©", "all rights")
    owned = reduce(or_, (F.lower(text).contains(mark) for mark in marks))
    out = F.when(owned, F.regexp_replace(text, _COPYRIGHT_LINE, "")).otherwise(text)
    out = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(out), r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    for spelling, same in SAME_SPELLING.items():
        out = F.replace(out, F.lit(spelling), F.lit(same))
    out = F.when(out.contains(" under "), F.regexp_replace(out, _LEAD_IN, " ")).otherwise(out)
    return F.trim(out)


def known_digests(spark: SparkSession, licenses=KNOWN_LICENSES) -> DataFrame:
    """``digest`` and ``license`` of each known text; as small as the list it comes from."""
    known = spark.createDataFrame(licenses, "license string, text string")
    return known.select(F.sha2(canonical_text(F.col("text")), 256).alias("digest"), "license").dropDuplicates(["digest"])


def find_licenses(docs: DataFrame, licenses=KNOWN_LICENSES) -> DataFrame:
    """For every ``doc_id`` of ``docs`` (doc_id, text): the ``digest`` of its canonical text, the
    ``license`` that the whole text is (else null), and in ``notices`` the sorted licences that
    lines of it name or quote.

    A null text has neither digest nor licence; one without letters or digits is no licence.
    Rows that repeat a doc_id give one row.
    """
    speaks = F.filter(
        F.when(F.lower("text").contains("licen"), F.split("text", "\n")), lambda line: F.lower(line).contains("licen")
    )
    units = docs.select(
        "doc_id",
        F.explode(
            F.concat(
                F.array(F.struct(F.lit(True).alias("whole"), F.col("text").alias("part"))),
                F.coalesce(
                    F.transform(speaks, lambda line: F.struct(F.lit(False).alias("whole"), line.alias("part"))),
                    F.array().cast("array<struct<whole:boolean,part:string>>"),
                ),
            )
        ).alias("unit"),
    )
    digests = units.select("doc_id", "unit.whole", F.sha2(canonical_text(F.col("unit.part")), 256).alias("digest"))
    found = digests.join(F.broadcast(known_digests(docs.sparkSession, licenses)), "digest", "left")
    return found.groupBy("doc_id").agg(
        F.max(F.when(F.col("whole"), F.col("digest"))).alias("digest"),
        F.max(F.when(F.col("whole"), F.col("license"))).alias("license"),
        F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("license")))).alias("notices"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of all of the ``documents`` table."""
    return find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))

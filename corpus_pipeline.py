"""From raw documents to an encoded training corpus, in five stages.

Documents of poor quality and of no recognised language go first, then near copies; what is
left is mixed to the sources' target weights and encoded. Each stage is a function of the
session, the documents so far and the folder of raw tables; ``run`` writes what a stage
returns to the shared scratch folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import bpe, fertility, language, minhash, mixture
from starmart.sources.store import stored


def _without(docs: DataFrame, judged: DataFrame, purpose: str) -> DataFrame:
    """``docs`` less those whose verdict in ``judged`` (doc_id, kept) is no. The rejected ids
    are stored first: Spark then knows their size and only moves the texts if it must."""
    rejected = stored(judged.where(~F.col("kept")).select("doc_id").distinct(), purpose)
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are too short, repeat themselves or read unlike their language."""
    good = fertility.good_documents(spark, sf_dir)
    return _without(docs, fertility.judge_texts(docs, fertility.read_model(), good), "poor")


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts in which no language is recognised, or none with a fair score."""
    return _without(docs, language.recognised(docs), "unknown")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return _without(docs, minhash.near_duplicates(docs), "copies")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out or repeat documents so that each source has its share of the words."""
    times = mixture.mix_sources(docs).groupBy("doc_id").agg(F.max("times").alias("_times"))
    drawn = docs.join(times.where("_times > 0"), "doc_id")
    return drawn.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times").cast("int")))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and digests of the mixed corpus, one row per document taken."""
    return bpe.encode_texts(docs, bpe.read_ranks())


STAGES = [
    ("quality rules", drop_poor_quality),
    ("language identification", drop_unknown_language),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix_to_weights),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

"""Stages of the corpus pipeline."""

from __future__ import annotations

import os
import random

import corpus_pipeline


def test_texts_in_no_learned_language_are_dropped(spark):
    data = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    data = data.where("length(text) > 200").select("doc_id", "text", "lang")
    # Made-up gibberish: letters drawn at random.
    draw = random.Random(1)
    words = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(3, 9))) for _ in range(2000)]
    odd = [(-1 - k, " ".join(draw.choices(words, k=200)), None) for k in range(20)]
    odd.append((-50, "Быстрая лиса прыгает через ленивую собаку и убегает в тёмный лес " * 6, None))
    both = data.union(spark.createDataFrame(odd, data.schema))
    kept = {r.doc_id for r in corpus_pipeline.drop_unknown_language(spark, both, "").collect()}
    assert not [k for k in kept if k < 0]
    assert len(kept) >= 0.99 * data.count()


def test_unlabelled_texts_with_a_letter_are_kept(spark):
    rows = [(1, "some words", None), (2, "слова", None), (3, "12 #$", None), (4, None, None), (5, "", None)]
    data = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.drop_unknown_language(spark, data, "").collect()} == {1, 2}

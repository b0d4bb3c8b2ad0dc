"""Drawing towards a target, exact copies and phrases, each against a plain reading of the same rows."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from starmart.llm import collocations, exact_copies, resampling

PLAIN = "the old mill stood by the river and the miller of the old mill sold bread to the town".split()


def made_up(seed: int, n: int) -> str:
    """Made-up prose with capitals, digits, punctuation and line breaks."""
    draw = random.Random(seed)
    return " ".join(draw.choice(PLAIN).replace("t", draw.choice("tTt")) + draw.choice(["", "", "", "", ",", ".\n", " 7"]) for _ in range(n))


ODD = [
    (None, "no id at all", "en"), (1, None, "en"), (2, "", None), (3, " \t\n ", "en"), (4, "#$% ||", "de"),
    (5, made_up(5, 20_000), "en"), (6, "Équipe  ÉTÉ été", "fr"), (7, "équipe  été été", "fr"), (8, "ABC def", "en"),
    (9, "abc DEF", None), (9, "abc DEF", None), (10, "abc def ", "en"), (11, "x" * 100 + "a", "en"), (12, "x" * 100 + "b", "en"),
    (13, "İstanbul ABC", "tr"), (14, "İstanbul abc", "tr"),
]
ROWS = ODD + [(100 + k, made_up(k % 60, 15 + k % 60), ("en", "de", None, "und")[k % 4]) for k in range(300)]


@pytest.fixture(scope="module")
def docs(spark):
    """The rows with further columns named like those that operators add."""
    schema = "doc_id long, text string, lang string, n long, rank long, score long, word string, kept boolean"
    return spark.createDataFrame([(*r, 1, 2, 3, "x", True) for r in ROWS], schema).repartition(4)


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


# ---------------------------------------------------------------- drawing


def drawn_by_hand(rows, target, run_words, buckets, min_words, percent, seed):
    def features(text):
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        runs = [" ".join(own[i : i + k]) for k in range(1, run_words + 1) for i in range(len(own) - k + 1)]
        return len(own), [zlib.crc32(r.encode()) % buckets for r in runs]

    ours, theirs = collections.Counter(), collections.Counter()
    for _, text, *_ in rows:
        ours.update(features(text)[1])
    for text in target:
        theirs.update(features(text)[1])
    s_all, t_all = ours.total() + buckets, theirs.total() + buckets
    out = []
    for doc_id, text, *_ in rows:
        n_words, own = features(text)
        gains = [math.floor(1000 * math.log((theirs[b] + 1) * s_all / ((ours[b] + 1) * t_all))) for b in own]
        weight = math.floor(sum(gains) / len(gains)) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        out.append((doc_id, n_words, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in out if r[1] >= min_words), key=lambda r: (-r[4], r[0] is not None, r[0]))
    ranks = {r[0]: k + 1 for k, r in enumerate(able[: len(able) * percent // 100])}
    return sorted(((*r, ranks.get(r[0])) for r in out), key=str)


@pytest.mark.parametrize("run_words", [1, 3])
def test_draw_matches_a_direct_reading(spark, docs, monkeypatch, run_words):
    monkeypatch.setattr(resampling, "_PART_BYTES", 500)
    target = [made_up(900 + k, 40) + " quay harbour" for k in range(5)] + [None, ""]
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = resampling.resample(docs, wanted, run_words, 97, 10, 30, 5)
    assert found.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect()), key=str) == drawn_by_hand(ROWS, target, run_words, 97, 10, 30, 5)


def test_draw_prefers_what_the_target_holds(spark):
    rows = [(k, made_up(k, 40) + (" ship harbour quay" * 8 if k % 10 == 0 else "")) for k in range(500)]
    target = spark.createDataFrame([("the ship left the harbour and the quay",)] * 50, "text string")
    found = resampling.resample(spark.createDataFrame(rows, "doc_id long, text string"), target).where("rank is not null")
    drawn = [r.doc_id for r in found.collect()]
    assert len(drawn) == 50
    assert sum(k % 10 == 0 for k in drawn) > 10


def test_draw_from_empty_tables(spark, docs):
    nothing = docs.where("false")
    assert resampling.resample(nothing, docs).count() == 0
    assert resampling.resample(docs, nothing).count() == len(ROWS)


# ---------------------------------------------------------------- exact copies


def test_copies_match_a_direct_grouping(docs, monkeypatch):
    groups = collections.defaultdict(list)
    for doc_id, text, *_ in ROWS:
        groups[lower(text)].append(doc_id)
    expected = []
    for ids in groups.values():
        keep = max(ids, key=lambda i: -1 if i is None else i)
        expected += [(i, keep, len(ids), i == keep) for i in set(ids)]
    for slots in (exact_copies.SLOTS, 64):
        monkeypatch.setattr(exact_copies, "SLOTS", slots)
        found = exact_copies.exact_copies(docs, ("lang",)).collect()
        assert len(found) == len(ROWS)
        # The row that occurs twice stays once.
        assert sorted(r.kept for r in found if r.doc_id == 9) == [False, True]
        told = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in found if r.doc_id != 9 or r.kept}
        assert told == set(expected)


def test_a_group_of_most_rows_is_told_like_any_other(spark):
    rows = [(k, "One text in many copies." if k % 3 else f"text {k % 50}") for k in range(3000)]
    found = exact_copies.exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).where("kept").collect()
    assert {r.keep_id: r.group_size for r in found if r.group_size > 1000} == {2999: 2000}
    assert len(found) == 51


def test_copies_in_an_empty_table(docs):
    assert exact_copies.exact_copies(docs.where("false")).count() == 0


# ---------------------------------------------------------------- phrases


def phrases_by_hand(rows, min_count, cover_percent, top):
    counts, totals = collections.defaultdict(collections.Counter), collections.Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            own = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(own)
            for k in range(1, 6):
                counts[lang or "und"].update(tuple(own[i : i + k]) for i in range(len(own) - k + 1))
    out = []
    for lang, f in counts.items():
        n, scored = totals[lang], []
        candidates = [p for p, a in f.items() if len(p) > 1 and a >= min_count]
        inner = collections.Counter()
        for p in candidates:
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inner[p[i : i + k]] = max(inner[p[i : i + k]], f[p])
        for p in candidates:
            a = f[p]
            if inner[p] and 100 * inner[p] >= cover_percent * a:
                continue
            score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(out)


@pytest.mark.parametrize("block, route_words, cover", [(8 << 20, 1 << 20, 100), (3000, 300, 60)])
def test_phrases_match_a_direct_count(docs, monkeypatch, block, route_words, cover):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", block)
    monkeypatch.setattr(collocations, "ROUTE_WORDS", route_words)
    found = collocations.collocations(docs, 12, cover, 40)
    expected = phrases_by_hand([r[:3] for r in ROWS], 12, cover, 40)
    assert {r[0] for r in expected} == {"en", "de", "und"}
    assert sorted(map(tuple, found.collect())) == expected


def test_counts_beyond_64_bits_score_exactly(spark):
    big = 3 * 10**12
    phrases = spark.createDataFrame([("en", "a b", big + 1)], "lang string, phrase string, n long")
    words = spark.createDataFrame([("en", "a", big + 5), ("en", "b", big + 7)], "lang string, phrase string, n long")
    totals = spark.createDataFrame([("en", 10**13)], "lang string, total long")
    found = collocations._best(phrases, words, totals, 100, 5).first()
    assert found.score == 1000 * (big + 1) * 10**13 // ((big + 5) * (big + 7))


def test_phrases_of_an_empty_table(docs):
    assert collocations.collocations(docs.where("false")).count() == 0
    assert collocations.collocations(docs.withColumn("text", F.lit(None).cast("string"))).count() == 0

"""Operators on documents, each against a plain reading of the same small rows."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import bpe, fertility, kdtree, language, licenses, minhash, mixture
from starmart.llm.license_texts import KNOWN_LICENSES

PROSE = (
    "The river rose in the night and the people of the lower town carried their chairs and beds up the hill "
    "while the miller stayed behind to watch his wheel turn faster than it had ever turned before the bridge went"
).split()


def prose(start: int, n: int) -> str:
    """Made-up prose in which no five words come twice for different starts."""
    return " ".join(f"{PROSE[(start * 7 + i) % len(PROSE)]}{start if i % 3 == 0 else ''}" for i in range(n))


def odd_rows() -> list[tuple]:
    """Nulls, empty, blank and symbol-only texts, a long text, exact copies and a repeated row."""
    long = "\n".join(prose(k, 40) for k in range(300))
    rows = [
        (1, None, "en", "a"), (2, "", None, None), (3, " \t\n ", "en", "b"), (4, "#$% 12 ||", "de", "a"),
        (5, long, "en", "a"), (6, prose(1, 60), "en", "b"), (7, prose(1, 60), "en", None), (8, prose(2, 60), None, "a"),
        (9, prose(2, 60).upper().replace("A", "a"), "en", "b"), (10, "one two", "en", "a"), (11, "ONE  two", "en", "a"),
        (12, "été\x85là\x1cx  nb", "fr", "a"), (12, "été\x85là\x1cx  nb", "fr", "a"),
    ]
    return rows + [(20 + k, prose(30 + k, 25 + k), "en" if k % 2 else "de", "abc"[k % 3]) for k in range(30)]


@pytest.fixture(scope="module")
def docs(spark):
    """The odd rows with further columns named like those that operators add."""
    rows = [(*r, 7, True, "x") for r in odd_rows()]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, size long, kept boolean, component string"
    ).repartition(3)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("false")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_plain_counts_match_a_direct_reading(docs, no_docs):
    model = fertility.read_model()
    found = {r.doc_id: r for r in fertility.judge_texts(docs, model).collect()}
    for doc_id, text, *_ in odd_rows():
        own, lines, twice = words(text), collections.Counter(), set()
        copies = 0
        for line in (text or "").split("\n"):
            if words(line):
                copies += lines[line] > 0
                lines[line] += 1
        windows = collections.Counter(tuple(own[i : i + 8]) for i in range(len(own) - 7))
        for i in range(len(own) - 7):
            if windows[tuple(own[i : i + 8])] > 1:
                twice.update(range(i, i + 8))
        r = found[doc_id]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(own), sum(map(len, own)), copies, len(twice),
        )
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert r.base_failed == (len(own) < 20 or 100 * len(twice) > 30 * len(own))
        assert not (r.kept and r.base_failed)
    assert fertility.judge_texts(no_docs, model).count() == 0


def test_token_measures_match_the_tokenizer_itself(spark):
    import math

    import sentencepiece

    model = fertility.read_model()
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    text = prose(3, 80) + " 中文 🙂"
    r = fertility.measure_texts(spark.createDataFrame([(1, text)], "doc_id long, text string"), model).first()
    ids = [i for w in words(text) for i in pieces.encode(w)]
    counts = collections.Counter(ids)
    assert r.n_tokens == len(ids)
    assert r.byte_share == pytest.approx(sum(map(pieces.is_byte, ids)) / len(ids))
    assert r.token_entropy == pytest.approx(-sum(c / len(ids) * math.log2(c / len(ids)) for c in counts.values()))


def test_junk_of_few_tokens_is_rejected_and_prose_kept(spark):
    # Made-up junk: shouted words with the same signs after each.
    rows = [(k, " ".join(random.Random(k).choices(PROSE, k=150 + k % 9)), "en") for k in range(200)]
    rows += [(900 + k, " ".join(w.upper() + "!!" for w in random.Random(k).choices(PROSE[:9], k=65)), "en") for k in range(3)]
    found = fertility.judge_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string"), fertility.read_model())
    kept = {r.doc_id for r in found.where("kept").collect()}
    # The fences are statistical: about one sound text in some hundreds lies beyond them.
    assert len(kept & set(range(200))) >= 198
    assert not kept & {900, 901, 902}


def test_every_text_counts_for_what_is_usual(spark):
    # Three kinds of texts in proportions that only a count of all of them shows exactly.
    for outer, spread in ((2252, 2), (2248, 0)):
        rows = spark.range(9000).selectExpr(
            "id doc_id", "'en' lang", "id passage", "100L n_words", "0L n_repeat_words", "256L n_tokens",
            f"CASE WHEN id < {outer} THEN 3D WHEN id < {9000 - outer} THEN 4D ELSE 5D END chars_per_token",
            "0D byte_share", "7D token_entropy",
        )
        band = fertility.usual_bands(rows, None)["en"]["chars_per_token"]
        assert band.high - band.low == pytest.approx(spread, abs=0.01)


def test_neither_copies_nor_junk_move_what_is_usual(spark):
    model = fertility.read_model()

    def kept(rows, good=None):
        data = spark.createDataFrame(rows, "doc_id long, text string, lang string")
        known = None if good is None else spark.createDataFrame([(k,) for k in good], "doc_id long")
        return {r.doc_id for r in fertility.judge_texts(data, model, known).where("kept").collect()}

    sound = [(k, " ".join(random.Random(k).choices(PROSE, k=150 + k % 90)), "en") for k in range(100)]
    # Every word equally often, so these copies have more entropy than the other texts.
    level = sorted(set(PROSE)) * 5
    random.Random(1).shuffle(level)
    copies = [(1000 + k, " ".join(level), "en") for k in range(300)]
    assert len(kept(sound + copies) & set(range(100))) >= 98
    # Made-up junk, more of it than sound text, and one junk text longer than all others.
    junk = [(2000 + k, " ".join(w.upper() + "!!" for w in random.Random(k).choices(PROSE[:9], k=65)), "en") for k in range(200)]
    junk.append((3000, " ".join(random.Random(7).choices(("aa!!", "bb!!", "cc!!"), k=3)) + " " + " ".join(
        f"{w}!! #" for w in random.Random(8).choices(PROSE[:9], k=3000)), "en"))
    found = kept(sound + junk, range(0, 100, 2))
    assert len(found & set(range(100))) >= 98
    assert not found - set(range(100))


def brute_components(rows, percent=85):
    sets = {}
    for doc_id, text, *_ in rows:
        own = (text or "").encode().lower().split()
        if own:
            sets[doc_id] = {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))}
    root = {r[0]: r[0] for r in rows}

    def top(i):
        return i if root[i] == i else top(root[i])

    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {i: (len(sets.get(i, ())), top(i)) for i in root}


def test_near_duplicates_match_all_pairs(spark, docs, no_docs):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicates(docs).collect()}
    assert found == brute_components(odd_rows())
    assert minhash.near_duplicates(no_docs).count() == 0


def test_chains_of_near_copies_form_one_group(spark):
    # Each text differs from the one before in a few words, so the ends are far apart.
    text, rows = prose(5, 200).split(), []
    for k in range(40):
        text[(k * 11) % 200] = f"new{k}"
        rows.append((100 - k, " ".join(text)))
    rows += [(1000 + k, prose(50 + k, 100)) for k in range(20)]
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == brute_components(rows)


def test_a_near_copy_is_found_among_many_texts_of_one_template(spark):
    # 300 words, of which the last 26 are each text's own: 84% alike. Every twentieth text has a
    # twin that differs from it in the last 22 words only: 86% alike.
    template, rows = " ".join(f"word{i}" for i in range(274)), []
    for k in range(600):
        own = [f"own{k}x{i}" for i in range(26)]
        rows.append((k, " ".join([template, *own])))
        if k % 20 == 0:
            rows.append((1000 + k, " ".join([template, *own[:4], *(f"twin{k}x{i}" for i in range(22))])))
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    expected = {k: k - 1000 if k >= 1000 else k for k, _ in rows}
    assert {r.doc_id: r.component_id for r in found.collect()} == expected


def test_mix_meets_targets_and_repeats_itself(spark, docs, no_docs):
    rows = [(k, prose(k, 5 + k * 13 % 97), "abcd"[min(k % 7, 3)]) for k in range(400)]
    data = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixture.mix_sources(data).collect()
    assert sorted(found) == sorted(mixture.mix_sources(data.repartition(5)).collect())
    taken = collections.Counter()
    for r in found:
        taken[r.source] += r.taken
        assert r.taken in (0, r.size, 2 * r.size)
    for r in found:
        assert abs(taken[r.source] - r.target) <= 1
    assert mixture.mix_sources(docs).count() == docs.count()
    assert mixture.mix_sources(no_docs).count() == 0


def test_targets_stop_at_twice_the_source():
    # Weights 3, 1, 2: "a" wants 300 of 600 words but has 50.
    found = mixture.source_targets([("a", 50), ("b", 250), (None, 100)])
    assert found == {"a": 100.0, "b": 300.0, None: 200.0}


def test_length_fitting_finds_exact_sums():
    import numpy as np

    lengths, counts = np.array([7, 11, 400]), np.array([5, 4, 2])
    for budget in (0, 7, 18, 400, 411, 429, 800, 879):
        taken = mixture.fit_lengths(lengths, counts, budget)
        assert (taken <= counts).all() and (taken >= 0).all()
        assert (taken * lengths).sum() <= budget
    assert (mixture.fit_lengths(np.array([3, 5]), np.array([100, 100]), 401) * [3, 5]).sum() == 401


def test_lengths_that_occur_once_get_their_share():
    import numpy as np

    lengths = np.random.default_rng(1).permutation(np.arange(20, 1020))
    taken = mixture.fit_lengths(lengths, np.ones(1000, np.int64), int(lengths.sum()) // 2)
    assert (taken * lengths).sum() == lengths.sum() // 2
    for low in range(20, 1020, 250):
        assert 0.45 < taken[(lengths >= low) & (lengths < low + 250)].mean() < 0.55


def test_long_books_do_not_crowd_out_short_texts():
    import numpy as np

    draw = np.random.default_rng(3)
    books, (short, n) = draw.integers(100_000, 370_000, 40), np.unique(draw.integers(50, 900, 3000), return_counts=True)
    lengths, counts = np.concatenate([short, books]), np.concatenate([n, np.ones(40, np.int64)])
    for share in (0.2, 0.5, 0.8):
        budget = int(share * (lengths * counts).sum())
        taken = mixture.fit_lengths(lengths, counts, budget)
        assert (taken <= counts).all() and (taken * lengths).sum() == budget
        assert abs(taken[len(short) :].sum() / 40 - share) < 0.1
        assert abs(taken[: len(short)].sum() / 3000 - share) < 0.1


def test_length_fitting_comes_as_close_as_any_choice():
    import itertools

    import numpy as np

    draw = np.random.default_rng(5)
    for _ in range(60):
        lengths, counts = draw.choice(np.arange(1, 30), 3, replace=False), draw.integers(1, 4, 3)
        choices = {int((lengths * c).sum()) for c in itertools.product(*(range(n + 1) for n in counts))}
        for budget in range(0, int((lengths * counts).sum()) + 1, 3):
            found = int((mixture.fit_lengths(lengths, counts, budget) * lengths).sum())
            best = max(c for c in choices if c <= budget)
            assert found == best


def test_shards_are_level_and_keep_equal_texts_together(spark, docs, no_docs):
    rows = [(k, prose(k % 900, 30 + k % 50)) for k in range(1200)]
    for data in (spark.createDataFrame(rows, "doc_id long, text string"), docs):
        found = kdtree.shard_documents(data).toPandas()
        assert len(found) == data.count()
        assert (found.groupby("text_crc32").shard.nunique() == 1).all()
        for _, part in found.groupby("shard"):
            assert sorted(part.slot) == list(range(len(part)))
    sizes = kdtree.shard_documents(spark.createDataFrame(rows, "doc_id long, text string")).toPandas().groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() < 1.05 * sizes.mean()
    assert kdtree.shard_documents(no_docs).count() == 0


def test_languages_of_held_out_texts(spark, docs, no_docs):
    data = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    found = language.identify_languages(data).join(data.select("doc_id", "lang"), "doc_id").where("held_out").toPandas()
    assert (found.lang_pred == found.lang).mean() > 0.97
    assert found.score.between(0, 1).all()
    und = {r.doc_id for r in language.identify_languages(docs).where("lang_pred = 'und'").collect()}
    assert und == {1, 2, 3, 4}
    assert language.identify_languages(no_docs).count() == 0


def test_byte_pairs_match_the_public_library(docs, no_docs):
    ranks = bpe.read_ranks()
    public = _public_coder(ranks)
    for r in bpe.encode_texts(docs, ranks).join(docs.select("doc_id", "text").distinct(), "doc_id").collect():
        ids = public.encode_ordinary(r.text or "")
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest()
    assert bpe.encode_texts(no_docs, ranks).count() == 0


def _public_coder(ranks: bytes) -> tiktoken.Encoding:
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=bpe.BytePairCoder(ranks).ranks, special_tokens={})


CODER = bpe.BytePairCoder(bpe.read_ranks())
PUBLIC = _public_coder(bpe.read_ranks())


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=" \t\n\r\x1c\x85\xa0'stredvmlabcABCéß中文1²½!?.,🙂\x00", max_size=60))
def test_any_text_is_encoded_alike_and_comes_back(text):
    ids = CODER.encode(text)
    assert ids == PUBLIC.encode_ordinary(text)
    assert CODER.decode(ids) == text.encode()


def test_long_texts_are_cut_between_pre_tokens(monkeypatch):
    monkeypatch.setattr(bpe, "RUN_CHARS", 50)
    text = prose(1, 400) + "  \n end"
    pieces = [p for run in bpe._runs([text]) for _, part in run for p in part]
    assert pieces == bpe.SPLIT.findall(text)


def test_licences_are_known_in_any_dress(spark, docs, no_docs):
    mit = KNOWN_LICENSES[0][1]
    rows = [
        (1, "The MIT Licence (MIT)\n\nCopyright (c) 2020 A. Person\n\n" + mit.upper(), "MIT"),
        (2, "(c) 1999 B. Person. All rights reserved.\r\n" + mit.replace("\n", "  "), "MIT"),
        (3, mit + " And more.", None), (4, None, None), (5, "", None),
        (6, next(t for name, t in KNOWN_LICENSES if name == "BSD-3-Clause").replace("copyright holder", "copyright owner"), "BSD-3-Clause"),
        (7, "Some prose.\nReleased under the MIT License.\nMore prose.", None),
    ]
    found = {r.doc_id: r for r in licenses.find_licenses(spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")).collect()}
    assert {r[0]: r[2] for r in rows} == {k: r.license for k, r in found.items()}
    assert found[7].notices == ["MIT"] and found[3].notices == []
    assert licenses.find_licenses(docs).count() == docs.select("doc_id").distinct().count()
    assert licenses.find_licenses(no_docs).count() == 0

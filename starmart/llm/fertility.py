"""Quality rules from how well a public tokenizer's vocabulary covers a text.

A vocabulary learned on ordinary prose needs few tokens for ordinary prose. Three measures of
each whole text show where that fails: characters per token, the share of tokens that are
single bytes (the vocabulary had nothing better), and the entropy of the text's tokens. Text
that lies far outside what is usual for its language and length is rejected. What is usual is
fitted as a curve over length on texts of the language that are known to be good, so neither
copies nor junk among the judged texts move it. Only a language without enough of those is fitted
on its own texts, near copies counted once.

Plain counts of words, symbols and repetition are measured in the same pass, and a text that
is too short or mostly repeats itself is rejected whatever its tokens are.

Odd rows: a null or blank text has no words and is rejected; a null language is a group of
its own; repeated rows are judged alike; an empty table gives an empty result.
"""

from __future__ import annotations

import os
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.store import stored
from starmart.llm.spans import (
    IN_WORD,
    Texts,
    mix,
    owners,
    span_hashes,
    text_blocks,
    window_hashes,
    word_spans,
)
from starmart.llm.workers import tidy

VOCABULARY = "piece_bpe_32k.model"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: For each measure, how many interquartile ranges below and above the quartiles of good text of
#: its language and length a text may lie, and the least range to count with. Text that repeats a
#: few tokens shows in its entropy first, so that band is closest from below;
#: passages in another language raise the entropy of sound text, so from above it is wide.
BANDS = {"chars_per_token": (5, 5, 0.05), "byte_share": (5, 5, 0.02), "token_entropy": (2.5, 12, 0.1)}
#: Curves are fitted on no fewer texts of a language.
LEAST_TEXTS = 30

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_tokens long, chars_per_token double, byte_share double, token_entropy double, passage long"
)


class WordTokens:
    """The tokens of words already met, found by word hash; emptied when it is full."""

    CAPACITY = 200_000

    def __init__(self, model: bytes):
        import sentencepiece

        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.n_pieces = self.pieces.get_piece_size()
        self.is_byte = np.array([self.pieces.is_byte(i) for i in range(self.n_pieces)])
        self.clear()

    def clear(self) -> None:
        self.slot_of: dict[int, int] = {}
        self.first = np.zeros(1, np.int64)
        self.ids = np.empty(0, np.int32)

    def look_up(self, hashes: np.ndarray, words: np.ndarray, texts: Texts, starts, ends):
        """First token and number of tokens, in ``ids``, of each of the distinct ``hashes``;
        ``words`` has one place where each occurs."""
        if len(self.slot_of) + len(hashes) > self.CAPACITY:
            self.clear()
        known = self.slot_of
        keys = hashes.tolist()
        slots = np.fromiter((known.get(k, -1) for k in keys), np.int64, len(keys))
        new = np.flatnonzero(slots < 0)
        if len(new):
            raw = texts.data.tobytes()
            at = words[new]
            found = self.pieces.encode(
                [raw[s:e].decode("utf-8", "replace") for s, e in zip(starts[at].tolist(), ends[at].tolist())],
                num_threads=1,
            )
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            flat = np.fromiter((i for ids in found for i in ids), np.int32, int(sizes.sum()))
            slots[new] = np.arange(len(new)) + len(self.first) - 1
            known.update(zip(hashes[new].tolist(), slots[new].tolist()))
            self.ids = np.concatenate([self.ids, flat])
            self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(sizes)])
        return self.first[slots], self.first[slots + 1] - self.first[slots]


@lru_cache(maxsize=1)
def _word_tokens(model: bytes) -> WordTokens:
    """One table for all tasks of a Python worker."""
    return WordTokens(model)


def _per_text(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many bytes of each text the mask marks."""
    sums = np.zeros(len(mask) + 1, np.int64)
    np.cumsum(mask, out=sums[1:])
    return np.diff(sums[bounds])


def _repeated_lines(texts: Texts, starts: np.ndarray) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    n = len(texts.bounds) - 1
    breaks = np.flatnonzero(texts.data == 10)
    cuts = np.unique(np.concatenate([texts.bounds, breaks + 1]))
    begin, end = cuts[:-1], cuts[1:]
    end = end - (texts.data[end - 1] == 10)
    worded = np.searchsorted(starts, end) > np.searchsorted(starts, begin)
    begin, end = begin[worded], end[worded]
    owner = np.searchsorted(texts.bounds, begin, "right") - 1
    lines = mix(span_hashes(texts.data, begin, end) + mix(owner.astype(np.uint64)))
    _, at = np.unique(lines, return_index=True)
    return np.bincount(owner, minlength=n) - np.bincount(owner[at], minlength=n)


def _repeated_words(words: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Words inside a window of successive words that their text holds twice or more."""
    windows = window_hashes(words, REPEAT_WINDOW)
    whole = owner[: len(windows)] == owner[REPEAT_WINDOW - 1 :] if len(windows) else np.empty(0, bool)
    windows = mix(windows + mix(owner[: len(windows)].astype(np.uint64)))
    ordered = np.sort(windows[whole])
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(n, np.int64)
    at = np.flatnonzero(whole & np.isin(windows, twice))
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, at, 1)
    np.add.at(edge, at + REPEAT_WINDOW, -1)
    return np.bincount(owner[np.cumsum(edge[:-1]) > 0], minlength=n)


def _least_windows(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The least hash of the word windows of each text; near copies mostly have it in common."""
    windows = window_hashes(words, REPEAT_WINDOW)
    out = np.zeros(len(first) - 1, np.int64)
    for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        if b - a >= REPEAT_WINDOW:
            out[i] = windows[a : b - REPEAT_WINDOW + 1].min().view(np.int64)
    return out


def _measure(texts: Texts, tokens: WordTokens) -> dict[str, np.ndarray]:
    n = len(texts.bounds) - 1
    starts, ends, first = word_spans(texts)
    zero = np.zeros(n, np.int64)
    if not len(starts):
        counts = dict.fromkeys(("n_words", "word_chars", "n_dup_lines", "n_repeat_words", "n_tokens", "passage"), zero)
        return counts | {
            "n_symbols": _per_text(_SYMBOL[texts.data], texts.bounds),
            **dict.fromkeys(("chars_per_token", "byte_share", "token_entropy"), np.zeros(n)),
        }
    owner = owners(first)
    chars = _per_text(IN_WORD[texts.data] & ((texts.data & 0xC0) != 0x80), texts.bounds)
    words = span_hashes(texts.data, starts, ends)

    distinct, at, which = np.unique(words, return_index=True, return_inverse=True)
    token_first, token_count = tokens.look_up(distinct, at, texts, starts, ends)
    sizes = token_count[which]
    upto = np.cumsum(sizes)
    ids = tokens.ids[np.repeat(token_first[which] - upto + sizes, sizes) + np.arange(upto[-1])]
    token_owner = np.repeat(owner, sizes)
    n_tokens = np.bincount(token_owner, minlength=n)
    n_bytes = np.bincount(token_owner[tokens.is_byte[ids]], minlength=n)
    keys = np.sort(token_owner * tokens.n_pieces + ids)
    edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    times = np.diff(edges)
    spent = np.bincount(keys[edges[:-1]] // tokens.n_pieces, times * np.log2(times), minlength=n)
    per = np.maximum(n_tokens, 1)
    return {
        "n_words": np.diff(first),
        "word_chars": chars,
        "n_symbols": _per_text(_SYMBOL[texts.data], texts.bounds),
        "n_dup_lines": _repeated_lines(texts, starts),
        "n_repeat_words": _repeated_words(words, owner, n),
        "n_tokens": n_tokens,
        "chars_per_token": chars / per,
        "byte_share": n_bytes / per,
        "token_entropy": np.maximum(np.log2(per) - spent / per, 0.0),
        "passage": _least_windows(words, first),
    }


def measure_texts(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """``docs`` without its text column, with the columns of ``MEASURES`` for each text.
    ``passage`` is a hash that near copies mostly have in common."""
    others = [f for f in docs.schema.fields if f.name != text]
    names = [x.split()[0] for x in MEASURES.split(", ")]

    @tidy
    def run(batches):
        tokens = _word_tokens(model)
        for batch in batches:
            parts = [_measure(t, tokens) for t in text_blocks(batch.column(text))]
            if parts:
                kept = [batch.column(f.name) for f in others]
                made = [pa.array(np.concatenate([p[k] for p in parts])) for k in names]
                yield pa.RecordBatch.from_arrays([*kept, *made], [*[f.name for f in others], *names])
        tokens.clear()  # the worker lives on, perhaps for other work

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), MEASURES])
    return docs.mapInArrow(run, schema)


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )


class Band(NamedTuple):
    """What is usual of one measure: a parabola over the binary logarithm of the number of tokens
    between ``shortest`` and ``longest``, level outside. ``low`` and ``high`` are the quartiles of
    the distances from it at 256 tokens; they shrink with the square root of the length."""

    curve: tuple[float, float, float]
    shortest: float
    longest: float
    low: float
    high: float

    def holds(self, measure: str) -> Column:
        below, above, least = BANDS[measure]
        tokens = F.greatest("n_tokens", F.lit(1))
        x = F.least(F.greatest(F.log2(tokens), F.lit(self.shortest)), F.lit(self.longest))
        a, b, c = self.curve
        off = F.col(measure) - ((F.lit(a) * x + F.lit(b)) * x + F.lit(c))
        scale = F.sqrt(F.lit(256.0) / tokens)
        # Texts of one kind may agree almost wholly; a band keeps some width even so.
        spread = F.greatest(F.lit(self.high - self.low) * scale, F.lit(float(least)))
        return off.between(F.lit(self.low) * scale - below * spread, F.lit(self.high) * scale + above * spread)


def _curve(sums: list[float]) -> tuple[float, float, float]:
    """The least-squares parabola over ``z`` from the sums of z**0 to z**4 and of value * z**0 to z**2."""
    powers, moments = np.array(sums[:5]) / sums[0], np.array(sums[5:]) / sums[0]
    c, b, a = np.linalg.lstsq(powers[np.add.outer(range(3), range(3))], moments, rcond=1e-12)[0].tolist()
    return a, b, c


def fit_bands(texts: DataFrame) -> dict[int, dict[str, Band]]:
    """The band of each measure for each group ``of`` of ``texts`` (of, n_tokens and the measures).
    Texts far from the curve are left out of the next fit, so a few odd ones do not bend it.

    Every text counts in every fit; only sums and quartiles of the groups leave the tasks. Distances
    are rounded to a hundredth of the least range for the quartiles, which bounds their memory.
    """
    tokens = F.greatest("n_tokens", F.lit(1))
    ends = texts.groupBy("of").agg(F.percentile(F.log2(tokens), F.array(F.lit(0.02), F.lit(0.98))).alias("ends"))
    ends = {r.of: r.ends for r in ends.collect()}
    weight = F.sqrt(tokens / 256)
    # Lengths count from 256 tokens, where the distances are stated, which keeps the sums small.
    z = F.least(F.greatest(F.log2(tokens), F.col("ends")[0]), F.col("ends")[1]) - 8

    def off(measure: str, curve: Column) -> Column:
        return (F.col(measure) - ((curve[0] * z + curve[1]) * z + curve[2])) * weight

    def totals(columns: dict[str, Column], curves: dict, fits: dict) -> dict[int, dict[str, list[float]]]:
        """The aggregate of each measure by group, over texts near the curves of ``fits``."""
        state = [(of, ends[of], *[[*curves[of][k], *fits[of][k]] for k in BANDS]) for of in ends]
        schema = ", ".join(["of int, ends array<double>", *(f"fit_{k} array<double>" for k in BANDS)])
        placed = texts.join(F.broadcast(texts.sparkSession.createDataFrame(state, schema)), "of")
        return {r.of: r.asDict() for r in placed.groupBy("of").agg(*[c.alias(k) for k, c in columns.items()]).collect()}

    sums, spreads = {}, {}
    for k, (_, _, least) in BANDS.items():
        fit, step = F.col(f"fit_{k}"), least / 100
        before = off(k, [fit[3], fit[4], fit[5]])
        reach = 3 * (fit[7] - fit[6]) + step
        near = before.between(fit[6] - reach, fit[7] + reach)
        terms = [F.pow(z, F.lit(n)) for n in range(5)] + [F.col(k) * F.pow(z, F.lit(n)) for n in range(3)]
        sums[k] = F.array(*[F.sum(F.when(near, t)) for t in terms])
        rounded = F.round(off(k, [fit[0], fit[1], fit[2]]) / step) * step
        spreads[k] = F.percentile(F.when(near, rounded), F.array(F.lit(0.25), F.lit(0.75)))

    level = (0.0, 0.0, 0.0)
    curves = {of: dict.fromkeys(BANDS, level) for of in ends}
    fits = {of: dict.fromkeys(BANDS, (*level, float("-inf"), float("inf"))) for of in ends}
    for _ in range(5):
        found = totals(sums, curves, fits)
        curves = {of: {k: _curve(found[of][k]) for k in BANDS} for of in ends}
        found = totals(spreads, curves, fits)
        fits = {of: {k: (*curves[of][k], *found[of][k]) for k in BANDS} for of in ends}
    return {
        of: {k: Band((a, b - 16 * a, 64 * a - 8 * b + c), *ends[of], low, high) for k, (a, b, c, low, high) in fit.items()}
        for of, fit in fits.items()
    }


def usual_bands(measured: DataFrame, good: DataFrame | None) -> dict[str | None, dict[str, Band]]:
    """The band of each measure by language, from the texts that pass the plain counts and whose
    ``doc_id`` is in ``good``, or from all of them in a language with too few. Under ``""`` are
    the bands of all languages together, for those with too few texts of any kind."""
    sound = measured.where(~base_failed()).withColumn("good", F.lit(False))
    if good is not None:
        known = good.select("doc_id").distinct().withColumn("known", F.lit(True))
        sound = sound.join(known, "doc_id", "left").withColumn("good", F.col("known").isNotNull())
    # Near copies mostly share their least passage; one row stands for all of them.
    single = sound.groupBy("lang", "good", "passage").agg(*[F.min(k).alias(k) for k in ("n_tokens", *BANDS)])
    single = stored(single, "sound")
    sizes = single.groupBy("lang", "good").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_TEXTS)
    kinds = [(r.lang, r.good) for r in sizes.collect()]
    if not kinds:
        return {}
    # Good texts alone count where there are any: for a language, and for all together (group 0).
    known = {lang for lang, is_good in kinds if is_good}
    own = [(lang, is_good) for lang, is_good in kinds if is_good or lang not in known]
    groups = [(n, *kind) for n, kind in enumerate(own, 1)] + [(0, *kind) for kind in kinds if kind[1] or not known]
    of = measured.sparkSession.createDataFrame(groups, "of int, of_lang string, of_good boolean")
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & (F.col("good") == F.col("of_good"))
    bands = fit_bands(single.join(F.broadcast(of), same).select("of", "n_tokens", *BANDS))
    return {lang: bands[n] for n, (lang, _) in enumerate(own, 1)} | {"": bands[0]}


def judge_texts(docs: DataFrame, model: bytes, good: DataFrame | None = None) -> DataFrame:
    """Every document of ``docs`` (doc_id, lang, text) with its measures, ``base_failed`` and
    ``kept``. ``good`` holds the ``doc_id`` of documents known to be good text."""
    measured = stored(measure_texts(docs.select("doc_id", "lang", "text"), model), "fertility")
    bands = usual_bands(measured, good)
    usual = F.lit(True)
    for k in BANDS:
        holds = F.when(F.lit(False), F.lit(True))
        for lang, of in bands.items():
            if lang != "":
                holds = holds.when(F.col("lang").eqNullSafe(F.lit(lang)), of[k].holds(k))
        usual = usual & holds.otherwise(bands[""][k].holds(k) if bands else F.lit(True))
    return measured.select(
        *[c for c in measured.columns if c != "passage"],
        base_failed().alias("base_failed"),
        (~base_failed() & usual).alias("kept"),
    )


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """The documents that the ``labels`` table of ``data_dir`` calls good; none without the table."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{data_dir}/labels.parquet")
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return None
    return spark.read.parquet(path.toString()).where("quality = 1").select("doc_id")


def read_model(folder: str | None = None) -> bytes:
    """The vocabulary file (under a megabyte) from ``folder``, by default ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as f:
        return f.read()


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document of the ``documents`` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return judge_texts(docs, read_model(), good_documents(spark, data_dir)).drop("lang")

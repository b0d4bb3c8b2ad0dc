"""Language identification in two steps: the family first, then the language within it.

A text is described by its hashed byte n-grams. Logistic regression picks the language family;
inside a family, one linear support vector machine for each pair of languages votes, as close
relatives differ in other features than families do. The models are fitted here, on at most
``TRAINING_TEXTS`` labelled texts of each language; every whole text is then predicted.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.spans import LOWER, Texts, text_blocks
from starmart.llm.workers import tidy
from starmart.sources.store import stored

FEATURES = 2048
#: Bound on the labelled texts of one language that the models are fitted on.
TRAINING_TEXTS = 800
#: A label on fewer texts is not learned.
MIN_TEXTS = 5
UNKNOWN = "und"
#: A text is in a language if it scores this share of what all but a few (the second, as a share)
#: of the labelled texts of that language score that no model was fitted on.
FAIR_SCORE, FEW = 0.9, 0.005

#: ISO 639-1 codes by language family; a code not listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af fy lb yi",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk",
    "baltic": "lt lv",
    "uralic": "fi et hu",
    "turkic": "tr az kk ky uz tk",
    "indo-aryan": "hi bn ur pa mr gu ne si",
    "iranian": "fa ps ku tg",
    "semitic": "ar he am mt",
    "dravidian": "ta te kn ml",
    "celtic": "ga gd cy br",
    "austronesian": "id ms tl jv mg",
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True
# Everything but letters and the bytes of non-ASCII characters counts as a gap.
_FOLD = np.where(_LETTER | (np.arange(256) >= 128), LOWER, 32).astype(np.uint8)


def text_features(texts: Texts) -> np.ndarray:
    """One row per text: square roots of the counts of hashed 1- to 4-byte runs, at unit length."""
    n = len(texts.bounds) - 1
    data = _FOLD[texts.data]
    if len(data) > 1:  # capital letters of Latin-1, such as É
        data[1:] += 32 * ((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] < 0x9F) & (data[1:] != 0x97)).astype(np.uint8)
    counts = np.zeros(n * FEATURES, np.float32)
    row = np.repeat(np.arange(n, dtype=np.int64) * FEATURES, np.diff(texts.bounds))
    code = np.zeros(len(data), np.uint32)
    for size in range(1, 5):
        if len(data) < size:
            break
        code = code[: len(data) - size + 1] | (data[size - 1 :].astype(np.uint32) << np.uint32(8 * (size - 1)))
        slot = ((code + np.uint32(size)) * np.uint32(2654435769)) >> np.uint32(21)
        inside = row[: len(slot)] == row[size - 1 :]
        counts += np.bincount((row[: len(slot)] + slot)[inside], minlength=n * FEATURES)
    x = np.sqrt(counts.reshape(n, FEATURES))
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _small_blocks(column: pa.Array):
    """Blocks of few texts, as each text takes a whole row of features; ``lo`` and ``hi``
    count from the start of the column."""
    for at in range(0, len(column), 256):
        for texts in text_blocks(column.slice(at, 256), 1 << 19):
            yield texts._replace(lo=at + texts.lo, hi=at + texts.hi)


class Plane(NamedTuple):
    """A linear decision: positive for ``first``."""

    first: str
    second: str
    weights: np.ndarray
    offset: float


class LanguageModel(NamedTuple):
    """Family scores are a softmax over one row of weights per family."""

    families: dict[str, list[str]]
    weights: np.ndarray
    offsets: np.ndarray
    planes: list[Plane]

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The language of each row of features, and a score from 0 to 1."""
        names = list(self.families)
        raw = x @ self.weights.T + self.offsets
        chance = np.exp(raw - raw.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        family, score = chance.argmax(axis=1), chance.max(axis=1)
        language = np.empty(len(x), object)
        for k, name in enumerate(names):
            rows, members = np.flatnonzero(family == k), self.families[name]
            votes = np.zeros((len(rows), len(members)))
            sure = np.ones((len(rows), len(members)))
            for p in self.planes:
                if p.first in members:
                    won = 1 / (1 + np.exp(-2 * (x[rows] @ p.weights + p.offset)))
                    for code, share in ((p.first, won), (p.second, 1 - won)):
                        votes[:, members.index(code)] += (share >= 0.5) + 1e-3 * share
                        sure[:, members.index(code)] = np.minimum(sure[:, members.index(code)], share)
            best = votes.argmax(axis=1)
            language[rows] = np.array(members, object)[best]
            score[rows] *= sure[np.arange(len(rows)), best]
        return language, score


def _training_rows(labelled: DataFrame) -> tuple[DataFrame, list[str]]:
    """Features of a repeatable sample of each language's texts, and the languages."""
    sizes = labelled.groupBy("lang").count().where(F.col("count") >= MIN_TEXTS)
    share = sizes.select(F.col("lang").alias("code"), (F.lit(float(TRAINING_TEXTS)) / F.col("count")).alias("share"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    sample = labelled.join(F.broadcast(share), F.col("lang") == F.col("code")).where(draw < F.col("share"))

    @tidy
    def run(batches):
        for batch in batches:
            for texts in _small_blocks(batch.column("text")):
                x = text_features(texts)
                rows = pa.ListArray.from_arrays(
                    np.arange(0, x.size + 1, FEATURES, dtype=np.int32), pa.array(x.ravel(), pa.float32())
                )
                lang = batch.column("lang").slice(texts.lo, texts.hi - texts.lo)
                yield pa.RecordBatch.from_arrays([lang, rows], ["lang", "x"])

    drawn = stored(sample.select("lang", "text").mapInArrow(run, "lang string, x array<float>"), "language")
    rows = drawn.select("lang", array_to_vector("x").alias("features"))
    return rows, sorted(r.lang for r in rows.select("lang").distinct().collect())


def fit_languages(labelled: DataFrame) -> LanguageModel | None:
    """Fit on ``labelled`` (doc_id, lang, text); ``None`` if no language has enough texts."""
    rows, languages = _training_rows(labelled)
    if not languages:
        return None
    families: dict[str, list[str]] = {}
    for code in languages:
        families.setdefault(_FAMILY_OF.get(code, code), []).append(code)
    rows = rows.repartition(2).cache()
    names = list(families)

    def numbered(groups: list[list[str]]) -> Column:
        chosen = F.when(F.lit(False), F.lit(0.0))
        for k, codes in enumerate(groups):
            chosen = chosen.when(F.col("lang").isin(codes), F.lit(float(k)))
        return chosen

    weights, offsets = np.zeros((len(names), FEATURES)), np.zeros(len(names))
    if len(names) > 1:
        fitted = LogisticRegression(maxIter=20, regParam=1e-4, family="multinomial", standardization=False).fit(
            rows.select("features", numbered(list(families.values())).alias("label"))
        )
        weights, offsets = fitted.coefficientMatrix.toArray(), fitted.interceptVector.toArray()
    planes = []
    for members in families.values():
        for first, second in combinations(members, 2):
            pair = rows.where(F.col("lang").isin(first, second))
            fitted = LinearSVC(maxIter=20, regParam=1e-4, standardization=False).fit(
                pair.select("features", numbered([[second], [first]]).alias("label"))
            )
            planes.append(Plane(first, second, fitted.coefficients.toArray(), fitted.intercept))
    rows.unpersist()
    return LanguageModel(families, weights, offsets, planes)


def _has_letter(texts: Texts, column: pa.Array) -> np.ndarray:
    """Whether each text holds a letter of any script."""
    sums = np.zeros(len(texts.data) + 1, np.int64)
    np.cumsum(_LETTER[texts.data], out=sums[1:])
    found = np.diff(sums[texts.bounds]) > 0
    for i in np.flatnonzero(~found):
        found[i] = any(map(str.isalpha, column[texts.lo + int(i)].as_py() or ""))
    return found


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row of ``docs`` (doc_id, text).

    A null text, one without a letter, and every text when nothing was learned, is ``und``
    with score 0.
    """

    @tidy
    def run(batches):
        for batch in batches:
            languages, scores = [], []
            for texts in _small_blocks(batch.column("text")):
                known = _has_letter(texts, batch.column("text")) & (model is not None)
                language = np.full(len(known), UNKNOWN, object)
                score = np.zeros(len(known))
                if known.any():
                    found, sure = model.predict(text_features(texts))
                    language[known], score[known] = found[known], sure[known]
                languages += language.tolist()
                scores += score.tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def held_out() -> Column:
    """The fifth of all documents, by ``doc_id``, that no model is fitted on."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0


def _fit_on_labelled(docs: DataFrame) -> LanguageModel | None:
    return fit_languages(docs.where(~held_out() & F.col("lang").isNotNull()).select("doc_id", "lang", "text"))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Fit on the documents that are labelled and not held out; predict all of them."""
    predicted = predict_languages(docs, _fit_on_labelled(docs))
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def recognised(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``kept``: whether a text is in a learned language, by its score. With only one
    language learned, or none for lack of labels, every text with a letter is kept."""
    model = _fit_on_labelled(docs)
    if model is None:
        return docs.select("doc_id", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("kept"))
    found = stored(predict_languages(docs, model), "recognised")
    labelled = docs.where(held_out()).select("doc_id", F.col("lang").alias("label")).join(found, "doc_id")
    fair = labelled.where("label = lang_pred").groupBy("lang_pred").agg(
        (FAIR_SCORE * F.percentile_approx("score", FEW, 10_000)).alias("least")
    )
    sure = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= F.coalesce("least", F.lit(0.0)))
    return found.join(F.broadcast(fair), "lang_pred", "left").select("doc_id", sure.alias("kept"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document of the ``documents`` table."""
    return identify_languages(spark.read.parquet(f"{data_dir}/documents.parquet"))

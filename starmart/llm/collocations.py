"""Phrases whose words keep company more often than chance would have it.

Every word of a piece of text (what lies between two punctuation marks) begins a suffix of up to
``PHRASE_WORDS`` words. Suffixes go to the route that their leading words name, so all occurrences
of a phrase meet there, and a route sorts pointers to its suffixes by three-way quicksort, one word
at a time. The part equal to the pivot is a phrase, and its size is the count; parts too small to hold
a frequent phrase are given up unsorted.

Equal suffixes of one block of text travel as one with their number. Words so common that they
would fill a route by themselves do not end the leading words: the next word joins them. Phrases of
nothing but such words are counted in several routes and added up afterwards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.exact_copies import lower_ascii
from starmart.llm.spans import LOWER, Texts, mix, span_hashes, text_blocks, word_spans
from starmart.llm.workers import tidy
from starmart.sources.store import stored

PHRASE_WORDS = 5
MIN_COUNT = 100
#: A phrase goes if a longer one that holds it has at least so many percent of its occurrences.
COVER_PERCENT = 100
TOP = 2000

#: Suffixes that a route is meant to hold.
ROUTE_WORDS = 1 << 20
#: Bytes of text whose suffixes are put together before they travel.
BLOCK_BYTES = 8 << 20
#: The candidates of a language are ranked in this many parts first.
RANK_PARTS = 64

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_IS_BREAK = np.zeros(256, dtype=bool)
_IS_BREAK[list(_BREAKS)] = True
_IN_WORD = ~_IS_BREAK
_IN_WORD[[9, 32]] = False
_PLACE = mix(np.arange(1, PHRASE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def _words_of_pieces(texts: Texts) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts in order, and for each how many words its piece still has."""
    texts = texts._replace(data=LOWER[texts.data])
    starts, ends, _ = word_spans(texts, _IN_WORD)
    offsets = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(ends - starts, out=offsets[1:])
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(texts.data[_IN_WORD[texts.data]])]
    words = pa.LargeStringArray.from_buffers(len(starts), buffers[1], buffers[2]).dictionary_encode()
    new_piece = _IS_BREAK[texts.data]
    new_piece[texts.bounds[texts.bounds < len(new_piece)]] = True
    piece = np.cumsum(new_piece)[starts]
    last = np.append(np.flatnonzero(np.diff(piece)), len(starts) - 1) if len(starts) else np.empty(0, np.int64)
    return words, np.repeat(last, np.diff(last, prepend=-1)) - np.arange(len(starts)) + 1


def _suffixes(texts: Texts, common: pa.Array, routes: int):
    """Per route: the distinct words of its suffixes joined by a space, the suffixes as numbers of
    these words (-1 behind the end of a piece), and how often each suffix occurs."""
    words, left = _words_of_pieces(texts)
    codes = words.indices.to_numpy()
    begins = np.flatnonzero(left > 1)
    if not len(begins):
        return
    columns = np.full((PHRASE_WORDS, len(begins)), -1, np.int32)
    for k in range(PHRASE_WORDS):
        on = left[begins] > k
        columns[k, on] = codes[begins[on] + k]

    order = np.lexsort([c for c in columns[::-1]])
    columns = columns[:, order]
    first = np.flatnonzero(np.append(True, (columns[:, 1:] != columns[:, :-1]).any(axis=0)))
    columns, counts = columns[:, first], np.diff(first, append=len(order))

    # An entry at the end stands for -1, where no word follows.
    ends = np.frombuffer(words.dictionary.buffers()[1], np.int64)[: len(words.dictionary) + 1]
    text = np.frombuffer(words.dictionary.buffers()[2], np.uint8)
    hashes = np.append(span_hashes(text, ends[:-1], ends[1:]), np.uint64(0))
    is_common = np.append(pc.is_in(words.dictionary, value_set=common).to_numpy(zero_copy_only=False), False)
    leading, further = np.zeros(len(first), np.uint64), np.ones(len(first), dtype=bool)
    for k, column in enumerate(columns):
        leading += np.where(further | (k < 2), hashes[column] * _PLACE[k], np.uint64(0))
        further &= is_common[column]
    route = (mix(leading) % np.uint64(routes)).astype(np.int32)

    order = np.argsort(route, kind="stable")
    names = words.dictionary.to_pylist()
    for part in np.split(order, np.flatnonzero(np.diff(route[order])) + 1):
        used, own = np.unique(columns[:, part], return_inverse=True)
        own = own.reshape(PHRASE_WORDS, -1).T.astype(np.int32)
        if used[0] < 0:
            used, own = used[1:], own - 1
        yield int(route[part[0]]), " ".join([names[c] for c in used]), own.ravel(), counts[part]


def frequent_phrases(columns: np.ndarray, counts: np.ndarray, n_common: int, min_count: int):
    """The phrases of two words or more that occur ``min_count`` times, as tuples of numbers, with
    their counts. ``columns`` holds the first, second and further words of suffixes that occur
    ``counts`` times. Phrases of common words alone, those below ``n_common``, come with any count."""
    stack = [(np.arange(columns.shape[1]), (), True)]
    while stack:
        rows, phrase, all_common = stack.pop()
        words = columns[len(phrase)][rows]
        if counts[rows].sum() < min_count and not (all_common and ((words >= 0) & (words < n_common)).any()):
            continue
        pivot = int(np.sort(words[[0, len(words) // 2, -1]])[1])
        for part in (rows[words < pivot], rows[words > pivot]):
            if len(part):
                stack.append((part, phrase, all_common))
        if pivot < 0:
            continue
        rows, phrase, all_common = rows[words == pivot], (*phrase, pivot), all_common and pivot < n_common
        n, more = int(counts[rows].sum()), len(phrase) < len(columns)
        # The whole of the longest phrases leads the way, so these are never spread over routes.
        counts_on = n >= min_count or (all_common and more)
        if counts_on and len(phrase) > 1:
            yield phrase, n
        if counts_on and more:
            stack.append((rows, phrase, all_common))


def _phrase_counts(docs: DataFrame, common: dict[str, list[str]], routes: int, min_count: int) -> DataFrame:
    common = {lang: pa.array(words, pa.large_string()) for lang, words in common.items()}
    none = pa.array([], pa.large_string())

    @tidy
    def spread(batches):
        for batch in batches:
            langs = batch.column("lang")
            for lang in pc.unique(langs).to_pylist():
                for texts in text_blocks(batch.column("text").filter(pc.equal(langs, lang)), BLOCK_BYTES):
                    found = list(_suffixes(texts, common.get(lang, none), routes))
                    if found:
                        route, words, suffixes, counts = zip(*found)
                        lists = [_lists(suffixes, pa.int32()), _lists(counts, pa.int64())]
                        columns = [pa.array([lang] * len(found)), pa.array(route, pa.int32()), pa.array(words), *lists]
                        yield pa.RecordBatch.from_arrays(columns, ["lang", "route", "words", "suffixes", "counts"])

    def count(table: pa.Table) -> pa.Table:
        lang = table["lang"][0].as_py()
        first = common.get(lang, none)
        words = pc.split_pattern(table["words"].combine_chunks(), " ")
        numbered = pa.chunked_array([first, words.flatten().cast(pa.large_string())]).combine_chunks().dictionary_encode()
        names, number = numbered.dictionary, np.append(numbered.indices.to_numpy()[len(first) :], np.int32(-1))
        n_words = words.value_lengths().to_numpy()
        n_codes = pc.list_value_length(table["suffixes"]).to_numpy()
        own = table["suffixes"].combine_chunks().flatten().to_numpy()
        codes = number[np.where(own < 0, -1, own + np.repeat(np.cumsum(n_words) - n_words, n_codes))]
        columns = np.ascontiguousarray(codes.reshape(-1, PHRASE_WORDS).T)
        counts = table["counts"].combine_chunks().flatten().to_numpy()
        names = names.to_pylist()
        found = [(" ".join([names[c] for c in p]), n) for p, n in frequent_phrases(columns, counts, len(first), min_count)]
        phrases, sizes = zip(*found) if found else ((), ())
        return pa.table({"lang": pa.array([lang] * len(found), pa.string()), "phrase": pa.array(phrases, pa.string()), "n": pa.array(sizes, pa.int64())})

    sent = docs.mapInArrow(spread, "lang string, route int, words string, suffixes array<int>, counts array<long>")
    counted = sent.groupBy("lang", "route").applyInArrow(count, "lang string, phrase string, n long")
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _lists(parts, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, parts)]).astype(np.int32), pa.array(np.concatenate(parts), kind))


def collocations(
    docs: DataFrame, min_count: int = MIN_COUNT, cover_percent: int = COVER_PERCENT, top: int = TOP
) -> DataFrame:
    """The ``top`` phrases of each language in ``docs`` (doc_id, text, lang): ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Phrases have 2 to ``PHRASE_WORDS`` words and occur ``a`` >= ``min_count`` times within pieces.
    Cut in two at any place, a phrase scores 1000 * a * n / (l * r), rounded down, where ``n`` counts
    all words of the language, and ``l`` and ``r`` the occurrences of the two parts; the worst
    cut counts, the earliest among equals. A null ``lang`` is ``und``; a null text has no words;
    repeated rows count each. A language without such phrases has no rows.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    word = F.explode(F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D.,;:!?]+"), F.lit(0)))
    words = texts.select("lang", word.alias("word")).groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
    words = stored(words.groupBy("lang", lower_ascii(F.col("word")).alias("phrase")).agg(F.sum("n").alias("n")), "words")
    totals = stored(words.groupBy("lang").agg(F.sum("n").alias("total")), "totals")
    n_words = totals.agg(F.sum("total")).first()[0] or 0
    routes = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_words // ROUTE_WORDS + 1)
    # No more than ``routes`` words can be this common.
    common = {}
    for row in words.where(F.col("n") * routes > n_words).orderBy("lang", "phrase").collect():
        common.setdefault(row.lang, []).append(row.phrase)
    phrases = stored(_phrase_counts(texts, common, routes, min_count), "phrases")
    return _best(phrases, words.where(F.col("n") >= min_count), totals, cover_percent, top)


def _best(phrases: DataFrame, words: DataFrame, totals: DataFrame, cover_percent: int, top: int) -> DataFrame:
    """Score and rank ``phrases``, given the counts of single ``words`` as well."""
    counts = phrases.union(words)
    inner = F.expr(
        "flatten(transform(sequence(2, size(w) - 1), m -> transform(sequence(1, size(w) - m + 1), i -> array_join(slice(w, i, m), ' '))))"
    )
    longer = phrases.withColumn("w", F.split("phrase", " ")).where("size(w) > 2")
    covers = longer.select("lang", "n", F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("cover"))
    kept = phrases.join(covers, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("cover") < cover_percent * F.col("n"), F.lit(True))
    )
    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size(split(phrase, ' ')) - 1)")).alias("k"))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]).join(totals, "lang")
    # Products of two counts pass 64 bits, so they are taken in decimals of 38 digits.
    score = "(cast(1000 * a as decimal(19)) * cast(total as decimal(19))) div (cast(l as decimal(19)) * cast(r as decimal(19)))"
    worst = cuts.withColumn("score", F.expr(score)).groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "total")).alias("cut"))
    scored = worst.select("lang", "phrase", "cut.a", "cut.l", "cut.r", F.col("cut.total").alias("n"), "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    parts = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))).orderBy(*order)
    ahead = scored.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= top)
    ranked = ahead.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of each language of the ``documents`` table."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))

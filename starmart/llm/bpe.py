"""Byte-level BPE encoding and decoding of whole texts with a public rank file.

A text is cut into pre-tokens by the vocabulary's split pattern. Most pre-tokens are tokens
themselves: a minimal perfect hash over the vocabulary finds those, many at a time. The others
are merged from single bytes, always joining the adjacent pair of lowest rank, with the pairs
on a heap and the bytes in a linked list, so a pre-token of n bytes takes n log n steps.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from starmart.llm.spans import mix, span_hashes

RANK_FILE = "byte_bpe_50k.tiktoken"
#: White space as Unicode defines it; the separators FS to US are not part of it.
_SPACE = r"\p{White_Space}"
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
#: A single space between other characters always begins a pre-token.
_CUT = regex.compile(rf"(?<=[^{_SPACE}]) (?=[^{_SPACE}])")
RUN_CHARS = 1 << 20


class PerfectHash:
    """A minimal perfect hash over distinct 64-bit keys: the n keys map to 0 ... n - 1.

    Each level has one bit for every key that is left; keys alone on their bit stay there,
    the rest go on to the next level. A key's number is the count of bits set before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[int, int]] = []
        bits, left, start = [], keys, 0
        while len(left):
            at = self._place(left, len(self.levels), len(left))
            alone = np.bincount(at, minlength=len(left)) == 1
            self.levels.append((start, len(left)))
            bits.append(alone)
            start += len(left)
            left = left[~alone[at]]
        self.bits = np.concatenate(bits) if bits else np.zeros(0, bool)
        self.before = np.cumsum(self.bits) - 1

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level * 0x9E3779B9)) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; any number or -1 for a key outside the set."""
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (start, size) in enumerate(self.levels):
            at = start + self._place(keys[left], level, size)
            here = self.bits[at]
            found[left[here]] = self.before[at[here]]
            left = left[~here]
        return found


def _hashes(words: list[bytes]) -> np.ndarray:
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64) if len(words) else ends
    return span_hashes(np.frombuffer(b"".join(words), np.uint8), starts, ends)


class BytePairCoder:
    """Encodes text to token ids and back; ``ranks`` is the content of a rank file."""

    #: Pre-tokens whose ids are remembered; all are forgotten when there are more.
    REMEMBERED = 300_000

    def __init__(self, ranks: bytes):
        pairs = [line.split() for line in ranks.splitlines() if line]
        self.ranks = {base64.b64decode(word): int(rank) for word, rank in pairs}
        words = list(self.ranks)
        self.words = dict(zip(self.ranks.values(), words))
        keys = _hashes(words)
        self.table = PerfectHash(keys)
        self.by_number = [b""] * len(words)
        for number, word in zip(self.table.find(keys).tolist(), words):
            self.by_number[number] = word
        self.ids_of: dict[str, str] = {}
        self.bytes_of: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """The ids of a pre-token that is not a token as a whole."""
        rank_of, n = self.ranks.get, len(piece)
        if n == 2:
            return tuple(map(rank_of, (piece[:1], piece[1:])))
        after = list(range(1, n + 2))  # where the part that begins here ends; 0 once joined
        before = list(range(-1, n))
        # An entry is one number: the pair's rank, then where it begins, then where it ends.
        bits = n.bit_length()
        mask = (1 << bits) - 1
        heap = [
            (((rank << bits) | i) << bits) | (i + 2)
            for i in range(n - 1)
            if (rank := rank_of(piece[i : i + 2])) is not None
        ]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            end, i = entry & mask, (entry >> bits) & mask
            middle = after[i]
            if not middle or middle >= n or after[middle] != end:
                continue  # one of the two parts has been joined with another since
            after[i], after[middle], before[end] = end, 0, i
            if end < n and (rank := rank_of(piece[i : after[end]])) is not None:
                heappush(heap, (((rank << bits) | i) << bits) | after[end])
            if i and (rank := rank_of(piece[before[i] : end])) is not None:
                heappush(heap, (((rank << bits) | before[i]) << bits) | end)
        ids, i = [], 0
        while i < n:
            ids.append(rank_of(piece[i : after[i]]))
            i = after[i]
        return tuple(ids)

    def resolve(self, pieces: Iterable[str]) -> None:
        """Encode and decode the given distinct pre-tokens: from now on ``ids_of`` has their
        ids, in decimal with single spaces between, and ``bytes_of`` what these ids stand for."""
        if len(self.ids_of) > self.REMEMBERED:
            self.forget()
        new = [p for p in pieces if p not in self.ids_of]
        raw = [p.encode() for p in new]
        for piece, word, number in zip(new, raw, self.table.find(_hashes(raw)).tolist()):
            whole = number >= 0 and self.by_number[number] == word
            ids = (self.ranks[word],) if whole else self.merge(word)
            self.ids_of[piece] = " ".join(map(str, ids))
            self.bytes_of[piece] = self.decode(ids)

    def forget(self) -> None:
        self.ids_of, self.bytes_of = {}, {}

    def encode(self, text: str) -> list[int]:
        pieces = SPLIT.findall(text)
        self.resolve(set(pieces))
        return [int(i) for p in pieces for i in self.ids_of[p].split()]

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.words.__getitem__, ids))


@lru_cache(maxsize=1)
def _coder(ranks: bytes) -> BytePairCoder:
    """One coder for all tasks of a Python worker."""
    return BytePairCoder(ranks)


def _runs(texts: Iterable[str | None]) -> Iterator[list[tuple[int, list[str]]]]:
    """Pre-tokens with the number of their text, in runs of about ``RUN_CHARS``. Longer texts
    are cut where a pre-token begins anyway, so memory does not follow their length."""
    run, size = [], 0
    for i, text in enumerate(texts):
        at = 0
        while text and at < len(text):
            cut = _CUT.search(text, at + RUN_CHARS) if len(text) - at > RUN_CHARS else None
            end = cut.start() if cut else len(text)
            run.append((i, SPLIT.findall(text[at:end] if at or cut else text)))
            size += end - at
            at = end
            if size >= RUN_CHARS:
                yield run
                run, size = [], 0
    if run:
        yield run


def encode_texts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): ``doc_id``, the number of tokens, the SHA-256
    of the ids in decimal with single spaces between, and that of the bytes decoded from them.

    A null text is encoded as an empty one: no tokens. Repeated rows give repeated rows.
    """

    def run(batches):
        coder = _coder(ranks)
        for batch in batches:
            n = batch.num_rows
            counts = [0] * n
            ids_sums, text_sums = [hashlib.sha256() for _ in range(n)], [hashlib.sha256() for _ in range(n)]
            for part in _runs(x.as_py() for x in batch.column("text")):
                coder.resolve(set().union(*[pieces for _, pieces in part]))
                for i, pieces in part:
                    ids = " ".join(map(coder.ids_of.__getitem__, pieces))
                    ids_sums[i].update((" " + ids if counts[i] else ids).encode())
                    text_sums[i].update(b"".join(map(coder.bytes_of.__getitem__, pieces)))
                    counts[i] += ids.count(" ") + 1
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(counts, pa.int64()),
                    pa.array([s.hexdigest() for s in ids_sums]),
                    pa.array([s.hexdigest() for s in text_sums]),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )
        coder.forget()  # the worker lives on, perhaps for other work

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file (under a megabyte) from ``folder``, by default ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document of the ``documents`` table."""
    return encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), read_ranks())

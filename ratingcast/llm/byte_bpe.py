"""Byte-level byte-pair encoding of text columns, and back.

Pieces of text that are vocabulary entries themselves are looked up in a minimal
perfect hash table.  All other pieces are merged: their bytes form a linked list,
and a heap names the pair of neighbours with the lowest rank.
"""

from __future__ import annotations

import base64
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingcast.llm.text_arrays import PIECE_CHARS, mix, span_hashes

#: How texts are split before encoding; the ranks were made for this pattern.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for texts of Latin letters without superscripts and fractions, where Python's own
#: expressions agree with it and are faster.
_LATIN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"""
_split_latin = re.compile(_LATIN_PATTERN).findall
_split_any = regex.compile(SPLIT_PATTERN).findall
_not_latin = re.compile("[^\t-\r -\x84\x86-\xb1\xb4-\xb8\xba\xbb\xbf-\u024f\u2010-\u2027]").search
REMEMBERED_PIECES = 250_000
SLICE_ROWS = 500
RESOLVED_TOGETHER = 100_000
_VOCABULARIES: dict[str, Vocabulary] = {}


def split(text: str) -> list[str]:
    """The pieces of a text that are encoded separately."""
    return _split_any(text) if _not_latin(text) else _split_latin(text)


class PerfectHash:
    """A minimal perfect hash: ``n`` distinct 64-bit keys to the numbers 0 to ``n - 1``.

    Keys that have a place of a bit array to themselves are settled there; the others go on
    to the next, smaller array.  A key's number is the count of bits set before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels = []
        arrays, left, offset = [], keys, 0
        while len(left):
            size = 2 * len(left) + 1
            place = self._place(left, len(self.levels), size)
            taken = np.bincount(place, minlength=size)
            self.levels.append((offset, size))
            arrays.append(taken == 1)
            left = left[taken[place] > 1]
            offset += size
        self.taken = np.concatenate(arrays) if arrays else np.zeros(0, dtype=bool)
        self.number = np.cumsum(self.taken) - 1

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level)) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Numbers of the keys; for any other key some number, or -1."""
        out = np.full(len(keys), -1, dtype=np.int64)
        open_ = np.arange(len(keys))
        for level, (offset, size) in enumerate(self.levels):
            place = offset + self._place(keys[open_], level, size)
            hit = self.taken[place]
            out[open_[hit]] = self.number[place[hit]]
            open_ = open_[~hit]
        return out


def piece_keys(parts: list[bytes]) -> np.ndarray:
    """64-bit hashes of byte strings."""
    keys = np.empty(len(parts), dtype=np.uint64)
    begin = 0
    while begin < len(parts):
        size, end = 0, begin
        while end < len(parts) and (end == begin or size + len(parts[end]) <= PIECE_CHARS):
            size += len(parts[end])
            end += 1
        if size > PIECE_CHARS:
            keys[begin] = 0
        else:
            ends = np.cumsum([len(p) for p in parts[begin:end]])
            codes = np.frombuffer(b"".join(parts[begin:end]), dtype=np.uint8)
            keys[begin:end] = span_hashes(codes, np.append(0, ends[:-1]), ends)
        begin = end
    return keys


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Join neighbouring parts of ``piece``, lowest rank first, until no pair is in ``ranks``.

    A part is named by where it begins.  ``after`` and ``before`` link the parts, ``joint`` holds
    the rank of each part joined with the next one, and an entry of the heap that no longer
    agrees with ``joint`` is out of date.
    """
    n = len(piece)
    rank_of = ranks.get
    after = list(range(1, n + 2))
    before = list(range(-1, n))
    joint = [rank_of(piece[i:i + 2], -1) for i in range(n - 1)]
    joint.append(-1)
    heap = [rank * n + i for i, rank in enumerate(joint) if rank >= 0]
    heapify(heap)
    while heap:
        rank, i = divmod(heappop(heap), n)
        if joint[i] != rank:
            continue
        middle = after[i]
        end = after[middle]
        joint[middle] = -1
        after[i] = end
        before[end] = i
        rank = rank_of(piece[i:after[end]], -1) if end < n else -1
        joint[i] = rank
        if rank >= 0:
            heappush(heap, rank * n + i)
        if i:
            i = before[i]
            rank = joint[i] = rank_of(piece[i:end], -1)
            if rank >= 0:
                heappush(heap, rank * n + i)
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:after[i]]])
        i = after[i]
    return ids


class Vocabulary:
    """Byte strings with their ranks, which are also their token ids."""

    def __init__(self, tokens: list[bytes], ids: list[int]):
        self.ranks = dict(zip(tokens, ids, strict=True))
        self.table = PerfectHash(piece_keys(tokens))
        self.order = [b""] * len(tokens)
        self.packed = [b""] * len(tokens)
        for number, token, rank in zip(self.table.find(piece_keys(tokens)), tokens, ids, strict=True):
            self.order[number] = token
            self.packed[number] = rank.to_bytes(4, "little")
        self.text = dict(zip(ids, tokens, strict=True))
        self.known: dict[str, bytes] = {}

    def _resolve(self, new: list[str]) -> None:
        parts = [p.encode("utf-8", "replace") for p in new]
        order, packed, ranks, known = self.order, self.packed, self.ranks, self.known
        for name, part, number in zip(new, parts, self.table.find(piece_keys(parts)).tolist(), strict=True):
            if number >= 0 and order[number] == part:
                known[name] = packed[number]
            else:
                known[name] = np.array(merge_bytes(part, ranks), dtype="<u4").tobytes()

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The token ids of each text, as little-endian unsigned 32-bit numbers."""
        held, new, size = [], set(), 0
        for text in texts:
            parts = split(text) if text else []
            new.update(parts)
            held.append(parts)
            size += len(parts)
            if size >= RESOLVED_TOGETHER:
                yield from self._pack(held, new)
                held, new, size = [], set(), 0
        yield from self._pack(held, new)

    def _pack(self, texts: list[list[str]], distinct: set[str]) -> Iterator[bytes]:
        if len(self.known) > REMEMBERED_PIECES:
            self.known.clear()
        self._resolve(list(distinct.difference(self.known)))
        for parts in texts:
            yield b"".join(map(self.known.__getitem__, parts))

    def decode(self, packed: bytes | None) -> bytes:
        """The bytes that the token ids stand for."""
        return b"".join(map(self.text.__getitem__, np.frombuffer(packed or b"", dtype="<u4").tolist()))


def read_ranks(path: str) -> tuple[list[bytes], list[int]]:
    """A rank file: on each line a token in base 64 and its rank."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    return [base64.b64decode(token) for token, _ in pairs], [int(rank) for _, rank in pairs]


class Tokenizer:
    """Encodes and decodes columns with the ranks of one file.

    The file is read once, where the job is defined, and sent to the tasks; its size is that
    of the vocabulary, whatever the size of the corpus.
    """

    def __init__(self, spark: SparkSession, ranks_path: str):
        self._ranks = spark.sparkContext.broadcast((uuid.uuid4().hex, *read_ranks(ranks_path)))

    def encode(self, docs: DataFrame, text_column: str = "text", ids_column: str = "token_ids") -> DataFrame:
        """Add the token ids of whole texts, as packed little-endian unsigned 32-bit numbers.

        Each piece of the split pattern is encoded by itself and no special tokens are used.  Null
        and empty texts have no ids.  An existing column of the name ``ids_column`` is replaced.
        """
        ranks = self._ranks

        @F.arrow_udf("binary")
        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = _vocabulary(ranks)
            for texts in batches:
                yield _in_slices(texts, vocabulary.encode)

        return docs.withColumn(ids_column, run(F.col(text_column)))

    def decode(self, docs: DataFrame, ids_column: str = "token_ids", bytes_column: str = "decoded") -> DataFrame:
        """Add the UTF-8 bytes that packed token ids stand for; null ids give no bytes."""
        ranks = self._ranks

        @F.arrow_udf("binary")
        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = _vocabulary(ranks)
            for ids in batches:
                yield _in_slices(ids, lambda some: map(vocabulary.decode, some))

        return docs.withColumn(bytes_column, run(F.col(ids_column)))

    def round_trip(self, docs: DataFrame, text_column: str = "text", ids_column: str = "token_ids",
                   bytes_column: str = "decoded") -> DataFrame:
        """Add the token ids of whole texts and the bytes that these ids decode to.

        The columns are those of ``encode`` followed by ``decode``.  One Python worker does both, so a
        task needs the memory of one vocabulary and its texts' ids don't travel back and forth.
        """
        ranks = self._ranks

        @F.arrow_udf("ids binary, bytes binary")
        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = _vocabulary(ranks)
            for texts in batches:
                ids = _in_slices(texts, vocabulary.encode)
                decoded = _in_slices(ids, lambda some: map(vocabulary.decode, some))
                yield pa.StructArray.from_arrays([ids, decoded], ["ids", "bytes"])

        return docs.withColumn("_both", run(F.col(text_column))).withColumns({
            ids_column: F.col("_both.ids"), bytes_column: F.col("_both.bytes")}).drop("_both")


def _in_slices(values: pa.Array, change: Callable[[list], Iterable[bytes]]) -> pa.Array:
    """Apply ``change`` to a few hundred values at a time, so that few of them are Python objects at once."""
    parts = [pa.array(list(change(values.slice(at, SLICE_ROWS).to_pylist())), pa.binary())
             for at in range(0, len(values), SLICE_ROWS)]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())


def _vocabulary(ranks: Broadcast) -> Vocabulary:
    """The vocabulary of a broadcast rank table, built once in each Python worker."""
    name, tokens, ids = ranks.value
    if name not in _VOCABULARIES:
        _VOCABULARIES.clear()
        _VOCABULARIES[name] = Vocabulary(tokens, ids)
    return _VOCABULARIES[name]

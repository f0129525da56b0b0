"""Texts as NumPy arrays: folded characters, word hashes and hashed word n-grams.

Python's per-word loops are too slow for whole corpora, so the text models and
the near-duplicate search look at many texts at once.  Texts are joined to one
array of code points; letters and digits are lower-cased and everything else
becomes a gap.  Words are hashed with differences of prefix sums of a
polynomial hash (modulo 2**64), which needs no loop over words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np

PIECE_CHARS = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


@cache
def fold_table() -> np.ndarray:
    """Lower-cased code point of every letter or digit, 0 for all other characters."""
    top = 0x30000
    table = np.zeros(top + 1, dtype=np.uint32)
    for code in range(top):
        char = chr(code)
        if char.isalnum():
            table[code] = ord(char.lower()[0])
    table[top] = top
    return table


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        powers = np.empty(n, dtype=np.uint64)
        powers[0] = 1
        filled = 1
        step = base
        while filled < n:
            more = min(filled, n - filled)
            powers[filled:filled + more] = powers[:more] * np.uint64(step)
            filled += more
            step = step * step & _MASK
        out.append(powers)
    return out[0], out[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def pieces(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Group whole texts into pieces of about a quarter of a million characters.

    Yields the row numbers and the texts of each piece.  Null counts as an empty
    text.  A text that is longer than a piece comes in several parts, cut at
    white space, one after the other under the same row number.
    """
    rows: list[int] = []
    held: list[str] = []
    size = 0
    for row, text in enumerate(texts):
        text = text if isinstance(text, str) else ""
        if len(text) > PIECE_CHARS:
            while text:
                cut = len(text)
                if cut > PIECE_CHARS:
                    cut = max(text.rfind(" ", 1, PIECE_CHARS), text.rfind("\n", 1, PIECE_CHARS))
                    cut = cut if cut > 0 else PIECE_CHARS
                yield np.array([row]), [text[:cut]]
                text = text[cut:]
            continue
        if held and size + len(text) > PIECE_CHARS:
            yield np.array(rows), held
            rows, held, size = [], [], 0
        rows.append(row)
        held.append(text)
        size += len(text) + 1
    if held:
        yield np.array(rows), held


def characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Folded characters of all texts, a gap (0) after each, and where each text starts."""
    joined = "\n".join(texts) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    table = fold_table()
    lengths = np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts))
    starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    return table[np.minimum(codes, len(table) - 1)], starts


def span_hashes(codes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``codes[begin:end]`` for many spans at once."""
    # Enough for a piece, or for all words of a longer text.
    power, inverse = _powers(max(2 * PIECE_CHARS + 64, 1 << len(codes).bit_length()))
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * power[:len(codes)], out=sums[1:])
    return mix((sums[end] - sums[begin]) * inverse[begin] + (end - begin).astype(np.uint64))


def words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every word (run of letters or digits) of the texts.

    Returns the folded characters, the words' begins and ends in them, and the
    number of the text that each word belongs to.
    """
    codes, starts = characters(texts)
    inside = codes != 0
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    begin, end = edges[::2], edges[1::2]
    owner = np.searchsorted(starts, begin, side="right") - 1
    return codes, begin, end, owner


def word_hashes(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hashes of all words: row numbers of some texts, the hashes, and each word's place in those row numbers.

    A text that is longer than a piece comes alone and whole, so nothing depends on where pieces end.
    """
    rows, held = np.empty(0, dtype=np.int64), []
    for here, part in pieces(texts):
        if held and not (len(rows) == len(here) == 1 and rows[0] == here[0]):
            yield rows, np.concatenate([h for h, _ in held]), np.concatenate([o for _, o in held])
            held = []
        rows = here
        codes, begin, end, owner = words(part)
        held.append((span_hashes(codes, begin, end), owner))
    if held:
        yield rows, np.concatenate([h for h, _ in held]), np.concatenate([o for _, o in held])


def ngram_hashes(hashes: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words of one text, with the text's number.

    A text with fewer words gives one n-gram of all its words.
    """
    n = len(hashes)
    if not n:
        return hashes, owner
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    counts = np.diff(np.append(first, n))
    grams = np.maximum(counts - size + 1, 1)
    text = np.repeat(np.arange(len(first)), grams)
    begin = np.arange(len(text)) - np.repeat(np.cumsum(grams) - grams, grams) + first[text]
    return span_hashes(hashes, begin, begin + np.minimum(counts, size)[text]), owner[begin]

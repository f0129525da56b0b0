"""Quality rules from how public tokenizers cut a text, beside simple counts of words and lines.

Ordinary prose of a language has a steady number of characters per token, few characters that need single bytes,
and tokens that vary.  Capitals, symbols between words, encoded data and repeated phrases change that.  The usual
values are learned from all documents of each language, or of each script where a language has few.
"""

from __future__ import annotations

import base64
import re
import unicodedata
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingcast.llm.byte_bpe import SPLIT_PATTERN
from ratingcast.session import stored

LEAST_WORDS = 50
LEAST_DOCUMENTS = 30
WINDOW_TOKENS = 64
PASSAGE_CHARS = 1 << 16
SLICE_CHARS = 1 << 20
#: Measures and the least width of their bands on each side, as a share of the median (of 1 for shares).
BANDS = {"chars_per_token": 0.12, "token_entropy": 0.07, "byte_share": 0.03}
#: How much wider a band is for a text of a single window; it shrinks with the root of the number of windows.
SHORT_TEXTS = 0.05
#: Bands hold at least this many times the distance between the quartiles.
SPREAD = 3.0

_words = re.compile(r"[^\x20\x09-\x0D]+").findall
_SYMBOLS = "#*$%&|<>"
_COUNTS = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    script string, n_tokens bigint, chars_per_token double, token_entropy double, byte_share double"""
_TOKENIZERS: dict[str, tuple[tiktoken.Encoding, frozenset[str]]] = {}


def repeated_words(words: list[str]) -> int:
    """How many words lie in three-word windows that the text has at least twice."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    times = Counter(windows)
    if len(times) == len(windows):
        return 0
    counted, end = 0, 0
    for at, window in enumerate(windows):
        if times[window] > 1:
            counted += at + 3 - max(at, end)
            end = at + 3
    return counted


def repeated_lines(text: str) -> int:
    """How many lines with a word equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


@cache
def _script(char: str) -> str:
    return unicodedata.name(char, "").split(" ")[0] if char.isalpha() else ""


def script(characters: Counter) -> str:
    """The script of most letters, such as LATIN; empty without letters."""
    scripts = Counter()
    for char, times in characters.items():
        if name := _script(char):
            scripts[name] += times
    return min(scripts, key=lambda name: (-scripts[name], name), default="")


def window_entropy(tokens: list[np.ndarray]) -> np.ndarray:
    """Entropy of each text's tokens as a share of the highest possible, averaged over windows of similar length.

    Windows have ``WINDOW_TOKENS`` tokens or a little more, so long texts compare with short ones.
    """
    sizes = np.array([len(t) for t in tokens], dtype=np.int64)
    windows = np.maximum(sizes // WINDOW_TOKENS, 1)
    first = np.cumsum(windows) - windows
    text = np.repeat(np.arange(len(tokens)), sizes)
    place = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    window = first[text] + place * windows[text] // sizes[text]
    kinds, times = np.unique(window << 32 | np.concatenate(tokens).astype(np.int64), return_counts=True)
    total = np.bincount(window, minlength=windows.sum())
    spread = np.bincount(kinds >> 32, weights=times * np.log2(times), minlength=windows.sum())
    share = np.where(total > 1, (np.log2(np.maximum(total, 1)) - spread / np.maximum(total, 1))
                     / np.log2(np.maximum(total, 2)), 1.0)
    return np.add.reduceat(share, first) / windows


def _tokenizers(files: Broadcast) -> tuple[tiktoken.Encoding, frozenset[str]]:
    """The byte-level tokenizer and the characters that the word pieces can spell, built once in each Python worker."""
    name, ranks, pieces = files.value
    if name not in _TOKENIZERS:
        _TOKENIZERS.clear()
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        processor = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        single = frozenset(p for p in map(processor.id_to_piece, range(processor.vocab_size())) if len(p) == 1)
        _TOKENIZERS[name] = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={}), single
    return _TOKENIZERS[name]


def byte_share(characters: Counter, spelled: frozenset[str]) -> float:
    """Share of the characters other than white space that a vocabulary lacks, so that they fall back to bytes.

    Word pieces are built up from single characters, so a character falls back wherever it stands.
    """
    printed = {char: times for char, times in characters.items() if not char.isspace()}
    return sum(times for char, times in printed.items() if char not in spelled) / max(sum(printed.values()), 1)


def _measure(texts: list[str], tokenizers: tuple[tiktoken.Encoding, frozenset[str]]) -> pd.DataFrame:
    encoding, spelled = tokenizers
    rows, tokens = [], []
    for text in texts:
        words, characters = _words(text), Counter(text)
        # Long lines are cut, so that a tokenizer never holds more than a passage.
        passages = [line[at:at + PASSAGE_CHARS] for line in text.split("\n") for at in range(0, len(line), PASSAGE_CHARS)]
        tokens.append(np.array([t for p in passages for t in encoding.encode_ordinary(p)] or [0], dtype=np.int64))
        rows.append((len(words), sum(map(len, words)), sum(characters[c] for c in _SYMBOLS), repeated_lines(text),
                     repeated_words(words), script(characters), len(tokens[-1]) if text else 0,
                     len(text) / len(tokens[-1]), 0.0, byte_share(characters, spelled)))
    found = pd.DataFrame(rows, columns=[part.split()[0] for part in _COUNTS.split(",")])
    found["token_entropy"] = window_entropy(tokens)
    return found


def measure_texts(docs: DataFrame, ranks_path: str, pieces_path: str, text_column: str = "text") -> DataFrame:
    """Add the counts and measures of whole texts; null counts as an empty text.

    ``ranks_path`` is a byte-level rank file and ``pieces_path`` a model of word pieces with single bytes for
    characters that it lacks.  Both are read here and sent to the tasks; their size doesn't depend on the corpus.
    """
    contents = []
    for path in (ranks_path, pieces_path):
        with open(path, "rb") as file:
            contents.append(file.read())
    files = docs.sparkSession.sparkContext.broadcast((uuid.uuid4().hex, *contents))

    @F.pandas_udf(_COUNTS)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokenizers = _tokenizers(files)
        for batch in batches:
            texts = ["" if t is None else t for t in batch]
            ends = np.cumsum([len(t) + 1 for t in texts]) // SLICE_CHARS
            cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(texts)]
            parts = [_measure(texts[a:b], tokenizers) for a, b in zip(cuts, cuts[1:], strict=False) if a < b]
            yield pd.concat(parts, ignore_index=True) if parts else _measure([""], tokenizers)[:0]

    return docs.withColumn("_measured", run(F.col(text_column))).select("*", "_measured.*").drop("_measured")


def usual_values(measured: DataFrame, group: Column) -> DataFrame:
    """Quartiles of every measure over all documents of a group that passed the simple rules."""
    quartiles = [F.percentile_approx(name, [0.25, 0.5, 0.75], 1000).alias(name) for name in BANDS]
    return measured.where("not base_failed").groupBy(group.alias("group")).agg(F.count("*").alias("documents"), *quartiles) \
        .where(F.col("documents") >= LEAST_DOCUMENTS)


def judge_texts(docs: DataFrame, ranks_path: str, pieces_path: str, id_column: str = "doc_id", text_column: str = "text",
                language_column: str = "lang") -> DataFrame:
    """Judge every document by simple counts and by how tokenizers cut it; one row per row of ``docs``.

    Returns the id, the counts, the measures and:

    * ``base_failed``: fewer than ``LEAST_WORDS`` words, or over half of them in repeated three-word windows
    * ``reasons``: the measures outside the band of the document's language, or of its script if fewer than
      ``LEAST_DOCUMENTS`` documents have that language; without that many of either, nothing is held against it
    * ``kept``: no base rule failed and no reasons

    Null and empty texts have no words, so they aren't kept.  Languages are told apart by their labels; a null label
    leaves the script.
    """
    counts = measure_texts(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                                       F.col(language_column).cast("string").alias("language")), ranks_path, pieces_path)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = stored(counts.drop("text").withColumn("base_failed", failed), "text-measures")
    judged = measured
    for name, key in (("of_language", "language"), ("of_script", "script")):
        # Stored, so that Spark knows how small the table is and need not gather a language in one task to join it.
        usual = stored(usual_values(measured, F.col(key)).where("group is not null"), "usual-values")
        judged = judged.join(usual.select(F.col("group").alias(key), F.struct(*BANDS).alias(name)), key, "left")
    usual = F.coalesce("of_language", "of_script")
    windows = F.sqrt(F.greatest(F.col("n_tokens") / WINDOW_TOKENS, F.lit(1.0)))

    def outside(name: str) -> Column:
        low, middle, high = (usual[name][k] for k in range(3))
        scale = F.lit(1.0) if name == "byte_share" else middle
        width = F.greatest((BANDS[name] + SHORT_TEXTS / windows) * scale, SPREAD * (high - low))
        above = F.col(name) > middle + width
        return above if name == "byte_share" else above | (F.col(name) < middle - width)

    found = reduce(lambda reasons, name: F.when(outside(name), F.array_append(reasons, F.lit(name))).otherwise(reasons),
                   BANDS, F.array().cast("array<string>"))
    return judged.select(F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "script", *BANDS, found.alias("reasons")) \
        .withColumn("kept", ~F.col("base_failed") & (F.size("reasons") == 0))

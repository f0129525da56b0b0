"""Quality scores from text statistics by kernel ridge regression with random Fourier features.

Shape statistics of a text (repetition, symbols, capitals, lengths, ...) are mapped to random
cosine features, whose inner products approximate a Gaussian kernel.  Ridge regression needs only
sums over the labelled texts, which every partition adds up by itself.  An isotonic step function
turns the fitted scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingcast.llm.text_arrays import characters, ngram_hashes, pieces, word_hashes

STATISTICS = ("log_chars", "log_words", "word_length", "capitals", "digits", "symbols", "symbols_per_word",
              "distinct_words", "distinct_triples", "line_words")
FEATURES = 160
KERNEL_WIDTH = 3.0
RIDGE = 1.0
STEPS = 2000


def text_statistics(texts) -> np.ndarray:
    """One row per text with the values named in ``STATISTICS``; all 0 for null and empty texts."""
    texts = list(texts)
    total = np.zeros((len(texts), 10))
    before = -1
    for rows, part in pieces(texts):
        if rows[0] == before:  # the text goes on, without a line break between
            total[before, [0, 4]] -= 1
        before = rows[-1]
        folded, starts = characters(part)
        raw = np.frombuffer(("\n".join(part) + "\n").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        blank = (raw == 32) | (raw == 9) | (raw == 10) | (raw == 13) | (raw == 160)
        groups = [np.ones(len(raw), dtype=bool), (folded != raw) & (folded != 0), (raw >= 48) & (raw < 58),
                  (folded == 0) & ~blank, raw == 10, folded != 0]
        for column, group in enumerate(groups):
            total[rows, column] += np.add.reduceat(group, starts, dtype=np.int64)
    for rows, hashes, owner in word_hashes(texts):
        triples, of = ngram_hashes(hashes, owner, 3)
        total[rows, 6] += np.bincount(owner, minlength=len(rows))
        total[rows, 7] += _distinct(hashes, owner, len(rows))
        total[rows, 8] += np.bincount(of, minlength=len(rows))
        total[rows, 9] += _distinct(triples, of, len(rows))
    chars, capitals, digits, symbols, lines, letters, count, distinct, triples, different = total.T
    some, any_word = np.maximum(chars - 1, 1), np.maximum(count, 1)
    out = np.column_stack([np.log1p(chars - 1), np.log1p(count), letters / any_word, capitals / np.maximum(letters, 1),
                           digits / some, symbols / some, np.log1p(symbols / any_word), distinct / any_word,
                           different / np.maximum(triples, 1), np.log1p(count / np.maximum(lines, 1))])
    out[chars <= 1] = 0
    return out


def _distinct(hashes: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    key = np.sort(owner.astype(np.uint64) << np.uint64(44) | hashes >> np.uint64(20))
    new = np.diff(key, prepend=~key[:1]) != 0
    return np.bincount((key[new] >> np.uint64(44)).astype(np.int64), minlength=texts)


@dataclass
class QualityModel:
    """Scaling of the statistics, the ridge solution and the isotonic steps."""

    mean: np.ndarray
    spread: np.ndarray
    solution: np.ndarray | None = None
    edges: np.ndarray | None = None
    levels: np.ndarray | None = None

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random cosines of the scaled statistics, and a constant."""
        rng = np.random.default_rng(5)
        directions = rng.normal(0, 1 / KERNEL_WIDTH, (len(STATISTICS), FEATURES))
        offsets = rng.uniform(0, 2 * np.pi, FEATURES)
        scaled = np.clip((statistics - self.mean) / self.spread, -8, 8)
        return np.hstack([np.sqrt(2 / FEATURES) * np.cos(scaled @ directions + offsets), np.ones((len(scaled), 1))])

    def fitted(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.solution

    def probabilities(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.fitted(statistics), self.edges, self.levels)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), dtype=np.float64).reshape(len(column), len(STATISTICS))


def add_statistics(docs: DataFrame, text_column: str = "text", column: str = "statistics") -> DataFrame:
    """Add the statistics of whole texts as an array; an existing column of that name is replaced."""
    @F.pandas_udf("array<double>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(list(text_statistics(texts)), dtype=object)

    return docs.withColumn(column, run(F.col(text_column)))


def isotonic_steps(place: np.ndarray, good: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The non-decreasing values closest to ``good / count`` at ascending places, weighted by ``count``."""
    blocks: list[list[float]] = []
    for g, c in zip(good, count, strict=True):
        blocks.append([g, c, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [x + y for x, y in zip(blocks[-1], last, strict=True)]
    return np.concatenate([np.full(int(n), g / c) for g, c, n in blocks]) if blocks else place


def train_quality_model(described: DataFrame, labels: DataFrame, training: Column, calibration: Column,
                        id_column: str = "doc_id", label_column: str = "quality",
                        column: str = "statistics") -> QualityModel | None:
    """Fit the ridge regression on all labelled rows where ``training`` holds, and the steps where ``calibration`` does.

    The driver receives the summed products of the features (a fixed number of values) and counts for at
    most ``STEPS`` score levels, however many rows there are.  Returns None without labelled rows.
    """
    marked = labels.where(F.col(label_column).isin(0, 1)).select(id_column, F.col(label_column).cast("double").alias("_good"))
    known = described.select(id_column, F.col(column).alias("_stats")).join(marked, id_column)
    parts = [F.col("_stats")[i] for i in range(len(STATISTICS))]
    spread = known.where(training).agg(*[F.avg(p) for p in parts], *[F.stddev_pop(p) for p in parts],
                                       F.count("*"), F.avg("_good")).first()
    if not spread[-2]:
        return None
    half = len(STATISTICS)
    model = QualityModel(np.array(spread[:half]), np.maximum(np.array(spread[half:2 * half]), 1e-6))
    size = FEATURES + 1

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            values = model.features(_matrix(batch["_stats"]))
            total += values.T @ np.column_stack([values, batch["_good"].to_numpy()])
        yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})

    cells = known.where(training).select("_stats", "_good").mapInPandas(sums, "cell int, value double") \
        .groupBy("cell").agg(F.sum("value").alias("value")).collect()
    total = np.zeros(size * (size + 1))
    for row in cells:
        total[row["cell"]] = row["value"]
    total = total.reshape(size, size + 1)
    penalty = RIDGE * np.eye(size)
    penalty[-1, -1] = 1e-6
    model.solution = np.linalg.solve(total[:, :-1] + penalty, total[:, -1])

    @F.pandas_udf("int")
    def level(statistics: pd.Series) -> pd.Series:
        return pd.Series(np.clip(np.round((model.fitted(_matrix(statistics)) + 0.5) * STEPS / 2), 0, STEPS).astype(int))

    steps = known.where(calibration).select(level("_stats").alias("level"), "_good") \
        .groupBy("level").agg(F.sum("_good").alias("good"), F.count("*").alias("count")).orderBy("level").collect()
    if steps:
        place, good, count = (np.array([float(r[i]) for r in steps]) for i in range(3))
        model.edges, model.levels = place * 2 / STEPS - 0.5, isotonic_steps(place, good, count)
    else:
        model.edges, model.levels = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return model


def score_quality(described: DataFrame, model: QualityModel | None, column: str = "statistics",
                  score_column: str = "quality_score") -> DataFrame:
    """Add the probability of good quality, from 0 to 1, to rows that have statistics.

    Null and empty texts are scored by their statistics, which are all 0.  Without a model every score is 0.
    An existing column of the name ``score_column`` is replaced.
    """
    if model is None:
        return described.withColumn(score_column, F.lit(0.0))

    @F.pandas_udf("double")
    def run(statistics: pd.Series) -> pd.Series:
        return pd.Series(model.probabilities(_matrix(statistics)))

    return described.withColumn(score_column, run(F.col(column)))

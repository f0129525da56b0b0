"""Language identification with averaged hashed subword embeddings and a linear softmax.

Every two- to four-letter part of a word is hashed to a row of an embedding table.  The
mean row of a text goes through a linear layer with one output per language.  The model is
small (half a megabyte), is trained in NumPy on a bounded sample and travels to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingcast.llm.frames import hashed_share
from ratingcast.llm.text_arrays import characters, pieces

BUCKETS = 1 << 13
DIMENSIONS = 16
SUBWORD_SIZES = (2, 3, 4)
UNKNOWN = "und"


def subwords(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each subword size: the bucket at every character, whether one begins there, and text starts.

    A subword is a run of letters or digits of one word, the first of which may be the gap
    before the word.
    """
    codes, starts = characters(texts)
    codes = np.concatenate([codes, np.zeros(max(SUBWORD_SIZES), dtype=np.uint32)])
    n = len(codes) - max(SUBWORD_SIZES)
    value, whole = codes[:n].copy(), np.ones(n, dtype=bool)
    for size in range(2, max(SUBWORD_SIZES) + 1):
        last = codes[size - 1:size - 1 + n]
        value = value * np.uint32(0x01000193) + last
        whole = whole & (last != 0)
        if size in SUBWORD_SIZES:
            bucket = (value ^ value >> np.uint32(15)) * np.uint32(0x9E3779B1) >> np.uint32(19)
            yield bucket.astype(np.int32), whole, starts


class LanguageModel:
    """Embedding table, linear layer, temperature and the least probability that is accepted."""

    def __init__(self, labels: list[str], table: np.ndarray, weights: np.ndarray, bias: np.ndarray,
                 temperature: float = 1.0, least: float = 0.0):
        self.labels, self.bias = labels, bias
        joined = len(labels) <= table.shape[1]
        self.weights = None if joined else weights
        columns = (table @ weights if joined else table).T
        self.columns = np.hstack([columns, np.zeros((len(columns), 1))]).astype(np.float32)
        self.temperature, self.least = temperature, least

    def probabilities(self, texts) -> np.ndarray:
        """One row per text and one column per label; each whole text counts.

        With few languages the linear layer is applied to the table beforehand, which gives the same
        result as applying it to the mean.
        """
        texts = list(texts)
        sums = np.zeros((len(texts), len(self.columns)))
        count = np.zeros(len(texts))
        for rows, part in pieces(texts):
            for bucket, whole, starts in subwords(part):
                bucket = np.where(whole, bucket, BUCKETS)
                for number, column in enumerate(self.columns):
                    sums[rows, number] += np.add.reduceat(column.take(bucket), starts)
                count[rows] += np.add.reduceat(whole, starts, dtype=np.int64)
        mean = sums / np.maximum(count, 1)[:, None]
        return softmax(((mean if self.weights is None else mean @ self.weights) + self.bias) / self.temperature)


def softmax(scores: np.ndarray) -> np.ndarray:
    shifted = np.exp(scores - scores.max(axis=1, keepdims=True))
    return shifted / shifted.sum(axis=1, keepdims=True)


def _count_subwords(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The share of each bucket among a text's subwords, as packed 32-bit floats."""
    for texts in batches:
        shares = [np.zeros(BUCKETS, dtype=np.float32) for _ in texts]
        for rows, part in pieces(texts):
            for bucket, whole, starts in subwords(part):
                for row, a, b in zip(rows, starts, np.append(starts[1:], len(bucket)), strict=True):
                    shares[row] += np.bincount(bucket[a:b][whole[a:b]], minlength=BUCKETS)
        yield pd.Series([_pack(s / max(s.sum(), 1)) for s in shares], dtype=object)


def _pack(share: np.ndarray) -> bytes:
    used = np.flatnonzero(share)
    return np.concatenate([used.astype(np.float32), share[used].astype(np.float32)]).tobytes()


def _unpack(packed: list[bytes]) -> np.ndarray:
    out = np.zeros((len(packed), BUCKETS), dtype=np.float32)
    for row, data in zip(out, packed, strict=True):
        used, share = np.frombuffer(data, dtype=np.float32).reshape(2, -1)
        row[used.astype(np.int64)] = share
    return out


def fit_softmax(packed: list[bytes], target: np.ndarray, labels: int, epochs: int, seed: int = 7
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Train the embedding table and the linear layer by stochastic gradient descent.

    Steps are scaled per weight by the gradients seen so far, since rare subwords get few.
    """
    rng = np.random.default_rng(seed)
    params = [rng.normal(0, 0.3, (BUCKETS, DIMENSIONS)).astype(np.float32),
              rng.normal(0, 0.3, (DIMENSIONS, labels)).astype(np.float32), np.zeros(labels, dtype=np.float32)]
    seen = [np.full(p.shape, 1e-8, dtype=np.float32) for p in params]
    for _ in range(epochs):
        order = rng.permutation(len(packed))
        for at in range(0, len(order), 64):
            batch = order[at:at + 64]
            share = _unpack([packed[i] for i in batch])
            mean = share @ params[0]
            error = softmax(mean @ params[1] + params[2])
            error[np.arange(len(batch)), target[batch]] -= 1
            error /= len(batch)
            steps = [share.T @ (error @ params[1].T), mean.T @ error, error.sum(axis=0)]
            for value, total, step in zip(params, seen, steps, strict=True):
                total += step * step
                value -= 0.1 * step / np.sqrt(total)
    return tuple(params)


def train_language_model(docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text",
                         lang_column: str = "lang", per_language: int = 500, most_rows: int = 20_000,
                         rejected_share: float = 0.001, epochs: int = 12) -> LanguageModel | None:
    """Learn the languages that ``lang_column`` names from the rows where ``training`` holds.

    The sample has about ``per_language`` rows of every label, chosen by a hash of the id, or an equal
    part of ``most_rows`` if there are many labels, but at least about five; the labels' counts cover all rows.  A fifth of it is held back to set
    the temperature that makes probabilities match how often the model is right, and to find the
    probability that only ``rejected_share`` of the correctly labelled texts stay below.  Returns
    None if there is nothing to learn from.
    """
    usable = docs.where(training & F.col(lang_column).isNotNull() & F.col(text_column).rlike(r"\p{L}"))
    counts = usable.groupBy(F.col(lang_column).alias("label")).count().collect()
    if not counts:
        return None
    labels = sorted(row["label"] for row in counts)
    per_language = min(per_language, max(most_rows // len(labels), 5))
    share = F.create_map(*[F.lit(x) for row in counts for x in (row["label"], per_language / row["count"])])
    sample = usable.where(hashed_share(F.col(id_column), F.element_at(share, F.col(lang_column)))) \
        .select(F.col(lang_column).alias("label"), F.xxhash64(F.lit("order"), id_column).alias("place"),
                F.pandas_udf(_count_subwords, "binary")(F.col(text_column)).alias("shares"))
    rows = sorted(sample.collect(), key=lambda r: (r["place"], r["label"]))
    if not rows:
        return None
    number = {label: i for i, label in enumerate(labels)}
    target = np.array([number[r["label"]] for r in rows])
    packed = [r["shares"] for r in rows]
    held = np.arange(len(rows)) % 5 == 4
    fit = np.flatnonzero(~held)
    table, weights, bias = fit_softmax([packed[i] for i in fit], target[fit], len(labels), epochs)
    model = LanguageModel(labels, table, weights, bias)
    if held.any():
        kept = [packed[i] for i in np.flatnonzero(held)]
        scores = np.concatenate([_unpack(kept[at:at + 512]) @ table @ weights + bias for at in range(0, len(kept), 512)])
        right = target[held]
        losses = {t: -np.log(softmax(scores / t)[np.arange(len(right)), right] + 1e-9).mean()
                  for t in np.geomspace(0.2, 5, 33)}
        model.temperature = min(losses, key=losses.get)
        chance = softmax(scores / model.temperature)
        correct = chance.argmax(axis=1) == right
        if correct.any():
            model.least = float(min(0.5, np.quantile(chance.max(axis=1)[correct], rejected_share)))
    return model


def identify_language(docs: DataFrame, model: LanguageModel | None, text_column: str = "text",
                      prefix: str = "lang") -> DataFrame:
    """Add ``<prefix>_pred``, ``<prefix>_score`` and ``<prefix>_accepted`` to whole texts.

    ``_pred`` is the likeliest learned label and ``_score`` its calibrated probability.  A text that
    is null or has no letter gets ``und`` and the score 0, as every text does if ``model`` is None.
    ``_accepted`` is false for those and for texts whose probability stays below the model's least one.
    Existing columns of these names are replaced.
    """
    names = [f"{prefix}_{x}" for x in ("pred", "score", "accepted")]
    if model is None:
        return docs.withColumns(dict(zip(names, (F.lit(UNKNOWN), F.lit(0.0), F.lit(False)), strict=True)))

    @F.pandas_udf("label string, score double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            chance = model.probabilities(texts)
            best = chance.argmax(axis=1)
            yield pd.DataFrame({"label": [model.labels[i] for i in best], "score": chance.max(axis=1)})

    readable = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))
    found = docs.withColumn("_found", run(F.col(text_column)))
    score = F.when(readable, F.col("_found.score")).otherwise(0.0)
    return found.withColumns({
        names[0]: F.when(readable, F.col("_found.label")).otherwise(UNKNOWN),
        names[1]: score,
        names[2]: readable & (score >= model.least)}).drop("_found")

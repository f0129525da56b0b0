"""Toxicity scores of texts by a small convolutional network over hashed word embeddings.

A word's embedding is the sum of the table rows of its hash and of the hashes of its first four
and five letters, which its inflected forms share.  Filters over one, two and three words slide
along the text, each keeps its highest response, and a logistic layer joins them.  All labelled
texts train the network: they are dealt into shards, every shard improves its own copy, and the
copies are averaged after each epoch.  The threshold is set for each language, as identified from
the text itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingcast.llm.language import LanguageModel
from ratingcast.llm.text_arrays import pieces, span_hashes, words
from ratingcast.session import stored

HASH_BITS = 22
STEMS = (4, 5)
DIMENSIONS = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
#: Words of a text that are looked at together in training.
WORDS_AT_ONCE = 100_000
#: Steps that raw scores of one point are counted in to find the thresholds.
STEPS = 200


def word_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of every word (whole, and its first letters) and the number of its text."""
    codes, begin, end, owner = words(texts)
    columns = [span_hashes(codes, begin, end)]
    columns += [span_hashes(codes, begin, np.minimum(begin + n, end)) + np.uint64(n) for n in STEMS]
    return (np.stack(columns, axis=1) >> np.uint64(64 - HASH_BITS)).astype(np.int32), owner


class ToxicityModel:
    """Embedding rows of known buckets, filters, the logistic layer and thresholds by language."""

    def __init__(self, buckets: np.ndarray, table: np.ndarray, filters: list[np.ndarray],
                 output: np.ndarray, bias: float):
        self.buckets, self.table, self.filters = buckets, table, filters
        self.output, self.bias = output, bias
        self.thresholds: dict[str, float] = {}
        self.threshold, self.steepness = 0.0, 1.0
        self._row = None

    def __getstate__(self):
        return {**self.__dict__, "_row": None}

    def rows(self, buckets: np.ndarray) -> np.ndarray:
        """Table rows of hash buckets; row 0, all zeros, for those not met in training."""
        if self._row is None:
            self._row = np.zeros(1 << HASH_BITS, dtype=np.int32)
            self._row[self.buckets] = np.arange(1, len(self.buckets) + 1)
        return self._row[buckets]

    def pooled(self, rows: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Highest response of each filter in each text, and the responses at every word.

        Words beyond a text's end count as zeros, so short texts work for all widths.
        """
        embedded = self.table[rows].sum(axis=1)
        after = np.diff(np.append(starts, len(rows)))
        left = np.repeat(starts + after, after) - np.arange(len(rows))
        responses = []
        for kernel in self.filters:
            out = embedded @ kernel[0]
            for k in range(1, len(kernel)):
                moved = embedded[k:] @ kernel[k]
                moved[left[:-k] <= k] = 0
                out[:-k] += moved
            responses.append(out)
        return np.hstack([np.maximum.reduceat(r, starts, axis=0) for r in responses]), responses

    def raw_scores(self, texts) -> np.ndarray:
        """Output of the last layer for whole texts; texts without words have the lowest."""
        texts = list(texts)
        best = np.full((len(texts), FILTERS * len(WIDTHS)), -np.inf)
        reach = max(WIDTHS) - 1
        before, last, ending = -1, None, None
        for rows, part in pieces(texts):
            buckets, owner = word_buckets(part)
            if rows[0] == before:  # the text goes on, so phrases lie across the cut and the last ones weren't complete
                buckets = np.concatenate([last, buckets])
            elif ending is not None:
                best[before] = np.maximum(best[before], ending)
            before, last, ending = -1, None, None
            if len(rows) == 1:
                before, last = rows[0], buckets[-reach:]
                if len(buckets):
                    _, responses = self.pooled(self.rows(buckets), np.array([0]))
                    ending = np.hstack([r[-reach:].max(axis=0) for r in responses])
                    if len(buckets) > reach:
                        best[before] = np.maximum(best[before], np.hstack([r[:-reach].max(axis=0) for r in responses]))
            elif len(owner):
                starts = np.flatnonzero(np.diff(owner, prepend=-1))
                found, _ = self.pooled(self.rows(buckets), starts)
                np.maximum.at(best, rows[owner[starts]], found)
        if ending is not None:
            best[before] = np.maximum(best[before], ending)
        empty = np.isinf(best[:, 0])
        best[empty] = 0
        return np.where(empty, -30.0, np.tanh(best) @ self.output + self.bias)

    def scores(self, raw: np.ndarray, languages: list[str]) -> np.ndarray:
        """Scores from 0 to 1 that pass 0.5 at the language's threshold."""
        limit = np.array([self.thresholds.get(x, self.threshold) for x in languages])
        return 1 / (1 + np.exp(-np.clip(self.steepness * (raw - limit), -30, 30)))

    def parameters(self) -> np.ndarray:
        """All trained values in rows of ``DIMENSIONS``, the embeddings first."""
        others = np.concatenate([*[kernel.ravel() for kernel in self.filters], self.output, np.full(DIMENSIONS, self.bias)])
        return np.vstack([self.table, others.reshape(-1, DIMENSIONS)])

    def with_parameters(self, values: np.ndarray) -> ToxicityModel:
        """A copy of the model with these trained values."""
        size = DIMENSIONS * FILTERS
        others = values[len(self.table):].ravel()
        *kernels, rest = np.split(others, np.cumsum(WIDTHS) * size)
        filters = [kernel.reshape(-1, DIMENSIONS, FILTERS).copy() for kernel in kernels]
        return ToxicityModel(self.buckets, values[:len(self.table)].copy(), filters, rest[:-DIMENSIONS].copy(), float(rest[-1]))

    def peaks(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Highest response of each filter in one text, and the words where they are."""
        best, place = np.full(FILTERS * len(WIDTHS), -np.inf), np.zeros(FILTERS * len(WIDTHS), dtype=np.int64)
        for at in range(0, len(rows), WORDS_AT_ONCE):
            _, responses = self.pooled(rows[at:at + WORDS_AT_ONCE + max(WIDTHS) - 1], np.array([0]))
            found = np.concatenate([r[:WORDS_AT_ONCE].argmax(axis=0) for r in responses])
            high = np.concatenate([r[f, np.arange(FILTERS)] for r, f in zip(responses, np.split(found, len(WIDTHS)), strict=True)])
            place = np.where(high > best, at + found, place)
            best = np.maximum(best, high)
        return best, place

    def learn(self, texts: list[np.ndarray], toxic: np.ndarray, weight: np.ndarray, rate: float) -> None:
        """One step of gradient descent on texts that are given as the table rows of their words."""
        peaks = [self.peaks(rows) for rows in texts]
        hidden = np.tanh(np.array([best for best, _ in peaks]))
        chance = 1 / (1 + np.exp(-np.clip(hidden @ self.output + self.bias, -30, 30)))
        error = (chance - toxic) * weight / len(texts)
        back = error[:, None] * self.output * (1 - hidden ** 2)
        self.output -= rate * hidden.T @ error
        self.bias -= rate * error.sum()
        size = np.array([len(rows) for rows in texts])[:, None]
        for number, kernel in enumerate(self.filters):
            own = slice(number * FILTERS, (number + 1) * FILTERS)
            peak, slope, old = np.array([place[own] for _, place in peaks]), back[:, own], kernel.copy()
            for k in range(len(kernel)):
                text, column = np.nonzero(peak + k < size)
                used = np.array([texts[t][peak[t, c] + k] for t, c in zip(text, column, strict=True)], dtype=np.int64).reshape(-1, 1 + len(STEMS))
                step = rate * slope[text, column][:, None]
                np.subtract.at(kernel[k].T, column, step * self.table[used].sum(axis=1))
                np.subtract.at(self.table, used, (step * old[k].T[column])[:, None, :])
        self.table[0] = 0


def text_buckets(texts) -> list[np.ndarray]:
    """The hash buckets of each whole text's words."""
    found = [[np.empty((0, 1 + len(STEMS)), dtype=np.int32)] for _ in texts]
    for rows, part in pieces(texts):
        buckets, owner = word_buckets(part)
        edges = np.searchsorted(owner, np.arange(len(rows) + 1))
        for row, a, b in zip(rows, edges[:-1], edges[1:], strict=True):
            found[row].append(buckets[a:b])
    return [np.concatenate(f) for f in found]


def new_model(buckets: np.ndarray, hits: np.ndarray, texts: np.ndarray, seed: int = 11) -> ToxicityModel:
    """An untrained network for buckets that occur in ``hits`` of all ``texts``, each counted for other and toxic texts.

    One embedding dimension starts as the log-odds of toxicity given the bucket, which saves the search
    for the few words that matter.
    """
    rng = np.random.default_rng(seed)
    odds = np.log((hits[1] + 0.2) / (texts[1] + 0.4)) - np.log((hits[0] + 0.2) / (texts[0] + 0.4))
    table = rng.normal(0, 0.05, (len(buckets) + 1, DIMENSIONS)).astype(np.float32)
    table[1:, 0] = odds / 4
    table[0] = 0
    filters = [rng.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for kernel in filters:
        kernel[:, 0, :] += 0.5 / len(kernel)
    return ToxicityModel(buckets, table, filters, np.full(FILTERS * len(WIDTHS), 0.2, dtype=np.float32), -1.0)


def best_threshold(raw: np.ndarray, other: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the gap that separates toxic from other texts with the fewest errors.

    ``other`` and ``toxic`` count the texts at each of the ascending scores ``raw``.
    """
    errors = np.append(0, np.cumsum(toxic)) + np.append(np.cumsum(other[::-1])[::-1], 0)
    edges = np.concatenate([[raw[0] - 1], raw, [raw[-1] + 1]])
    gaps = np.where(errors == errors.min(), edges[1:] - edges[:-1], -1)
    widest = int(gaps.argmax())
    return float((edges[widest] + edges[widest + 1]) / 2)


def train_toxicity_model(docs: DataFrame, labels: DataFrame, training: Column, language: LanguageModel | None,
                         id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic",
                         shard_texts: int = 4500, least_texts: int = 2, epochs: int = 6) -> ToxicityModel | None:
    """Learn toxicity from all labelled rows for which ``training`` holds.

    They are dealt into shards of about ``shard_texts`` texts by a hash of the id.  Three quarters of each shard
    train the network; words met in fewer than ``least_texts`` texts stay unknown.  The last quarter sets the
    thresholds: one for all texts, and one for each language, which moves away from the common one as its toxic
    examples grow in number.  Returns None if one of the classes is missing.

    The driver receives values per hash bucket and counts per score, whose number doesn't grow with the texts.
    """
    marked = labels.where(F.col(id_column).isNotNull() & F.col(label_column).isin(0, 1)) \
        .select(id_column, F.col(label_column).cast("int").alias("toxic")).where(training)
    shards = marked.count() // shard_texts + 1
    # Both sides are dealt into shards by id before the join, so texts are moved once; ids number the rows of each shard.
    known = docs.where(F.col(text_column).rlike(r"[\p{L}\p{N}]")).select(id_column, F.col(text_column).alias("text")) \
        .repartition(shards, id_column).join(marked.repartition(shards, id_column), id_column) \
        .sortWithinPartitions(F.xxhash64(F.lit("order"), id_column), "text") \
        .select("toxic", "text", F.monotonically_increasing_id().alias("place"))
    known = stored(known, "labelled-texts").select(
        "toxic", "text", F.shiftright("place", 33).alias("shard"), (F.col("place") % 4 == 3).alias("held"))
    sizes = {(r["held"], r["toxic"]): r["count"] for r in known.groupBy("held", "toxic").count().collect()}
    texts = np.array([sizes.get((False, label), 0) for label in (0, 1)])
    if not texts.all():
        return None
    fitting = known.where("not held")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hits = np.zeros((2, 1 << HASH_BITS), dtype=np.int64)
        for batch in batches:
            for toxic, buckets in zip(batch["toxic"], text_buckets(batch["text"]), strict=True):
                hits[toxic, np.unique(buckets)] += 1
        met = np.flatnonzero(hits.any(axis=0))
        yield pd.DataFrame({"bucket": met, "other": hits[0, met], "toxic": hits[1, met]})

    met = fitting.select("toxic", "text").mapInPandas(count, "bucket int, other bigint, toxic bigint").groupBy("bucket") \
        .agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic")).where(F.col("other") + F.col("toxic") >= least_texts) \
        .toArrow().sort_by("bucket")
    buckets, *hits = (met[name].to_numpy() for name in ("bucket", "other", "toxic"))
    model = new_model(buckets, np.array(hits), texts)
    for epoch in range(epochs):
        model = _averaged(fitting, model, texts.sum() / (2 * texts), 0.1 * (1 - epoch / epochs), epoch)
    held = all(sizes.get((True, label)) for label in (0, 1))
    _set_thresholds(known.where("held") if held else fitting, model, language)
    return model


def _averaged(fitting: DataFrame, model: ToxicityModel, weights: np.ndarray, rate: float, epoch: int) -> ToxicityModel:
    """The model after every shard has trained a copy of it; each value is averaged over the shards that changed it."""
    shared = fitting.sparkSession.sparkContext.broadcast(model)
    columns = [f"v{k}" for k in range(DIMENSIONS)]

    def changes(copy: ToxicityModel) -> pd.DataFrame:
        moved = copy.parameters() - shared.value.parameters()
        rows = np.flatnonzero(moved.any(axis=1))
        return pd.DataFrame(moved[rows], columns=columns).assign(row=rows)[["row", *columns]]

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, copy = None, None
        for batch in batches:
            for shard, part in batch.groupby("shard"):
                if shard != now:
                    if copy:
                        yield changes(copy)
                    now, copy = shard, shared.value.with_parameters(shared.value.parameters())
                order = np.random.default_rng([epoch, shard]).permutation(len(part))
                for at in range(0, len(order), 32):
                    some = part.iloc[order[at:at + 32]]
                    rows = [copy.rows(b) for b in text_buckets(some["text"])]
                    full = np.array([len(r) > 0 for r in rows])
                    toxic = some["toxic"].to_numpy()[full]
                    if len(toxic):
                        copy.learn([r for r in rows if len(r)], toxic, weights[toxic], rate)
        if copy:
            yield changes(copy)

    moved = fitting.select("shard", "toxic", "text").mapInPandas(train, ", ".join(["row int", *[f"{c} float" for c in columns]])) \
        .groupBy("row").agg(*[F.avg(c).alias(c) for c in columns]).toArrow()
    values = model.parameters()
    values[moved["row"].to_numpy()] += np.column_stack([moved[c].to_numpy() for c in columns])
    shared.unpersist()
    return model.with_parameters(values)


def _set_thresholds(checked: DataFrame, model: ToxicityModel, language: LanguageModel | None) -> None:
    """Set the model's thresholds and steepness by its scores of labelled texts."""
    shared = checked.sparkSession.sparkContext.broadcast((model, language))

    @F.pandas_udf("lang string, level int")
    def levels(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        network, spoken = shared.value
        for texts in batches:
            yield pd.DataFrame({"lang": _languages(spoken, texts), "level": np.round(network.raw_scores(texts) * STEPS).astype(int)})

    counts = checked.select("toxic", levels("text").alias("found")).groupBy("found.lang", "found.level") \
        .agg(F.count_if(F.col("toxic") == 0).alias("other"), F.count_if(F.col("toxic") == 1).alias("toxic")).toArrow().to_pandas()
    total = counts.groupby("level")[["other", "toxic"]].sum()
    raw = total.index.to_numpy() / STEPS
    model.threshold = best_threshold(raw, total["other"].to_numpy(), total["toxic"].to_numpy())
    middle = {c: raw[np.searchsorted(total[c].cumsum(), total[c].sum() / 2)] for c in ("other", "toxic")}
    model.steepness = float(8 / max(middle["toxic"] - middle["other"], 0.5))
    for lang, own in counts.sort_values("level").groupby("lang"):
        known = own["toxic"].sum()
        if known and own["other"].any():
            limit = best_threshold(own["level"].to_numpy() / STEPS, own["other"].to_numpy(), own["toxic"].to_numpy())
            model.thresholds[str(lang)] = float((known * limit + 20 * model.threshold) / (known + 20))


def _languages(language: LanguageModel | None, texts) -> list[str]:
    if language is None:
        return [""] * len(texts)
    return [language.labels[i] for i in language.probabilities(texts).argmax(axis=1)]


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, language: LanguageModel | None,
                   text_column: str = "text", score_column: str = "toxicity") -> DataFrame:
    """Add a score from 0 to 1 to every whole text: 0.5 and more means toxic.

    Null texts and texts without words score close to 0.  Without a model all texts score 0.  An
    existing column of the name ``score_column`` is replaced.
    """
    if model is None:
        return docs.withColumn(score_column, F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast((model, language))

    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        network, spoken = shared.value
        for texts in batches:
            yield pd.Series(network.scores(network.raw_scores(texts), _languages(spoken, texts)))

    return docs.withColumn(score_column, run(F.col(text_column)))

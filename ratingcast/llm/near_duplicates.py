"""Near-duplicate documents by weighted MinHash sketches, banding and exact verification.

A document is a set of hashed five-word shingles, weighted by how often they
occur.  Its sketch simulates an exponential arrival process for every shingle:
a shingle reaches the slots of the sketch one after the other, sooner if it has
more weight, and each slot keeps the first arrival.  Two sketches agree in a
slot with the probability Jaccard similarity of the weighted sets.  A shingle
stops as soon as its next arrival comes later than everything that the slots
hold already, so most shingles of a longer text need one or two arrivals.

Bands of slots put similar documents in common buckets.  A text that repeats
shingles has a second sketch with equal weights, so it also meets texts that have
the same shingles but repeat them less or not at all.  Within the buckets the full shingle sets are compared, links become connected components, and each
component is one group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingcast.llm.components import connected_components
from ratingcast.session import stored
from ratingcast.llm.text_arrays import mix, ngram_hashes, word_hashes

SLOTS = 128
BAND_ROWS = 6
BANDS = SLOTS // BAND_ROWS
BLOCK_DOCUMENTS = 512
BLOCK_SHINGLES = 1 << 20
_SHINGLE_BITS = 44
_NONE = np.uint64((1 << 64) - 1)


def shingle_sets(texts: list[str | None], size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Distinct hashed word n-grams of many texts.

    Yields ``(rows, owner, shingle, count)``: the row numbers of some texts, and for
    each distinct shingle its text's place in ``rows``, its 44-bit hash and how often
    it occurs, ordered by text and hash.
    """
    for rows, hashes, owner in word_hashes(texts):
        shingle, owner = ngram_hashes(hashes, owner, size)
        joined = np.sort(owner.astype(np.uint64) << np.uint64(_SHINGLE_BITS) | shingle >> np.uint64(64 - _SHINGLE_BITS))
        new = np.flatnonzero(np.diff(joined, prepend=~joined[:1])) if len(joined) else joined.astype(int)
        found = joined[new]
        yield (rows, (found >> np.uint64(_SHINGLE_BITS)).astype(np.int64),
               found & np.uint64((1 << _SHINGLE_BITS) - 1), np.diff(np.append(new, len(joined))))


def sketches(owner: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int,
             slots: int = SLOTS) -> np.ndarray:
    """Weighted MinHash sketches (``texts`` x ``slots``) of hashed, weighted sets.

    The n-th arrival of a shingle comes after an exponential waiting time whose rate is
    its weight times the number of slots it has not reached yet, and reaches the slots in
    a pseudo-random order without repeats.  Slots of texts without shingles stay at the
    highest value.
    """
    held = np.full(texts * slots, _NONE, dtype=np.uint64)
    seed = mix(shingle)
    start = (seed & np.uint64(slots - 1)).astype(np.int64)
    step = (seed >> np.uint64(8) & np.uint64(slots - 1) | np.uint64(1)).astype(np.int64)
    mark = seed >> np.uint64(32)
    clock = np.zeros(len(shingle))
    weight = np.asarray(weight, dtype=np.float64)
    for n in range(slots):
        draw = (mix(seed + np.uint64(n + 1)) >> np.uint64(11)).astype(np.float64)
        clock = clock - np.log((draw + 0.5) / (1 << 53)) / (weight * (slots - n))
        time = clock.astype(np.float32).view(np.uint32).astype(np.uint64)
        slot = owner * slots + (start + n * step) % slots
        np.minimum.at(held, slot, time << np.uint64(32) | mark)
        latest = held.reshape(texts, slots).max(axis=1) >> np.uint64(32)
        going = np.flatnonzero(time <= latest[owner])
        if not len(going):
            break
        owner, seed, start, step, mark, clock, weight = (
            x[going] for x in (owner, seed, start, step, mark, clock, weight))
    return held.reshape(texts, slots) & np.uint64(0xFFFFFFFF)


def band_keys(found: np.ndarray) -> np.ndarray:
    """One bucket number for each band of each sketch."""
    banded = found[:, :BANDS * BAND_ROWS].reshape(len(found), BANDS, BAND_ROWS)
    keys = np.zeros((len(found), BANDS), dtype=np.uint64)
    for k in range(BAND_ROWS):
        keys = mix(keys + banded[:, :, k])
    return mix(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _describe(size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            for rows, owner, shingle, count in shingle_sets(batch["text"], size):
                sizes = np.bincount(owner, minlength=len(rows))
                keys = list(band_keys(sketches(owner, shingle, np.ones(len(shingle)), len(rows))))
                repeating = np.unique(owner[count > 1])
                if len(repeating):
                    own = np.isin(owner, repeating)
                    weighted = sketches(np.searchsorted(repeating, owner[own]), shingle[own], 1 + np.log(count[own]),
                                        len(repeating))
                    for row, more in zip(repeating, band_keys(weighted), strict=True):
                        keys[row] = np.union1d(keys[row], more)
                short = (shingle >> np.uint64(_SHINGLE_BITS - 32)).astype("<u4")
                ends = np.cumsum(sizes)
                yield pd.DataFrame({
                    "id": ids[rows],
                    "digest": batch["digest"].to_numpy()[rows],
                    "n_shingles": sizes,
                    "buckets": [k if n else k[:0] for k, n in zip(keys, sizes, strict=True)],
                    "shingles": [short[e - n:e].tobytes() for e, n in zip(ends, sizes, strict=True)],
                })
    return run


def link_similar(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Compare all sets with each other; return for each one the first set it is linked to.

    Sets whose Jaccard similarity reaches ``similarity`` are linked, directly or through others.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets], dtype=np.float64)
    if n == 2:
        shared = np.array([[sizes[0], len(np.intersect1d(*sets, assume_unique=True))]] * 2)
        shared[1] = shared[1][::-1]
    else:
        owner = np.repeat(np.arange(n), sizes.astype(int))
        _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        common = times[column] > 1
        owner, column = owner[common], (np.cumsum(times > 1) - 1)[column[common]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        shared = np.zeros((n, n))
        width = 4096
        for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            a, b = np.searchsorted(column, [low, low + width])
            present = np.zeros((n, width), dtype=np.float32)
            present[owner[a:b], column[a:b] - low] = 1
            shared += present @ present.T
    linked = shared >= similarity * (sizes[:, None] + sizes[None, :] - shared) - 1e-9
    np.fill_diagonal(linked, True)
    label = np.arange(n)
    while True:
        lower = np.where(linked, label[None, :], n).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _link(similarity: float):
    def run(cell: pd.DataFrame) -> pd.DataFrame:
        ids, at = np.unique(cell["id"].to_numpy(), return_index=True)
        sets = [np.frombuffer(cell["shingles"].iat[i], dtype="<u4") for i in at]
        label = link_similar(sets, similarity) if len(ids) > 1 else np.zeros(1, dtype=int)
        moved = label != np.arange(len(ids))
        return pd.DataFrame({"bucket": cell["bucket"].iloc[0], "a": ids[label[moved]], "b": ids[moved]})
    return run


def _blocks(documents: str, shingles: str) -> Column:
    """How many blocks a bucket is split into, for one task to compare two of them."""
    return F.ceil(F.greatest(F.col(documents) / BLOCK_DOCUMENTS, F.col(shingles) / BLOCK_SHINGLES)).cast("int")


def _large_bucket_cells(members: DataFrame, compare: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Links within large buckets, and the cells that are left to compare.

    Each block is compared with the bucket's first document.  Documents that are linked to it, as nearly all are in a
    large group of copies, need not be compared with each other.  Only the rest are, with all documents of the bucket.
    """
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    members = stored(members.withColumn("low", own), "large-buckets")
    first = members.groupBy("bucket", "blocks").agg(F.min("id").alias("id"))
    cell = ["id", "bucket", "low", "high"]
    in_blocks = members.select("id", "bucket", "low").unionByName(
        first.select("id", "bucket", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("low"))).withColumn("high", F.lit(-1))
    links = stored(compare(in_blocks.select(*cell)), "links-within-blocks")
    near = links.join(first.select("bucket", F.col("id").alias("a")), ["bucket", "a"]).select("bucket", F.col("b").alias("id"))
    rest = members.join(near.unionByName(first.select("bucket", "id")).distinct(), ["bucket", "id"], "left_anti")
    rest = stored(rest, "unlinked-documents")
    split = rest.groupBy("bucket").agg(F.count("*").alias("documents"), F.sum("n_shingles").alias("size")) \
        .select("bucket", _blocks("documents", "size").alias("parts"))
    part = F.pmod(F.xxhash64(F.lit("rest"), "id"), F.col("parts")).cast("int")
    every = members.join(split, "bucket").withColumn("high", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    unlinked = rest.drop("low").join(split, "bucket").withColumn("high", part) \
        .withColumn("low", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return links, every.select(*cell).unionByName(unlinked.select(*cell))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Put documents with nearly the same words in one group.

    Two documents are linked if the Jaccard similarity of their sets of
    ``shingle_words`` consecutive words (lower case, punctuation ignored) is at least
    ``similarity``; links are followed, so a group is a connected component.  Ids are
    whole numbers.

    Returns one row per distinct id: the id column, ``group_id`` (smallest id of the
    group) and ``copy_of`` (smallest id with exactly the same text).

    * Null and empty texts count as the same, empty text: they form one group.
    * A text without any word is only grouped with texts that are equal to it.
    * A text of fewer than ``shingle_words`` words is one shingle of all its words.
    * Rows without an id are left out.  Rows that repeat an id are one document; if their
      texts differ, the one whose digest sorts first counts.

    Equal texts are found by a digest first, so only one of them takes part in the
    search.  Digests that occur more than once are written before they are joined, which
    lets Spark split the task of a text with very many copies.  A bucket of many documents is split into
    blocks, so no task holds a whole bucket, and no pair is skipped that could join two groups.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    source = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("bigint").alias("id"), text.alias("text"), F.md5(text).alias("digest"))
    described = stored(source.mapInPandas(
        _describe(shingle_words),
        "id bigint, digest string, n_shingles bigint, buckets array<bigint>, shingles binary"),
        "shingles")

    digests = described.groupBy("id").agg(F.min("digest").alias("digest"))
    repeated = stored(digests.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
                      .where("copies > 1").select("digest", "first"), "repeated-texts")
    copies = stored(digests.join(repeated, "digest", "left").select(
        "id", "digest", F.coalesce("first", "id").alias("copy_of")), "copies")
    kept = copies.where("id = copy_of").select("id", "digest")

    members = described.select("id", "digest", "n_shingles", "buckets").join(kept, ["id", "digest"], "left_semi") \
        .dropDuplicates(["id", "digest"]).select("id", "n_shingles", F.explode("buckets").alias("bucket"))
    members = stored(members, "buckets")
    shared = members.groupBy("bucket").agg(
        F.count("*").alias("documents"), F.sum("n_shingles").alias("size"),
        F.bit_xor(F.xxhash64("id")).alias("mark")).where("documents > 1")
    once = shared.groupBy("documents", "size", "mark").agg(F.min("bucket").alias("bucket"))
    once = stored(once.select("bucket", _blocks("documents", "size").alias("blocks")), "bucket-sizes")

    def compare(cells: DataFrame) -> DataFrame:
        return cells.join(described.select("id", "shingles"), "id") \
            .groupBy("bucket", "low", "high").applyInPandas(_link(similarity), "bucket bigint, a bigint, b bigint")

    found = members.join(once, "bucket")
    whole = found.where("blocks = 1").select("id", "bucket", F.lit(0).alias("low"), F.lit(0).alias("high"))
    links = compare(whole)
    if not once.where("blocks > 1").isEmpty():
        within, cells = _large_bucket_cells(found.where("blocks > 1"), compare)
        links = links.unionByName(within).unionByName(compare(cells))
    links = links.select("a", "b")
    groups = connected_components(links)
    return copies.join(groups, copies["copy_of"] == groups["vertex"], "left").select(
        F.col("id").alias(id_column), F.coalesce("component", "copy_of").alias("group_id"), "copy_of")

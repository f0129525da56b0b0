"""Benchmark passages in training documents, found by spaced-seed hashing.

A seed hashes some words of a short span and ignores the others, so passages in which words were
replaced still share seeds.  The seeds are chosen such that every passage which counts as shared has one
in common.  Seeds of benchmark items and documents are joined, and at each hit the words of both texts
are compared one by one.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most different masks for passages of one length; more masks could hash more words each.
MOST_MASKS = 6
BROADCAST_SEEDS = 200_000
#: Most 64-bit words of flags that tell for a larger benchmark whether a seed may be one of its own, as a power of 2.
FLAG_WORDS_BITS = 20
#: Words of a document that are looked at together.
PART_WORDS = 256


def seed_masks(size: int, replaced: int) -> list[tuple[int, tuple[int, ...]]]:
    """Seeds of which every passage of ``size`` words keeps one when up to ``replaced`` of them differ.

    The passage is cut into more equal blocks than words can differ, so some blocks stay whole.  Each choice of
    that many blocks is a seed: the place of its first word in the passage, and its mask, the distances of the
    words that count from that first one.  Choices that are shifted against each other have the same mask.
    """
    blocks = max((k for k in range(replaced + 1, size + 1) if math.comb(k - 1, replaced) <= MOST_MASKS),
                 key=lambda k: ((k - replaced) * (size // k), -k))
    length = size // blocks
    return [(chosen[0] * length, tuple((c - chosen[0]) * length + k for c in chosen for k in range(length)))
            for chosen in combinations(range(blocks), blocks - replaced)]


def word_hashes(text: Column) -> Column:
    """Hashes of the text's words: lower case, runs of letters and digits."""
    return F.transform(F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), ""), lambda w: F.xxhash64(w))


def seed_hash(words: str, at: Column, mask: tuple[int, ...]) -> Column:
    """Hash of the words under ``mask`` from position ``at`` of the array column ``words``; null beyond its end."""
    hashed = F.xxhash64(F.lit(",".join(map(str, mask))), *[F.get(words, at + k) for k in mask])
    return F.when(at + mask[-1] < F.size(words), hashed)


def _overlapping_parts(words: Column, reach: int) -> Column:
    """Parts of an array of words, with up to ``reach`` more words on both sides.

    ``_from`` is the number of a part's first word in the text.  The part's own words are those from
    ``_first_at`` to ``_last_at``, counted within it.
    """
    def part(start: Column) -> Column:
        begin = F.greatest(start - reach, F.lit(0))
        own = F.least(F.lit(PART_WORDS), F.size(words) - start)
        return F.struct(begin.alias("_from"), (start - begin).alias("_first_at"), (start - begin + own - 1).alias("_last_at"),
                        F.slice(words, begin + 1, start - begin + own + reach).alias("_words"))
    return F.when(F.size(words) > 0, F.transform(F.sequence(F.lit(0), F.size(words) - 1, F.lit(PART_WORDS)), part))


def _flags(seed: Column) -> tuple[Column, Column]:
    """A seed's word of flags, and its three flags in that word."""
    one = F.lit(1).cast("bigint")
    low, middle, high = (F.call_function("shiftleft", one, F.shiftrightunsigned(seed, k).bitwiseAND(63).cast("int"))
                         for k in (0, 6, 12))
    return F.shiftrightunsigned(seed, 64 - FLAG_WORDS_BITS), low.bitwiseOR(middle).bitwiseOR(high)


def positions_with_known_seeds(spread: DataFrame, known: DataFrame, window: int) -> DataFrame:
    """The positions whose seed is probably in ``known``, with the words around them; none that is gets lost.

    The flags of all known seeds are sent to all tasks.  They stay small however many seeds there are, and of the
    other positions of the documents hardly any has its three flags set.
    """
    place, flags = _flags(F.col("_seed"))
    sent = known.groupBy(place.alias("_flag_word")).agg(F.bit_or(flags).alias("_known_flags"))
    begin = F.greatest(F.col("_at") - (window - 1), F.lit(0))
    return spread.withColumn("_flag_word", place).join(F.broadcast(sent), "_flag_word") \
        .where(F.col("_known_flags").bitwiseAND(flags) == flags) \
        .select("_doc", "_seed", (F.col("_from") + begin).alias("_from"), (F.col("_at") - begin).alias("_at"),
                F.slice("_words", begin + 1, 2 * window - 1).alias("_words"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       item_column: str = "item_id", item_text_column: str = "text", window: int = 13,
                       agreement: float = 0.8, least_words: int = 1) -> DataFrame:
    """Pairs of documents and benchmark items that share a passage.

    They do if at least ``agreement`` of ``window`` consecutive words of the item (of all its words, if it has
    fewer) stand in the document at the same distances.  Returns one row per
    pair: the id columns, ``matched_words`` (most words that agree in one such window) and ``position``
    (number of the document's first word in a matching window, from 0).

    * Null and empty texts match nothing.  Items of a few words match wherever these words stand, so
      ``least_words`` may leave out items with fewer words than that.
    * Rows without an id are left out; repeated rows count once.

    The seeds of a usual benchmark are few, so they are counted and sent to all tasks, where the documents
    stream past.  Those of a larger one are joined by shuffling, but only with positions that probably have such
    a seed.  Items with the same words are compared once.  Documents are cut into parts that overlap by a window,
    so what is kept for a position does not grow with the length of its text.
    """
    named = benchmark.where(F.col(item_column).isNotNull()).select(
        F.col(item_column).alias("_item"), word_hashes(F.col(item_text_column)).alias("_item_words")) \
        .withColumn("_same", F.xxhash64("_item_words"))
    size = F.least(F.size("_item_words"), F.lit(window))
    items = named.where(F.size("_item_words") >= max(least_words, 1)).groupBy("_same") \
        .agg(F.first("_item_words").alias("_item_words")).withColumn("_size", size)
    seeds = {n: seed_masks(n, n - min(n, max(1, math.ceil(agreement * n))))
             for n in [row[0] for row in items.select("_size").distinct().collect()] or [window]}
    start = F.col("_start")
    of_window = F.coalesce(*[F.when(F.col("_size") == n, F.array(*[
        F.struct(seed_hash("_item_words", start + offset, mask).alias("_seed"), F.lit(-offset).alias("_shift"))
        for offset, mask in found])) for n, found in seeds.items()])
    known = items.withColumn("_start", F.explode(F.sequence(F.lit(0), F.size("_item_words") - F.col("_size")))) \
        .select("_same", F.slice("_item_words", start + 1, F.col("_size")).alias("_expected"), F.inline(of_window)) \
        .distinct()

    source = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("_doc"), word_hashes(F.col(text_column)).alias("_words"))
    masks = sorted({mask for found in seeds.values() for _, mask in found})
    parts = source.select("_doc", F.explode(_overlapping_parts(F.col("_words"), window - 1)).alias("_part")) \
        .select("_doc", "_part.*")
    spread = parts.withColumn("_at", F.explode(F.sequence(F.col("_first_at"), F.col("_last_at")))) \
        .withColumn("_seed", F.explode(F.array(*[seed_hash("_words", F.col("_at"), mask) for mask in masks])))
    if known.limit(BROADCAST_SEEDS + 1).count() <= BROADCAST_SEEDS:
        hits = spread.join(F.broadcast(known), "_seed")
    else:
        # Spark takes the exploded windows for as small as the items and would send them all to every task.
        hits = positions_with_known_seeds(spread, known, window).join(known.hint("merge"), "_seed")
    first = F.col("_at") + F.col("_shift")
    agreed = F.size(F.filter(F.sequence(F.lit(0), F.size("_expected") - 1), lambda k:
                             F.get("_words", F.col("_first") + k) == F.get("_expected", k)))
    enough = F.col("_agreed") >= agreement * F.col("_size")
    pairs = hits.select("_doc", "_same", "_from", "_words", "_expected", first.alias("_first")) \
        .select("_doc", "_same", (F.col("_from") + F.col("_first")).alias("_place"), F.size("_expected").alias("_size"), agreed.alias("_agreed")) \
        .where(enough).groupBy("_doc", "_same").agg(
            F.max("_agreed").alias("_agreed"), F.min(F.greatest("_place", F.lit(0))).alias("_place"))
    return pairs.join(named.select("_item", "_same").distinct(), "_same") \
        .groupBy(F.col("_doc").alias(id_column), F.col("_item").alias(item_column)).agg(
            F.max("_agreed").alias("matched_words"), F.min("_place").alias("position"))

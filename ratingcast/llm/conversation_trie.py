"""The prefix tree of all conversations: which ones begin alike, for how long, and what sharing that saves.

Turns become numbers from a dictionary of all different turns, so a conversation is a sequence of numbers.  The
different sequences are sorted and dealt to shards by ranges.  Each shard builds a ternary search tree and adds up
the figures of its nodes.  Only beginnings of the sequences at a shard's borders can occur in other shards as well;
the figures of these few nodes are added up over all shards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingcast.operators.ranking import with_positions
from ratingcast.session import stored

SHARD_TURNS = 200_000
CHUNK_BITS = 16
_NOBODY = sha256(b"").hexdigest()
_NODES = """conv_id bigint, depth bigint, parent_conv_id bigint, parent_key string, key string, n_convs bigint,
    n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"""


class TernaryTree:
    """Sequences of numbers in a ternary search tree, with figures for every prefix.

    A node has a number, the first node of those that may follow it (``after``), and nodes with smaller and larger
    numbers that may stand in its place.  Node 0 is the empty prefix.
    """

    def __init__(self):
        self.number, self.smaller, self.larger, self.after = [0], [0], [0], [0]
        self.parent, self.depth, self.chars = [-1], [0], [0]

    def insert(self, numbers: Sequence[int], chars: Sequence[int]) -> int:
        """The node that a sequence ends at; ``chars`` are the lengths of its turns."""
        at = 0
        for number, length in zip(numbers, chars, strict=True):
            links, place = self.after, at
            while links[place]:
                node = links[place]
                if number == self.number[node]:
                    break
                links, place = (self.smaller if number < self.number[node] else self.larger), node
            else:
                node = links[place] = len(self.number)
                for values, value in ((self.number, number), (self.smaller, 0), (self.larger, 0), (self.after, 0),
                                      (self.parent, at), (self.depth, self.depth[at] + 1), (self.chars, length)):
                    values.append(value)
            at = node
        return at

    def path(self, node: int) -> Iterator[int]:
        """A node and all before it, back to the empty prefix."""
        while node >= 0:
            yield node
            node = self.parent[node]


def median_first(count: int) -> Iterator[int]:
    """The positions of a sorted list, each range's middle before its halves, so that search trees stay balanced."""
    ranges = [(0, count)]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(middle + 1, high), (low, middle)]


def shard_nodes(rows: pd.DataFrame) -> pd.DataFrame:
    """The nodes of one shard's tree.

    ``rows`` has the sorted sequences (``numbers``, ``chars``), how many conversations are like each (``n_convs``),
    their smallest id and the digest of all their ids.  ``side`` is -1 for the last sequence of the shard before, 1 for
    the first one of the shard after, and 0 for those of this shard.  Nodes with a ``key`` may occur in other shards
    too; what is returned for them counts each node in the first shard that has it, so that sums over shards are right.
    """
    tree = TernaryTree()
    ends = [0] * len(rows)
    numbers, chars = rows["numbers"].tolist(), rows["chars"].tolist()
    for k in median_first(len(rows)):
        ends[k] = tree.insert(numbers[k], chars[k])
    size = len(tree.number)
    members, leaves, saved, children = [0] * size, [0] * size, [0] * size, [0] * size
    first, digest, earlier, key = [None] * size, [_NOBODY] * size, [False] * size, [None] * size
    for node, side, row_numbers, n, smallest, ids in zip(
            ends, rows["side"], numbers, rows["n_convs"], rows["first"], rows["ends_sha256"], strict=True):
        if side:
            running = sha256()
            for at in reversed(list(tree.path(node))):
                if at:
                    running.update(b"%d," % tree.number[at])
                key[at] = running.hexdigest()
                earlier[at] |= side < 0
        else:
            members[node], first[node], digest[node] = int(n), int(smallest), ids
    has_next = [False] * size
    # A node is always newer than the one before it, so this order meets all that follows a prefix before the prefix.
    for node in range(size - 1, -1, -1):
        n, up = members[node], tree.parent[node]
        if n and not has_next[node]:
            leaves[node] += 1
        saved[node] += n * tree.chars[node] - (0 if earlier[node] or not n else tree.chars[node])
        if up >= 0:
            has_next[up] = True
            members[up] += n
            leaves[up] += leaves[node]
            saved[up] += saved[node]
            children[up] += bool(n) and not earlier[node]
            if n:
                first[up] = first[node] if first[up] is None else min(first[up], first[node])
    kept = [k for k in range(size) if members[k]]
    above = [tree.parent[k] for k in kept]
    return pd.DataFrame({
        "conv_id": [first[k] for k in kept], "depth": [tree.depth[k] for k in kept],
        "parent_conv_id": pd.array([None if p < 0 or key[p] else first[p] for p in above], "Int64"),
        "parent_key": [key[p] if p >= 0 else None for p in above], "key": [key[k] for k in kept],
        "n_convs": [members[k] for k in kept], "n_children": [children[k] for k in kept],
        "n_leaves": [leaves[k] for k in kept], "saved_tokens": [saved[k] for k in kept],
        "ends_sha256": [digest[k] for k in kept]})


def _numbered_turns(turns: DataFrame) -> DataFrame:
    """Turns with the number of their role and text in a dictionary of all different turns."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256))
    short = stored(turns.where("conv_id is not null").select(
        "conv_id", "turn", digest.alias("digest"), F.length(text).cast("bigint").alias("chars")), "turn-digests")
    dictionary = with_positions(short.select("digest").distinct(), (), [F.col("digest")], "number")
    return short.join(dictionary.select("digest", "number"), "digest").select("conv_id", "turn", "number", "chars")


def _members(sequences: DataFrame) -> DataFrame:
    """Per different sequence: how many conversations have it, the smallest id, and the digest of all ids in order."""
    chunks = sequences.groupBy("sequence", F.shiftright("conv_id", CHUNK_BITS).alias("chunk")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"), F.count("*").alias("n"),
        F.min("conv_id").alias("first"))

    def join_chunks(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, total = None, None
        for batch in batches:
            done = []
            for sequence, ids, n, first in zip(batch["sequence"], batch["ids"], batch["n"], batch["first"], strict=True):
                if held and held[0] == sequence:
                    total.update(b",")
                    held[2] += n
                else:
                    done += [(*held, total.hexdigest())] if held else []
                    held, total = [sequence, first, n], sha256()
                total.update(ids.encode())
            yield pd.DataFrame(done, columns=["sequence", "first", "n_convs", "ends_sha256"])
        if held:
            yield pd.DataFrame([(*held, total.hexdigest())], columns=["sequence", "first", "n_convs", "ends_sha256"])

    return chunks.repartition("sequence").sortWithinPartitions("sequence", "chunk").select("sequence", "ids", "n", "first") \
        .mapInPandas(join_chunks, "sequence string, first bigint, n_convs bigint, ends_sha256 string")


def _border(rows: DataFrame, side: int, shard: Column) -> DataFrame:
    """The sequences at one border of each shard, as rows of the neighbouring shard ``shard``."""
    return rows.select(shard.alias("shard"), F.lit(side).alias("side"), "border.numbers", "border.chars",
                       F.lit(0).cast("bigint").alias("n_convs"), F.lit(0).cast("bigint").alias("first"),
                       F.lit("").alias("ends_sha256")).where("shard is not null")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for every different beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    A beginning is a sequence of turns, equal in role and text, from none up to all turns of a conversation.  Its
    members are the conversations that begin so.  Turns are ordered by ``turn``, nulls first; equal ones in an order
    that depends only on their role and text, and repeated rows count as repeated turns.  Null role or text counts as
    empty.  Turns without a conversation are left out.  ``conversations`` may add ids that have no turns.

    * ``conv_id``, ``depth``: the smallest id of the members, and the number of turns; together they name the node
    * ``parent_conv_id``: the smallest id of those that share one turn less (null for the empty beginning)
    * ``n_convs``, ``n_children``, ``n_leaves``: members, different next turns, and beginnings below without a next turn
    * ``saved_tokens``: characters saved by keeping each turn of this beginning and those below once
    * ``ends_sha256``: digest of the ids, in order and with commas between, of the members that end here

    Each conversation is one row while it is compared, with 16 bytes a turn; a task holds about ``shard_turns`` turns,
    or one conversation if that is longer.  Equal conversations are counted before, however many there are.
    """
    together = F.array_sort(F.collect_list(F.struct("turn", "number", "chars")))
    found = _numbered_turns(turns).groupBy("conv_id").agg(together.alias("turns")) \
        .select("conv_id", F.col("turns.number").alias("numbers"), F.col("turns.chars").alias("chars"))
    if conversations is not None:
        none = F.array().cast("array<bigint>")
        found = conversations.select("conv_id").where("conv_id is not null").distinct().join(found, "conv_id", "full") \
            .select("conv_id", F.coalesce("numbers", none).alias("numbers"), F.coalesce("chars", none).alias("chars"))
    sequences = stored(found.withColumn("sequence", F.sha2(F.array_join("numbers", ",").cast("binary"), 256)), "sequences")
    different = stored(_members(sequences.select("conv_id", "sequence")).join(
        sequences.select(F.col("conv_id").alias("first"), "numbers", "chars"), "first")
        .select("numbers", "chars", "n_convs", "first", "ends_sha256"), "different-sequences")
    total = different.agg(F.sum(F.size("numbers") + 1)).first()[0] or 0
    sharded = stored(different.repartitionByRange(total // shard_turns + 1, "numbers").withColumns(
        {"shard": F.spark_partition_id(), "side": F.lit(0)}), "sharded-sequences")

    # One row per shard; the shards' borders are all that is looked at together.
    borders = sharded.groupBy("shard").agg(F.min(F.struct("numbers", "chars")).alias("low"),
                                           F.max(F.struct("numbers", "chars")).alias("high"))
    order = Window.orderBy("shard")
    borders = borders.select("low", "high", F.lag("shard").over(order).alias("before"), F.lead("shard").over(order).alias("after"))
    rows = sharded.unionByName(_border(borders.withColumn("border", F.col("high")), -1, F.col("after"))) \
        .unionByName(_border(borders.withColumn("border", F.col("low")), 1, F.col("before")))

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        shard["numbers"] = shard["numbers"].map(tuple)
        return shard_nodes(shard.sort_values("numbers"))

    nodes = stored(rows.groupBy("shard").applyInPandas(build, _NODES), "trie-nodes")
    figures = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    shared = nodes.where("key is not null").groupBy("key", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max("parent_key").alias("parent_key"), *[F.sum(c).alias(c) for c in figures],
        F.coalesce(F.max(F.when(F.col("ends_sha256") != _NOBODY, F.col("ends_sha256"))), F.lit(_NOBODY)).alias("ends_sha256"))
    shared = stored(shared, "shared-nodes")
    columns = ["conv_id", "depth", "parent_conv_id", *figures, "ends_sha256"]
    inner = nodes.where("key is null and parent_key is null").select(*columns)
    top = shared.where("parent_key is null").withColumn("parent_conv_id", F.lit(None).cast("bigint")).select(*columns)
    below = nodes.where("key is null and parent_key is not null").drop("parent_conv_id").unionByName(
        shared.where("parent_key is not null"))
    parents = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    return inner.unionByName(top).unionByName(below.join(parents, "parent_key").select(*columns))

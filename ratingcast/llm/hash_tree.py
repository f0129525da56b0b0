"""A hash tree over the rows of a dataset: proofs for single rows, and what altered rows do to the root.

Every row is a leaf.  The leaves of each subset (a source, say) are sorted; three neighbours at a time are hashed
together, level by level, until one node is left.  The nodes of all subsets then form one more tree of that kind,
whose last node, the root, stands for the whole dataset.

Nodes never change.  An altered row makes a new version of the tree: its leaf and the nodes above are copied, all
others are shared.  The tree is cut into aligned blocks of a few thousand nodes, each handled by one task, so no
subset has to fit in a task.  A version goes on in the blocks above, of which each block below gets the one path
that it hangs on.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from ratingcast.operators.ranking import with_positions
from ratingcast.session import stored

ARITY = 3
#: A block has 3 ** 8 = 6,561 nodes.
BLOCK_LEVELS = 8


def leaf_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row's values in order: ``-`` for null, else the number of UTF-8 bytes, a colon and the value."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def joint_digest(digests: Sequence[str]) -> str:
    """SHA-256 of digests that are written one after the other as hexadecimal text."""
    return sha256("".join(digests).encode()).hexdigest()


def levels_above(leaves: int) -> int:
    """How often this number of nodes is grouped until one is left."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // ARITY), levels + 1
    return levels


class VersionedTree:
    """A hash tree of which every change makes a new version; versions share the nodes that they have in common."""

    def __init__(self, leaves: Sequence[str], levels: int):
        self.digests, self.children = list(leaves), [()] * len(leaves)
        self.levels = levels
        level = range(len(leaves))
        for _ in range(levels):
            level = [self._add(tuple(level[at:at + ARITY])) for at in range(0, len(level), ARITY)]
        self.root = level[0]

    def _add(self, children: tuple[int, ...]) -> int:
        self.digests.append(joint_digest([self.digests[c] for c in children]))
        self.children.append(children)
        return len(self.digests) - 1

    def path(self, position: int) -> list[tuple[tuple[int, ...], int]]:
        """From the root down to a leaf: the nodes of each run, and which of them is on the way."""
        steps, node = [], self.root
        for level in reversed(range(self.levels)):
            turn = position // ARITY ** level % ARITY
            steps.append((self.children[node], turn))
            node = self.children[node][turn]
        return steps

    def siblings(self, position: int) -> list[str]:
        """Level by level from the leaf up: the digests before and after the node on the way, as two texts."""
        return [text for run, turn in reversed(self.path(position)) for text in (
            "".join(self.digests[n] for n in run[:turn]), "".join(self.digests[n] for n in run[turn + 1:]))]

    def replace(self, position: int, digest: str) -> int:
        """The root of a new version with another leaf; only the nodes above that leaf are copied."""
        self.digests.append(digest)
        self.children.append(())
        node = len(self.digests) - 1
        for run, turn in reversed(self.path(position)):
            node = self._add((*run[:turn], node, *run[turn + 1:]))
        return node


def fold(digest: str, siblings: Sequence[str]) -> str:
    """The root that follows from a node's digest and its siblings, given as by ``VersionedTree.siblings``."""
    for before, after in zip(siblings[::2], siblings[1::2], strict=True):
        digest = joint_digest([before, digest, after])
    return digest


def _block_tree(nodes: pd.DataFrame, block_levels: int) -> VersionedTree:
    return VersionedTree(nodes["digest"].tolist(), min(block_levels, levels_above(int(nodes["size"].iloc[0]))))


def _climb(nodes: DataFrame, block_levels: int) -> list[DataFrame]:
    """The given nodes of some trees, then the nodes on top of their blocks and so on, until each tree has one."""
    block_size = ARITY ** block_levels

    def top(block: pd.DataFrame) -> pd.DataFrame:
        tree = _block_tree(block.sort_values("position"), block_levels)
        first = block.iloc[0]
        return pd.DataFrame({"tree": [first["tree"]], "position": [first["position"] // block_size],
                             "size": [-(-first["size"] // block_size)], "digest": [tree.digests[tree.root]]})

    levels = [nodes]
    while True:
        tops = stored(levels[-1].select("tree", "position", "size", "digest")
                      .groupBy("tree", F.expr(f"position div {block_size}"))
                      .applyInPandas(top, "tree string, position bigint, size bigint, digest string"), "tree-nodes")
        levels.append(tops)
        if (tops.agg(F.max("size")).first()[0] or 1) == 1:
            return levels


def _siblings_below(nodes: DataFrame, above: DataFrame, block_levels: int) -> DataFrame:
    """All siblings of each node up to the root, from those of the node on top of its block."""
    def extend(block: pd.DataFrame, over: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        tree, rest = _block_tree(block, block_levels), list(over["siblings"].iloc[0])
        return block[["tree", "position"]].assign(
            subroot=over["subroot"].iloc[0], siblings=[tree.siblings(k) + rest for k in range(len(block))])

    return _with_block(nodes.select("tree", "position", "size", "digest"), above, block_levels) \
        .applyInPandas(extend, "tree string, position bigint, subroot string, siblings array<string>")


def _with_block(nodes: DataFrame, above: DataFrame, block_levels: int) -> PandasCogroupedOps:
    """Each block of nodes beside the node on top of it."""
    return nodes.groupBy("tree", F.expr(f"position div {ARITY ** block_levels}").alias("block")).cogroup(
        above.select("tree", F.col("position").alias("block"), "subroot", "siblings").groupBy("tree", "block"))


def prove_rows(docs: DataFrame, columns: Sequence[str], altered: Mapping[str, str], subset_column: str = "source",
               id_column: str = "doc_id", block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """A proof for every row, and the root that follows when the row is altered.

    ``columns`` are hashed into the leaves.  ``altered`` names, for some of them, the column that holds the value to
    be checked.  Returns one row per row of ``docs``, in any order:

    * the id column, and ``leaf``, ``subroot`` and ``root``: the digests of the row, of its subset and of all rows
    * ``proof_sha256``: the digest of the leaf's siblings, level by level up to the root, from left to right
    * ``folded_root``: the root of the version in which only this row is altered
    * ``verified``: whether that is still the same root

    Leaves are sorted by id within their subset, nulls first; rows with equal ids by digest.  Subsets are sorted by
    name, rows without one first.  A tree of one leaf is that leaf.  No rows give no rows.
    """
    leaf = leaf_digest([F.col(c) for c in columns])
    other = leaf_digest([F.col(altered.get(c, c)) for c in columns])
    # A letter in front tells a subset without a name from one with an empty name.
    name = F.coalesce(F.concat(F.lit("s"), F.col(subset_column).cast("string")), F.lit(""))
    digests = stored(docs.select(name.alias("tree"), F.col(id_column).alias("id"), leaf.alias("digest"),
                                 F.nullif(other, leaf).alias("other")), "row-digests")
    leaves = with_positions(digests, ["tree"], [F.col("id"), F.col("digest")])
    levels = _climb(leaves, block_levels)
    subroots = levels[-1].select(F.col("tree").alias("subset"), "digest")
    subsets = with_positions(subroots, (), [F.col("subset")]).withColumn("tree", F.lit(""))
    upper = _climb(subsets, block_levels)
    top = upper[-1].first()
    root = top["digest"] if top else ""

    none = F.array().cast("array<string>")
    above = upper[-1].select("tree", "position", F.lit("").alias("subroot"), none.alias("siblings"))
    for level in reversed(upper[:-1]):
        above = _siblings_below(level, above, block_levels)
    above = subsets.join(above, "position").select(
        F.col("subset").alias("tree"), F.lit(0).cast("bigint").alias("position"), F.col("digest").alias("subroot"), "siblings")
    for level in reversed(levels[1:-1]):
        above = _siblings_below(level, above, block_levels)

    def prove(block: pd.DataFrame, over: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        tree, rest = _block_tree(block, block_levels), list(over["siblings"].iloc[0])
        proofs, roots = [], []
        for position, other in enumerate(block["other"]):
            proofs.append(joint_digest(tree.siblings(position) + rest))
            roots.append(fold(tree.digests[tree.replace(position, other)], rest) if other else root)
        return pd.DataFrame({"id": block["id"], "leaf": block["digest"], "subroot": over["subroot"].iloc[0],
                             "proof_sha256": proofs, "folded_root": roots})

    # As text, ids stay exact beside nulls.
    proved = _with_block(leaves.withColumn("id", F.col("id").cast("string")), above, block_levels).applyInPandas(
        prove, "id string, leaf string, subroot string, proof_sha256 string, folded_root string")
    return proved.select(F.col("id").cast(digests.schema["id"].dataType).alias(id_column), "leaf", "subroot", F.lit(root).alias("root"), "proof_sha256",
                         "folded_root", (F.col("folded_root") == root).alias("verified"))

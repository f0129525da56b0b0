"""Shards of nearly equal size by k-d tree partitioning of document metadata."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingcast.session import stored

BINS = 1024
SLOT_GROUP = 100_000


@dataclass
class Split:
    """A node of the tree: what it splits, and the shards it has to fill."""

    first: int
    shards: int
    dimension: str | None = None
    low: int = 0
    high: int = 0
    below: int = 0
    goal: float = 0.0
    share: float = 0.0
    done: bool = False


def text_metadata(text: Column) -> dict[str, Column]:
    """Metadata of a text as whole numbers below 2**31, equal for equal texts: its size, the length of its
    lines and its share of characters outside ASCII, a trace of its language."""
    size = F.octet_length(text)
    lines = F.length(text) - F.length(F.translate(text, "\n", "")) + 1
    return {"size": F.round(F.log2(size + 1) * 1e6).cast("bigint"),
            "line_length": F.round(F.log2(size / lines + 1) * 1e6).cast("bigint"),
            "non_ascii": F.round((size - F.length(text)) / F.greatest(size, F.lit(1)) * 3e7).cast("bigint")}


def kd_tree_shards(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text",
                   overhead: int = 8, dimensions: Mapping[str, Column] | None = None) -> DataFrame:
    """Deal documents into ``shards`` shards of nearly equal bytes, similar documents together.

    The table is split at the weighted median of the metadata dimension that is widest in it (relative to its
    range over all documents), then each part again, until every part is one shard; parts that must fill an odd
    number of shards are split in proportion.  ``dimensions`` maps names to whole numbers from 0 to 2**31 - 1;
    the default is ``text_metadata``.  Each split is located with histograms over all rows, refined until one
    value is left, so the driver only sees ``BINS`` counts per open split.  The tree has one node per shard and is
    applied as an expression, which suits thousands of shards.

    Equal texts have equal metadata and stay in one shard, unless they alone are larger than a shard: then they are
    dealt over the neighbouring shards by id.  A shard's size can differ from the mean by its largest such group.

    Returns the id, ``size`` (UTF-8 bytes plus ``overhead``), ``text_crc32``, ``shard`` from 0 and ``slot``, a gapless
    numbering within the shard from 0.  Null texts have no bytes.  Rows with a null or repeated id are kept.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    dimensions = dimensions or text_metadata(text)
    check = F.crc32(text.cast("binary"))
    rows = stored(docs.select(
        F.col(id_column).alias("id"), (F.octet_length(text) + overhead).cast("bigint").alias("size"),
        check.alias("text_crc32"),
        *[F.shiftleft(value.cast("bigint"), 32).bitwiseOR(check).alias(f"key_{name}") for name, value in dimensions.items()]),
        "shard-metadata")
    names = list(dimensions)
    spread = [F.max(f"key_{n}") - F.min(f"key_{n}") for n in names]
    whole = rows.agg(*[s.cast("double") for s in spread], F.sum("size")).first()
    ranges = {n: max(whole[i] or 0.0, 1.0) for i, n in enumerate(names)}
    target = (whole[-1] or 0) / shards

    settled: list[Split] = []
    large: set[int] = set()
    level = [Split(0, shards)] if whole[-1] and shards > 1 else []
    while level:
        inside = rows.withColumn("part", _shard(settled, shards, level)).where("part is not null")
        found = {r["part"]: r for r in inside.groupBy("part").agg(
            F.sum("size").alias("size"), *[F.min(f"key_{n}").alias(f"low_{n}") for n in names],
            *[F.max(f"key_{n}").alias(f"high_{n}") for n in names]).collect()}
        for node in level:
            row = found.get(node.first)
            if row is None:
                node.dimension, node.done = names[0], True
                continue
            node.dimension = max(names, key=lambda n, r=row: (r[f"high_{n}"] - r[f"low_{n}"]) / ranges[n])
            node.low, node.high = row[f"low_{node.dimension}"], row[f"high_{node.dimension}"]
            node.goal = row["size"] * (node.shards // 2) / node.shards
        _locate(inside, level, target, large)
        settled += level
        level = [Split(first, count) for node in level
                 for first, count in ((node.first, node.shards // 2),
                                      (node.first + node.shards // 2, node.shards - node.shards // 2)) if count > 1]
    placed = rows.withColumn("shard", _shard(settled, shards, None))
    return number_rows(placed, "shard", "id").select(
        F.col("id").alias(id_column), "size", "text_crc32", "shard", "slot")


def _goes_left(node: Split) -> Column:
    key = F.col(f"key_{node.dimension}")
    part = F.pmod(F.xxhash64(F.lit(node.first), "id"), F.lit(1 << 30)) < int(node.share * (1 << 30))
    return (key < node.low) | ((key == node.low) & part)


def _shard(settled: list[Split], shards: int, level: list[Split] | None) -> Column:
    """The shard of a row; while the tree grows, the first shard of its open part, or null if that is closed."""
    nodes = {(n.first, n.shards): n for n in settled}
    wanted = None if level is None else {(n.first, n.shards) for n in level}

    def below(first: int, count: int) -> Column:
        node = nodes.get((first, count))
        if node is None:
            return F.lit(first if wanted is None or (first, count) in wanted else None).cast("int")
        half = count // 2
        return F.when(_goes_left(node), below(first, half)).otherwise(below(first + half, count - half))

    return below(0, shards)


def _locate(inside: DataFrame, level: list[Split], target: float, large: set[int]) -> None:
    """Find where each part reaches its goal: ``low`` becomes the key, ``share`` how much of that key's rows go left.

    ``large`` collects the checksums of texts whose copies are larger than a shard; only those are divided.
    """
    while open_ := [n for n in level if not n.done]:
        bounds = None
        for node in open_:
            key = F.col(f"key_{node.dimension}")
            width = (node.high - node.low) // BINS + 1
            here = (F.col("part") == node.first) & key.between(node.low, node.high)
            value = F.struct(key.alias("key"), F.floor((key - node.low) / F.lit(width)).cast("int").alias("bin"))
            bounds = F.when(here, value) if bounds is None else bounds.when(here, value)
        bins = inside.withColumn("_at", bounds).where("_at is not null").groupBy("part", "_at.bin").agg(
            F.sum("size").alias("size"), F.min("_at.key").alias("low"), F.max("_at.key").alias("high")).collect()
        for node in open_:
            own = sorted((r for r in bins if r["part"] == node.first), key=lambda r: r["low"])
            for row in own:
                if node.below + row["size"] >= node.goal or row is own[-1]:
                    node.low, node.high = row["low"], row["high"]
                    if node.low == node.high:
                        node.done = True
                        text = node.low & 0xFFFFFFFF
                        if row["size"] > target:
                            large.add(text)
                        missing = (node.goal - node.below) / row["size"]
                        node.share = missing if text in large else float(missing > 0.5)
                    break
                node.below += row["size"]


def number_rows(rows: DataFrame, group: str, order: str, column: str = "slot") -> DataFrame:
    """Number the rows of each group from 0 without gaps, without sorting a whole group in one task.

    Rows are dealt into parts by a hash of ``order``; each part is numbered by itself and starts where the parts
    before it end.
    """
    parts = F.lit(max(1, rows.count() // SLOT_GROUP))
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(order), parts))
    counts = rows.groupBy(group, "_part").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(group, "_part").orderBy(order)
    return rows.withColumn("_row", F.row_number().over(within)).join(offsets, [group, "_part"]) \
        .withColumn(column, F.col("_before") + F.col("_row") - 1).drop("_part", "_row", "_before")

"""Near duplicates, repeated lines, contamination and shards against brute force on small rows."""

from __future__ import annotations

import itertools
import math
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingcast.llm.components import connected_components
from ratingcast.llm.contamination import find_contamination, seed_masks
from ratingcast.llm.line_windows import REPEATED_LINES_SQL, remove_repeated_lines
from ratingcast.llm.near_duplicates import link_similar, near_duplicate_groups, sketches
from ratingcast.llm.shards import kd_tree_shards

DOCS = "doc_id bigint, text string, group_id string, size string"


def invented(rng, words, vocabulary=400):
    """A made-up text of random words."""
    return " ".join(f"w{n}" for n in rng.integers(0, vocabulary, words))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up documents: copies, near copies, nulls, empty, blank, short and long texts, clashing column names."""
    rng = np.random.default_rng(1)
    base = [invented(rng, n) for n in (60, 80, 300, 4, 7)]
    rows = [(i, t) for i, t in enumerate(base)]
    for k in range(40):
        words = base[k % 3].split()
        for at in rng.integers(0, len(words), k % 6):
            words[at] = f"x{k}"
        rows.append((100 + k, " ".join(words)))
    rows += [(200, None), (201, ""), (202, None), (203, "!!!"), (204, "???"), (205, "!!!"), (None, base[0]), (2, base[2]),
             (206, base[1].upper().replace(" ", ", ")), (207, invented(rng, 60_000, 10**6)), (208, base[3])]
    return spark.createDataFrame([(i, t, "kept", "kept") for i, t in rows], DOCS)


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_groups(rows):
    texts = {i: t or "" for i, t in rows if i is not None}
    sets = {i: shingles(t) for i, t in texts.items()}
    label = {i: i for i in texts}
    for a, b in itertools.combinations(sorted(texts), 2):
        same = len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and sets[a]
        if texts[a] == texts[b] or same:
            low, high = sorted((label[a], label[b]))
            label = {i: low if x == high else x for i, x in label.items()}
    return label


def test_near_duplicate_groups_match_brute_force(spark, odd_docs):
    found = near_duplicate_groups(odd_docs).collect()
    want = brute_groups([(r["doc_id"], r["text"]) for r in odd_docs.collect()])
    assert {r["doc_id"]: r["group_id"] for r in found} == want
    assert len(found) == len(want)


def test_near_duplicates_of_a_table_that_holds_its_rows_twice(spark):
    rng = np.random.default_rng(5)
    rows = []
    for k in range(20):
        words = invented(rng, 100, 10**6).split()
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join([*words[:-1], "other"]))]
    found = near_duplicate_groups(spark.createDataFrame(rows * 2, "doc_id bigint, text string")).collect()
    assert sorted((r["doc_id"], r["group_id"]) for r in found) == [(k, k - k % 2) for k in range(40)]


def test_near_duplicates_of_which_one_repeats_a_passage(spark):
    rng = np.random.default_rng(6)
    rows = []
    for k in range(30):
        words = invented(rng, 100, 10**6).split()
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join(words[:60] + ["other"] + words[61:] + words[:24] * 30))]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r["doc_id"], r["group_id"]) for r in found) == [(k, k - k % 2) for k in range(60)]


def test_near_duplicates_in_large_buckets(spark, monkeypatch):
    monkeypatch.setattr("ratingcast.llm.near_duplicates.BLOCK_DOCUMENTS", 8)
    rng = np.random.default_rng(12)
    words = invented(rng, 100, 10**6).split()
    rows = [(k, " ".join([*words[:-1], f"end{k}"])) for k in range(60)]
    # A chain in which only neighbours are similar enough, so most aren't linked to the first one.
    rows += [(100 + k, " ".join([*[f"c{n}" for n in range(4 * k)], *words[4 * k:]])) for k in range(20)]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: r["group_id"] for r in found} == brute_groups(rows)


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], DOCS)).count() == 0


def test_sketches_estimate_weighted_similarity():
    rng = np.random.default_rng(3)
    agreed = []
    for _ in range(200):
        common, own = rng.integers(0, 2**44, 90), rng.integers(0, 2**44, (2, 10))
        sets = [np.concatenate([common, o]).astype(np.uint64) for o in own]
        weights = np.concatenate([np.full(90, 1.0), np.full(10, 3.0)])
        found = sketches(np.repeat([0, 1], 100), np.concatenate(sets), np.tile(weights, 2), 2)
        agreed.append((found[0] == found[1]).mean())
    assert abs(np.mean(agreed) - 90 / 150) < 0.02


def test_links_within_a_block_follow_chains():
    sets = [np.arange(k, 100 + k, dtype=np.uint32) for k in (0, 8, 16, 24, 500)]
    assert link_similar(sets, 0.8).tolist() == [0, 0, 0, 0, 4]


def test_components_of_chains_stars_and_single_edges(spark):
    edges = [(k, k + 1) for k in range(1, 200)] + [(1000, k) for k in range(1001, 1100)] + [(5000, 4000), (7, 7)]
    found = {r["vertex"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert {found[k] for k in range(1, 201)} == {1}
    assert {found[k] for k in range(1000, 1100)} == {1000}
    assert found[5000] == found[4000] == 4000


def test_repeated_lines_match_sql(spark):
    import duckdb
    import pandas as pd
    rows = [(1, "a\nb\nc\nd"), (2, "x\n a\nb \nc\ny"), (3, "b\nc\nd\nb\nc\nd"), (4, "q"), (5, "q"), (6, None), (7, ""),
            (8, "\n\n\n\n"), (9, "\n\n\n\n"), (10, "m\nm\nm\nm\nm"), (11, "a\nb\nc\nd"), (12, "one\ntwo"), (13, "one\ntwo")]
    docs = spark.createDataFrame([(i, t, "kept", "kept") for i, t in rows], "doc_id bigint, text string, id string, version string")
    found = remove_repeated_lines(docs)
    assert found.columns == ["doc_id", "text", "id", "version", "lines_removed"]
    documents = pd.DataFrame(rows, columns=["doc_id", "text"])
    want = duckdb.connect().execute(REPEATED_LINES_SQL).fetchall() if len(documents) else []
    assert {r["doc_id"]: r["text"] for r in found.collect()} == dict(want)


def test_repeated_lines_keep_every_distinct_line(spark):
    rng = np.random.default_rng(5)
    rows = [(k, "\n".join(f"line {n}" for n in rng.integers(0, 6, rng.integers(1, 12)))) for k in range(60)]
    docs = spark.createDataFrame(rows + [(None, "line 0"), (3, rows[3][1])], "doc_id bigint, text string")
    found = remove_repeated_lines(docs).collect()
    assert len(found) == 62
    assert {x for _, t in rows for x in t.split("\n")} == {x for r in found for x in r["text"].split("\n") if x}
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def brute_contamination(docs, items):
    pairs = {}
    for doc, text in docs:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        for item, passage in items:
            known = re.findall(r"[^\W_]+", (passage or "").lower())
            size = min(13, len(known))
            for i in range(len(known) - size + 1):
                for at in range(-size, len(words)):
                    agreed = sum(0 <= at + k < len(words) and words[at + k] == known[i + k] for k in range(size))
                    if size and agreed >= 0.8 * size:
                        pairs[doc, item] = max(pairs.get((doc, item), 0), agreed)
    return pairs


def test_contamination_matches_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(9)
    items = [(k, invented(rng, n)) for k, n in enumerate((15, 30, 11, 40, 5))] + [(90, None), (91, "")]
    docs = [(k, invented(rng, 50)) for k in range(10)] + [(50, None), (51, ""), (52, "a b")]
    for k, (_, passage) in enumerate(items[:5]):
        docs.append((100 + k, f"{invented(rng, 20)} {passage.upper()}, {invented(rng, 9)}"))
        words = passage.split()
        if len(words) > 14:
            words[7] = words[-1] = "other"
            docs.append((200 + k, f"{invented(rng, 3)} {' '.join(words)}"))
    frames = (spark.createDataFrame(docs + [(None, items[0][1]), docs[-1]], "doc_id bigint, text string"),
              spark.createDataFrame(items + [(None, "x"), items[0]], "item_id bigint, text string"))
    want = brute_contamination(docs, items)
    assert {k[0] for k in want} == {100, 101, 102, 103, 104, 200, 201, 203}
    for bound in (200_000, 0):
        monkeypatch.setattr("ratingcast.llm.contamination.BROADCAST_SEEDS", bound)
        found = find_contamination(*frames).collect()
        assert {(r["doc_id"], r["item_id"]): r["matched_words"] for r in found} == want
        assert len(found) == len(want)
    assert find_contamination(frames[0].limit(0), frames[1]).count() == 0


@pytest.mark.parametrize("broadcast", (200_000, 0))
def test_contamination_keeps_only_a_part_of_a_long_text_per_position(spark, monkeypatch, broadcast):
    monkeypatch.setattr("ratingcast.llm.contamination.BROADCAST_SEEDS", broadcast)
    # Made-up words; the passage begins shortly before, on and after the borders of parts.
    passage = [f"p{k}" for k in range(13)]
    docs = [(n, " ".join([f"w{k}" for k in range(n)] + passage + [f"v{k}" for k in range(40_000)]))
            for n in (0, 1, 243, 244, 250, 255, 256, 257, 511, 512, 5000)]
    frames = (spark.createDataFrame(docs, "doc_id int, text string"),
              spark.createDataFrame([(1, " ".join(passage))], "item_id int, text string"))
    began = time.monotonic()
    found = find_contamination(*frames).collect()
    assert sorted((r["doc_id"], r["matched_words"], r["position"]) for r in found) == [(n, 13, n) for n, _ in docs]
    assert time.monotonic() - began < 60


def test_windows_of_a_large_benchmark_are_not_sent_to_all_tasks(spark, monkeypatch):
    monkeypatch.setattr("ratingcast.llm.contamination.BROADCAST_SEEDS", 0)
    rng = np.random.default_rng(12)
    texts = [invented(rng, 40) for _ in range(30)]
    # Made-up items: two share their words, and an id that is repeated has two texts.
    items = spark.createDataFrame([(1, texts[0]), (2, texts[0]), (3, texts[1]), (3, texts[2]), (4, invented(rng, 40))], "item_id int, text string")
    found = find_contamination(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), items)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [_seed" in plan
    assert sorted((r["doc_id"], r["item_id"], r["position"]) for r in found.collect()) == [(0, 1, 0), (0, 2, 0), (1, 3, 0), (2, 3, 0)]


def test_every_allowed_way_to_replace_words_leaves_a_seed():
    for size in range(1, 21):
        replaced = size - math.ceil(0.8 * size)
        seeds = [{at + k for k in mask} for at, mask in seed_masks(size, replaced)]
        assert max(map(max, seeds)) < size
        for gone in itertools.combinations(range(size), replaced):
            assert any(seed.isdisjoint(gone) for seed in seeds)


def test_contamination_finds_every_replacement_and_short_items(spark):
    items = {n: [f"i{n}x{k}" for k in range(n)] for n in (1, 3, 5, 8, 10, 13)}
    docs = []
    for n, words in items.items():
        for gone in itertools.combinations(range(n), n - math.ceil(0.8 * n)):
            docs.append((len(docs), n, " ".join(["before", *("other" if k in gone else w for k, w in enumerate(words)), "after"])))
    found = find_contamination(spark.createDataFrame(docs, "doc_id int, n int, text string"), spark.createDataFrame(
        [(n, " ".join(words)) for n, words in items.items()], "item_id int, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"], r["matched_words"], r["position"]) for r in found) == [
        (k, n, math.ceil(0.8 * n), 1) for k, n, _ in docs]


def test_shards_are_gapless_and_nearly_equal(spark, odd_docs):
    rng = np.random.default_rng(2)
    rows = [(k, "é" * int(n) + "\n" * (k % 5)) for k, n in enumerate(rng.integers(0, 400, 3000))]
    rows += [(10_000 + k, "the same text, copied very often") for k in range(12_000)] + [(None, None), (None, None), (5, "again")]
    docs = spark.createDataFrame([(i, t, "other") for i, t in rows], "doc_id bigint, text string, shard string")
    found = kd_tree_shards(docs, 7).toPandas()
    assert len(found) == len(rows)
    sizes = found.groupby("shard")["size"].sum()
    assert set(sizes.index) == set(range(7)) and sizes.max() < 1.05 * sizes.min()
    for _, part in found.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))
    by_id = {r.doc_id: r for r in found.itertuples() if r.doc_id == r.doc_id}
    assert by_id[7].text_crc32 == zlib.crc32(rows[7][1].encode()) and by_id[7].size == len(rows[7][1].encode()) + 8
    spread = found.groupby("text_crc32")["shard"].nunique()
    assert (spread > 1).sum() == 1


@pytest.mark.parametrize("shards", [1, 3])
def test_shards_of_an_empty_table(spark, shards):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert kd_tree_shards(docs, shards).count() == 0
    one = spark.createDataFrame([(1, None)], "doc_id bigint, text string")
    assert kd_tree_shards(one, shards).select(F.col("slot")).collect()[0][0] == 0

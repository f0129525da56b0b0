"""Hash trees, conversation prefixes and tokenizer rules against brute force on small made-up rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from ratingcast.llm.conversation_trie import TernaryTree, median_first, prefix_trie
from ratingcast.llm.hash_tree import VersionedTree, prove_rows
from ratingcast.llm.tokenizer_rules import judge_texts, window_entropy


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes, position):
    """The last node of a tree, and the siblings before and after the node at a position, level by level."""
    siblings = []
    while len(nodes) > 1:
        run = position // 3 * 3
        siblings.append((nodes[run:position], nodes[position + 1:run + 3]))
        nodes = [digest("".join(nodes[k:k + 3])) for k in range(0, len(nodes), 3)]
        position //= 3
    return nodes[0], siblings


def brute_proofs(rows):
    """Per row (id, source, text, checked text): leaf, subroot, root, proof and root after the change."""
    subsets = defaultdict(list)
    for row in rows:
        subsets[row[1]].append((row[0] is not None, row[0] or 0, leaf(row[:3]), leaf((*row[:2], row[3]))))
    names = sorted(subsets, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: [r[2] for r in sorted(subsets[s])] for s in names}
    tops = [climb(leaves[s], 0)[0] for s in names]
    found = []
    for at, name in enumerate(names):
        root, upper = climb(tops, at)
        for k, (known, number, mine, changed) in enumerate(sorted(subsets[name])):
            siblings = climb(leaves[name], k)[1] + upper
            for before, after in siblings:
                changed = digest("".join([*before, changed, *after]))
            proof = digest("".join("".join(before + after) for before, after in siblings))
            found.append((number if known else None, mine, tops[at], root, proof, changed, changed == root))
    return Counter(found)


@pytest.mark.parametrize("block_levels", [1, 2, 8])
def test_proofs_match_brute_force(spark, block_levels):
    rng = random.Random(block_levels)
    # Made-up rows: one subset with most of them, one row alone, one without a name, an empty name, repeated rows.
    rows = [(k, "hot" if k % 4 else "äb", f"text {k}\n") for k in range(60)]
    rows += [(2 ** 60 + 1, "one", "é\nx" * 50), (None, None, None), (62, None, ""), (63, "", "a\n"), (63, "", "a\n"), (None, "hot", "n")]
    rows = [(i, s, t, None if t is None else t.replace("\n", "") if rng.random() < 0.5 else t, "clash") for i, s, t in rows]
    df = spark.createDataFrame(rows, "doc_id bigint, source string, text string, checked string, tree string")
    got = prove_rows(df, ["doc_id", "source", "text"], {"text": "checked"}, block_levels=block_levels)
    assert Counter(map(tuple, got.collect())) == brute_proofs([r[:4] for r in rows])
    if block_levels == 8:
        assert prove_rows(df.limit(0), ["doc_id"], {}).count() == 0
        assert prove_rows(df.limit(1), ["doc_id"], {}).first()["verified"]


def test_versions_copy_only_the_nodes_above_a_leaf():
    tree = VersionedTree([digest(str(k)) for k in range(27)], 3)
    nodes, old = len(tree.digests), tree.root
    new = tree.replace(13, digest("other"))
    assert len(tree.digests) == nodes + 4
    assert sum(a == b for a, b in zip(tree.children[old], tree.children[new], strict=True)) == 2
    assert tree.digests[new] == climb([digest("other" if k == 13 else str(k)) for k in range(27)], 0)[0]


def brute_prefixes(rows, ids):
    turns = {c: [] for c in ids}
    for conv, turn, role, text in rows:
        if conv is not None:
            turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    whole = {c: tuple(t[2:] for t in sorted(found)) for c, found in turns.items()}
    members = defaultdict(list)
    for conv, said in whole.items():
        for depth in range(len(said) + 1):
            members[said[:depth]].append(conv)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for p, found in members.items():
        for depth in range(len(p) + 1):
            leaves[p[:depth]] += not children[p]
            saved[p[:depth]] += (len(found) - 1) * (len(p[-1][1]) if p else 0)
    return Counter((min(found), len(p), min(members[p[:-1]]) if p else None, len(found), children[p], leaves[p], saved[p],
                    digest(",".join(str(c) for c in sorted(found) if len(whole[c]) == len(p)))) for p, found in members.items())


@pytest.mark.parametrize("shard_turns", [5, 40, 10 ** 6])
def test_prefixes_match_brute_force(spark, shard_turns):
    rng = random.Random(7)
    # Made-up conversations of few different turns: many copies, shared beginnings, one long one, nulls, no turns.
    rows = [(c, t, rng.choice(["user", None, ""]) if c % 3 else "user", rng.choice(["a", "b", "ab c", None]))
            for c in range(60) for t in range(rng.randrange(6))]
    rows += [(100_000 * c, t, "user", f"same {t}") for c in range(1, 40) for t in range(4)]
    rows += [(-5, t, "user", f"same {t}") for t in range(300)] + [(7_000_000, None, "user", "first"), (7_000_000, 0, "user", "x")]
    ids = [*range(60), 99]
    turns = spark.createDataFrame([(*r, 1) for r in rows + [(None, 1, "user", "a")]],
                                  "conv_id bigint, turn int, role string, text string, number int")
    got = prefix_trie(turns, spark.createDataFrame([(k,) for k in ids], "conv_id bigint"), shard_turns)
    assert Counter(map(tuple, got.collect())) == brute_prefixes(rows, ids)
    if shard_turns == 5:
        assert prefix_trie(turns.limit(0)).count() == 0


def test_search_trees_stay_balanced():
    order = list(median_first(1000))
    assert sorted(order) == list(range(1000))
    tree = TernaryTree()
    for k in order:
        tree.insert((k,), (1,))

    def height(node):
        return 1 + max(height(tree.smaller[node]), height(tree.larger[node])) if node else 0

    assert height(tree.after[0]) <= 10


def vocabularies():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/byte_bpe_multi_50k.tiktoken", f"{folder}/piece_bpe_32k.model"


def test_rules_keep_prose_and_reject_what_tokenizers_cut_unusually(spark):
    rng = np.random.default_rng(3)
    common = "the of and to in is that it was for on are with as they be at one have this from by hot word but what".split()
    prose = [" ".join(rng.choice(common, 90)) + ".\nlast line\n\n \nlast line" for _ in range(80)]
    odd = [" ".join(f"{w.upper()}!!" for w in prose[0].split()), " ".join(["again and again"] * 40), "too short", "", None,
           " ".join(bytes(rng.integers(0, 255, 30, dtype=np.uint8)).hex() for _ in range(60)),
           "\x1c　a" * 3 + " b\x0bc\td", "русский текст " * 3]
    texts = [*prose, *odd, prose[1]]
    rows = [(k, t, None if k == 5 else "en", 0) for k, t in enumerate(texts)] + [(None, prose[2], "en", 0)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, n_words int")
    got = judge_texts(df, *vocabularies()).collect()
    assert len(got) == len(rows)
    kept = {r["doc_id"] for r in got if r["kept"]}
    assert kept == {*range(80), len(texts) - 1, None}
    for r in got:
        text = (prose[2] if r["doc_id"] is None else texts[r["doc_id"]]) or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        times = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {k + d for k in range(len(words) - 2) if times[tuple(words[k:k + 3])] > 1 for d in range(3)}
        lines = Counter(line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), len(repeated))
    assert judge_texts(df.limit(0), *vocabularies()).count() == 0


def test_entropy_does_not_depend_on_length():
    rng = np.random.default_rng(0)
    short, long, same = rng.integers(0, 500, 128), rng.integers(0, 500, 50_000), np.zeros(1000, dtype=np.int64)
    found = window_entropy([short, long, same, np.array([4])])
    assert abs(found[0] - found[1]) < 0.03 and found[2] == 0 and found[3] == 1

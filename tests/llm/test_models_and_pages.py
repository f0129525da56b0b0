"""Text classifiers on held-out rows, tokens by round trip, vectors by SQL and page texts by example."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ratingcast.llm import jobs
from ratingcast.llm.byte_bpe import SPLIT_PATTERN, PerfectHash, Tokenizer, Vocabulary, read_ranks, split
from ratingcast.llm.frames import fold
from ratingcast.llm.language import identify_language, train_language_model
from ratingcast.llm import page_text
from ratingcast.llm.page_text import extract_text, main_text
from ratingcast.llm.near_duplicates import shingle_sets
from ratingcast.llm.quality import isotonic_steps, text_statistics, train_quality_model
from ratingcast.llm.toxicity import score_toxicity, train_toxicity_model, word_buckets
from ratingcast.llm.vector_search import TOP_VECTORS_SQL, nearest_vectors

ODD_TEXTS = [None, "", "   ", "123 !!", "é" * 3, "word", "a " * 300_000]


@pytest.fixture(scope="module")
def sf1():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


def test_languages_of_held_out_documents(spark, sf1):
    truth = spark.read.parquet(f"{sf1}/documents.parquet").select("doc_id", "lang")
    found = jobs.document_languages(spark, sf1).join(truth, "doc_id").toPandas()
    held = found[found.held_out]
    assert len(found) == truth.count() and (held.lang == held.lang_pred).mean() > 0.98
    assert found.accepted.mean() > 0.99 and found.score.between(0, 1).all()


def test_languages_of_odd_texts(spark):
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in enumerate(ODD_TEXTS)], "doc_id int, text string, lang string, lang_pred string")
    for model in (None, train_language_model(docs, F.lit(True))):
        found = identify_language(docs, model).orderBy("doc_id").collect()
        assert [r["lang_pred"] for r in found[:4]] == ["und"] * 4
        assert not any(r["lang_accepted"] for r in found[:4])
    assert train_language_model(docs.limit(0), F.lit(True)) is None


def test_every_labelled_language_is_learned(spark):
    rows = [(8 * k + n, f"l{k:03}", "abc") for k in range(210) for n in range(2)]
    model = train_language_model(spark.createDataFrame(rows, "doc_id int, lang string, text string"), F.lit(True), epochs=1)
    assert model.labels == [f"l{k:03}" for k in range(210)]
    few = train_language_model(spark.createDataFrame(rows, "doc_id int, lang string, text string"), F.lit(True), epochs=1, most_rows=10)
    assert few.labels == model.labels


def test_toxicity_of_held_out_documents(spark, sf1):
    labels = spark.read.parquet(f"{sf1}/labels.parquet")
    found = jobs.document_toxicity(spark, sf1).join(labels, "doc_id").where("held_out").toPandas()
    toxic, other = found[found.toxic == 1], found[found.toxic == 0]
    assert toxic.predicted.mean() > 0.75 and other.predicted.mean() < 0.02


def test_toxicity_of_odd_texts(spark, monkeypatch):
    rows = [(k, f"made up text {k} {'vile' if k % 2 else 'fine'} words", k % 2) for k in range(80)]
    docs = spark.createDataFrame([(i, t, None) for i, t, _ in rows] + [(500 + k, t, None) for k, t in enumerate(ODD_TEXTS)],
                                 "doc_id int, text string, toxicity string")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows], "doc_id int, toxic int")
    assert train_toxicity_model(docs, labels.limit(0), F.lit(True), None) is None
    assert score_toxicity(docs, None, None).agg(F.max("toxicity")).first()[0] == 0
    model = train_toxicity_model(docs, labels, fold(F.col("doc_id"), 5) != 0, None)
    every = train_toxicity_model(docs, labels, F.lit(True), None, shard_texts=20)
    assert every is not None and every.table.shape[0] >= model.table.shape[0]
    texts = [" ".join(f"made up text {k} vile fine words {k % 7}" for k in range(40))] * 2
    whole = model.raw_scores(texts)
    with monkeypatch.context() as patched:
        patched.setattr("ratingcast.llm.text_arrays.PIECE_CHARS", 60)
        assert np.allclose(model.raw_scores(texts), whole)
    found = {r["doc_id"]: r["toxicity"] for r in score_toxicity(docs, model, None).collect()}
    assert all((found[i] >= 0.5) == bool(x) for i, _, x in rows)
    assert all(found[500 + k] < 0.5 for k in range(len(ODD_TEXTS)))


def test_every_labelled_text_trains_toxicity(spark):
    rows = [(k, f"made up {'vile' if k % 2 else 'fine'} rare{k // 8}x", k % 2) for k in range(6000)]
    rows[:4] = [(k, "made up vile words " * 60_000 + "verylast", 1) for k in range(4)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id int, text string")
    model = train_toxicity_model(docs, spark.createDataFrame([(i, x) for i, _, x in rows], "doc_id int, toxic int"), F.lit(True), None, epochs=1)
    known = model.rows(word_buckets([f"rare{k}x" for k in range(1, 750)] + ["verylast"])[0])[:, 0] > 0
    assert known[:-1].mean() > 0.99 and known[-1]


def test_quality_of_held_out_documents(spark, sf1):
    labels = spark.read.parquet(f"{sf1}/labels.parquet")
    found = jobs.document_quality(spark, sf1).join(labels, "doc_id").where("held_out").toPandas()
    assert (found.predicted == found.quality).mean() > 0.98


def test_long_texts_count_like_short_ones(monkeypatch):
    texts = ["the cat sat on the mat\n" * 40, "One; two 3 " * 50, "short", ""]
    whole, sets = text_statistics(texts), list(shingle_sets(texts, 5))
    monkeypatch.setattr("ratingcast.llm.text_arrays.PIECE_CHARS", 50)
    assert np.allclose(text_statistics(texts), whole)
    parts = list(shingle_sets(texts, 5))
    assert np.array_equal(np.concatenate([p[2] for p in parts]), np.concatenate([p[2] for p in sets]))
    assert np.array_equal(np.concatenate([p[3] for p in parts]), np.concatenate([p[3] for p in sets]))


def test_quality_statistics_and_steps(spark):
    found = text_statistics(ODD_TEXTS)
    assert np.isfinite(found).all() and not found[:2].any() and found[6, 1] == pytest.approx(np.log1p(300_000))
    steps = isotonic_steps(np.arange(4.0), np.array([0.0, 3, 1, 4]), np.array([4.0, 4, 4, 4]))
    assert steps.tolist() == [0, 0.5, 0.5, 1]
    empty = spark.createDataFrame([], "doc_id int, statistics array<double>")
    labels = spark.createDataFrame([], "doc_id int, quality int")
    assert train_quality_model(empty, labels, F.lit(True), F.lit(True)) is None


def test_tokens_agree_with_the_public_library(spark, sf01):
    import regex
    import tiktoken
    tokens, ids = read_ranks(jobs.ranks_path())
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=dict(zip(tokens, ids, strict=True)), special_tokens={})
    rng = np.random.default_rng(0)
    signs = "\n\t\x1c\x85  '’sStT09²½_-!éßİ中́\U0001f600 abcde"
    texts = ["".join(rng.choice(list(signs), 40)) for _ in range(800)] + [t for t in ODD_TEXTS if t] + ["x" * 20_000, "<|endoftext|>"]
    assert all(split(t) == regex.findall(SPLIT_PATTERN, t) for t in texts)
    found = Vocabulary(tokens, ids).encode(texts)
    assert all(np.frombuffer(f, "<u4").tolist() == library.encode_ordinary(t) for f, t in zip(found, texts, strict=True))
    docs = spark.createDataFrame([(k, t, "old") for k, t in enumerate(ODD_TEXTS)], "doc_id int, text string, token_ids string")
    tokenizer = Tokenizer(spark, jobs.ranks_path())
    back = tokenizer.decode(tokenizer.encode(docs)).collect()
    assert tokenizer.round_trip(docs).collect() == back
    assert [bytes(r["decoded"]).decode() for r in back] == [t or "" for t in ODD_TEXTS]
    digests = jobs.token_digests(spark, sf01).join(spark.read.parquet(f"{sf01}/documents.parquet"), "doc_id")
    assert digests.where(F.col("decoded_sha256") != F.sha2(F.col("text").cast("binary"), 256)).count() == 0


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 5000)).astype(np.uint64)
    assert sorted(PerfectHash(keys).find(keys)) == list(range(len(keys)))
    assert PerfectHash(keys[:0]).find(keys[:3]).tolist() == [-1] * 3


def test_nearest_vectors_match_sql(spark, monkeypatch):
    import duckdb
    rng = np.random.default_rng(4)
    rows = [(k, rng.normal(0, 1, 6).tolist()) for k in range(150)] + [(k, [0.5] * 6) for k in range(150, 260)]
    rows += [(300, None), (350, [float("nan")] * 6), (400, [float("inf")] + [0.0] * 5), (450, [None] * 6), (500, [-0.1] * 6)]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id bigint, embedding array<double>, score string")
    embeddings = pd.DataFrame({"vec_id": [r[0] for r in rows], "embedding": [r[1] for r in rows]})
    want = duckdb.connect().execute(TOP_VECTORS_SQL).fetchall() if len(embeddings) else []
    found = nearest_vectors(vectors, F.col("vec_id") % 50 == 0).collect()
    assert sorted(map(tuple, found)) == sorted(want)
    monkeypatch.setattr("ratingcast.llm.vector_search.CANDIDATE_BLOCK", 40)
    monkeypatch.setattr("ratingcast.llm.vector_search.QUERY_BLOCK", 2)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        blocked = nearest_vectors(vectors, F.col("vec_id") % 50 == 0).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(tuple, blocked)) == sorted(want)
    few = nearest_vectors(vectors.where("vec_id < 3 or vec_id = 50"), F.col("vec_id") % 50 == 0).collect()
    assert len(few) == 6
    assert nearest_vectors(vectors.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_queries_are_not_broadcast_once_per_block(spark, monkeypatch):
    monkeypatch.setattr("ratingcast.llm.vector_search.CANDIDATE_BLOCK", 4)
    vectors = spark.range(200).selectExpr("id as vec_id", "array(id / 100D, 1D) as embedding")
    found = nearest_vectors(vectors, F.col("vec_id") % 50 == 0)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.where("rank = 1").agg(F.sum("vec_id")).first()[0] == 3 * 199 + 1


def test_vectors_with_very_large_components(spark):
    rng = np.random.default_rng(9)
    rows = [(k, rng.normal(0, 1, 8).tolist()) for k in range(120)]
    rows += [(150, [5000.0] * 8), (151, [-5000.25] * 8), (200, [1e12, *[0.01] * 7]), (201, [-1e12, *[3.0] * 7]), (202, [1e300] * 8)]
    whole = {i: [max(min(math.floor(256 * x), 2**63 - 1), 1024 - 2**63) for x in v] for i, v in rows}
    want = []
    for query in (i for i in whole if i % 50 == 0):
        scores = {i: sum(a * b for a, b in zip(whole[query], v, strict=True)) for i, v in whole.items() if i != query}
        scores = {i: max(min(x, 2**63 - 1024), 1024 - 2**63) for i, x in scores.items()}
        best = sorted(scores, key=lambda i: (-scores[i], i))[:5]
        want += [(query, rank, i, scores[i]) for rank, i in enumerate(best, 1)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    assert sorted(map(tuple, nearest_vectors(vectors, F.col("vec_id") % 50 == 0).collect())) == sorted(want)


PAGE = """<!doctype html><html><head><title>T &amp; t</title><script>var t="</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/a">A</a></ul></nav><div class="cookie-notice">We use cookies</div>
<article class="post"><header><h1>Head&shy;line</h1></header><p>First&nbsp; <b>bold</b><br>line<p>Caf&eacute; &lt;3
<form><input value="x>y">Name</form><div class="share">Share {n}</div><p>Made up body {n}</article>
<section id="comments"><article><p>Great!</article></section><aside>More</aside><footer>&copy; us</footer>"""


def test_main_text_of_pages():
    assert main_text(PAGE.replace("{n}", "1")) == "Head­line\nFirst bold line\nCafé <3\nMade up body 1"
    assert main_text(None) == main_text("") == main_text("<nav>x</nav>") == ""
    assert main_text("plain < text > here & there") == "plain < text > here & there"
    assert main_text("<div>" * 5000 + "deep") == "deep"
    assert main_text("<body><div>One<p>two</p>three</div><p><a href=x>only links</a></p>") == "One\ntwo\nthree"


def test_dropped_elements_end_with_their_block():
    assert main_text('<p>One <svg class="icon"/>two</p><p>three') == "One two\nthree"
    assert main_text('<div class="ad"/><p>One</p>') == "One"
    assert main_text("<div><p>One <button>Open</p><p>two</p></div><p>three <button>Shut</button>") == "One\ntwo\nthree"
    assert main_text("<p>One</p><select><option>A<p>two</p><p>three") == "One\ntwo\nthree"
    assert main_text("<p>One <button><div>Open</div> it</button> two") == "One\ntwo"
    assert main_text("<p>One <svg><text>x</text><svg>y</svg>z</svg> two") == "One two"


def test_constant_text_of_a_host_is_dropped(spark):
    page = "<body><main><p>Read us daily</p><p>Story {n} of the day</p><div><p>All rights are ours</p></div></main>"
    rows = [(k, "http://made.example/%d" % k, page.replace("{n}", str(k)), "old") for k in range(30)]
    rows += [(100, "http://single.example/", page, "old"), (101, None, None, "old"), (102, "no url", "", "old")]
    found = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(
        rows, "page_id int, url string, html string, text string")).collect()}
    assert all(found[k] == f"Story {k} of the day" for k in range(30))
    assert found[100].startswith("Read us daily") and found[101] == found[102] == ""


def test_every_layout_of_a_host_has_its_template(spark):
    story = "<body><main><p>Read us daily</p><p>Story {n} of the day</p></main>"
    shop = "<body><div><section><p>Ware {n} in stock</p><p>Free returns</p></section></div>"
    rows = [(k, "http://made.example/%d" % k, (shop if k % 2 else story).replace("{n}", str(k))) for k in range(40)]
    rows += [(100 * h + k, f"http://small{h}.example/{k}", story.replace("{n}", str(k))) for h in range(1, 13) for k in range(5)]
    found = extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert len(found) == len(rows)
    assert {r["text"].count("\n") for r in found} == {0}
    assert all(r["text"].startswith(("Story ", "Ware ")) for r in found)


def test_deep_blocks_keep_their_text_and_place():
    inner = "<div>" * 400 + "deep<nav>menu</nav><p>more</p>" + "</div>" * 400
    assert main_text(f"<div>{inner}after</div><p>last</p>") == "deep\nmore\nafter\nlast"
    assert main_text("<div>" * 200 + "x<article>story<nav>menu</nav></article>y") == "story"
    assert main_text("<nav>" + "<div>" * 300 + "menu" + "</div>" * 300 + "</nav>story") == "story"


def test_whole_class_names_mark_side_content():
    assert main_text('<div class="layout has-sidebar"><p>Story</p><div class="side-by-side">two</div></div>') == "Story\ntwo"
    assert main_text('<p>Story</p><div class="siteFooter x">a</div><div id="post-comments">b</div><div class=ad-box-2>c</div>') == "Story"


def brute_match(a, b):
    """Most lines that two trees of lists can match, by trying everything."""
    if isinstance(a, str) or isinstance(b, str):
        return int(a == b)
    if a[0] != b[0]:
        return 0
    table = [[0] * len(b) for _ in a]
    for i, x in enumerate(a[1:], 1):
        for j, y in enumerate(b[1:], 1):
            table[i][j] = max(table[i - 1][j], table[i][j - 1], table[i - 1][j - 1] + brute_match(x, y))
    return table[-1][-1]


def test_tree_matching_equals_brute_force():
    rng = np.random.default_rng(2)

    def tree(depth):
        parts = [tree(depth - 1) if depth and rng.random() < 0.5 else str(rng.choice(list("abcdef"))) for _ in range(rng.integers(1, 6))]
        return [str(rng.choice(["div", "p"])) if depth < 3 else "div", *parts]

    def node(spec):
        found = page_text.Node(spec[0])
        found.parts = [page_text.Line(p, 0) if isinstance(p, str) else node(p) for p in spec[1:]]
        return found

    for _ in range(300):
        a, b = tree(3), tree(3)
        pairs = page_text.equal_lines(node(a), node(b))
        assert len(pairs) == brute_match(a, b) and all(x.text == y.text for x, y in pairs)


def test_long_pages_match_as_many_lines_as_short_ones(monkeypatch):
    rng = np.random.default_rng(5)

    def page():
        rows = ["<ul>" + "".join(f"<li>{x}" for x in rng.choice(list("abcdef"), rng.integers(1, 4))) + "</ul>" for _ in range(300)]
        return page_text.parse("".join(rows))

    def spec(node):
        return [node.tag, *[p.text if isinstance(p, page_text.Line) else spec(p) for p in node.parts]]

    a, b = page(), page()
    assert len(page_text.equal_lines(a, b)) == brute_match(spec(a), spec(b))
    short = page_text.parse("<ul><li>a<li>b<li>a</ul><p>b<p>a<ul><li>c<li>a</ul>"), page_text.parse("<ul><li>b<li>c</ul><p>a<p>b<ul><li>a</ul><p>c")
    for x, y in [short, short[::-1]]:
        one_by_one = page_text.equal_lines(x, y)
        with monkeypatch.context() as patched:
            patched.setattr(page_text, "PAIRS_ONE_BY_ONE", 0)
            at_once = page_text.equal_lines(x, y)
        assert at_once == one_by_one


def test_long_tables_are_aligned_quickly():
    import time
    rng = np.random.default_rng(3)
    rows = [[f"<tr><td>{n}<td>In stock<td>{n % 50} left" for n in rng.integers(0, 10**6, 20_000)] for _ in range(2)]
    trees = [page_text.parse("<p>Our wares</p><table>" + "".join(r) + "</table><p>Free returns") for r in (*rows, rows[0][5:] + rows[0][:5])]
    begin = time.monotonic()
    for other in trees[1:]:
        texts = [mine.text for mine, _ in page_text.equal_lines(trees[0], other)]
        assert {"Our wares", "Free returns", "In stock"} <= set(texts)
    assert len(texts) > 59_000 and time.monotonic() - begin < 20


def test_copies_of_an_article_are_no_template(spark):
    story = "<body><div><p>A made up story that all pages of this host tell again</p><p>Visit {n}</p></div>"
    rows = [(k, "http://copies.example/%d" % k, story.replace("{n}", str(k))) for k in range(8)] * 2
    found = extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert len(found) == 16 and all(r["text"].startswith("A made up story") for r in found)

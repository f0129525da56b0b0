"""The corpus pipeline, stage by stage, on made-up rows."""

from __future__ import annotations

import corpus_pipeline
import numpy as np


def test_stages_on_odd_rows(spark, tmp_path):
    rng = np.random.default_rng(8)
    text = [" ".join(rng.choice(["the", "cat", "sat", "on", "mats", "and", "ran", "far", "away"], 40)) for _ in range(12)]
    # Items of a word or two stand in most documents and must not drop them.
    spark.createDataFrame([(1, text[5]), (2, "the"), (3, "cat sat")], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(k, t, "en", "s", len(t)) for k, t in enumerate(text)]
    rows += [(20, text[0] + " more", "en", None, None), (21, None, None, None, None), (22, "!!", "en", "s", 2), (None, text[1], "en", "s", 1),
             (3, text[3], "en", "s", 1), (23, f"new\n{text[2]}\nb\nc\nd", "en", "s", 1), (24, "b\nc\nd\nlast words here", "en", "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted((r["doc_id"] is None, r["doc_id"]) for r in found if r["doc_id"] is not None) == [
        (False, k) for k in (0, 1, 2, 3, 4, 6, 7, 8, 9, 10, 11, 24)]
    assert all(r["round_trip"] for r in found)

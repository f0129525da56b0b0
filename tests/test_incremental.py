"""Incremental maintenance, streaming and export equal the batch jobs on the whole table."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from conftest import assert_same
from pyspark.sql import functions as F

from ratingcast.functions.coerce import clean_predicate
from ratingcast.operators import prepare
from ratingcast.operators.profile import quality_summary
from ratingcast.plans import incremental_jobs as IJ
from ratingcast.plans import profile_jobs as PR
from ratingcast.plans import series_jobs as SJ
from ratingcast.plans import upload_jobs as UJ
from ratingcast.sources.landing import read_table
from ratingcast.sources.uploads import parse_files, rating_rows
from ratingcast.streaming import channel_stream, quality_stream, series_stream, upload_stream
from ratingcast.streaming.incremental import SeriesTables, apply_batch, read_series
from ratingcast.streaming.sources import landing_stream


def _landed(df, order_col, n_files):
    """Write the table as arrival-ordered files into a new landing folder."""
    landing = tempfile.mkdtemp(prefix="landing-")
    df.repartitionByRange(n_files, order_col).write.mode("overwrite").parquet(landing + "/in")
    return landing + "/in"


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_merge_late_rows_equals_full_build(spark, sf001, odd, which):
    folder = sf001 if which == "sf" else odd
    assert_same(IJ.merge_late_responses(spark, folder),
                SJ.weekly_series_by_store(spark, folder).toPandas())


def test_csv_export_reads_back_without_loss(spark, sf001):
    assert_same(IJ.export_series_csv(spark, sf001),
                SJ.weekly_series_by_store(spark, sf001).toPandas())


def test_series_stream_equals_batch(spark, sf001):
    raw = read_table(spark, sf001, "survey_responses")
    landing = _landed(raw, "received_at", 3)
    root = tempfile.mkdtemp(prefix="series-stream-")
    tables = SeriesTables(f"{root}/tables")
    stream = landing_stream(spark, landing, raw.schema)
    series_stream.start(stream, tables, f"{root}/cp").awaitTermination()
    assert_same(read_series(spark, tables), SJ.weekly_series_by_store(spark, sf001).toPandas())


def test_quality_stream_equals_batch(spark, odd):
    raw = read_table(spark, odd, "survey_responses")
    landing = _landed(raw, "received_at", 3)
    root = tempfile.mkdtemp(prefix="quality-stream-")
    stream = landing_stream(spark, landing, raw.schema)
    quality_stream.start(stream, f"{root}/t", f"{root}/cp").awaitTermination()
    assert_same(quality_stream.summary(spark, f"{root}/t"),
                PR.quality_summary(spark, odd).toPandas())


def test_channel_stream_equals_row_by_row_rule(spark, odd):
    raw = read_table(spark, odd, "survey_responses")
    landing = _landed(raw, "received_at", 3)
    root = tempfile.mkdtemp(prefix="channel-stream-")
    stream = landing_stream(spark, landing, raw.schema, max_files_per_trigger=2)
    channel_stream.start(stream, f"{root}/t", f"{root}/cp").awaitTermination()
    got = channel_stream.result(spark, f"{root}/t")
    typed = prepare.typed(raw).filter(clean_predicate()).withColumn("day", F.to_date("ts"))
    deadline = F.date_add("day", 8).cast("timestamp_ntz")
    ok = F.col("received_at") < deadline
    want = typed.groupBy("day", "channel").agg(
        F.count_if(ok).alias("n_obs"), F.avg(F.when(ok, F.col("score"))).alias("score_mean"),
        F.count_if(~ok).alias("late_dropped"))
    assert_same(got, want.toPandas(), ["day", "channel", "n_obs", "score_mean", "late_dropped"])


def test_upload_stream_with_restart_equals_batch(spark, sf001):
    uploads = read_table(spark, sf001, "csv_uploads")
    landing = tempfile.mkdtemp(prefix="uploads-")
    ordered = uploads.orderBy("uploaded_at").collect()
    root = tempfile.mkdtemp(prefix="upload-stream-")
    half = len(ordered) // 2
    for i, part in enumerate([ordered[:half], ordered[half:]]):
        spark.createDataFrame(part, uploads.schema).coalesce(1).write.parquet(
            f"{landing}/round{i}")
        stream = landing_stream(spark, f"{landing}/round*", uploads.schema)
        upload_stream.start(stream, f"{root}/out", f"{root}/cp").awaitTermination()
    assert_same(upload_stream.rows(spark, f"{root}/out"),
                UJ.ingest_csv_uploads(spark, sf001).toPandas())
    audit = {r.upload_id: r.duplicate_of for r in upload_stream.audit(spark, f"{root}/out").collect()}
    batch = {r.upload_id: r.duplicate_of for r in UJ.upload_file_audit(spark, sf001).collect()}
    assert audit == batch


@pytest.mark.parametrize("stop_after", ["changes", "current", "series"])
def test_a_stop_between_writes_counts_nothing_twice(spark, monkeypatch, stop_after):
    """Response 1 moves from January and store 1 to July and store 2; the batch stops, then runs again."""
    from pyspark.sql.readwriter import DataFrameWriter

    schema = "response_id bigint, received_at timestamp_ntz, store_id bigint, ts timestamp_ntz, score double, channel string"
    day = dt.datetime(2023, 1, 3)
    first = [(1, day, 1, day, 8.0, "WA"), (2, day, 1, day, 2.0, "TEL"), (3, day, 3, day, 5.0, "WA")]
    july = dt.datetime(2023, 7, 4)
    second = [(1, july, 2, july, 9.0, "WA"), (3, july, 3, day, None, "WA"), (2, day, 1, day, 2.0, "TEL")]
    tables = SeriesTables(tempfile.mkdtemp(prefix="stopped-"))
    apply_batch(spark, spark.createDataFrame(first, schema), tables, 0)
    write = DataFrameWriter.parquet

    def stopping(self, path, *args, **kwargs):
        write(self, path, *args, **kwargs)
        if f"/{stop_after}" in path:
            raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(DataFrameWriter, "parquet", stopping)
        with pytest.raises(InterruptedError):
            apply_batch(spark, spark.createDataFrame(second, schema), tables, 1)
    apply_batch(spark, spark.createDataFrame(second, schema), tables, 1)
    found = {(r["store_id"], r["n_obs"], r["score_mean"]) for r in read_series(spark, tables).collect()}
    assert found == {(1, 1, 2.0), (2, 1, 9.0)}


def test_a_small_batch_touches_only_the_parts_of_its_responses(spark, monkeypatch, tmp_path):
    import os

    from ratingcast.streaming import incremental
    monkeypatch.setattr(incremental, "PART_IDS", 10)
    schema = "response_id bigint, received_at timestamp_ntz, store_id bigint, ts timestamp_ntz, score double, channel string"
    rows = [(k, dt.datetime(2023, 1, 3), k % 2, dt.datetime(2023, 1, 3), 8.0, "WA") for k in range(50)]
    late = [(44, dt.datetime(2023, 2, 1), 0, dt.datetime(2023, 1, 3), 2.0, "WA"), (45, dt.datetime(2022, 1, 1), 1, None, 1.0, "WA")]
    tables = SeriesTables(str(tmp_path))

    def files():
        return {part: set(os.listdir(f"{tables.current}/{part}")) for part in os.listdir(tables.current) if part.startswith("part=")}

    apply_batch(spark, spark.createDataFrame(rows, schema), tables, 0)
    before = files()
    apply_batch(spark, spark.createDataFrame(late, schema), tables, 1)
    assert {part for part, names in files().items() if names != before[part]} == {"part=4"}
    current = {r["response_id"]: r["score"] for r in incremental.read_current(spark, tables).collect()}
    assert current == {k: 2.0 if k == 44 else 8.0 for k in range(50)}


def test_uploads_with_open_quotes_blank_lines_and_byte_order_marks(spark):
    """Made-up files: a quote that never closes, a line of spaces, and a mark before the header."""
    head = "fecha_enc_vent,score,canal_venta\n"
    files = [(1, head + '2023-01-01,8,"WA\n2023-01-02,9,TEL\n'), (2, head + "2023-01-01,8,WA\n   \n\t\n"),
             (3, "﻿" + head + "2023-01-01,8,WA\n")]
    parsed = parse_files(spark.createDataFrame([(i, t.encode()) for i, t in files], "upload_id bigint, content binary"))
    assert {r["upload_id"]: r["accepted"] for r in parsed.collect()} == {1: False, 2: True, 3: True}
    assert sorted(r["upload_id"] for r in rating_rows(parsed).collect()) == [2, 3]


def test_quality_of_an_empty_table_is_zero(spark):
    empty = spark.createDataFrame([], "ts timestamp_ntz, score double, channel string")
    assert set(quality_summary(empty).first()) == {0, 3}

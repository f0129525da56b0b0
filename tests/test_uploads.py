"""Upload parsing equals a brute-force reading of every file with Python's csv module."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re

import pytest
from pyspark.sql import functions as F

from ratingcast.plans import upload_jobs as UJ
from ratingcast.sources import uploads as U

REQUIRED = ("fecha_enc_vent", "score", "canal_venta")
NA = {"", "NA", "N/A", "NULL", "None", "nan", "NaN"}
WS = " \t\n\r\x0b\x0c\x85\xa0     　" + "".join(
    chr(c) for c in range(0x2000, 0x200B))


def _ts(s):
    if s is None:
        return None
    s = s.strip(WS)
    if re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", s):
        s = f"{s[6:]}-{s[3:5]}-{s[:2]}"
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?", s):
        return None
    try:
        return dt.datetime.fromisoformat(s.replace("T", " "))
    except ValueError:
        return None


def _score(s):
    if s is None:
        return None
    s = s.strip(WS)
    return float(s) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", s) else None


def _channel(s):
    return "NAN" if s is None else s.strip(WS).upper()


def brute_force(content: bytes):
    try:
        text, enc = content.decode("utf-8"), "UTF-8"
    except UnicodeDecodeError:
        text, enc = content.decode("latin-1"), "ISO-8859-1"
    records = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    header = records[0] if records else []
    data = records[1:]
    missing = [c for c in REQUIRED if c not in header]
    malformed = any(len(r) > len(header) for r in data)
    rows = []
    if not missing and not malformed:
        pos = {c: header.index(c) for c in REQUIRED}
        for i, r in enumerate(data):
            v = {c: (r[p] if p < len(r) and r[p] not in NA else None) for c, p in pos.items()}
            rows.append((i + 1, _ts(v["fecha_enc_vent"]), _score(v["score"]),
                         _channel(v["canal_venta"])))
    return enc, len(data), missing, malformed, rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from conftest import data_root
    return f"{data_root()}/{request.param}"


def test_rows_and_audit_match_brute_force(spark, folder):
    uploads = spark.read.parquet(f"{folder}/csv_uploads.parquet").collect()
    want_rows, want_audit = set(), {}
    for u in uploads:
        enc, n, missing, malformed, rows = brute_force(bytes(u.content))
        want_audit[u.upload_id] = (enc, n, missing, malformed, not missing and not malformed)
        want_rows |= {(u.upload_id, *r) for r in rows}
    got_rows = {tuple(r) for r in UJ.ingest_csv_uploads(spark, folder).collect()}
    assert got_rows == want_rows
    audit = {r.upload_id: (r.encoding, r.data_lines, list(r.missing_columns), r.malformed,
                           r.accepted) for r in UJ.upload_file_audit(spark, folder).collect()}
    assert audit == want_audit


def test_duplicates_point_to_earliest_copy(spark, folder):
    uploads = sorted(spark.read.parquet(f"{folder}/csv_uploads.parquet").collect(),
                     key=lambda u: (u.uploaded_at, u.upload_id))
    first, want = {}, {}
    for u in uploads:
        key = bytes(u.content)
        want[u.upload_id] = first.get(key)
        first.setdefault(key, u.upload_id)
    got = {r.upload_id: r.duplicate_of for r in UJ.upload_file_audit(spark, folder).collect()}
    assert got == want


def test_quality_summary_per_accepted_file(spark, folder):
    got = {r.upload_id: r for r in UJ.upload_quality_summary(spark, folder).collect()}
    audit = {r.upload_id: r for r in UJ.upload_file_audit(spark, folder).collect()}
    assert set(got) == {k for k, a in audit.items() if a.accepted}
    for k, r in got.items():
        assert r.n_rows == audit[k].data_lines and r.n_columns == 3


def _made_up_uploads(spark, folder):
    """Made-up uploads: without data lines, with ids that are null or repeated, empty, without bytes, and rejected."""
    head = b"fecha_enc_vent,score,canal_venta\n"
    files = [(1, head), (2, head + b"2024-01-02,7,WA\n2024-01-02,7,WA\n,11,fax\n"), (2, head + b"2024-01-09,NA,\n"),
             (None, head + b"2024-01-23,9,tel\n"), (3, b""), (4, None), (5, head + b"2024-01-01,8,WA,extra\n"), (6, b"score\n8\n")]
    spark.createDataFrame(files, "upload_id bigint, content binary").write.parquet(f"{folder}/csv_uploads.parquet")
    return str(folder)


def test_quality_summary_parses_files_once(spark, tmp_path):
    found = UJ.upload_quality_summary(spark, _made_up_uploads(spark, tmp_path))
    assert not [name for name in found.inputFiles() if "csv_uploads" in name]
    both = (2, 4, 3, 2, 1, 1, 1, 2)
    assert sorted(map(tuple, found.collect()), key=str) == [(1, 0, 3, 0, 0, 0, 0, 0), both, both, (None, 0, 3, 0, 0, 0, 0, 0)]


def test_weekly_series_cleans_rows_that_are_typed_already(spark, tmp_path, monkeypatch):
    clean, plans = UJ.prepare.clean, []

    def seen(rows):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return clean(rows)

    monkeypatch.setattr(UJ.prepare, "clean", seen)
    found = UJ.upload_weekly_series(spark, _made_up_uploads(spark, tmp_path), f"{tmp_path}/series")
    assert len(plans) == 1 and "regexp" not in plans[0].lower()
    assert [(r.period.isoformat(), r.score_mean, r.n_obs) for r in found.orderBy("period").collect()] == [
        ("2024-01-07", 7.0, 2), ("2024-01-14", None, 0), ("2024-01-21", None, 0), ("2024-01-28", 9.0, 1)]
    rows = spark.read.parquet(f"{tmp_path}/series/clean_rows").collect()
    assert sorted(((r.upload_id, r.line_no, r.score, r.channel) for r in rows), key=str) == [
        (2, 1, 7.0, "WA"), (2, 2, 7.0, "WA"), (None, 1, 9.0, "TEL")]


def test_made_up_files(spark):
    # Made-up files: a Latin-1 file, a UTF-8 file, one missing two columns, one with an extra field.
    files = [
        (1, "fecha_enc_vent,score,canal_venta\r\n2024-01-01,8,PRE\r\n\r\n\"2024-01-02\",\"9\",wa\r\n"
            .encode("utf-8")),
        (2, "canal_venta,score,fecha_enc_vent,comentario\nMAIL,7,2024-01-03,\"é, \"\"sí\"\"\"\n"
            .encode("latin-1")),
        (3, b"fecha,score\n2024-01-01,8\n"),
        (4, b"fecha_enc_vent,score,canal_venta\n2024-01-01,8,WA,extra\n"),
        (5, b"fecha_enc_vent,score,canal_venta\n2024-01-01,NA\n"),
        # A quote within a field is text; a quoted part may be followed by more; the last file ends inside one.
        (6, b'fecha_enc_vent,score,canal_venta,producto\n2024-01-04,5,PRE,pantalla 5" rota\n2024-01-05,6,"W"A,"a ""b"""\n'),
        (7, b'fecha_enc_vent,score,canal_venta\n2024-01-01,8,"WA\n2024-01-02,8,WA\n'),
    ]
    df = spark.createDataFrame(files, "upload_id bigint, content binary")
    from ratingcast.sources import uploads as U
    parsed = U.parse_files(df)
    audit = {r.upload_id: (r.encoding, r.data_lines, list(r.missing_columns), r.malformed)
             for r in parsed.collect()}
    assert audit == {1: ("UTF-8", 2, [], False), 2: ("ISO-8859-1", 1, [], False),
                     3: ("UTF-8", 1, ["fecha_enc_vent", "canal_venta"], False),
                     4: ("UTF-8", 1, [], True), 5: ("UTF-8", 1, [], False),
                     6: ("UTF-8", 2, [], False), 7: ("UTF-8", 1, [], True)}
    rows = sorted(tuple(r) for r in U.rating_rows(parsed).collect())
    assert rows == [(1, 1, dt.datetime(2024, 1, 1), 8.0, "PRE"),
                    (1, 2, dt.datetime(2024, 1, 2), 9.0, "WA"),
                    (2, 1, dt.datetime(2024, 1, 3), 7.0, "MAIL"),
                    (5, 1, dt.datetime(2024, 1, 1), None, "NAN"),
                    (6, 1, dt.datetime(2024, 1, 4), 5.0, "PRE"), (6, 2, dt.datetime(2024, 1, 5), 6.0, "WA")]


def test_upload_jobs_write_their_tables(spark, sf001, tmp_path):
    from ratingcast.operators import prepare, series
    rows = UJ.ingest_csv_uploads(spark, sf001, f"{tmp_path}/ingest")
    audit = spark.read.parquet(f"{tmp_path}/ingest/upload_audit")
    assert sorted(map(repr, audit.collect())) == sorted(map(repr, UJ.upload_file_audit(spark, sf001).collect()))
    assert rows.count() == spark.read.parquet(f"{tmp_path}/ingest/upload_rows").count()
    found = UJ.upload_weekly_series(spark, sf001, f"{tmp_path}/series")
    want = series.build_series(prepare.clean(rows), (), "weekly")
    assert sorted(map(repr, found.collect())) == sorted(map(repr, want.collect()))
    assert spark.read.parquet(f"{tmp_path}/series/clean_rows").count() == prepare.clean(rows).count()


def test_arriving_uploads_are_parsed_once_and_in_parallel(spark, tmp_path, monkeypatch):
    from ratingcast.streaming import upload_stream
    parse, parts = U.parse_files, []

    def counted(files):
        parts.append(files.rdd.getNumPartitions())
        return parse(files)

    monkeypatch.setattr(U, "parse_files", counted)
    # Made-up uploads that arrive in one partition.
    content = b"fecha_enc_vent,score,canal_venta\n2024-01-02,7,WA\n"
    batch = spark.range(20).selectExpr("id as upload_id", "timestamp_ntz'2024-01-03' as uploaded_at") \
        .withColumn("content", F.lit(bytearray(content))).coalesce(1)
    upload_stream._ingest(batch, 0, str(tmp_path))
    assert len(parts) == 1 and parts[0] >= spark.sparkContext.defaultParallelism
    assert upload_stream.rows(spark, str(tmp_path)).count() == 20

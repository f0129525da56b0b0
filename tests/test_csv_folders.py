"""CSV folders: records across file parts against Python's csv module, files with given names, lossless tables."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import random

import pytest
from pyspark.sql import functions as F
from test_uploads import NA, REQUIRED, _channel, _score, _ts

from ratingcast.sources.csv_files import read_csv, read_rating_files, write_csv
from ratingcast.sources.named_files import write_named_files


def brute_force(content):
    """Error (True or False), missing columns and typed rows of one file."""
    content = content.removeprefix(b"\xef\xbb\xbf")
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        text = content.decode("latin-1")
    unclosed = list(csv.reader(io.StringIO(text + "\nend", newline="")))[-1] != ["end"]
    found = [r for r in csv.reader(io.StringIO(text, newline="")) if r and not (len(r) == 1 and not r[0].strip(" \t"))]
    header, data = (found or [[]])[0], found[1:]
    missing = [c for c in REQUIRED if c not in header]
    error = not found or unclosed or any(len(r) > len(header) for r in data)
    values = [{c: v for c, v in zip(header, r, strict=False) if v not in NA} for r in data]
    rows = [] if error or missing else [
        (_ts(v.get("fecha_enc_vent")), _score(v.get("score")), _channel(v.get("canal_venta"))) for v in values]
    return error, missing, rows


@pytest.fixture
def small_parts(spark):
    """Files are read in parts of about 800 bytes."""
    settings = {"spark.sql.files.maxPartitionBytes": "800", "spark.sql.files.openCostInBytes": "1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_files_in_many_parts_match_the_csv_module(spark, tmp_path, small_parts):
    rng = random.Random(5)

    def comment():
        """A made-up comment with line breaks, commas and quotes, as often over several parts as within one."""
        text = "".join(rng.choice(['a,', 'b ', '"', "\n", "\r\n", ",,", "é", '2024-01-01,7,WA\n']) for _ in range(rng.randrange(80)))
        return '"' + text.replace('"', '""') + '"' if rng.random() < 0.8 else rng.choice(['5" wide', "", "plain", '"a"b'])

    head = "fecha_enc_vent,comentario,score,canal_venta\n"
    files = {f"f{k} ñ+%.csv": head + "".join(f"2024-01-{rng.randrange(1, 30):02},{comment()},{rng.randrange(12)},wa\n" for _ in range(25))
             for k in range(6)}
    files |= {"long.csv": head + '2024-01-01,"' + "x\n" * 1500 + '",3,TEL\n2024-01-02,,4,PRE\n', "empty.csv": "", "blank.csv": " \t\n\n",
              "open.csv": files["f1 ñ+%.csv"] + '2024-01-01,"never closed\n' + "2024-01-01,,1,WA\n" * 20,
              "wide.csv": head + "1,2,3,4,5\n", "names.csv": "Score,canal_venta\n1,WA\n", "first.csv": "\n \n" + head + "2024-01-01,,1,WA",
              "mark.csv": '﻿"fecha_enc_vent",score,canal_venta\n2024-01-01,1,WA\n', "old.csv": head.replace("\n", "\r") + "2024-01-01,,1,WA\r"}
    contents = {name: text.encode() for name, text in files.items()}
    contents["latin.csv"] = (head + "2024-01-01,x,2,MAIL\n" * 60 + "2024-01-01,é,ñ,Ñ\n").encode("latin-1")
    contents["crlf.csv"] = contents["f2 ñ+%.csv"].replace(b"\r\n", b"\n").replace(b"\n", b"\r\n")
    rows = spark.createDataFrame([(k, bytearray(v)) for k, v in contents.items()], "name string, content binary").repartition(3)
    folder = f"{tmp_path}/files"
    write_named_files(rows, F.col("name"), F.col("content"), folder)
    assert {name: open(f"{folder}/{name}", "rb").read() for name in os.listdir(folder)} == contents
    assert os.listdir(tmp_path) == ["files"]

    typed, report = read_rating_files(spark, folder)
    want = {name: brute_force(content) for name, content in contents.items()}
    found = {r["file_name"]: (r["error"] is not None, r["missing_columns"]) for r in report.collect()}
    assert found == {name: (error, missing) for name, (error, missing, _) in want.items()}
    assert {r["file_name"]: r["encoding"] for r in report.collect()}["latin.csv"] == "ISO-8859-1"
    got = sorted(map(repr, map(tuple, typed.collect())))
    assert got == sorted(repr((name, *row)) for name, (_, _, rows) in want.items() for row in rows)


def test_files_are_written_together_or_not_at_all(spark, tmp_path):
    rows = spark.createDataFrame([("a", None), ("b", bytearray(b"x")), ("a", bytearray(b"y"))], "name string, content binary")
    for bad in (rows, rows.withColumn("name", F.lit("../a"))):
        with pytest.raises(Exception, match="file name"):
            write_named_files(bad, F.col("name"), F.col("content"), f"{tmp_path}/out")
        assert os.listdir(tmp_path) == []


def test_tables_read_back_without_loss(spark, tmp_path, small_parts):
    texts = [None, "", " ", " a ", "\ta\t", '"', '""', 'a"b', '"a', "a,b", "a\nb", "a\r\nb", "a\rb", "\r", "\n", "Ñandú", "\\", '\\"', "null", "#x", " "]
    rows = [(k, t, 0.1 + k / 3, dt.datetime(2024, 1, 2, 3, 4, 5, k), dt.date(1900, 1, 1 + k), k % 2 == 0, texts[-k]) for k, t in enumerate(texts)]
    rows += [(None,) * 7, (2**62, "x", 1e-300, dt.datetime(2202, 1, 1), None, None, None), (1, None, float("inf"), None, None, None, "")]
    table = spark.createDataFrame(rows, "k bigint, a string, d double, t timestamp_ntz, day date, b boolean, z string")
    write_csv(table.repartition(2), f"{tmp_path}/table")
    back = read_csv(spark, f"{tmp_path}/table", table.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, table.collect()))


def test_exported_tables_take_effect_together(spark, tmp_path, monkeypatch):
    from ratingcast.sources import exports
    old = {name: spark.range(n).select("id", F.lit(" é ").alias("text")) for name, n in (("a", 3), ("b", 4))}
    new = {name: table.union(table) for name, table in old.items()}
    path = f"{tmp_path}/results"
    exports.export_tables(spark, old, path)
    write = exports.write_csv

    def stop_at_b(table, folder):
        if folder.endswith("/b"):
            raise RuntimeError("stopped")
        write(table, folder)

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(exports, "write_csv", stop_at_b)
        exports.export_tables(spark, new, path)
    for tables in (old, new):
        if tables is new:
            exports.export_tables(spark, new, path)
        for name, table in tables.items():
            assert sorted(exports.read_exported(spark, path, name, table.schema).collect()) == sorted(table.collect())


def test_exported_results_read_back_equal(spark, sf001, tmp_path):
    from ratingcast.plans import evaluate_jobs, export_jobs, prepare_jobs
    from ratingcast.sources.exports import read_exported
    clean = export_jobs.export_results_csv(spark, sf001, f"{tmp_path}/results")
    for job in (prepare_jobs.clean_ratings, evaluate_jobs.model_leaderboard_by_store, evaluate_jobs.baseline_forecast_by_store):
        want = job(spark, sf001)
        back = clean if job.__name__ == "clean_ratings" else read_exported(spark, f"{tmp_path}/results", job.__name__, want.schema)
        assert back.columns == want.columns and sorted(map(repr, back.collect())) == sorted(map(repr, want.collect()))


def test_exported_leaderboard_and_forecast_share_one_series(spark, odd, tmp_path, monkeypatch):
    from ratingcast.plans import evaluate_jobs, export_jobs
    export, tables = export_jobs.export_tables, {}

    def seen(session, given, path):
        tables.update(given)
        return export(session, given, path)

    monkeypatch.setattr(export_jobs, "export_tables", seen)
    export_jobs.export_results_csv(spark, odd, f"{tmp_path}/results")
    assert [name for name, table in tables.items() if table.inputFiles()] == ["clean_ratings"]
    for job in (evaluate_jobs.model_leaderboard_by_store, evaluate_jobs.baseline_forecast_by_store):
        assert sorted(map(repr, tables[job.__name__].collect())) == sorted(map(repr, job(spark, odd).collect()))

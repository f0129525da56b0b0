"""Records of CSV files of any size, each file read in as many parts as Spark splits it into.

A line break can stand inside a quoted field, and whether it does depends on all quotes before it.  So each part is
read once for both cases: that it begins inside a quoted field, and that it doesn't.  Putting the parts of a file in a
row then shows which case holds.  Only records of several lines are put together by a shuffle.  A file's encoding is
judged over all of its parts as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingcast.session import stored
from ratingcast.sources.csv_grammar import line_ends_inside, raw_fields, records
from ratingcast.sources.uploads import LATIN1, UTF8

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
_LINES = """file string, part bigint, line_no bigint, line binary, valid boolean,
    start_out bigint, start_in bigint, open_out boolean, open_in boolean"""


def _trace_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Where the record of each line starts and whether it goes on, if its part begins outside quotes or inside.

    A record that goes on from the part before starts at line -1.
    """
    part, number, starts, inside = None, 0, [0, -1], [False, True]
    for batch in batches:
        rows = []
        for file, at, line, valid in zip(batch["file"], batch["part"], batch["line"], batch["valid"], strict=True):
            if part != (file, at):
                part, number, starts, inside = (file, at), 0, [0, -1], [False, True]
                if at == 0:
                    line = line.removeprefix(_BYTE_ORDER_MARK)
            for case in (0, 1):
                if not inside[case]:
                    starts[case] = number
                inside[case] = line_ends_inside(line, inside[case])
            rows.append((file, at, number, line, valid, *starts, *inside))
            number += 1
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in _LINES.split(",")])


def _parts_in_order(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """For every part of a file whether it begins inside quotes and where that record starts; and per file its encoding."""
    last = F.max_by(F.struct("start_out", "start_in", "open_out", "open_in"), "line_no")
    parts = lines.groupBy("file", "part").agg(last.alias("last"), F.every("valid").alias("valid"))
    files = parts.groupBy("file").agg(F.array_sort(F.collect_list(F.struct("part", "last"))).alias("parts"),
                                      F.every("valid").alias("valid"))

    def follow(before: Column, part: Column) -> Column:
        start = F.when(before["inside"], part["last"]["start_in"]).otherwise(part["last"]["start_out"])
        here = F.struct(part["part"].alias("part"), before["inside"].alias("inside"), before["from_part"].alias("from_part"),
                        before["from_line"].alias("from_line"))
        return F.struct(
            F.when(before["inside"], part["last"]["open_in"]).otherwise(part["last"]["open_out"]).alias("inside"),
            F.when(start < 0, before["from_part"]).otherwise(part["part"]).alias("from_part"),
            F.when(start < 0, before["from_line"]).otherwise(start).alias("from_line"),
            F.array_append(before["seen"], here).alias("seen"))

    none = F.lit(0).cast("bigint")
    begin = F.struct(F.lit(False).alias("inside"), none.alias("from_part"), none.alias("from_line"),
                     F.array().cast("array<struct<part:bigint,inside:boolean,from_part:bigint,from_line:bigint>>").alias("seen"))
    followed = stored(files.select("file", F.when(F.col("valid"), UTF8).otherwise(LATIN1).alias("encoding"),
                                   F.aggregate("parts", begin, follow).alias("end")), "csv-parts")
    return (followed.select("file", "encoding", F.inline("end.seen")),
            followed.select("file", "encoding", F.col("end.inside").alias("unclosed")))


def read_records(spark: SparkSession, path: str, glob: str = "*.csv") -> tuple[DataFrame, DataFrame]:
    """The records and the files of a folder of CSV files.

    * records: ``file``, ``place`` (a struct that orders the records of a file) and ``fields`` as written, with their
      quotes.  Outside quotes, lines that are empty or hold only spaces and tabs are left out.
    * files, empty ones included: ``file``, ``encoding`` (UTF-8 if all bytes of the file are, else Latin-1; null for an
      empty file) and ``unclosed``, whether the file ends inside a quoted field.

    A byte-order mark at the start of a file is left out.
    """
    source = spark.read.option("pathGlobFilter", glob)
    text = source.text(path, lineSep="\n").select(
        F.regexp_replace("_metadata.file_path", "^file:/+", "file:/").alias("file"), F.col("_metadata.file_block_start").alias("part"),
        F.col("value").cast("binary").alias("line"), F.is_valid_utf8("value").alias("valid"))
    lines = stored(text.mapInPandas(_trace_lines, _LINES), "csv-lines")
    parts, ends = _parts_in_order(lines)
    start = F.when(F.col("inside"), F.col("start_in")).otherwise(F.col("start_out"))
    decoded = F.when(F.col("encoding") == UTF8, F.col("line").cast("string")).otherwise(F.decode("line", LATIN1))
    placed = lines.join(parts, ["file", "part"]).select(
        "file", "part", "line_no", decoded.alias("text"), start.alias("start"), "from_part", "from_line",
        F.when(F.col("inside"), F.col("open_in")).otherwise(F.col("open_out")).alias("open"))
    whole = (F.col("start") == F.col("line_no")) & ~F.col("open")
    single = placed.where(whole).select("file", F.struct("part", F.col("line_no").alias("line")).alias("record"), "text")
    first = F.when(F.col("start") < 0, F.struct(F.col("from_part").alias("part"), F.col("from_line").alias("line"))) \
        .otherwise(F.struct("part", F.col("start").alias("line")))
    several = placed.where(~whole).groupBy("file", first.alias("record")).agg(
        F.array_sort(F.collect_list(F.struct("part", "line_no", "text"))).alias("lines")) \
        .select("file", "record", F.array_join("lines.text", "\n").alias("text"))
    # A carriage return alone ends a record too, so a line may hold several.
    found = single.unionByName(several).select("file", "record", F.posexplode(records(F.col("text"))).alias("nth", "text")) \
        .where(F.col("text").rlike(r"[^ \t]"))
    # Scans leave out empty files, so all names come from Spark's own listing of the folder.
    # There, local files begin with more slashes.
    every = spark.createDataFrame([(re.sub("^file:/+", "file:/", name),) for name in source.text(path).inputFiles()], "file string")
    return (found.select("file", F.struct("record.part", "record.line", "nth").alias("place"),
                         raw_fields(F.col("text")).alias("fields")),
            every.join(ends, "file", "left").select("file", "encoding", F.coalesce("unclosed", F.lit(False)).alias("unclosed")))

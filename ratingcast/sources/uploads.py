"""Rating CSV files held as bytes (uploads table rows or files read with ``binaryFile``).

Each file is decoded as UTF-8, or as Latin-1 (ISO-8859-1) when its bytes are
not valid UTF-8.  The first line is the header; records and fields are told apart
as ``csv_grammar`` describes; lines without any text and a byte-order mark are skipped.  A file is rejected when
its header lacks a required column, when a quote is never closed or when any line
has more fields than the header; shorter lines get nulls.  All of this is done with Spark's own expressions on the file's row
(regular-expression splitting and higher-order array functions), so files
are spread over tasks and no Python worker is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingcast.config import CSV_NA_TOKENS, REQUIRED_CSV_COLUMNS
from ratingcast.functions.coerce import normalize_channel, parse_score, parse_timestamp
from ratingcast.sources.csv_grammar import ends_inside_quotes, raw_fields, records, unquoted

UTF8, LATIN1 = "UTF-8", "ISO-8859-1"


def decoded_text(content: Column) -> tuple[Column, Column]:
    """(encoding name, text) of a file's bytes: UTF-8 if valid, else Latin-1."""
    valid = F.is_valid_utf8(content.cast("string"))
    encoding = F.when(valid, F.lit(UTF8)).otherwise(F.lit(LATIN1))
    text = F.when(valid, F.decode(content, UTF8)).otherwise(F.decode(content, LATIN1))
    return encoding, text


def split_fields(line: Column) -> Column:
    """The fields of one CSV record, quotes removed."""
    return F.transform(raw_fields(line), unquoted)


def parse_files(files: DataFrame, id_col: str = "upload_id",
                content_col: str = "content") -> DataFrame:
    """Per file: encoding, header, parsed data records and the acceptance checks."""
    encoding, text = decoded_text(F.col(content_col))
    decoded = files.select(F.col(id_col), encoding.alias("encoding"), F.regexp_replace(text, "^\\uFEFF", "").alias("_text"))
    step1 = decoded.select(id_col, "encoding", F.filter(records(F.col("_text")), lambda r: r.rlike(r"\S")).alias("_records"),
                           ends_inside_quotes(F.col("_text")).alias("_unclosed"))
    required = F.array(*[F.lit(c) for c in REQUIRED_CSV_COLUMNS])
    header = split_fields(F.get(F.col("_records"), 0))
    step2 = step1.select(
        id_col, "encoding", F.coalesce(header, F.array().cast("array<string>")).alias("header"),
        F.transform(F.slice("_records", 2, F.greatest(F.size("_records") - 1, F.lit(0))),
                    split_fields).alias("rows"), "_unclosed")
    missing = F.filter(required, lambda c: ~F.array_contains(F.col("header"), c))
    malformed = F.col("_unclosed") | F.exists("rows", lambda r: F.size(r) > F.size(F.col("header")))
    return step2.select(
        id_col, "encoding", "header", "rows",
        F.size("rows").cast("bigint").alias("data_lines"),
        missing.alias("missing_columns"), malformed.alias("malformed"),
        ((F.size(missing) == 0) & ~malformed).alias("accepted"))


def _field(row: Column, header: Column, name: str) -> Column:
    pos = F.array_position(header, F.lit(name)).cast("int")
    v = F.when(pos > 0, F.try_element_at(row, pos))
    return F.when(~v.isin(*CSV_NA_TOKENS) & (v != ""), v)


def typed_fields(row: Column, header: Column) -> list[Column]:
    """The typed columns ``ts``, ``score`` and ``channel`` of a data line, by the names in the header."""
    return [parse_timestamp(_field(row, header, "fecha_enc_vent")).alias("ts"),
            parse_score(_field(row, header, "score")).alias("score"),
            normalize_channel(_field(row, header, "canal_venta")).alias("channel")]


def rating_rows(parsed: DataFrame, id_col: str = "upload_id") -> DataFrame:
    """One typed rating row per data line of each accepted file."""
    ok = parsed.filter("accepted")
    lines = ok.select(id_col, "header", F.posexplode("rows").alias("_pos", "_row"))
    return lines.select(id_col, (F.col("_pos") + 1).cast("int").alias("line_no"),
                        *typed_fields(F.col("_row"), F.col("header")))


def duplicate_of(files: DataFrame, id_col: str = "upload_id", time_col: str = "uploaded_at",
                 content_col: str = "content") -> DataFrame:
    """Per file: the id of the earliest byte-identical earlier file, else null.

    The earliest file per content digest is one aggregate (map-side partial
    aggregation absorbs a content uploaded very many times), joined back on
    the digest; a hot digest is split by adaptive skew-join handling.
    """
    digest = F.concat_ws(":", F.sha2(F.col(content_col), 256),
                         F.octet_length(content_col).cast("string"))
    keyed = files.select(id_col, time_col, digest.alias("_digest"))
    first = keyed.groupBy("_digest").agg(
        F.min_by(id_col, F.struct(time_col, id_col)).alias("_first"))
    j = keyed.join(first, "_digest")
    return j.select(id_col, F.when(F.col("_first") != F.col(id_col), F.col("_first"))
                    .alias("duplicate_of"))


def file_audit(files: DataFrame, id_col: str = "upload_id", parsed: DataFrame | None = None) -> DataFrame:
    """Per file: encoding, data lines, missing columns, malformed flag, acceptance, duplicate.

    ``parsed`` may hold the files as ``parse_files`` returns them.
    """
    parsed = (parse_files(files, id_col) if parsed is None else parsed).select(id_col, "encoding", "data_lines",
                                               "missing_columns", "malformed", "accepted")
    return parsed.join(duplicate_of(files, id_col), id_col, "left")

"""What a CSV record and its fields look like, as patterns for Spark's expressions and for Python.

Records end at line breaks, fields at commas.  A quote opens a quoted part only as the first character of a field;
there, a doubled quote is one quote, and commas and line breaks are text.  What follows the closing quote still
belongs to the field.  Anywhere else a quote is an ordinary character.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep the matcher from backtracking (or recursing per character) on long texts.
_INNER = r'(?:[^"]++|"")*+'
_QUOTED = rf'"{_INNER}"[^,\r\n]*+'
_PLAIN = r'[^",\r\n][^,\r\n]*+'
_OPEN = rf'"{_INNER}\z'
_CELL = rf"(?:{_QUOTED}|{_OPEN}|{_PLAIN})"

RECORD = rf"(?:{_CELL}(?:,{_CELL}?+)*+|(?:,{_CELL}?+)++)"
_FIELD = rf",({_CELL}?+)"
_OPEN_END = rf"^(?:(?:{_QUOTED}|{_PLAIN})?+[,\r\n]++)*+{_OPEN}"

_ends_open = re.compile(_OPEN_END.replace(r"\z", r"\Z").encode()).match


def ends_inside_quotes(text: Column) -> Column:
    """Whether a text, read from the start of a record, ends before a quoted part is closed."""
    return text.rlike(_OPEN_END)


def line_ends_inside(line: bytes, inside: bool) -> bool:
    """The same for one line in UTF-8 or Latin-1 that begins inside a quoted part or outside."""
    if b'"' not in line:
        return inside
    return bool(_ends_open(b'"' + line if inside else line))


def records(text: Column) -> Column:
    """The records of a text; empty lines are none."""
    return F.regexp_extract_all(text, F.lit(RECORD), F.lit(0))


def raw_fields(record: Column) -> Column:
    """The fields of a record as written, quotes included."""
    # With a comma in front of every field no match is empty, so an empty field can't swallow a delimiter.
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), F.lit(1))


def unquoted(field: Column) -> Column:
    """The text of a field as written."""
    inner = F.replace(F.regexp_extract(field, rf'^"({_INNER})"', 1), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), F.concat(inner, F.regexp_extract(field, rf'^"{_INNER}"([^,]*+)', 1))).otherwise(field)

"""Removal of passages that repeat across documents, found by overlapping three-line windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingcast.session import stored

#: The rule for one text column over a table ``documents`` with unique ids, as SQL.  Returns the ids and
#: the text that stays.
REPEATED_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, text, string_split(text, chr(10)) AS l FROM documents
), windows AS (
  SELECT doc_id, i, [trim(x, ' ') FOR x IN l[i:i + 2]] AS w
  FROM (SELECT doc_id, l, unnest(range(1, greatest(len(l) - 1, 2))) AS i FROM lines)
), later AS (
  SELECT doc_id, i FROM (
    SELECT doc_id, i, row_number() OVER (PARTITION BY w ORDER BY doc_id, i) AS n
    FROM windows WHERE array_to_string(w, '') <> '') WHERE n > 1
), covered AS (SELECT DISTINCT doc_id, i + o AS i FROM later, (VALUES (0), (1), (2)) AS s(o)),
kept AS (
  SELECT d.doc_id, string_agg(d.line, chr(10) ORDER BY d.i) AS text
  FROM (SELECT doc_id, unnest(l) AS line, unnest(range(1, len(l) + 1)) AS i FROM lines) d
  ANTI JOIN covered c ON d.doc_id = c.doc_id AND d.i = c.i GROUP BY d.doc_id)
SELECT l.doc_id, CASE WHEN l.text IS NULL THEN NULL ELSE coalesce(k.text, '') END AS text
FROM lines l LEFT JOIN kept k USING (doc_id)
"""


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          window: int = 3, removed_column: str = "lines_removed") -> DataFrame:
    """Drop lines that lie in a later copy of ``window`` consecutive lines.

    Windows of consecutive lines (spaces around a line ignored) are compared by hash over all documents.
    The first occurrence of a window, by id and then position, stays; the positions that later occurrences
    cover are merged and their lines removed.  Every distinct line stays somewhere.  Returns all columns of
    ``docs`` with the shortened text, and the number of lines removed.

    * A text with fewer lines than ``window`` is one window, so a later copy of it becomes empty.
    * Windows of blank lines only do not count.  Null texts stay null.
    * Rows without an id stay as they are.  Rows that repeat both id and text are one document.
    * An existing column of the name ``removed_column`` is replaced.

    Only hashes and positions are shuffled to find repeats; a window that many documents share is reduced to
    its first occurrence before the shuffle.
    """
    lines = F.split(F.col(text_column), "\n")
    trimmed = F.transform(lines, lambda x: F.trim(x))
    starts = F.sequence(F.lit(1), F.greatest(F.size(lines) - (window - 1), F.lit(1)))
    places = stored(
        docs.where(F.col(id_column).isNotNull() & F.col(text_column).isNotNull())
        .select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("version"), trimmed.alias("_trimmed"),
                starts.alias("_starts"))
        .select("id", "version", F.posexplode(F.transform("_starts", lambda i: F.when(
            F.array_join(F.slice("_trimmed", i, window), "") != "",
            F.struct(F.xxhash64(F.slice("_trimmed", i, window)).alias("h"),
                     F.hash(F.slice("_trimmed", i, window)).alias("g")))))
                .alias("position", "key"))
        .where("key is not null").select("id", "version", "position", "key.h", "key.g"),
        "line-windows")
    here = F.struct("id", "position")
    firsts = places.groupBy("h", "g").agg(F.min(here).alias("first"), F.max(here).alias("last")) \
        .where("first <> last").select("h", "g", "first")
    later = places.join(firsts, ["h", "g"]).where(here != F.col("first")).select("id", "version", "position")

    order = Window.partitionBy("id", "version").orderBy("position")
    fresh = F.coalesce(F.col("position") > F.lag("position").over(order) + window, F.lit(True))
    runs = later.distinct().withColumn("run", F.sum(fresh.cast("int")).over(order)) \
        .groupBy("id", "version", "run").agg(F.min("position").alias("low"), (F.max("position") + window).alias("high")) \
        .groupBy("id", "version").agg(F.sort_array(F.collect_list(F.struct("low", "high"))).alias("_runs")) \
        .select(F.col("id").alias("_id"), F.col("version").alias("_version"), "_runs")

    count = F.size("_lines")
    kept = F.flatten(F.transform(F.sequence(F.lit(0), F.size("_runs")), lambda k: F.slice(
        "_lines",
        F.when(k == 0, 0).otherwise(F.least(F.get("_runs", k - 1)["high"], count)) + 1,
        F.when(k == F.size("_runs"), count).otherwise(F.get("_runs", k)["low"])
        - F.when(k == 0, 0).otherwise(F.least(F.get("_runs", k - 1)["high"], count)))))
    out = docs.join(runs, (docs[id_column] == runs["_id"]) & (F.xxhash64(docs[text_column]) == runs["_version"]), "left") \
        .withColumn("_lines", F.when(F.col("_runs").isNotNull(), lines)) \
        .withColumn("_kept", F.when(F.col("_runs").isNotNull(), kept))
    return out.withColumns({
        text_column: F.coalesce(F.array_join("_kept", "\n"), F.col(text_column)),
        removed_column: F.coalesce(F.size("_lines") - F.size("_kept"), F.lit(0))}) \
        .drop("_id", "_version", "_runs", "_lines", "_kept")

"""From raw documents to token ids: a pipeline of corpus operators.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is written before the next stage
reads it.  All stages but the last return the columns of the ``documents`` table.  Rows without an id are kept
by the stages that compare documents, since they cannot be told apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingcast.llm.byte_bpe import Tokenizer
from ratingcast.llm.contamination import find_contamination
from ratingcast.llm.frames import read_table
from ratingcast.llm.jobs import ranks_path
from ratingcast.llm.language import identify_language, train_language_model
from ratingcast.llm.line_windows import remove_repeated_lines
from ratingcast.llm.near_duplicates import near_duplicate_groups
from ratingcast.session import stored

#: Documents are dropped for benchmark items of at least this many words.
LEAST_ITEM_WORDS = 8


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told: no letters, or too unlike all labelled languages.

    Without any labelled text there is no language to know, so only texts without letters go.
    """
    model = train_language_model(docs, F.lit(True))
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return identify_language(docs, model, prefix="_language").where("_language_accepted").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Shorten documents by passages that an earlier one has; the number of characters follows the text."""
    shorter = remove_repeated_lines(docs, removed_column="_removed")
    return shorter.withColumn("n_chars", F.when(F.col("_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))) \
        .select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, once."""
    gone = near_duplicate_groups(docs).where("doc_id <> group_id").select("doc_id")
    kept = docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(kept.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark.

    Items of fewer than ``LEAST_ITEM_WORDS`` words are ordinary phrases that clean documents have as well.
    """
    found = find_contamination(docs, read_table(spark, folder, "benchmark"), least_words=LEAST_ITEM_WORDS)
    found = found.select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, and whether they decode to exactly that text."""
    tokenizer = Tokenizer(spark, ranks_path())
    text = F.coalesce("text", F.lit("")).cast("binary")
    return tokenizer.round_trip(docs.select("doc_id", "text")).select(
        "doc_id", "token_ids", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        (F.col("decoded") == text).alias("round_trip"))


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("contamination", drop_contaminated),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

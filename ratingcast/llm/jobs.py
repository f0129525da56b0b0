"""Jobs over a folder of corpus tables: ``documents``, ``pages``, ``embeddings``, ``benchmark`` and ``labels``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingcast.llm.byte_bpe import Tokenizer
from ratingcast.llm.contamination import find_contamination
from ratingcast.llm.frames import fold, read_table
from ratingcast.llm.language import identify_language, train_language_model
from ratingcast.llm.line_windows import remove_repeated_lines
from ratingcast.llm.near_duplicates import near_duplicate_groups
from ratingcast.llm.page_text import extract_text
from ratingcast.llm.quality import add_statistics, score_quality, train_quality_model
from ratingcast.llm.shards import kd_tree_shards
from ratingcast.llm.tokenizer_rules import judge_texts
from ratingcast.llm.toxicity import score_toxicity, train_toxicity_model
from ratingcast.llm.vector_search import nearest_vectors
from ratingcast.session import stored

RANKS_FILE = "byte_bpe_50k.tiktoken"
MANY_LANGUAGES_FILE = "byte_bpe_multi_50k.tiktoken"
PIECES_FILE = "piece_bpe_32k.model"


def ranks_path(name: str = RANKS_FILE) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, with its number of characters."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal bytes.

    The law ``bytes`` says what the shards are balanced by; shards of that kind are dealt anew when their number
    changes, so ``grown_shard`` is null.
    """
    return kd_tree_shards(read_table(spark, folder, "documents"), 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain passages of benchmark items, with the items."""
    return find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector id."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held = fold(F.col("doc_id"), 4) == 2
    model = train_language_model(docs, ~held)
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
        F.col("lang_accepted").alias("accepted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document; a fifth of the documents is held out from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held = fold(F.col("doc_id"), 5) == 0
    language = train_language_model(docs, ~held)
    model = train_toxicity_model(docs, read_table(spark, folder, "labels"), ~held, language)
    return score_toxicity(docs.select("doc_id", "text"), model, language).select(
        "doc_id", held.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document; a fifth of the documents is held out, another one calibrates."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    described = stored(add_statistics(docs).select("doc_id", "statistics"), "statistics")
    part = fold(F.col("doc_id"), 5)
    model = train_quality_model(described, read_table(spark, folder, "labels"), part > 1, part == 1)
    return score_quality(described, model).select(
        "doc_id", (part == 0).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without passages of lines that an earlier document has."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the bytes they decode to."""
    tokenizer = Tokenizer(spark, ranks_path())
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return tokenizer.round_trip(docs).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenizer_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line counts of every document, and whether tokenizers cut it as they do others of its language."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    judged = judge_texts(docs, ranks_path(MANY_LANGUAGES_FILE), ranks_path(PIECES_FILE))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *[c for c in judged.columns if c not in first])
